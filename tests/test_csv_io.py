import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.schemas import SCHEMAS
from roadlens.sources import read_csv_table, read_result_lines, read_table, write_csv_table, write_result
from tests.compare import normalized


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_positional_permissive_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "charges.csv")
    # Made-up charge lines covering the parsing edge cases; the header names are deliberately wrong.
    _write(
        path,
        "a,b,c,d,e\n"
        "1,2,3,NA,T1\n"
        "x,2,3,,\n"
        '4,5,6,"",""\n'
        '7,8,9,"SPEEDING, 10 OVER",T2\n'
        "10,11\n"
        "12,13,14,DWI,T3,extra\n"
        "15,16,17, pad ,T4\n"
        '18,19,20,"say ""hi""",T5\n',
    )
    rows = [tuple(r) for r in read_csv_table(spark, path, "crash_charges").collect()]
    assert rows == [
        (1, 2, 3, "NA", "T1"),
        (None, 2, 3, None, None),
        (4, 5, 6, None, None),
        (7, 8, 9, "SPEEDING, 10 OVER", "T2"),
        (10, 11, None, None, None),
        (12, 13, 14, "DWI", "T3"),
        (15, 16, 17, " pad ", "T4"),
        (18, 19, 20, 'say "hi"', "T5"),
    ]


def test_schema_is_fixed(spark, scratch_dir):
    path = os.path.join(scratch_dir, "damages.csv")
    _write(path, "CRASH_ID,DAMAGED_PROPERTY\n5,FENCE\n")
    df = read_csv_table(spark, path, "crash_damages")
    assert df.schema == SCHEMAS["crash_damages"]


def test_round_trip_of_every_table(spark, odd_dir, scratch_dir):
    for name in ("crash_units", "crash_persons", "crash_damages", "crash_charges"):
        table = read_table(spark, odd_dir, name)
        path = os.path.join(scratch_dir, f"{name}.csv")
        write_csv_table(table, path)
        back = read_csv_table(spark, path, name)
        expected = [
            tuple(None if v == "" else v for v in r) for r in table.collect()
        ]
        assert normalized(back.collect()) == normalized(expected), name


def test_result_sink_format_and_overwrite(spark, scratch_dir):
    schema = T.StructType(
        [T.StructField("label", T.StringType()), T.StructField("n", T.LongType())]
    )
    df = spark.createDataFrame(
        [("RED", 3), (None, 1), ("", 2), ("A, B", 4), ('say "x"', 5), (" sp ", 6)], schema
    )
    path = os.path.join(scratch_dir, "out")
    os.makedirs(path)
    _write(os.path.join(path, "part-old.csv"), "OLD,1\n")
    write_result(df, path)
    lines = sorted(r.line for r in read_result_lines(spark, path).collect())
    assert lines == sorted(['RED,3', ',1', '"",2', '"A, B",4', '"say ""x""",5', ' sp ,6'])
    assert not os.path.exists(os.path.join(path, "part-old.csv"))


def test_single_line_mode_reads_the_same_when_no_field_breaks_lines(spark, odd_dir, scratch_dir):
    table = read_table(spark, odd_dir, "crash_charges")
    path = os.path.join(scratch_dir, "charges.csv")
    write_csv_table(table.repartition(3), path)
    a = normalized(read_csv_table(spark, path, "crash_charges").collect())
    b = normalized(read_csv_table(spark, path, "crash_charges", multi_line=True).collect())
    assert a == b


def test_one_large_file_is_read_by_several_tasks(spark, odd_dir, scratch_dir):
    table = read_table(spark, odd_dir, "crash_charges")
    path = os.path.join(scratch_dir, "charges.csv")
    write_csv_table(table.coalesce(1), path)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        read = read_csv_table(spark, path, "crash_charges")
        assert read.select(F.spark_partition_id()).distinct().count() > 2
        assert read.count() == table.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_single_null_values_have_their_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "states")
    write_result(spark.createDataFrame([(None,), ("Texas",), (None,)], "state string"), path)
    assert sorted(r.line for r in read_result_lines(spark, path).collect()) == ["", "", "Texas"]
