import os

from roadlens.plans import batch_report
from roadlens.schemas import CHILD_TABLES
from roadlens.sources import read_table, write_csv_table
from tests.compare import assert_same, normalized


def test_report_matches_sql(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    rows = batch_report.run_report(spark, sf001, out)
    assert_same(rows, sf001, batch_report.CRASH_REPORT_BATCH_SQL)
    assert sorted(os.listdir(out)) == sorted(batch_report.RESULTS)
    # headerless: the first line of the count folder is a bare number
    lines = [r.value for r in spark.read.text(os.path.join(out, "Count_Of_Distinct_CrashID.csv")).collect()]
    assert len(lines) == 1 and lines[0].isdigit()


def test_report_on_odd_rows(spark, odd_dir, scratch_dir):
    rows = batch_report.run_report(spark, odd_dir, os.path.join(scratch_dir, "report"))
    assert_same(rows, odd_dir, batch_report.CRASH_REPORT_BATCH_SQL)


def test_csv_input_gives_the_same_report(spark, odd_dir, scratch_dir):
    csv_dir = os.path.join(scratch_dir, "csv_in")
    for name in CHILD_TABLES:
        write_csv_table(read_table(spark, odd_dir, name).coalesce(2), os.path.join(csv_dir, f"{name}.csv"))
    from_csv = batch_report.run_report(spark, csv_dir, os.path.join(scratch_dir, "a"), input_format="csv")
    from_parquet = batch_report.run_report(spark, odd_dir, os.path.join(scratch_dir, "b"))
    assert normalized(from_csv.collect()) == normalized(from_parquet.collect())


def test_analyses_read_only_the_copy(spark, sf0001):
    tables = batch_report.read_report_tables(spark, sf0001)
    copies = batch_report.snapshot(spark, tables)
    sources = {file for table in tables.values() for file in table.inputFiles()}
    for result in batch_report.report_results(copies).values():
        assert result.inputFiles() and not sources & set(result.inputFiles())


def test_rerun_replaces_stale_and_partial_folders(spark, sf0001, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    # An older report over other data, then a stopped run: a stray part file in one folder.
    batch_report.run_report(spark, sf001, out)
    stray = os.path.join(out, "TopFiveVehicleMakes.csv", "part-99999-stale.csv")
    with open(stray, "w") as fh:
        fh.write("STALE\n")
    keep = os.path.join(out, "notes.txt")
    with open(keep, "w") as fh:
        fh.write("not a result\n")
    first = normalized(batch_report.run_report(spark, sf0001, out).collect())
    assert not os.path.exists(stray)
    assert open(keep).read() == "not a result\n"
    clean = normalized(batch_report.run_report(spark, sf0001, os.path.join(scratch_dir, "clean")).collect())
    assert first == clean
    again = normalized(batch_report.run_report(spark, sf0001, out).collect())
    assert again == clean


def test_delivered_csv_names_and_command_line(spark, odd_dir, scratch_dir, capsys):
    from roadlens import report_cli

    csv_dir = os.path.join(scratch_dir, "delivered")
    for name, file_name in batch_report.DELIVERED_CSV_NAMES.items():
        write_csv_table(read_table(spark, odd_dir, name), os.path.join(csv_dir, file_name))
    out = os.path.join(scratch_dir, "cli_out")
    report_cli.main(["--input", csv_dir, "--output", out, "--format", "csv"])
    printed = capsys.readouterr().out.strip().splitlines()
    expected = batch_report.run_report(spark, odd_dir, os.path.join(scratch_dir, "parquet_out")).collect()
    assert len(printed) == len(expected)
    assert sorted(os.listdir(out)) == sorted(batch_report.RESULTS)


def test_ranked_folders_are_written_in_rank_order(spark, sf001, scratch_dir):
    from roadlens.plans import report
    from roadlens.sources import read_table

    out = os.path.join(scratch_dir, "ordered")
    batch_report.run_report(spark, sf001, out)
    folder = os.path.join(out, "TopFiveVehicleMakes.csv")
    lines = []
    for part in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
        with open(os.path.join(folder, part)) as fh:
            lines += [line.rstrip("\n") for line in fh]
    tables = {n: read_table(spark, sf001, n) for n in ("crash_units", "crash_persons", "crash_charges")}
    expected = report.top_speeding_makes(tables["crash_units"], tables["crash_persons"], tables["crash_charges"])
    assert lines == ["" if r.VEH_MAKE_ID is None else r.VEH_MAKE_ID for r in expected.collect()]
