import uuid

from roadlens.plans import batch_report, report
from roadlens.sources import read_bucketed_tables, read_table, write_bucketed_tables
from tests.compare import normalized


def _hash_exchanges(df) -> int:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.toString().count("Exchange hashpartitioning")


def test_bucketed_tables_give_the_same_report_with_fewer_shuffles(spark, sf001, scratch_dir):
    database = f"crash_{uuid.uuid4().hex[:8]}"
    write_bucketed_tables(spark, sf001, database, buckets=8)
    bucketed = read_bucketed_tables(spark, database)
    plain = {name: read_table(spark, sf001, name) for name in bucketed}
    a = batch_report.report_results(bucketed)
    b = batch_report.report_results(plain)
    for folder in a:
        assert normalized(a[folder].collect()) == normalized(b[folder].collect()), folder
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        on_buckets = _hash_exchanges(report.top_ethnicity_by_body_style(bucketed["crash_units"], bucketed["crash_persons"]))
        on_files = _hash_exchanges(report.top_ethnicity_by_body_style(plain["crash_units"], plain["crash_persons"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert on_buckets < on_files


def test_command_line_report_from_bucketed_tables(spark, sf001, scratch_dir, capsys):
    import os

    from roadlens import report_cli

    database = f"crash_{uuid.uuid4().hex[:8]}"
    write_bucketed_tables(spark, sf001, database, buckets=4)
    out = os.path.join(scratch_dir, "from_db")
    report_cli.main(["--database", database, "--output", out])
    printed = sorted(capsys.readouterr().out.strip().splitlines())
    reference_run = batch_report.run_report(spark, sf001, os.path.join(scratch_dir, "from_files")).collect()
    expected = sorted(",".join("" if v is None else v for v in (r.result, r.field_1, r.field_2)) for r in reference_run)
    assert printed == expected
