import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadlens.plans import archive, crash_feed, extracts, persons, roads
from roadlens.schemas import CRASHES, PERSONS
from roadlens.sources import read_table
from roadlens.streaming import history
from tests.compare import assert_same, duckdb_rows

CASES = [
    (roads.crash_rate_by_road_class, roads.CRASH_RATE_BY_ROAD_CLASS_SQL),
    (roads.high_crash_road_segments, roads.HIGH_CRASH_ROAD_SEGMENTS_SQL),
    (roads.wet_road_crash_share, roads.WET_ROAD_CRASH_SHARE_SQL),
    (persons.restraint_death_risk, persons.RESTRAINT_DEATH_RISK_SQL),
    (archive.crash_archive_by_year, archive.CRASH_ARCHIVE_BY_YEAR_SQL),
    (extracts.clean_crash_extract, extracts.CLEAN_CRASH_EXTRACT_SQL),
    (extracts.public_person_extract, extracts.PUBLIC_PERSON_EXTRACT_SQL),
    (crash_feed.county_crash_alerts, crash_feed.COUNTY_CRASH_ALERTS_SQL),
    (history.crash_version_history, history.CRASH_VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale, sf001, odd_dir):
    data_dir = sf001 if scale == "sf0.01" else odd_dir
    assert_same(job(spark, data_dir), data_dir, sql)


def test_archive_holds_every_row_and_is_replaced(spark, sf0001, odd_dir, scratch_dir):
    for data_dir in (sf0001, odd_dir, odd_dir):  # the second archive takes the place of the first
        tables = {name: read_table(spark, data_dir, name) for name in archive.ARCHIVED_TABLES}
        archive.write_archive(tables, scratch_dir)
    for name, table in tables.items():
        stored = archive.read_archived(spark, scratch_dir, name)
        assert stored.drop("crash_year").dtypes == table.dtypes
        assert_same(stored.drop("crash_year"), odd_dir, f"SELECT * FROM {name}")
    plan = stored.where("crash_year = 2020")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(crash_year" in plan


def test_rows_meet_their_year_packed_and_stay_as_they_are(spark, sf0001):
    # Made-up texts: separators, NULLs, empty texts and bytes that are no UTF-8.
    texts = ["'a'", "''", "NULL", "'\x01'", "'\x02'", "'\x02\x01'", "'é\n,\"'", "CAST(X'FF41' AS STRING)"]
    rows = [f"({i % 3}, {a}, {i}, {b})" for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    table = spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t(CRASH_ID, a, n, b)")
    years = spark.createDataFrame([(0, 2019), (1, 2020)], "CRASH_ID int, crash_year int")
    as_bytes = lambda df: df.select("CRASH_ID", F.col("a").cast("binary"), "n", F.col("b").cast("binary")).orderBy("n").collect()
    dated = archive.with_crash_year(table, years)
    assert dated.columns == [*table.columns, "crash_year"]
    assert as_bytes(dated) == as_bytes(table)
    assert {(r[0], r[1]) for r in dated.select("CRASH_ID", "crash_year").collect()} == {(0, 2019), (1, 2020), (2, None)}

    units = read_table(spark, sf0001, "crash_units")
    plan = archive.with_crash_year(units, years)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    n_texts = sum(kind == "string" for _, kind in units.dtypes)
    assert plan.children().head().output().size() <= len(units.columns) - n_texts + 2


def test_restraints_are_compared_within_crashes(spark, scratch_dir):
    # Made-up persons: crash 1 is violent, crash 2 is not, crash 3 has nobody belted.
    people = [(1, "NONE", True), (1, "NONE", True), (1, persons.BELTED, True), (1, persons.BELTED, False),
              (2, "NONE", False), (2, persons.BELTED, False), (3, "NONE", True)]
    rows = [{"CRASH_ID": c, "UNIT_NBR": 1, "PRSN_NBR": i, "PRSN_REST_ID": r, "PRSN_INJRY_SEV_ID": "KILLED" if k else "NA"}
            for i, (c, r, k) in enumerate(people)]
    spark.createDataFrame(rows, PERSONS).write.parquet(f"{scratch_dir}/crash_persons.parquet")
    (found,) = persons.restraint_death_risk(spark, scratch_dir).collect()
    assert tuple(found) == ("NONE", 2, 3, 2, 3, 1, 2.0)


def test_history_of_late_and_repeated_deliveries(spark, scratch_dir):
    # Made-up deliveries of one crash; the third batch holds one received before the others.
    received = lambda day: datetime(2020, 1, day)
    delivery = lambda day, severity: (1, received(1), received(day), severity, "TRAVIS", *[None] * 5)
    batches = [[delivery(2, "NA"), delivery(4, "NA")], [delivery(4, "NA"), delivery(5, "KILLED")], [delivery(3, "KILLED")]]
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, CRASHES).write.mode("append").parquet(f"{scratch_dir}/in")
        history.run_delivery_log(spark, f"{scratch_dir}/in", f"{scratch_dir}/log", f"{scratch_dir}/ck")
        found = history.publish_history(spark, f"{scratch_dir}/log", f"{scratch_dir}/{number}").orderBy("version_nbr")
        versions = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.CRASH_SEV_ID) for r in found.collect()]
    assert versions == [(2, 3, "NA"), (3, 4, "KILLED"), (4, 5, "NA"), (5, None, "KILLED")]


def test_case_files_hold_each_crash_and_all_its_rows(spark, odd_dir, scratch_dir):
    files = extracts.crash_case_files(spark, odd_dir, f"{scratch_dir}/cases").cache()
    assert files.count() == files.select("CRASH_ID").distinct().count()
    report = files.select("CRASH_ID", "CRASH_DATE", "CRASH_SEV_ID", "CNTY_NAME")
    columns = "CRASH_ID, CRASH_DATE, CRASH_SEV_ID, CNTY_NAME"
    assert_same(report, odd_dir, f"SELECT {columns} FROM ({crash_feed.LATEST_CRASH_VERSIONS_SQL})")
    for name, table, fields in extracts.CASE_LISTS:
        entry = [F.col("e")] if name == "damages" else [F.col(f"e.{f}") for f in fields]
        entries = files.select("CRASH_ID", F.explode(name).alias("e")).select("CRASH_ID", *entry).toDF("CRASH_ID", *fields)
        known = "CRASH_ID IN (SELECT CRASH_ID FROM crashes)"
        assert_same(entries, odd_dir, f"SELECT DISTINCT CRASH_ID, {', '.join(fields)} FROM {table} WHERE {known}")
        first = lambda e: [(v is not None, v) for v in (e if isinstance(e, tuple) else [e])]
        for (entries,) in files.select(name).collect():
            assert entries == sorted(entries, key=first)
    lines = spark.read.text(f"{scratch_dir}/cases").collect()
    assert len(lines) == files.count() and "ROAD_SEG_ID" in json.loads(lines[0].value)
    places = files.where("ROAD_SEG_ID IS NOT NULL").count()
    assert places == duckdb_rows(odd_dir, """SELECT COUNT(DISTINCT CRASH_ID) FROM crash_roads
        WHERE ROAD_SEG_ID IS NOT NULL AND CRASH_ID IN (SELECT CRASH_ID FROM crashes)""")[1][0][0]
