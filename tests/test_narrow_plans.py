"""Whole rows of the crash tables are wide; jobs over all of them gather keys and hashes instead."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from roadlens.operators import connected_components
from roadlens.plans import extracts, places, quality, units
from roadlens.schemas import SCHEMAS
from roadlens.sources import read_table
from roadlens.sources.tables import table_path
from roadlens.streaming import jobs
from tests.compare import assert_same


@pytest.fixture()
def written_plans(monkeypatch):
    """The physical plan of every table written as Parquet, by path."""
    plans, write = {}, DataFrameWriter.parquet

    def record(self, path, *args, **kwargs):
        plans[path] = self._df._jdf.queryExecution().executedPlan().toString()
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record)
    return plans


@pytest.mark.parametrize(
    "job", [quality.duplicate_row_report, quality.conflicting_unit_keys, units.helmet_use_motorcyclists]
)
def test_rows_are_grouped_by_few_columns(spark, odd_dir, job):
    plan = job(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    groups = re.findall(r"HashAggregate\(keys=\[(.*?)\], functions", plan)
    assert groups and all(keys.count("#") <= 6 for keys in groups)


def test_only_repeated_units_are_gathered_whole(spark, odd_dir, scratch_dir, written_plans):
    source = table_path(odd_dir, "crash_units").replace("crash_units.parquet", "{crash_units.parquet}")
    jobs.run_unit_dedup(spark, source, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    (plan,) = [plan for path, plan in written_plans.items() if path.startswith(f"{scratch_dir}/out")]
    assert "LeftAnti, BuildRight" in plan and "LeftSemi, BuildRight" in plan


def test_cleaned_rows_are_judged_by_keys(spark, odd_dir, scratch_dir, written_plans):
    extracts.write_clean_extract(spark, odd_dir, scratch_dir)
    for name in extracts.ROW_KEYS:
        assert "Exchange hash" not in written_plans[f"{scratch_dir}/clean/{name}"].split("LeftAnti")[1].split("HashAggregate")[0]
        clean = spark.read.parquet(f"{scratch_dir}/clean/{name}")
        rejected = spark.read.parquet(f"{scratch_dir}/quarantine/{name}").drop("outcome")
        assert clean.columns == read_table(spark, odd_dir, name).columns
        assert_same(clean.union(rejected), odd_dir, f"SELECT DISTINCT * FROM {name}")


def test_cleaning_keeps_odd_rows_and_reads_each_table_three_times(spark, scratch_dir, written_plans):
    # Made-up rows: repeats, conflicts, unknown crashes and units, and missing numbers.
    rows = {
        "crashes": [(1, None), (2, None), (2, None)],
        "crash_units": [(1, 1, "A"), (1, 1, "A"), (1, 2, "A"), (1, 2, None), (2, None, "A"), (2, None, "A"), (3, 1, "A"),
                        (None, 1, "A"), (None, 1, "A"), (None, 1, "B")],
        "crash_persons": [(1, 1, 1), (1, 2, 1), (2, None, 1), (None, 1, 1)],
        "crash_charges": [(1, 1, 1, "SPEEDING"), (1, 1, 1, "SPEEDING"), (1, 1, 1, None), (2, 1, 1, "SPEEDING")],
        "crash_damages": [(1, "FENCE"), (1, "FENCE"), (1, None), (3, "FENCE")],
    }
    columns = {
        "crashes": ("CRASH_ID", "CNTY_NAME"),
        "crash_units": ("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID"),
        "crash_persons": ("CRASH_ID", "UNIT_NBR", "PRSN_NBR"),
        "crash_charges": ("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE"),
        "crash_damages": ("CRASH_ID", "DAMAGED_PROPERTY"),
    }
    for name, found in rows.items():
        table = spark.createDataFrame([dict(zip(columns[name], row)) for row in found], SCHEMAS[name])
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    written_plans.clear()
    extracts.write_clean_extract(spark, scratch_dir, f"{scratch_dir}/out")

    def stored(kind, name, *more):
        table = spark.read.parquet(f"{scratch_dir}/out/{kind}/{name}").select(*columns[name], *more)
        return sorted((tuple(row) for row in table.collect()), key=repr)

    assert {name: stored("clean", name) for name in extracts.ROW_KEYS} == {
        "crash_units": [(1, 1, "A"), (2, None, "A")],
        "crash_persons": [(1, 1, 1)],
        "crash_charges": [(1, 1, 1, "SPEEDING"), (1, 1, 1, None)],
        "crash_damages": [(1, "FENCE"), (1, None)],
    }
    assert {name: stored("quarantine", name, "outcome") for name in extracts.ROW_KEYS} == {
        "crash_units": [(1, 2, "A", "conflicting"), (1, 2, None, "conflicting"), (3, 1, "A", "unknown_crash"),
                        (None, 1, "A", "no_crash_number"), (None, 1, "B", "no_crash_number")],
        "crash_persons": [(1, 2, 1, "unknown_unit"), (2, None, 1, "unknown_unit"), (None, 1, 1, "no_crash_number")],
        "crash_charges": [(2, 1, 1, "SPEEDING", "unknown_unit")],
        "crash_damages": [(3, "FENCE", "unknown_crash")],
    }
    for name in extracts.ROW_KEYS:
        assert sum(plan.count(f"{scratch_dir}/{name}.parquet") for plan in written_plans.values()) == 3


def test_case_files_take_only_their_columns_of_the_latest_report(spark, scratch_dir):
    # Made-up deliveries: the later report of crash 1 lacks its county; crash 2 comes twice.
    crashes = [(1, 1, "TRAVIS"), (1, 2, None), (2, 1, "HAYS"), (2, 1, "HAYS"), (None, 1, "HAYS")]
    rows = {"crashes": [{"CRASH_ID": i, "RPT_RECEIVED_TS": datetime(2020, 1, day), "CNTY_NAME": county} for i, day, county in crashes]}
    tables = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}
    tables["crash_roads"] = spark.createDataFrame(
        [(2, 7, None, "WET"), (2, 7, None, "WET")], "CRASH_ID long, ROAD_SEG_ID long, WTHR_COND_ID string, SURF_COND_ID string"
    )
    files = extracts.case_files(tables)
    found = sorted(map(tuple, files.select("CRASH_ID", "CNTY_NAME", "ROAD_SEG_ID", "SURF_COND_ID", "units", "damages").collect()))
    assert found == [(1, None, None, None, [], []), (2, "HAYS", 7, "WET", [], [])]
    plan = files._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by" in plan and "CITY_NAME" not in plan[plan.index("max_by") :].split("\n")[0]


def test_clusters_take_positions_from_one_narrow_read(spark, odd_dir, written_plans, monkeypatch):
    counted, frame = [], type(spark.range(1))
    count = frame.count
    plan_of = lambda df: df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(frame, "count", lambda self: counted.append(plan_of(self)) or count(self))
    places.crash_clusters(spark, odd_dir)
    (read,) = [plan for plan in (*written_plans.values(), *counted) if "/crashes.parquet" in plan]
    assert "RPT_RECEIVED_TS" in read and "CNTY_NAME" not in read


def test_components_broadcast_no_labels(spark, written_plans):
    edges = spark.range(50).select(F.col("id").alias("node"), (F.col("id") / 2).cast("int").alias("via"))
    connected_components(edges, "node", "via")
    assert len(written_plans) > 2 and not any("Broadcast" in plan for plan in written_plans.values())
