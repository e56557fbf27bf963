"""Invariants over every batch query: plan shape, empty inputs and session settings."""

import inspect
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadlens.plans import building_blocks, charges, crash_feed, persons, quality, report, units
from roadlens.schemas import ALL_TABLES, SCHEMAS
from tests.compare import normalized

MODULES = (report, units, persons, charges, quality, crash_feed, building_blocks)


def batch_jobs():
    jobs = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "data_dir"], ["spark", "d"]):
                jobs.append(fn)
    return jobs


JOBS = batch_jobs()
IDS = [f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j in JOBS]


@pytest.fixture(scope="module")
def empty_dir(spark, sf0001, tmp_path_factory):
    """The tables with their schemas and no rows."""
    folder = tmp_path_factory.mktemp("empty")
    for name in ALL_TABLES:
        schema = pq.read_schema(os.path.join(sf0001, f"{name}.parquet"))
        pq.write_table(pa.Table.from_batches([], schema=schema), os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def test_every_job_was_found():
    assert len(JOBS) > 90


@pytest.mark.parametrize("job", JOBS, ids=IDS)
def test_plan_has_no_cartesian_join_or_python(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node


@pytest.mark.parametrize("job", JOBS, ids=IDS)
def test_empty_tables(spark, empty_dir, job):
    rows = job(spark, empty_dir).collect()
    for r in rows:
        assert all(v in (None, 0, 0.0) or isinstance(v, str) for v in r)


def test_profiles_of_empty_tables_list_every_column(spark, empty_dir):
    columns = [(t, f.name, f.dataType.typeName()) for t in ALL_TABLES for f in SCHEMAS[t].fields]
    nulls = quality.null_profile(spark, empty_dir).collect()
    assert sorted(map(tuple, nulls)) == sorted((t, c, 0, 0) for t, c, _ in columns)
    texts = quality.placeholder_value_profile(spark, empty_dir).collect()
    assert sorted(map(tuple, texts)) == sorted((t, c, 0, 0, 0, 0, 0) for t, c, kind in columns if kind == "string")


@pytest.mark.parametrize("job", JOBS, ids=IDS)
def test_same_answer_with_ansi_on_and_off(spark, odd_dir, job):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    results = []
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append(normalized(job(spark, odd_dir).collect()))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert results[0] == results[1]


@pytest.mark.parametrize("job", JOBS, ids=IDS)
def test_same_answer_with_any_shuffle_partitioning(spark, odd_dir, job):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(normalized(job(spark, odd_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
