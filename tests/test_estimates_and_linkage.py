import math

import duckdb
import pytest
from pyspark.sql import functions as F

from roadlens.operators.components import connected_components
from roadlens.plans import estimates, linkage
from tests.compare import assert_same, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, sf001, odd_dir, scale):
    sf001 = sf001 if scale == "sf0.01" else odd_dir
    got = {r[0]: r[1] for r in estimates.approx_distinct_crashes_by_state(spark, sf001).collect()}
    _, exact = duckdb_rows(
        sf001,
        "SELECT VEH_LIC_STATE_ID, COUNT(DISTINCT CRASH_ID) FROM crash_units WHERE CRASH_ID IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {k for k, _ in exact}
    for k, n in exact:
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_makes_guarantees(spark, sf001, odd_dir, scale):
    sf001 = sf001 if scale == "sf0.01" else odd_dir
    got = {r[0]: r[1] for r in estimates.approx_top_makes(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, "SELECT VEH_MAKE_ID, COUNT(*) FROM crash_units GROUP BY 1")
    n = sum(c for _, c in exact)
    for make, c in exact:
        if c >= 0.01 * n:
            assert make in got
        if c < 0.009 * n:
            assert make not in got
        if make in got:
            assert abs(got[make] - c) <= 0.001 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_age_quartiles_within_rank_error(spark, sf001, odd_dir, scale):
    sf001 = sf001 if scale == "sf0.01" else odd_dir
    got = {r[0]: r[1:] for r in estimates.approx_age_quantiles(spark, sf001).collect()}
    con = duckdb.connect()
    ages = con.sql(
        f"""SELECT PRSN_GNDR_ID, CAST(trim(PRSN_AGE, ' ') AS INTEGER) AS age
            FROM read_parquet('{sf001}/crash_persons.parquet')
            WHERE regexp_matches(trim(PRSN_AGE, ' '), '^[0-9]{{1,3}}$')
              AND CAST(trim(PRSN_AGE, ' ') AS INTEGER) BETWEEN 1 AND 110"""
    ).fetchall()
    groups = {}
    for g, a in ages:
        groups.setdefault(g, []).append(a)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        n = len(vals)
        for q, v in zip((0.25, 0.5, 0.75), got[g]):
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * n


def test_sample_keeps_whole_crashes(spark, sf001):
    units = spark.read.parquet(f"{sf001}/crash_units.parquet")
    sample = estimates.sampled_crash_units(spark, sf001)
    kept = sample.select("CRASH_ID").distinct()
    c = units.where(F.col("CRASH_ID").isNotNull()).select("CRASH_ID").distinct().count()
    k = kept.count()
    assert abs(k - 0.01 * c) <= 4 * math.sqrt(0.0099 * c)
    whole = units.join(kept, "CRASH_ID", "left_semi")
    assert sorted(map(tuple, whole.collect()), key=repr) == sorted(map(tuple, sample.collect()), key=repr)
    other = estimates.sampled_crash_units(spark, sf001, seed=7).select("CRASH_ID").distinct()
    assert other.exceptAll(kept).count() > 0


def test_components_on_a_chain(spark):
    # Made-up chain 1-2-3-4 through shared values, plus a separate pair 10-11.
    edges = spark.createDataFrame(
        [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (10, "z"), (11, "z")],
        "node long, via string",
    )
    got = dict(connected_components(edges, "node", "via").collect())
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10}


def test_linked_groups_match_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(linkage.linked_crash_groups(spark, d), d, linkage.LINKED_CRASH_GROUPS_SQL)


def test_components_on_a_long_chain(spark):
    # A made-up chain of 200 records linked pairwise, built in shuffled order.
    n = 200
    rows = []
    for i in range(1, n):
        rows += [(i, f"v{i}"), (i + 1, f"v{i}")]
    edges = spark.createDataFrame(rows[::-1], "node long, via string").repartition(8)
    got = dict(connected_components(edges, "node", "via").collect())
    assert got == {i: 1 for i in range(1, n + 1)}
