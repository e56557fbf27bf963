"""Property tests of the core operators against brute force on small generated tables."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadlens.operators import credited_sum, pair_counts, rank_band

keys = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
labels = st.one_of(st.none(), st.sampled_from(["A", "B", "NA", "b"]))
left_rows = st.lists(st.tuples(keys, labels), max_size=40)
right_rows = st.lists(st.tuples(keys, labels), max_size=40)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(left=left_rows, right=right_rows)
def test_pair_counts_equal_materialised_pairs(spark, left, right):
    l_df = spark.createDataFrame(left, "k long, a string")
    r_df = spark.createDataFrame(right, "k long, b string")
    got = {(r.a, r.b): r.n_pairs for r in pair_counts(l_df, r_df, "k", ["a"], ["b"]).collect()}
    expected = Counter((a, b) for k1, a in left for k2, b in right if k1 is not None and k1 == k2)
    assert got == dict(expected)


@SETTINGS
@given(facts=st.lists(keys, max_size=40), dims=left_rows)
def test_credited_sum_equals_brute_force(spark, facts, dims):
    f_df = spark.createDataFrame([(k,) for k in facts], "k long")
    d_df = spark.createDataFrame(dims, "k long, a string")
    got = {(r.a): (r.n, r.m) for r in credited_sum(f_df, d_df, "k", ["a"], name="n", dims_name="m").collect()}
    per_key = Counter(k for k in facts if k is not None)
    expected: dict = {}
    for k, a in dims:
        if k is not None and per_key[k]:
            n, m = expected.get(a, (0, 0))
            expected[a] = (n + per_key[k], m + 1)
    assert got == expected


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from("abcdefgh"), st.one_of(st.none(), st.integers(0, 5))), max_size=8, unique_by=lambda t: t[0]))
def test_dense_rank_band_brute_force(spark, values):
    df = spark.createDataFrame(values, "label string, m long")
    got = sorted((r.label, r.rnk) for r in rank_band(df, "m", 2, 3).collect())
    distinct = sorted({m for _, m in values if m is not None}, reverse=True)
    rank_of = {m: i + 1 for i, m in enumerate(distinct)}
    null_rank = len(distinct) + 1
    expected = sorted(
        (label, rank_of[m] if m is not None else null_rank)
        for label, m in values
        if 2 <= (rank_of[m] if m is not None else null_rank) <= 3
    )
    assert got == expected


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([2018, 2019, 2020]), st.integers(-5_000_000_000, 2_000_000_000_000)),
        min_size=1,
        max_size=60,
    )
)
def test_nearest_rank_select_brute_force(spark, rows):
    from roadlens.operators.quantiles import nearest_rank_select

    df = spark.createDataFrame(rows, "g int, v long")
    fractions = {"p50": (50, 100), "p90": (90, 100), "p99": (99, 100), "p1": (1, 100)}
    got = {(r.g, r._name): (r.v, r.n) for r in nearest_rank_select(df, ["g"], "v", fractions).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        values = sorted(v for gg, v in rows if gg == g)
        n = len(values)
        for name, (num, den) in fractions.items():
            rank = -(-num * n // den)
            expected[(g, name)] = (values[rank - 1], n)
    assert got == expected


def test_top_lists_are_broadcast_only_with_a_proven_bound(spark, sf001):
    from roadlens.operators.joins import keep_top_values, proven_max_rows
    from roadlens.plans.report import top_colors
    from roadlens.sources import read_table

    units = read_table(spark, sf001, "crash_units")
    top = top_colors(units)
    assert proven_max_rows(top) == 10
    assert proven_max_rows(units) is None
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bounded = keep_top_values(units, top, "VEH_COLOR_ID")._jdf.queryExecution().executedPlan().toString()
        unbounded = keep_top_values(units, units, "VEH_COLOR_ID")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in bounded
    assert "BroadcastHashJoin" not in unbounded


@SETTINGS
@given(
    values=st.lists(
        st.tuples(st.text(alphabet="abcdefghij", min_size=1, max_size=3), st.one_of(st.none(), st.integers(0, 4))),
        max_size=80,
        unique_by=lambda t: t[0],
    ),
    parts=st.integers(1, 7),
)
def test_global_ranks_brute_force(spark, values, parts):
    from roadlens.operators.ranking import global_ranks

    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        df = spark.createDataFrame(values, "label string, m long")
        got = sorted((r.label, r.dense_rnk, r.row_rnk) for r in global_ranks(df, "m", ["label"]).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    distinct = sorted({m for _, m in values if m is not None}, reverse=True)
    dense_of = {m: i + 1 for i, m in enumerate(distinct)}
    ordered = sorted(values, key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
    expected = sorted(
        (label, dense_of[m] if m is not None else len(distinct) + 1, i + 1)
        for i, (label, m) in enumerate(ordered)
    )
    assert got == expected


def test_global_ranks_with_ties_and_nulls_across_partitions(spark):
    from roadlens.operators.ranking import global_ranks

    # Made-up rows: a heavy tie and many NULL measures, spread over many partitions.
    values = [(f"t{i:03d}", 7) for i in range(60)] + [(f"n{i:03d}", None) for i in range(60)]
    values += [(f"u{i:03d}", i) for i in range(30)]
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        df = spark.createDataFrame(values, "label string, m long").repartition(5)
        got = {r.label: (r.dense_rnk, r.row_rnk) for r in global_ranks(df, "m", ["label"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    distinct = sorted({m for _, m in values if m is not None}, reverse=True)
    dense_of = {m: i + 1 for i, m in enumerate(distinct)}
    ordered = sorted(values, key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
    expected = {
        label: (dense_of[m] if m is not None else len(distinct) + 1, i + 1)
        for i, (label, m) in enumerate(ordered)
    }
    assert got == expected


def test_global_ranks_of_many_rows_with_a_further_column(spark):
    from pyspark.sql import functions as F

    from roadlens.operators.ranking import global_ranks

    n = 2_000_000
    rows = spark.range(n).select("id", F.xxhash64("id").alias("m"), F.concat(F.lit("x"), "id").alias("other"))
    ranked = global_ranks(rows, "m", ["id"]).agg(
        F.count_distinct("row_rnk"), F.min("row_rnk"), F.max("row_rnk"), F.count_distinct("dense_rnk"), F.max("dense_rnk")
    )
    assert tuple(ranked.first()) == (n, 1, n, n, n)


def test_rows_of_one_crash_are_joined_by_several_tasks(spark):
    from pyspark.sql import functions as F

    from roadlens.operators import join_per_key

    # Made-up rows, a third of them on one crash.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    previous = {k: spark.conf.get(k) for k in settings}
    n = 300_000
    crash = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
    units = spark.range(0, n, 1, 12).select(crash.alias("CRASH_ID"), F.xxhash64("id").alias("unit"))
    per_crash = units.groupBy("CRASH_ID").agg(F.count("*").alias("units"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for how in ("inner", "left_semi"):
            tasks = join_per_key(units, per_crash, "CRASH_ID", how).select("CRASH_ID", F.spark_partition_id().alias("task"))
            hot = [r["count"] for r in tasks.where("CRASH_ID = 7").groupBy("task").count().collect()]
            assert sum(hot) >= n // 3 > max(hot)
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
