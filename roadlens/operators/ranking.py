"""Ranking, banding and top-k.

Ranks are only ever taken over aggregated rows (one per make, ZIP, state...), never over raw
facts. A rank band with a literal upper bound uses a window without ``partitionBy``: Spark
inserts a ``WindowGroupLimit`` in every task before the single-partition exchange, so only the
top rows (and their ties) travel. A ranking of every row uses ``global_ranks``, which is exact
and range-partitioned instead of running in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import job_dir


def _order(measure: str, tie_break: Sequence[str]) -> list[Column]:
    return [F.desc_nulls_last(measure)] + [F.asc_nulls_last(c) for c in tie_break]


def rank_band(
    df: DataFrame,
    measure: str,
    lo: int,
    hi: int,
    method: str = "dense_rank",
    tie_break: Sequence[str] = (),
    rank_col: str = "rnk",
) -> DataFrame:
    """Rank rows by ``measure`` descending (NULL last) and keep ranks ``lo`` to ``hi``.

    ``dense_rank`` lets equal measures share a rank and never uses ``tie_break``; ``row_number``
    numbers rows, splitting ties by ``tie_break`` ascending with NULL last.
    """
    if method == "dense_rank":
        fn, order = F.dense_rank(), _order(measure, ())
    elif method == "row_number":
        fn, order = F.row_number(), _order(measure, tie_break)
    elif method == "rank":
        fn, order = F.rank(), _order(measure, ())
    else:
        raise ValueError(f"unknown ranking method {method!r}")
    ranked = df.withColumn(rank_col, fn.over(Window.orderBy(*order)).cast("int"))
    return ranked.where((F.col(rank_col) >= lo) & (F.col(rank_col) <= hi))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    tie_break: Sequence[str] = (),
    n: int = 1,
) -> DataFrame:
    """Keep the top ``n`` rows of each group by ``measure`` descending, ties by ``tie_break``."""
    w = Window.partitionBy(*keys).orderBy(*_order(measure, tie_break))
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= n).drop("_pos")


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows by ``measure`` descending, ties by ``tie_break`` ascending, NULL last.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top k, so nothing is fully sorted.
    """
    return df.orderBy(*_order(measure, tie_break)).limit(k)


def global_ranks(
    df: DataFrame,
    measure: str,
    tie_break: Sequence[str],
    dense_col: str | None = "dense_rnk",
    row_col: str | None = "row_rnk",
) -> DataFrame:
    """Exact dense ranks and row positions over all rows, without a single-task window.

    Rows are range-partitioned by (``measure`` descending, NULL last; ``tie_break`` ascending,
    NULL last), so every partition holds a contiguous slice of the order and equal measures may
    straddle partition boundaries. Each partition ranks its slice locally; a table with one row
    per partition (its size, its number of distinct measures and its first and last measure)
    gives each partition's offsets, and is the only thing broadcast. ``tie_break`` must make
    the order total for ``row_col`` to be deterministic.
    """
    order = _order(measure, tie_break)
    # Range boundaries come from a sample and may differ between two evaluations of one plan, so
    # the partitioned rows are written once and everything below reads the same slices.
    path = f"{job_dir(df.sparkSession, 'global_ranks')}/slices"
    df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    parted = df.sparkSession.read.parquet(path)
    local = Window.partitionBy("_pid").orderBy(*order)
    ranked = parted.withColumn("_row", F.row_number().over(local)).withColumn(
        "_dense", F.dense_rank().over(Window.partitionBy("_pid").orderBy(F.desc_nulls_last(measure)))
    )
    m = F.col(measure)
    per_part = ranked.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_size"),
        F.max("_dense").alias("_distinct"),
        F.min_by(F.struct(m.isNull().alias("n"), m.alias("v")), F.col("_row")).alias("_first"),
        F.max_by(F.struct(m.isNull().alias("n"), m.alias("v")), F.col("_row")).alias("_last"),
    )
    by_pid = Window.orderBy("_pid")
    before = by_pid.rowsBetween(Window.unboundedPreceding, -1)
    # A partition whose first measure equals the previous partition's last one continues that
    # dense rank, so it contributes one distinct value fewer to the partitions after it.
    continues = F.lag("_last").over(by_pid).eqNullSafe(F.col("_first"))
    offsets = per_part.withColumn("_cont", continues.cast("long")).select(
        "_pid",
        "_cont",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_row_off"),
        F.coalesce(F.sum(F.col("_distinct") - F.col("_cont")).over(before), F.lit(0)).alias("_dense_off"),
    )
    joined = ranked.join(F.broadcast(offsets), "_pid")
    out = joined
    if row_col:
        out = out.withColumn(row_col, (F.col("_row") + F.col("_row_off")).cast("int"))
    if dense_col:
        out = out.withColumn(dense_col, (F.col("_dense") + F.col("_dense_off") - F.col("_cont")).cast("int"))
    return out.drop("_pid", "_row", "_dense", "_row_off", "_dense_off", "_cont")
