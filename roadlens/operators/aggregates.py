"""Aggregations, including the pre-aggregated forms of many-to-many joins.

Several analyses pair every row of one table with every row of another table that shares the
crash number and then count the pairs. Materialising those pairs costs units x persons per
crash, and a crash (or the NULL key) that holds a large share of the rows would put all of its
pairs into one task. ``pair_counts`` and ``credited_sum`` instead count each side per crash
first (partial aggregation combines a hot crash inside every map task) and join the compact
counts, multiplying them. The results are identical to counting the materialised pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Row count per group; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_count(df: DataFrame, col: str, count_null: bool, name: str = "n") -> DataFrame:
    """One-row exact distinct count; with ``count_null`` a NULL value counts as one value."""
    if count_null:
        return df.select(col).distinct().agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count_distinct(col).alias(name))


def pair_counts(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_by: Sequence[str],
    right_by: Sequence[str],
    name: str = "n_pairs",
) -> DataFrame:
    """Count the pairs of an inner equi-join on ``key`` per ``left_by`` + ``right_by``.

    NULL keys never pair. Equivalent to ``left.join(right, key).groupBy(...).count()`` without
    materialising the pairs.
    """
    lc = (
        left.where(F.col(key).isNotNull())
        .groupBy(key, *left_by)
        .agg(F.count(F.lit(1)).alias("_nl"))
    )
    rc = (
        right.where(F.col(key).isNotNull())
        .groupBy(key, *right_by)
        .agg(F.count(F.lit(1)).alias("_nr"))
    )
    return (
        lc.join(rc, key)
        .groupBy(*left_by, *right_by)
        .agg(F.sum(F.col("_nl") * F.col("_nr")).cast("long").alias(name))
    )


def credited_sum(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    by: Sequence[str],
    name: str = "n",
    dims_name: str | None = None,
) -> DataFrame:
    """Count ``facts`` per ``key``, credit each ``dims`` row with its key's count, sum per ``by``.

    ``dims_name`` adds the number of ``dims`` rows that received a credit.
    """
    per_key = (
        facts.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    dim_counts = (
        dims.where(F.col(key).isNotNull())
        .groupBy(key, *by)
        .agg(F.count(F.lit(1)).alias("_d"))
    )
    aggs = [F.sum(F.col("_d") * F.col("_n")).cast("long").alias(name)]
    if dims_name:
        aggs.append(F.sum("_d").cast("long").alias(dims_name))
    return dim_counts.join(per_key, key).groupBy(*by).agg(*aggs)
