"""Current versions of records delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(
    df: DataFrame, key: str, order_col: str, first_col: str | None = None
) -> DataFrame:
    """One row per ``key``: all columns of the row with the greatest ``order_col``.

    Rows sharing ``key`` and ``order_col`` must be identical (exact redeliveries), so no further
    tie-break is needed and the result does not depend on input order or batching. ``first_col``
    adds the smallest ``order_col`` of the key under that name.

    ``max_by`` is a declarative aggregate: it runs partially in every map task, so a key with a
    huge number of deliveries is reduced to one row per task before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    aggs = [F.max_by(F.struct(*others), F.col(order_col)).alias("_latest")]
    if first_col:
        aggs.append(F.min(order_col).alias(first_col))
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_latest.{c}").alias(c) for c in others]
    if first_col:
        cols.append(F.col(first_col))
    return out.select(*cols)


def merge_versions(current: DataFrame, deliveries: DataFrame, key: str, order_col: str) -> DataFrame:
    """Upsert ``deliveries`` into the ``current`` table: per key the later ``order_col`` wins.

    Applying the same deliveries twice, in another order or split into other batches gives the
    same table, because the result only depends on the set of rows seen.
    """
    return latest_versions(current.unionByName(deliveries), key, order_col)
