"""Exact nearest-rank percentiles without gathering a group into one task.

``percentile`` and a ranking window both hold every value of a group in one task. Here the
k-th smallest value of each group is located by histogram refinement instead: values are counted
per coarse bucket (a partial aggregation), a cumulative sum over the small bucket table finds
the bucket holding rank k, and only that bucket is counted again at a finer width, until the
width is 1 and the bucket is the value itself. Every step is an aggregation whose output is
bounded by the number of buckets, so no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_select(
    values: DataFrame,
    groups: Sequence[str],
    value: str,
    fractions: Mapping[str, tuple[int, int]],
    widths: Sequence[int] = (3_600_000_000, 1_000_000, 1),
) -> DataFrame:
    """Per group and named fraction p = num/den, the smallest value v with #(x <= v) >= p * n.

    ``value`` must be an integral column (for example microseconds). ``widths`` are the bucket
    widths of the refinement levels, coarse to fine, ending with 1. Returns
    ``groups + [name, value]`` with one row per group and fraction, and ``n`` per group.
    """
    if widths[-1] != 1:
        raise ValueError("the last refinement width must be 1")
    vals = values.select(*groups, F.col(value).cast("long").alias("_v")).where(
        F.col("_v").isNotNull()
    )
    counts = vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))
    fraction_rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("_name"), F.lit(num).cast("long").alias("_num"),
                         F.lit(den).cast("long").alias("_den"))
                for name, (num, den) in fractions.items()
            ]
        )
    ).alias("_f")
    targets = counts.select(*groups, "n", fraction_rows).select(
        *groups,
        "n",
        F.col("_f._name").alias("_name"),
        # ceil(num * n / den) in exact integer arithmetic
        F.floor((F.col("_f._num") * F.col("n") + F.col("_f._den") - F.lit(1)) / F.col("_f._den"))
        .cast("long")
        .alias("_r"),
    )
    keys = [*groups, "_name"]
    chosen = targets.withColumn("_b", F.lit(None).cast("long"))
    prev_width = None
    for width in widths:
        bucket = F.floor(F.col("_v") / F.lit(width)).cast("long")
        if prev_width is None:
            hist = vals.groupBy(*groups, bucket.alias("_nb")).agg(F.count(F.lit(1)).alias("_c"))
            hist = hist.join(chosen.select(*keys, "_r"), list(groups))
        else:
            prev_bucket = F.floor(F.col("_v") / F.lit(prev_width)).cast("long")
            in_bucket = vals.withColumn("_b", prev_bucket).join(
                chosen.select(*keys, "_b", "_r"), [*groups, "_b"]
            )
            hist = in_bucket.groupBy(*keys, "_r", bucket.alias("_nb")).agg(
                F.count(F.lit(1)).alias("_c")
            )
        w = Window.partitionBy(*keys).orderBy("_nb")
        cum = hist.withColumn("_cum", F.sum("_c").over(w))
        picked = cum.where((F.col("_cum") - F.col("_c") < F.col("_r")) & (F.col("_cum") >= F.col("_r")))
        chosen = picked.select(
            *keys,
            F.col("_nb").alias("_b"),
            (F.col("_r") - (F.col("_cum") - F.col("_c"))).alias("_r"),
        )
        prev_width = width
    return chosen.join(targets.select(*keys, "n"), keys).select(
        *groups, "n", "_name", F.col("_b").alias(value)
    )
