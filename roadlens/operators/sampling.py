"""Key-consistent Bernoulli sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def key_uniform(key: str, seed: int) -> Column:
    """A uniform number in [0, 1) that depends only on the key's value and the seed."""
    h = F.xxhash64(F.lit(seed).cast("long"), F.col(key))
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keep every row of each key drawn with probability ``fraction``; NULL keys are never kept.

    The draw is a hash of the key, so all rows of a key share it, no shuffle is needed and the
    same seed gives the same sample on any partitioning or re-execution.
    """
    return df.where(F.col(key).isNotNull() & (key_uniform(key, seed) < F.lit(fraction)))
