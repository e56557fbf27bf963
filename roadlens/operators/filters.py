"""Row filters used by the analyses."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions import any_contains


def filter_equals(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Keep rows equal to a literal on every given column (AND); NULL never equals."""
    return df.where(reduce(and_, [F.col(c) == F.lit(v) for c, v in values.items()]))


def exclude_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Remove placeholder values. NULL rows go too, since ``NULL NOT IN (...)`` is not true."""
    return df.where(~F.col(col).isin(list(values)))


def matching(df: DataFrame, cols: Iterable[str], keyword: str, ignore_case: bool = False) -> DataFrame:
    """Keep rows where any of ``cols`` contains ``keyword``.

    Case-sensitive and unanchored by default. The case-sensitive test is a bare ``contains``
    (a NULL column yields NULL, which ``where`` drops), so Spark hands it to the scan as a
    pushed ``StringContains`` filter.
    """
    if ignore_case:
        return df.where(any_contains(cols, keyword, ignore_case=True))
    return df.where(reduce(or_, [F.col(c).contains(keyword) for c in cols]))
