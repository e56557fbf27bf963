"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import job_dir

# Largest proven row count of a side that may be broadcast.
MAX_BROADCAST_ROWS = 100_000
# Most rows of a counted table of a few numbers each that may be broadcast (some 100 MB).
MAX_BROADCAST_KEYS = 2_000_000


def proven_max_rows(df: DataFrame) -> int | None:
    """The row bound Catalyst can prove for ``df`` (set by a ``limit``), or None if unbounded."""
    bound = df._jdf.queryExecution().optimizedPlan().maxRows()
    return int(bound.get()) if bound.isDefined() else None


def keep_top_values(
    df: DataFrame, top: DataFrame, col: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Keep rows whose ``col`` is a non-NULL value of the list ``top``.

    When ``top`` carries a proven row bound of at most ``max_broadcast_rows`` (a top-k list
    from a ``limit`` does), it is broadcast and ``df`` is not shuffled; otherwise the semi-join
    is left to the planner, which shuffles both sides. The join is by column name, so a missing
    column is an error rather than a silently true condition.
    """
    values = top.select(col).where(F.col(col).isNotNull())
    bound = proven_max_rows(values)
    if bound is not None and bound <= max_broadcast_rows:
        values = F.broadcast(values)
    return df.join(values, col, "left_semi")


def keys_present_in_all(key: str, *sides: DataFrame) -> DataFrame:
    """Distinct non-NULL ``key`` values present in every side (an intersection by semi-joins)."""
    distinct_sides = [s.select(key).where(F.col(key).isNotNull()).distinct() for s in sides]
    out = distinct_sides[0]
    for other in distinct_sides[1:]:
        out = out.join(other, key, "left_semi")
    return out


def broadcast_if_few(table: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """A written table of keys for a join, sent to every task if it has at most ``max_rows``.

    The other side of the join then stays where it is, which matters when its rows are wide.
    """
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join raw ``rows`` to a table with one row per ``key``, however many rows share a key.

    An aggregated side already lies where the join needs it, which keeps adaptive execution from
    splitting the other side's hot keys. So ``per_key`` is written first and read back as a plain
    table; it is small next to ``rows``, and both sides of the join can then be split.
    """
    path = f"{job_dir(rows.sparkSession, 'per_key')}/{key}"
    per_key.write.parquet(path)
    return rows.join(rows.sparkSession.read.parquet(path), key, how)
