"""Column expressions for crash records.

Every expression here is independent of session settings: no ANSI-sensitive cast ever sees
non-numeric text, and calendar fields are computed from epoch microseconds, so the session time
zone does not change a result. All times are read in UTC.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_contains(cols: Iterable[str | Column], keyword: str, ignore_case: bool = False) -> Column:
    """True when any column contains ``keyword``; a NULL column never matches (never NULL)."""
    tests = []
    for c in cols:
        value = _col(c)
        if ignore_case:
            tests.append(F.coalesce(F.upper(value).contains(keyword.upper()), F.lit(False)))
        else:
            tests.append(F.coalesce(value.contains(keyword), F.lit(False)))
    return reduce(or_, tests)


def is_killed(col: str | Column = "PRSN_INJRY_SEV_ID") -> Column:
    """Exact ``KILLED`` label, never NULL."""
    return F.coalesce(_col(col) == F.lit("KILLED"), F.lit(False))


def casualties(injuries: str = "TOT_INJRY_CNT", deaths: str = "DEATH_CNT") -> Column:
    """Injuries plus deaths of one row in 64 bits; NULL when either counter is NULL."""
    return F.col(injuries).cast("long") + F.col(deaths).cast("long")


def casualties_filled(injuries: str = "TOT_INJRY_CNT", deaths: str = "DEATH_CNT") -> Column:
    """Injuries plus deaths of one row with a missing counter read as zero."""
    return F.coalesce(F.col(injuries).cast("long"), F.lit(0)) + F.coalesce(
        F.col(deaths).cast("long"), F.lit(0)
    )


def damage_level(col: str | Column = "VEH_DMAG_SCL_1_ID", position: int = 9) -> Column:
    """The digit at ``position`` (1-based) of a damage label, as int; NULL when it is not a digit.

    ``DAMAGED 7 HIGHEST`` gives 7, ``DAMAGED 10`` gives 1 and ``NO DAMAGE`` gives NULL.
    """
    ch = F.substring(_col(col), position, 1)
    return F.when(ch.rlike("^[0-9]$"), ch.cast("int"))


def lenient_int(col: str | Column, digits: str, lo: int, hi: int) -> Column:
    """Text read as an int when, after trimming spaces, it is ``digits`` ASCII digits within [lo, hi].

    ``digits`` is a regex repetition such as ``{1,3}`` or ``{4}``. Anything else is NULL.
    """
    text = F.trim(_col(col))
    value = F.when(text.rlike(rf"^[0-9]{digits}\z"), text.cast("int"))
    return F.when(value.between(lo, hi), value)


def trimmed_upper(col: str | Column) -> Column:
    """Text with surrounding spaces removed and upper-cased, for case-blind label tests."""
    return F.upper(F.trim(_col(col)))


def normalized_text(col: str | Column) -> Column:
    """Free text with white space trimmed and collapsed, upper-cased by full Unicode case mapping."""
    collapsed = F.regexp_replace(_col(col), r"(?U)\s+", " ")
    return F.upper(F.regexp_replace(collapsed, r"^ | $", ""))


def valid_vin(col: str | Column = "VIN") -> Column:
    """Seventeen characters, each an ASCII digit or a capital letter other than I, O and Q."""
    return F.coalesce(_col(col).rlike(r"^[0-9A-HJ-NPR-Z]{17}\z"), F.lit(False))


ROW_HASHES = ("_row_hash_1", "_row_hash_2")


def row_hashes(columns: Iterable[str]) -> dict[str, Column]:
    """128 bits that stand for a row's values in ``columns``, as the two ``ROW_HASHES``.

    Rows are equal (NULL equal to NULL, text exactly) when these are. They are far narrower than a
    row of a crash table, so all rows that a task reads can be told apart in little memory.
    """
    # A hash skips NULLs, so each value goes with whether it is there.
    cells = [c for name in columns for c in (F.col(name).isNull(), F.col(name))]
    return dict(zip(ROW_HASHES, (F.xxhash64(*cells), F.xxhash64(F.lit(1), *cells))))


def _micros(col: str | Column) -> Column:
    return F.unix_micros(_col(col))


def utc_date(col: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(col: str | Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.pmod(F.floor(_micros(col) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_weekday(col: str | Column) -> Column:
    """Day of week of a timestamp in UTC, 1 for Monday to 7 for Sunday."""
    days = F.floor(_micros(col) / F.lit(_MICROS_PER_DAY))
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")
