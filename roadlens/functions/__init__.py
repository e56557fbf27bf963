"""Column expressions shared by the analyses. All are built-in Spark expressions (codegen, no UDF)."""

from roadlens.functions.columns import (
    any_contains,
    casualties,
    casualties_filled,
    damage_level,
    is_killed,
    lenient_int,
    normalized_text,
    trimmed_upper,
    utc_date,
    utc_hour,
    utc_weekday,
    valid_vin,
)

__all__ = [
    "any_contains",
    "casualties",
    "casualties_filled",
    "damage_level",
    "is_killed",
    "lenient_int",
    "normalized_text",
    "trimmed_upper",
    "utc_date",
    "utc_hour",
    "utc_weekday",
    "valid_vin",
]
