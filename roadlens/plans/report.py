"""The eight fixed crash analyses of the batch report, and the variants derived from them.

Each analysis is a lazy function of DataFrames (no action, no I/O) with the report's constants
as defaults, plus a job function ``(spark, data_dir)`` that scans the Parquet tables. The SQL
constants state each result in DuckDB SQL over the same tables; the tests compare the two.

Conventions shared by all analyses:

- Text tests are case-sensitive and exact, as the report's labels are; placeholders such as
  ``NA`` are ordinary values unless an analysis excludes them.
- Ties in a top-k or a row numbering are broken by the label ascending with NULL last, so the
  results are deterministic. Dense ranks never take a tie-break.
- Many-to-many pairings on the crash number are counted from per-crash counts
  (``operators.pair_counts``), never materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import casualties, damage_level
from roadlens.operators import (
    count_by,
    credited_sum,
    distinct_count,
    exclude_values,
    filter_equals,
    keep_top_values,
    keys_present_in_all,
    matching,
    pair_counts,
    rank_band,
    top_k,
    top_per_group,
)
from roadlens.sources import read_table

# Body-style labels that mean "not known"; matched exactly (the fourth has two spaces).
BODY_STYLE_PLACEHOLDERS = (
    "NA",
    "NOT REPORTED",
    "OTHER  (EXPLAIN IN NARRATIVE)",
    "UNKNOWN",
    "Unknown",
)

# The three contributing-factor columns of a unit.
FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")


# --------------------------------------------------------------------------------------------
# Analyses over DataFrames
# --------------------------------------------------------------------------------------------


def fatal_crash_count(persons: DataFrame, gender: str = "MALE", severity: str = "KILLED") -> DataFrame:
    """Distinct crashes with a person of ``gender`` and ``severity``; a NULL crash counts once."""
    kept = filter_equals(persons, {"PRSN_INJRY_SEV_ID": severity, "PRSN_GNDR_ID": gender})
    return distinct_count(kept, "CRASH_ID", count_null=True, name="n_crashes")


def body_style_unit_count(units: DataFrame, keyword: str = "MOTORCYCLE") -> DataFrame:
    """Unit rows whose body style contains ``keyword``, repeats included."""
    return matching(units, ["VEH_BODY_STYL_ID"], keyword).agg(F.count(F.lit(1)).alias("n_units"))


def top_license_states(persons: DataFrame, gender: str = "FEMALE", k: int = 1) -> DataFrame:
    """The ``k`` driver-licence states with most person rows of ``gender``."""
    counts = count_by(
        filter_equals(persons, {"PRSN_GNDR_ID": gender}), "DRVR_LIC_STATE_ID", name="n_persons"
    )
    return top_k(counts, "n_persons", k, tie_break=["DRVR_LIC_STATE_ID"])


def make_casualties(units: DataFrame) -> DataFrame:
    """Casualties (injuries plus deaths, strict NULL rule) per make, leaving out make ``NA``."""
    kept = exclude_values(units, "VEH_MAKE_ID", ["NA"])
    return kept.groupBy("VEH_MAKE_ID").agg(F.sum(casualties()).cast("long").alias("casualties"))


def make_injury_band(
    units: DataFrame, lo: int = 5, hi: int = 15, ranking: str = "dense_rank"
) -> DataFrame:
    """Makes ranked ``lo`` to ``hi`` by casualties; ``ranking`` is dense_rank or row_number."""
    return rank_band(
        make_casualties(units), "casualties", lo, hi, method=ranking, tie_break=["VEH_MAKE_ID"]
    ).select("VEH_MAKE_ID", "casualties", "rnk")


def top_ethnicity_by_body_style(
    units: DataFrame, persons: DataFrame, excluded: tuple[str, ...] = BODY_STYLE_PLACEHOLDERS
) -> DataFrame:
    """Per known body style, the ethnicity with most (unit, person) pairs sharing a crash."""
    pairs = ethnicity_pairs(units, persons, excluded)
    return top_per_group(
        pairs, ["VEH_BODY_STYL_ID"], "n_pairs", tie_break=["PRSN_ETHNICITY_ID"]
    ).select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "n_pairs")


def ethnicity_pairs(
    units: DataFrame, persons: DataFrame, excluded: tuple[str, ...] = BODY_STYLE_PLACEHOLDERS
) -> DataFrame:
    """(unit, person) pairs sharing a crash per (body style, ethnicity), placeholders left out."""
    styled = exclude_values(units, "VEH_BODY_STYL_ID", excluded)
    return pair_counts(
        styled, persons, "CRASH_ID", ["VEH_BODY_STYL_ID"], ["PRSN_ETHNICITY_ID"]
    )


def factor_zip_pairs(units: DataFrame, persons: DataFrame, keyword: str) -> DataFrame:
    """(person, unit) pairs sharing a crash per driver ZIP, units citing ``keyword``."""
    flagged = matching(units, FACTOR_COLUMNS, keyword)
    zips = persons.where(F.col("DRVR_ZIP").isNotNull())
    return pair_counts(flagged, zips, "CRASH_ID", [], ["DRVR_ZIP"])


def top_zips_by_factor(
    units: DataFrame, persons: DataFrame, keyword: str = "ALCOHOL", k: int = 5
) -> DataFrame:
    """Driver ZIPs at dense ranks 1 to ``k`` by pairs with units citing ``keyword``."""
    return rank_band(factor_zip_pairs(units, persons, keyword), "n_pairs", 1, k).select(
        "DRVR_ZIP", "n_pairs", "rnk"
    )


def insured_severe_crash_count(
    units: DataFrame, damages: DataFrame, above: int = 4, keyword: str = "INSURANCE"
) -> DataFrame:
    """Distinct crashes without a damage row having an insured unit with damage level > ``above``."""
    severe = units.where(
        F.col("CRASH_ID").isNotNull()
        & F.col("FIN_RESP_TYPE_ID").contains(keyword)
        & (damage_level("VEH_DMAG_SCL_1_ID") > above)
    )
    crashes = severe.select("CRASH_ID").distinct()
    without = crashes.join(damages.select("CRASH_ID").distinct(), "CRASH_ID", "left_anti")
    return without.agg(F.count(F.lit(1)).alias("n_crashes"))


def top_colors(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest unit colours; NULL and ``NA`` are ordinary groups."""
    return top_k(count_by(units, "VEH_COLOR_ID", name="n_units"), "n_units", k, ["VEH_COLOR_ID"])


def top_offence_states(
    units: DataFrame, charges: DataFrame, k: int = 25, body_keyword: str = "CAR"
) -> DataFrame:
    """The ``k`` vehicle-licence states whose cars are credited with most charges of their crash."""
    cars = exclude_values(
        matching(units, ["VEH_BODY_STYL_ID"], body_keyword), "VEH_LIC_STATE_ID", ["NA"]
    )
    credited = credited_sum(charges, cars, "CRASH_ID", ["VEH_LIC_STATE_ID"], name="n_offences")
    return top_k(credited, "n_offences", k, ["VEH_LIC_STATE_ID"])


def speeding_licensed_crashes(
    persons: DataFrame, charges: DataFrame, charge_keyword: str = "SPEED",
    licence_keyword: str = "DRIVER LIC",
) -> DataFrame:
    """Crash numbers with a charge citing ``charge_keyword`` and a person holding such a licence."""
    return keys_present_in_all(
        "CRASH_ID",
        matching(charges, ["CHARGE"], charge_keyword),
        matching(persons, ["DRVR_LIC_TYPE_ID"], licence_keyword),
    )


def top_speeding_makes(
    units: DataFrame,
    persons: DataFrame,
    charges: DataFrame,
    k: int = 5,
    n_colors: int = 10,
    n_states: int = 25,
    apply_top_filters: bool = True,
) -> DataFrame:
    """Top ``k`` makes among units of speeding crashes with a licensed driver.

    With ``apply_top_filters`` only units in a top colour and a top offence state count. Unit
    rows are counted per (crash, make) before the semi-join, so a crash with many units travels
    as one row per make.
    """
    kept = units
    if apply_top_filters:
        kept = keep_top_values(kept, top_colors(units, n_colors), "VEH_COLOR_ID")
        kept = keep_top_values(kept, top_offence_states(units, charges, n_states), "VEH_LIC_STATE_ID")
    per_crash = (
        kept.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID", "VEH_MAKE_ID")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    qualifying = per_crash.join(speeding_licensed_crashes(persons, charges), "CRASH_ID", "left_semi")
    counts = qualifying.groupBy("VEH_MAKE_ID").agg(F.sum("_n").cast("long").alias("n_units"))
    return top_k(counts, "n_units", k, ["VEH_MAKE_ID"])


# --------------------------------------------------------------------------------------------
# Jobs over a data directory
# --------------------------------------------------------------------------------------------


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def male_fatality_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crashes in which a person recorded exactly as MALE was killed."""
    return fatal_crash_count(_t(spark, data_dir, "crash_persons"))


def two_wheeler_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows whose body style names a motorcycle."""
    return body_style_unit_count(_t(spark, data_dir, "crash_units"))


def top_female_license_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The driver-licence state with most person rows recorded as FEMALE."""
    return top_license_states(_t(spark, data_dir, "crash_persons"))


def make_injury_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes at dense ranks 5 to 15 by injuries plus deaths, make NA left out."""
    return make_injury_band(_t(spark, data_dir, "crash_units"))


def make_injury_band_rownum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes numbered 5 to 15 by injuries plus deaths, ties split by make."""
    return make_injury_band(_t(spark, data_dir, "crash_units"), ranking="row_number")


def top_ethnicity_per_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known body style, the commonest ethnicity among persons of its units' crashes."""
    return top_ethnicity_by_body_style(
        _t(spark, data_dir, "crash_units"), _t(spark, data_dir, "crash_persons")
    )


def top_alcohol_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver ZIPs at dense ranks 1 to 5 by pairs with alcohol-flagged units."""
    return top_zips_by_factor(_t(spark, data_dir, "crash_units"), _t(spark, data_dir, "crash_persons"))


def insured_severe_no_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes without property damage that have an insured unit damaged above level 4."""
    return insured_severe_crash_count(
        _t(spark, data_dir, "crash_units"), _t(spark, data_dir, "crash_damages")
    )


def top_unit_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten commonest unit colours."""
    return top_colors(_t(spark, data_dir, "crash_units"))


def top_offence_states_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 vehicle-licence states with most charges credited to their cars."""
    return top_offence_states(_t(spark, data_dir, "crash_units"), _t(spark, data_dir, "crash_charges"))


def top_speeding_makes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makes of speeding crashes with a licensed driver, in top colours and states."""
    return top_speeding_makes(
        _t(spark, data_dir, "crash_units"),
        _t(spark, data_dir, "crash_persons"),
        _t(spark, data_dir, "crash_charges"),
    )


def top_speeding_makes_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makes of speeding crashes with a licensed driver, no colour or state filter."""
    return top_speeding_makes(
        _t(spark, data_dir, "crash_units"),
        _t(spark, data_dir, "crash_persons"),
        _t(spark, data_dir, "crash_charges"),
        apply_top_filters=False,
    )


# --------------------------------------------------------------------------------------------
# The same results in DuckDB SQL over tables named as the crash tables
# --------------------------------------------------------------------------------------------

MALE_FATALITY_CRASHES_SQL = """
SELECT COUNT(*) AS n_crashes
FROM (SELECT DISTINCT CRASH_ID FROM crash_persons
      WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_GNDR_ID = 'MALE') t
"""

TWO_WHEELER_UNITS_SQL = """
SELECT COUNT(*) AS n_units FROM crash_units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""

TOP_FEMALE_LICENSE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, COUNT(*) AS n_persons FROM crash_persons WHERE PRSN_GNDR_ID = 'FEMALE'
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 1
"""

_MAKE_CASUALTIES_SQL = """
SELECT VEH_MAKE_ID, CAST(SUM(CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT) AS BIGINT) AS casualties
FROM crash_units WHERE VEH_MAKE_ID <> 'NA' GROUP BY 1
"""

MAKE_INJURY_BAND_SQL = f"""
SELECT VEH_MAKE_ID, casualties, rnk FROM (
  SELECT *, CAST(DENSE_RANK() OVER (ORDER BY casualties DESC NULLS LAST) AS INT) AS rnk
  FROM ({_MAKE_CASUALTIES_SQL}) g
) r WHERE rnk BETWEEN 5 AND 15
"""

MAKE_INJURY_BAND_ROWNUM_SQL = f"""
SELECT VEH_MAKE_ID, casualties, rnk FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY casualties DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST)
                 AS INT) AS rnk
  FROM ({_MAKE_CASUALTIES_SQL}) g
) r WHERE rnk BETWEEN 5 AND 15
"""

ETHNICITY_PAIRS_PER_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, COUNT(*) AS n_pairs
FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)', 'UNKNOWN', 'Unknown')
GROUP BY 1, 2
"""

TOP_ETHNICITY_PER_BODY_STYLE_SQL = f"""
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, n_pairs FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY VEH_BODY_STYL_ID
                               ORDER BY n_pairs DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS pos
  FROM ({ETHNICITY_PAIRS_PER_BODY_STYLE_SQL}) g
) r WHERE pos = 1
"""

TOP_ALCOHOL_ZIPS_SQL = """
SELECT DRVR_ZIP, n_pairs, rnk FROM (
  SELECT *, CAST(DENSE_RANK() OVER (ORDER BY n_pairs DESC) AS INT) AS rnk
  FROM (SELECT DRVR_ZIP, COUNT(*) AS n_pairs
        FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
        WHERE DRVR_ZIP IS NOT NULL
          AND (contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')
               OR contains(CONTRIB_FACTR_P1_ID, 'ALCOHOL'))
        GROUP BY 1) g
) r WHERE rnk <= 5
"""

INSURED_SEVERE_NO_PROPERTY_SQL = """
SELECT COUNT(DISTINCT CRASH_ID) AS n_crashes FROM crash_units u
WHERE NOT EXISTS (SELECT 1 FROM crash_damages d WHERE d.CRASH_ID = u.CRASH_ID)
  AND contains(FIN_RESP_TYPE_ID, 'INSURANCE')
  AND regexp_matches(substring(VEH_DMAG_SCL_1_ID, 9, 1), '^[0-9]$')
  AND CAST(substring(VEH_DMAG_SCL_1_ID, 9, 1) AS INT) > 4
"""

TOP_UNIT_COLORS_SQL = """
SELECT VEH_COLOR_ID, COUNT(*) AS n_units FROM crash_units
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10
"""

TOP_OFFENCE_STATES_SQL = """
SELECT VEH_LIC_STATE_ID, CAST(SUM(n) AS BIGINT) AS n_offences
FROM crash_units u JOIN (SELECT CRASH_ID, COUNT(*) AS n FROM crash_charges GROUP BY 1) c
  ON u.CRASH_ID = c.CRASH_ID
WHERE contains(VEH_BODY_STYL_ID, 'CAR') AND VEH_LIC_STATE_ID <> 'NA'
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 25
"""

TOP_SPEEDING_MAKES_UNFILTERED_SQL = """
SELECT VEH_MAKE_ID, COUNT(*) AS n_units FROM crash_units
WHERE CRASH_ID IN (SELECT CRASH_ID FROM crash_charges WHERE contains(CHARGE, 'SPEED'))
  AND CRASH_ID IN (SELECT CRASH_ID FROM crash_persons WHERE contains(DRVR_LIC_TYPE_ID, 'DRIVER LIC'))
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""

TOP_SPEEDING_MAKES_SQL = f"""
SELECT VEH_MAKE_ID, COUNT(*) AS n_units FROM crash_units
WHERE CRASH_ID IN (SELECT CRASH_ID FROM crash_charges WHERE contains(CHARGE, 'SPEED'))
  AND CRASH_ID IN (SELECT CRASH_ID FROM crash_persons WHERE contains(DRVR_LIC_TYPE_ID, 'DRIVER LIC'))
  AND VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM ({TOP_UNIT_COLORS_SQL}) c WHERE VEH_COLOR_ID IS NOT NULL)
  AND VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM ({TOP_OFFENCE_STATES_SQL}) s)
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""
