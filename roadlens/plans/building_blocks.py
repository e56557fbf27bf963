"""The building blocks of the analyses, each as a standalone query over the crash tables.

These make every projection, filter, join, aggregation, window, ordering and scalar function
the report relies on runnable and checkable on its own, at full table size. Many-to-many
joins are the one block not offered raw: its pairs are always counted through
``operators.pair_counts`` instead of being materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import casualties, damage_level
from roadlens.operators import (
    count_by,
    credited_sum,
    exclude_values,
    filter_equals,
    join_per_key,
    keep_top_values,
    matching,
    rank_band,
    top_k,
    top_per_group,
)
from roadlens.plans.report import BODY_STYLE_PLACEHOLDERS, FACTOR_COLUMNS, ethnicity_pairs, factor_zip_pairs, top_colors
from roadlens.sources import read_table


def _units(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "crash_units")


def _persons(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "crash_persons")


def _charges(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "crash_charges")


# Projections ------------------------------------------------------------------------------------


def project_columns(spark: SparkSession, d: str) -> DataFrame:
    """Unit rows narrowed to their keys and make."""
    return _units(spark, d).select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID")


def project_derived(spark: SparkSession, d: str) -> DataFrame:
    """Unit keys with derived casualties and damage level."""
    return _units(spark, d).select(
        "CRASH_ID", "UNIT_NBR", casualties().alias("casualties"), damage_level().alias("damage_level")
    )


def project_drop(spark: SparkSession, d: str) -> DataFrame:
    """Charge rows without the citation number."""
    return _charges(spark, d).drop("CITATION_NBR")


def project_rename(spark: SparkSession, d: str) -> DataFrame:
    """Damage rows with the property column renamed."""
    return read_table(spark, d, "crash_damages").withColumnRenamed("DAMAGED_PROPERTY", "property")


# Filters ----------------------------------------------------------------------------------------


def filter_equals_query(spark: SparkSession, d: str) -> DataFrame:
    """Person rows recorded exactly as a killed male."""
    return filter_equals(_persons(spark, d), {"PRSN_INJRY_SEV_ID": "KILLED", "PRSN_GNDR_ID": "MALE"}).select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR"
    )


def filter_exclude_values(spark: SparkSession, d: str) -> DataFrame:
    """Unit rows whose body style is known (placeholders and NULL removed)."""
    return exclude_values(_units(spark, d), "VEH_BODY_STYL_ID", BODY_STYLE_PLACEHOLDERS).select(
        "CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID"
    )


def filter_range(spark: SparkSession, d: str) -> DataFrame:
    """Unit rows with 1 to 3 injuries (closed range) and fewer than 2 deaths (open bound)."""
    units = _units(spark, d)
    return units.where(F.col("TOT_INJRY_CNT").between(1, 3) & (F.col("DEATH_CNT") < 2)).select(
        "CRASH_ID", "UNIT_NBR", "TOT_INJRY_CNT", "DEATH_CNT"
    )


def filter_keyword(spark: SparkSession, d: str) -> DataFrame:
    """Unit rows whose body style contains MOTORCYCLE."""
    return matching(_units(spark, d), ["VEH_BODY_STYL_ID"], "MOTORCYCLE").select(
        "CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID"
    )


def filter_keyword_any_column(spark: SparkSession, d: str) -> DataFrame:
    """Unit rows where any contributing factor contains ALCOHOL."""
    return matching(_units(spark, d), FACTOR_COLUMNS, "ALCOHOL").select("CRASH_ID", "UNIT_NBR", *FACTOR_COLUMNS)


def filter_drop_nulls(spark: SparkSession, d: str) -> DataFrame:
    """Charge rows with no NULL in any column."""
    return _charges(spark, d).dropna(how="any")


# Joins ------------------------------------------------------------------------------------------


def join_inner_condition(spark: SparkSession, d: str) -> DataFrame:
    """Unit rows joined to their crash's charge count by an equality, one key kept."""
    charged = _charges(spark, d).where(F.col("CRASH_ID").isNotNull())
    per_crash = charged.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n_charges"))
    return join_per_key(_units(spark, d).select("CRASH_ID", "UNIT_NBR"), per_crash, "CRASH_ID")


def join_left_anti(spark: SparkSession, d: str) -> DataFrame:
    """Unit rows of crashes without a damage row (NULL crash numbers stay)."""
    damages = read_table(spark, d, "crash_damages").select("CRASH_ID").distinct()
    return join_per_key(_units(spark, d).select("CRASH_ID", "UNIT_NBR"), damages, "CRASH_ID", "left_anti")


def join_left_semi(spark: SparkSession, d: str) -> DataFrame:
    """Unit rows of crashes with a SPEED charge, each once."""
    speeding = matching(_charges(spark, d), ["CHARGE"], "SPEED").select("CRASH_ID").distinct()
    return join_per_key(_units(spark, d).select("CRASH_ID", "UNIT_NBR"), speeding, "CRASH_ID", "left_semi")


def join_semi_top_k(spark: SparkSession, d: str) -> DataFrame:
    """Unit rows whose colour is one of the ten commonest (non-NULL) colours."""
    units = _units(spark, d)
    kept = keep_top_values(units.select("CRASH_ID", "UNIT_NBR", "VEH_COLOR_ID"), top_colors(units), "VEH_COLOR_ID")
    return kept.select("CRASH_ID", "UNIT_NBR", "VEH_COLOR_ID")


# Aggregations -----------------------------------------------------------------------------------


def agg_count_rows(spark: SparkSession, d: str) -> DataFrame:
    """Number of unit rows."""
    return _units(spark, d).agg(F.count(F.lit(1)).alias("n_rows"))


def agg_count_non_null(spark: SparkSession, d: str) -> DataFrame:
    """Number of unit rows with a crash number."""
    return _units(spark, d).agg(F.count("CRASH_ID").alias("n_with_id"))


def agg_group_count(spark: SparkSession, d: str) -> DataFrame:
    """Unit rows per (make, colour)."""
    return count_by(_units(spark, d), "VEH_MAKE_ID", "VEH_COLOR_ID", name="n_units")


def agg_group_sum(spark: SparkSession, d: str) -> DataFrame:
    """Injuries plus deaths per make (a row with a NULL counter adds nothing)."""
    return _units(spark, d).groupBy("VEH_MAKE_ID").agg(F.sum(casualties()).cast("long").alias("casualties"))


def agg_distinct(spark: SparkSession, d: str) -> DataFrame:
    """Distinct crash numbers of killed persons (NULL kept as a value)."""
    return filter_equals(_persons(spark, d), {"PRSN_INJRY_SEV_ID": "KILLED"}).select("CRASH_ID").distinct()


def agg_drop_duplicates(spark: SparkSession, d: str) -> DataFrame:
    """One unit row per crash number, projected to the key."""
    return _units(spark, d).dropDuplicates(["CRASH_ID"]).select("CRASH_ID")


def agg_count_distinct(spark: SparkSession, d: str) -> DataFrame:
    """Distinct crash numbers of units, with and without NULL counted as a value."""
    units = _units(spark, d)
    has_null = F.coalesce(F.max(F.col("CRASH_ID").isNull().cast("int")), F.lit(0))
    return units.agg(
        (F.count_distinct("CRASH_ID") + has_null).cast("long").alias("n_with_null"),
        F.count_distinct("CRASH_ID").alias("n_without_null"),
    )


def agg_two_level(spark: SparkSession, d: str) -> DataFrame:
    """Charges counted per crash, credited to every unit of the crash and summed per body style."""
    return credited_sum(_charges(spark, d), _units(spark, d), "CRASH_ID", ["VEH_BODY_STYL_ID"], name="n_offences")


# Windows, ordering and top-k --------------------------------------------------------------------


def window_row_number_band(spark: SparkSession, d: str) -> DataFrame:
    """Driver ZIPs numbered 1 to 5 by alcohol pairs, ties split by ZIP."""
    pairs = factor_zip_pairs(_units(spark, d), _persons(spark, d), "ALCOHOL")
    return rank_band(pairs, "n_pairs", 1, 5, method="row_number", tie_break=["DRVR_ZIP"]).select(
        "DRVR_ZIP", "n_pairs", "rnk"
    )


def window_dense_rank_band(spark: SparkSession, d: str) -> DataFrame:
    """Driver ZIPs at dense ranks 2 to 4 by alcohol pairs."""
    pairs = factor_zip_pairs(_units(spark, d), _persons(spark, d), "ALCOHOL")
    return rank_band(pairs, "n_pairs", 2, 4).select("DRVR_ZIP", "n_pairs", "rnk")


def window_top_per_group(spark: SparkSession, d: str) -> DataFrame:
    """The two commonest ethnicities of each known body style's crash pairs."""
    pairs = ethnicity_pairs(_units(spark, d), _persons(spark, d))
    return top_per_group(pairs, ["VEH_BODY_STYL_ID"], "n_pairs", tie_break=["PRSN_ETHNICITY_ID"], n=2).select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "n_pairs"
    )


def sort_desc(spark: SparkSession, d: str) -> DataFrame:
    """Makes by unit rows, most first, ties by make with NULL last."""
    counts = count_by(_units(spark, d), "VEH_MAKE_ID", name="n_units")
    return counts.orderBy(F.desc_nulls_last("n_units"), F.asc_nulls_last("VEH_MAKE_ID"))


def top_k_query(spark: SparkSession, d: str) -> DataFrame:
    """The five charge texts with most rows."""
    counts = count_by(_charges(spark, d), "CHARGE", name="n_charges")
    return top_k(counts, "n_charges", 5, ["CHARGE"])


# Scalar functions -------------------------------------------------------------------------------


def scalar_regexp_extract(spark: SparkSession, d: str) -> DataFrame:
    """The first match of MOTORCYCLE in each body style ('' without a match, NULL for NULL)."""
    return _units(spark, d).select(
        "CRASH_ID", "UNIT_NBR", F.regexp_extract("VEH_BODY_STYL_ID", "MOTORCYCLE", 0).alias("match")
    )


def scalar_substring(spark: SparkSession, d: str) -> DataFrame:
    """The ninth character of the first damage label ('' past the end)."""
    return _units(spark, d).select(
        "CRASH_ID", "UNIT_NBR", F.substring("VEH_DMAG_SCL_1_ID", 9, 1).alias("ninth")
    )


def scalar_lenient_int(spark: SparkSession, d: str) -> DataFrame:
    """The ninth character of the first damage label read as an integer, NULL when not one."""
    return _units(spark, d).select("CRASH_ID", "UNIT_NBR", damage_level().alias("level"))


def scalar_add(spark: SparkSession, d: str) -> DataFrame:
    """Injuries plus deaths per unit row in 64 bits, NULL when either is NULL."""
    return _units(spark, d).select("CRASH_ID", "UNIT_NBR", casualties().alias("casualties"))


# DuckDB SQL of the same results -----------------------------------------------------------------

PROJECT_COLUMNS_SQL = "SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM crash_units"
PROJECT_DERIVED_SQL = """
SELECT CRASH_ID, UNIT_NBR, CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT AS casualties,
       CASE WHEN regexp_matches(substring(VEH_DMAG_SCL_1_ID, 9, 1), '^[0-9]$')
            THEN CAST(substring(VEH_DMAG_SCL_1_ID, 9, 1) AS INTEGER) END AS damage_level
FROM crash_units
"""
PROJECT_DROP_SQL = "SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE FROM crash_charges"
PROJECT_RENAME_SQL = "SELECT CRASH_ID, DAMAGED_PROPERTY AS property FROM crash_damages"
FILTER_EQUALS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR FROM crash_persons WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_GNDR_ID = 'MALE'
"""
FILTER_EXCLUDE_VALUES_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM crash_units
WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)', 'UNKNOWN', 'Unknown')
"""
FILTER_RANGE_SQL = """
SELECT CRASH_ID, UNIT_NBR, TOT_INJRY_CNT, DEATH_CNT FROM crash_units
WHERE TOT_INJRY_CNT BETWEEN 1 AND 3 AND DEATH_CNT < 2
"""
FILTER_KEYWORD_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM crash_units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""
FILTER_KEYWORD_ANY_COLUMN_SQL = """
SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID FROM crash_units
WHERE contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')
   OR contains(CONTRIB_FACTR_P1_ID, 'ALCOHOL')
"""
FILTER_DROP_NULLS_SQL = """
SELECT * FROM crash_charges
WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND PRSN_NBR IS NOT NULL AND CHARGE IS NOT NULL
  AND CITATION_NBR IS NOT NULL
"""
JOIN_INNER_CONDITION_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR, c.n_charges FROM crash_units u
JOIN (SELECT CRASH_ID, COUNT(*) AS n_charges FROM crash_charges GROUP BY 1) c ON u.CRASH_ID = c.CRASH_ID
"""
JOIN_LEFT_ANTI_SQL = """
SELECT CRASH_ID, UNIT_NBR FROM crash_units u
WHERE NOT EXISTS (SELECT 1 FROM crash_damages d WHERE d.CRASH_ID = u.CRASH_ID)
"""
JOIN_LEFT_SEMI_SQL = """
SELECT CRASH_ID, UNIT_NBR FROM crash_units
WHERE CRASH_ID IN (SELECT CRASH_ID FROM crash_charges WHERE contains(CHARGE, 'SPEED'))
"""
JOIN_SEMI_TOP_K_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_COLOR_ID FROM crash_units
WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM (
  SELECT VEH_COLOR_ID, COUNT(*) AS n FROM crash_units GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10)
  WHERE VEH_COLOR_ID IS NOT NULL)
"""
AGG_COUNT_ROWS_SQL = "SELECT COUNT(*) AS n_rows FROM crash_units"
AGG_COUNT_NON_NULL_SQL = "SELECT COUNT(CRASH_ID) AS n_with_id FROM crash_units"
AGG_GROUP_COUNT_SQL = "SELECT VEH_MAKE_ID, VEH_COLOR_ID, COUNT(*) AS n_units FROM crash_units GROUP BY 1, 2"
AGG_GROUP_SUM_SQL = """
SELECT VEH_MAKE_ID, CAST(SUM(CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT) AS BIGINT) AS casualties
FROM crash_units GROUP BY 1
"""
AGG_DISTINCT_SQL = "SELECT DISTINCT CRASH_ID FROM crash_persons WHERE PRSN_INJRY_SEV_ID = 'KILLED'"
AGG_DROP_DUPLICATES_SQL = "SELECT DISTINCT CRASH_ID FROM crash_units"
AGG_COUNT_DISTINCT_SQL = """
SELECT CAST(COUNT(DISTINCT CRASH_ID) + coalesce(MAX(CASE WHEN CRASH_ID IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
         AS n_with_null,
       COUNT(DISTINCT CRASH_ID) AS n_without_null
FROM crash_units
"""
AGG_TWO_LEVEL_SQL = """
SELECT VEH_BODY_STYL_ID, CAST(SUM(n) AS BIGINT) AS n_offences
FROM crash_units u JOIN (SELECT CRASH_ID, COUNT(*) AS n FROM crash_charges GROUP BY 1) c ON u.CRASH_ID = c.CRASH_ID
GROUP BY 1
"""
_ALCOHOL_PAIRS_SQL = """
SELECT DRVR_ZIP, COUNT(*) AS n_pairs
FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
WHERE DRVR_ZIP IS NOT NULL
  AND (contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL')
       OR contains(CONTRIB_FACTR_P1_ID, 'ALCOHOL'))
GROUP BY 1
"""
WINDOW_ROW_NUMBER_BAND_SQL = f"""
SELECT DRVR_ZIP, n_pairs, rnk FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY n_pairs DESC, DRVR_ZIP ASC NULLS LAST) AS INTEGER) AS rnk
  FROM ({_ALCOHOL_PAIRS_SQL}) g) WHERE rnk BETWEEN 1 AND 5
"""
WINDOW_DENSE_RANK_BAND_SQL = f"""
SELECT DRVR_ZIP, n_pairs, rnk FROM (
  SELECT *, CAST(DENSE_RANK() OVER (ORDER BY n_pairs DESC) AS INTEGER) AS rnk
  FROM ({_ALCOHOL_PAIRS_SQL}) g) WHERE rnk BETWEEN 2 AND 4
"""
WINDOW_TOP_PER_GROUP_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, n_pairs FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n_pairs DESC, PRSN_ETHNICITY_ID ASC NULLS LAST) AS pos
  FROM (SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, COUNT(*) AS n_pairs
        FROM crash_units u JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
        WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)', 'UNKNOWN', 'Unknown')
        GROUP BY 1, 2) g)
WHERE pos <= 2
"""
SORT_DESC_SQL = """
SELECT VEH_MAKE_ID, COUNT(*) AS n_units FROM crash_units GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST
"""
TOP_K_SQL = """
SELECT CHARGE, COUNT(*) AS n_charges FROM crash_charges GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""
SCALAR_REGEXP_EXTRACT_SQL = """
SELECT CRASH_ID, UNIT_NBR, regexp_extract(VEH_BODY_STYL_ID, 'MOTORCYCLE', 0) AS match FROM crash_units
"""
SCALAR_SUBSTRING_SQL = "SELECT CRASH_ID, UNIT_NBR, substring(VEH_DMAG_SCL_1_ID, 9, 1) AS ninth FROM crash_units"
SCALAR_LENIENT_INT_SQL = """
SELECT CRASH_ID, UNIT_NBR, CASE WHEN regexp_matches(substring(VEH_DMAG_SCL_1_ID, 9, 1), '^[0-9]$')
                                THEN CAST(substring(VEH_DMAG_SCL_1_ID, 9, 1) AS INTEGER) END AS level
FROM crash_units
"""
SCALAR_ADD_SQL = "SELECT CRASH_ID, UNIT_NBR, CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT AS casualties FROM crash_units"
