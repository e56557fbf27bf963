"""Analyses of vehicle units, alone or joined to persons, charges and damages on the crash number.

Joins between different tables use the crash number alone, so they are many-to-many; every such
pairing is counted from per-crash counts (``operators.pair_counts`` / ``credited_sum``).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import (
    any_contains,
    casualties,
    casualties_filled,
    damage_level,
    lenient_int,
)
from roadlens.functions.columns import ROW_HASHES, row_hashes
from roadlens.operators import credited_sum, pair_counts, top_per_group
from roadlens.operators.ranking import global_ranks
from roadlens.plans.report import FACTOR_COLUMNS, ethnicity_pairs, make_casualties
from roadlens.session import job_dir
from roadlens.sources import read_table

# Contributing-factor keywords counted by ``factor_keyword_unit_counts``.
FACTOR_KEYWORDS = ("ALCOHOL", "DRINKING", "DRUG", "SPEED", "FATIGUED")
# Keywords ranked by ``factor_zip_ranking``.
ZIP_FACTOR_KEYWORDS = ("ALCOHOL", "DRUG", "SPEED", "DRINKING")


def _units(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crash_units")


def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crash_persons")


def _n() -> F.Column:
    return F.count(F.lit(1))


def body_style_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows per body style, flagged when the style names a motorcycle."""
    units = _units(spark, data_dir)
    return units.groupBy("VEH_BODY_STYL_ID").agg(_n().alias("n_units")).select(
        "VEH_BODY_STYL_ID",
        F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE").alias("two_wheeler"),
        "n_units",
    )


def make_casualty_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every make (bar NA) with its casualties, dense rank and row position.

    The ranking covers every make, so it is computed by ``global_ranks`` (range-partitioned,
    exact) rather than a window without partitions, which would run in a single task.
    """
    totals = make_casualties(_units(spark, data_dir))
    return global_ranks(totals, "casualties", ["VEH_MAKE_ID"]).select(
        "VEH_MAKE_ID", "casualties", "dense_rnk", "row_rnk"
    )


def ethnicity_pairs_per_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """(unit, person) pairs sharing a crash per known body style and ethnicity."""
    return ethnicity_pairs(_units(spark, data_dir), _persons(spark, data_dir)).select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "n_pairs"
    )


def factor_zip_ranking(
    spark: SparkSession, data_dir: str, keywords: tuple[str, ...] = ZIP_FACTOR_KEYWORDS
) -> DataFrame:
    """Per contributing-factor keyword, driver ZIPs at dense ranks 1 to 5 by flagged pairs.

    All keywords are counted in one pass: units citing none of them are dropped at the scan
    (the test is pushed down), the rest get one row per keyword they cite, so the unit and
    person tables are each scanned and aggregated once.
    """
    cites_any = reduce(or_, [F.col(c).contains(kw) for c in FACTOR_COLUMNS for kw in keywords])
    units = _units(spark, data_dir).where(cites_any)
    persons = _persons(spark, data_dir).where(F.col("DRVR_ZIP").isNotNull())
    cited = F.array(
        *[F.when(any_contains(FACTOR_COLUMNS, kw), F.lit(kw)) for kw in keywords]
    )
    flagged = units.select("CRASH_ID", F.explode(cited).alias("keyword")).where(
        F.col("keyword").isNotNull()
    )
    pairs = pair_counts(flagged, persons, "CRASH_ID", ["keyword"], ["DRVR_ZIP"])
    w = Window.partitionBy("keyword").orderBy(F.desc("n_pairs"))
    ranked = pairs.withColumn("rnk", F.dense_rank().over(w).cast("int"))
    return ranked.where(F.col("rnk") <= 5).select("keyword", "DRVR_ZIP", "n_pairs", "rnk")


def factor_keyword_unit_counts(
    spark: SparkSession, data_dir: str, keywords: tuple[str, ...] = FACTOR_KEYWORDS
) -> DataFrame:
    """Units citing each keyword in any contributing factor, case-sensitive and case-blind."""
    units = _units(spark, data_dir)
    aggs = []
    for i, kw in enumerate(keywords):
        aggs.append(F.count(F.when(any_contains(FACTOR_COLUMNS, kw), 1)).alias(f"s{i}"))
        aggs.append(
            F.count(F.when(any_contains(FACTOR_COLUMNS, kw, ignore_case=True), 1)).alias(f"a{i}")
        )
    wide = units.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(kw).alias("keyword"),
                    F.col(f"s{i}").alias("n_units"),
                    F.col(f"a{i}").alias("n_units_any_case"),
                )
                for i, kw in enumerate(keywords)
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def crashes_without_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash numbers of unit rows with no property-damage record, with their unit row counts."""
    units = _units(spark, data_dir)
    damages = read_table(spark, data_dir, "crash_damages").select("CRASH_ID").distinct()
    per_crash = units.groupBy("CRASH_ID").agg(_n().alias("n_units"))
    return per_crash.join(damages, "CRASH_ID", "left_anti")


def units_in_charged_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows per make among crashes with at least one charge."""
    units = _units(spark, data_dir)
    charged = read_table(spark, data_dir, "crash_charges").select("CRASH_ID").where(
        F.col("CRASH_ID").isNotNull()
    ).distinct()
    per_crash = (
        units.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID", "VEH_MAKE_ID")
        .agg(_n().alias("_n"))
    )
    kept = per_crash.join(charged, "CRASH_ID", "left_semi")
    return kept.groupBy("VEH_MAKE_ID").agg(F.sum("_n").cast("long").alias("n_units"))


def unit_person_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crash in both tables, its unit rows, person rows and their product."""
    u = _units(spark, data_dir).where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID").agg(
        _n().alias("n_units")
    )
    p = _persons(spark, data_dir).where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID").agg(
        _n().alias("n_persons")
    )
    return u.join(p, "CRASH_ID").withColumn("n_pairs", F.col("n_units") * F.col("n_persons"))


def charges_credited_per_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges credited to each body style, every unit receiving all charges of its crash."""
    return credited_sum(
        read_table(spark, data_dir, "crash_charges"),
        _units(spark, data_dir),
        "CRASH_ID",
        ["VEH_BODY_STYL_ID"],
        name="n_offences",
        dims_name="n_units",
    ).select("VEH_BODY_STYL_ID", "n_units", "n_offences")


def top_factor_per_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per body style, its commonest primary contributing factor (NA and NULL ignored)."""
    units = _units(spark, data_dir).where(
        F.col("CONTRIB_FACTR_1_ID").isNotNull() & (F.col("CONTRIB_FACTR_1_ID") != "NA")
    )
    counts = units.groupBy("VEH_BODY_STYL_ID", "CONTRIB_FACTR_1_ID").agg(_n().alias("n_units"))
    return top_per_group(
        counts, ["VEH_BODY_STYL_ID"], "n_units", tie_break=["CONTRIB_FACTR_1_ID"]
    ).select("VEH_BODY_STYL_ID", "CONTRIB_FACTR_1_ID", "n_units")


def damage_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows per damage level read from the ninth character of the first damage scale."""
    return _units(spark, data_dir).groupBy(damage_level().alias("damage_level")).agg(
        _n().alias("n_units")
    )


def casualty_sum_per_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crash, injuries plus deaths under the strict NULL rule and with NULL read as zero."""
    units = _units(spark, data_dir).where(F.col("CRASH_ID").isNotNull())
    return units.groupBy("CRASH_ID").agg(
        F.sum(casualties()).cast("long").alias("casualties"),
        F.sum(casualties_filled()).cast("long").alias("casualties_filled"),
    )


def units_per_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many crashes have k distinct unit numbers, for each k."""
    units = _units(spark, data_dir).where(F.col("CRASH_ID").isNotNull())
    per_crash = units.groupBy("CRASH_ID").agg(F.count_distinct("UNIT_NBR").alias("k"))
    return per_crash.groupBy(F.col("k").cast("long").alias("n_units_in_crash")).agg(
        _n().alias("n_crashes")
    )


def model_year_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows and deaths per model year read leniently from text (1900-2021, else NULL)."""
    units = _units(spark, data_dir)
    year = lenient_int("VEH_MOD_YEAR", "{4}", 1900, 2021)
    return units.groupBy(year.alias("model_year")).agg(
        _n().alias("n_units"),
        F.sum(F.coalesce(F.col("DEATH_CNT").cast("long"), F.lit(0))).cast("long").alias("deaths"),
    )


def insured_share_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per body style, the share of unit rows with any form of insurance, case ignored."""
    units = _units(spark, data_dir)
    insured = any_contains(["FIN_RESP_TYPE_ID"], "INSURANCE", ignore_case=True)
    out = units.groupBy("VEH_BODY_STYL_ID").agg(
        _n().alias("n_units"), F.count(F.when(insured, 1)).alias("n_insured")
    )
    return out.withColumn("insured_share", F.col("n_insured").cast("double") / F.col("n_units"))


def hit_and_run_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make, unit rows and those flagged hit-and-run."""
    units = _units(spark, data_dir)
    out = units.groupBy("VEH_MAKE_ID").agg(
        _n().alias("n_units"), F.count(F.when(F.col("VEH_HNR_FL") == "Y", 1)).alias("n_hit_and_run")
    )
    return out.withColumn("hnr_share", F.col("n_hit_and_run").cast("double") / F.col("n_units"))


def helmet_use_motorcyclists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helmet use of distinct person rows belonging to motorcycle units, with killed counts.

    Riders are found first and hashes stand for whole rows, so few and narrow rows are made distinct.
    """
    riders_units = (
        _units(spark, data_dir)
        .where(F.col("CRASH_ID").isNotNull() & F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE"))
        .select("CRASH_ID", "UNIT_NBR")
        .distinct()
    )
    # Read back as a plain table, it lets adaptive execution split a unit that holds very many persons.
    path = f"{job_dir(spark, 'helmet_use')}/units"
    riders_units.write.parquet(path)
    persons = _persons(spark, data_dir)
    narrow = persons.withColumns(row_hashes(persons.columns)).select(
        "CRASH_ID", "UNIT_NBR", "PRSN_HELMET_ID", "PRSN_INJRY_SEV_ID", *ROW_HASHES
    )
    riders = narrow.join(spark.read.parquet(path), ["CRASH_ID", "UNIT_NBR"], "left_semi").distinct()
    return riders.groupBy("PRSN_HELMET_ID").agg(
        _n().alias("n_riders"),
        F.count(F.when(F.col("PRSN_INJRY_SEV_ID") == "KILLED", 1)).alias("n_killed"),
    )


# DuckDB SQL of the same results -----------------------------------------------------------------

BODY_STYLE_UNIT_COUNTS_SQL = """
SELECT VEH_BODY_STYL_ID, contains(VEH_BODY_STYL_ID, 'MOTORCYCLE') AS two_wheeler, COUNT(*) AS n_units
FROM crash_units GROUP BY 1
"""

MAKE_CASUALTY_RANKING_SQL = """
SELECT VEH_MAKE_ID, casualties,
  CAST(DENSE_RANK() OVER (ORDER BY casualties DESC NULLS LAST) AS INTEGER) AS dense_rnk,
  CAST(ROW_NUMBER() OVER (ORDER BY casualties DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS row_rnk
FROM (SELECT VEH_MAKE_ID, CAST(SUM(CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT) AS BIGINT) AS casualties
      FROM crash_units WHERE VEH_MAKE_ID <> 'NA' GROUP BY 1) g
"""

FACTOR_ZIP_RANKING_SQL = """
WITH kw(keyword) AS (VALUES ('ALCOHOL'), ('DRUG'), ('SPEED'), ('DRINKING')),
pairs AS (
  SELECT keyword, DRVR_ZIP, COUNT(*) AS n_pairs
  FROM crash_units u JOIN kw ON (contains(CONTRIB_FACTR_1_ID, keyword) OR contains(CONTRIB_FACTR_2_ID, keyword)
                                 OR contains(CONTRIB_FACTR_P1_ID, keyword))
  JOIN crash_persons p ON u.CRASH_ID = p.CRASH_ID
  WHERE DRVR_ZIP IS NOT NULL GROUP BY 1, 2)
SELECT keyword, DRVR_ZIP, n_pairs, rnk FROM (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY keyword ORDER BY n_pairs DESC) AS INTEGER) AS rnk FROM pairs)
WHERE rnk <= 5
"""

FACTOR_KEYWORD_UNIT_COUNTS_SQL = """
WITH kw(keyword) AS (VALUES ('ALCOHOL'), ('DRINKING'), ('DRUG'), ('SPEED'), ('FATIGUED'))
SELECT keyword,
  COUNT(*) FILTER (WHERE coalesce(contains(CONTRIB_FACTR_1_ID, keyword), false)
                      OR coalesce(contains(CONTRIB_FACTR_2_ID, keyword), false)
                      OR coalesce(contains(CONTRIB_FACTR_P1_ID, keyword), false)) AS n_units,
  COUNT(*) FILTER (WHERE coalesce(contains(upper(CONTRIB_FACTR_1_ID), keyword), false)
                      OR coalesce(contains(upper(CONTRIB_FACTR_2_ID), keyword), false)
                      OR coalesce(contains(upper(CONTRIB_FACTR_P1_ID), keyword), false)) AS n_units_any_case
FROM kw CROSS JOIN crash_units GROUP BY keyword
"""

CRASHES_WITHOUT_DAMAGE_SQL = """
SELECT CRASH_ID, COUNT(*) AS n_units FROM crash_units u
WHERE NOT EXISTS (SELECT 1 FROM crash_damages d WHERE d.CRASH_ID = u.CRASH_ID)
GROUP BY 1
"""

UNITS_IN_CHARGED_CRASHES_SQL = """
SELECT VEH_MAKE_ID, COUNT(*) AS n_units FROM crash_units
WHERE CRASH_ID IN (SELECT CRASH_ID FROM crash_charges) GROUP BY 1
"""

UNIT_PERSON_PAIR_COUNTS_SQL = """
SELECT u.CRASH_ID, n_units, n_persons, n_units * n_persons AS n_pairs
FROM (SELECT CRASH_ID, COUNT(*) AS n_units FROM crash_units WHERE CRASH_ID IS NOT NULL GROUP BY 1) u
JOIN (SELECT CRASH_ID, COUNT(*) AS n_persons FROM crash_persons WHERE CRASH_ID IS NOT NULL GROUP BY 1) p
  ON u.CRASH_ID = p.CRASH_ID
"""

CHARGES_CREDITED_PER_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, COUNT(*) AS n_units, CAST(SUM(n) AS BIGINT) AS n_offences
FROM crash_units u JOIN (SELECT CRASH_ID, COUNT(*) AS n FROM crash_charges GROUP BY 1) c
  ON u.CRASH_ID = c.CRASH_ID
GROUP BY 1
"""

TOP_FACTOR_PER_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, CONTRIB_FACTR_1_ID, n_units FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n_units DESC, CONTRIB_FACTR_1_ID) AS pos
  FROM (SELECT VEH_BODY_STYL_ID, CONTRIB_FACTR_1_ID, COUNT(*) AS n_units FROM crash_units
        WHERE CONTRIB_FACTR_1_ID IS NOT NULL AND CONTRIB_FACTR_1_ID <> 'NA' GROUP BY 1, 2) g)
WHERE pos = 1
"""

DAMAGE_LEVEL_DISTRIBUTION_SQL = """
SELECT CASE WHEN regexp_matches(substring(VEH_DMAG_SCL_1_ID, 9, 1), '^[0-9]$')
            THEN CAST(substring(VEH_DMAG_SCL_1_ID, 9, 1) AS INTEGER) END AS damage_level,
       COUNT(*) AS n_units
FROM crash_units GROUP BY 1
"""

CASUALTY_SUM_PER_CRASH_SQL = """
SELECT CRASH_ID, CAST(SUM(CAST(TOT_INJRY_CNT AS BIGINT) + DEATH_CNT) AS BIGINT) AS casualties,
       CAST(SUM(coalesce(CAST(TOT_INJRY_CNT AS BIGINT), 0) + coalesce(DEATH_CNT, 0)) AS BIGINT) AS casualties_filled
FROM crash_units WHERE CRASH_ID IS NOT NULL GROUP BY 1
"""

UNITS_PER_CRASH_SQL = """
SELECT k AS n_units_in_crash, COUNT(*) AS n_crashes
FROM (SELECT CRASH_ID, COUNT(DISTINCT UNIT_NBR) AS k FROM crash_units WHERE CRASH_ID IS NOT NULL GROUP BY 1)
GROUP BY 1
"""

MODEL_YEAR_DEATHS_SQL = """
SELECT model_year, COUNT(*) AS n_units, CAST(SUM(coalesce(DEATH_CNT, 0)) AS BIGINT) AS deaths FROM (
  SELECT CASE WHEN regexp_matches(trim(VEH_MOD_YEAR, ' '), '^[0-9]{4}$')
               AND CAST(trim(VEH_MOD_YEAR, ' ') AS INTEGER) BETWEEN 1900 AND 2021
              THEN CAST(trim(VEH_MOD_YEAR, ' ') AS INTEGER) END AS model_year, DEATH_CNT
  FROM crash_units)
GROUP BY 1
"""

INSURED_SHARE_BY_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, COUNT(*) AS n_units,
  COUNT(*) FILTER (WHERE contains(upper(FIN_RESP_TYPE_ID), 'INSURANCE')) AS n_insured,
  CAST(COUNT(*) FILTER (WHERE contains(upper(FIN_RESP_TYPE_ID), 'INSURANCE')) AS DOUBLE) / COUNT(*) AS insured_share
FROM crash_units GROUP BY 1
"""

HIT_AND_RUN_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, COUNT(*) AS n_units, COUNT(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS n_hit_and_run,
       CAST(COUNT(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS DOUBLE) / COUNT(*) AS hnr_share
FROM crash_units GROUP BY 1
"""

HELMET_USE_MOTORCYCLISTS_SQL = """
SELECT PRSN_HELMET_ID, COUNT(*) AS n_riders, COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS n_killed
FROM (SELECT DISTINCT * FROM crash_persons) p
WHERE EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
              AND contains(u.VEH_BODY_STYL_ID, 'MOTORCYCLE'))
GROUP BY 1
"""
