"""Analyses of the primary persons of units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import is_killed, lenient_int, trimmed_upper
from roadlens.sources import read_table


def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crash_persons")


def _n() -> F.Column:
    return F.count(F.lit(1))


def _killed_count() -> F.Column:
    return F.count(F.when(is_killed(), 1))


def person_age(col: str = "PRSN_AGE") -> F.Column:
    """Age read leniently: one to three digits after trimming spaces, value 1 to 110, else NULL."""
    return lenient_int(col, "{1,3}", 1, 110)


def fatal_crashes_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recorded gender value, killed person rows and their distinct crashes."""
    killed = _persons(spark, data_dir).where(F.col("PRSN_INJRY_SEV_ID") == "KILLED")
    return killed.groupBy("PRSN_GNDR_ID").agg(
        _n().alias("n_killed"), F.count_distinct("CRASH_ID").alias("n_crashes")
    )


def license_state_counts_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows per licence state within each gender, with the state's dense rank there."""
    counts = _persons(spark, data_dir).groupBy("PRSN_GNDR_ID", "DRVR_LIC_STATE_ID").agg(
        _n().alias("n_persons")
    )
    w = Window.partitionBy("PRSN_GNDR_ID").orderBy(F.desc("n_persons"))
    return counts.withColumn("rnk", F.dense_rank().over(w).cast("int"))


def crash_person_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crash, distinct persons, killed persons and unlicensed persons.

    Persons are first reduced to one row per (crash, unit, person) with two flags (partial
    aggregation absorbs repeated rows), then counted per crash.
    """
    persons = _persons(spark, data_dir).where(F.col("CRASH_ID").isNotNull())
    per_person = persons.groupBy("CRASH_ID", "UNIT_NBR", "PRSN_NBR").agg(
        F.max(is_killed().cast("int")).alias("k"),
        F.max(F.coalesce(F.col("DRVR_LIC_TYPE_ID") == "UNLICENSED", F.lit(False)).cast("int")).alias("u"),
    )
    return per_person.groupBy("CRASH_ID").agg(
        _n().alias("n_persons"),
        F.sum("k").cast("long").alias("n_killed"),
        F.sum("u").cast("long").alias("n_unlicensed"),
    )


def killed_by_restraint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows and killed persons per restraint used, with the share killed."""
    out = _persons(spark, data_dir).groupBy("PRSN_REST_ID").agg(
        _n().alias("n_persons"), _killed_count().alias("n_killed")
    )
    return out.withColumn("killed_rate", F.col("n_killed").cast("double") / F.col("n_persons"))


def airbag_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross count of airbag deployment against injury severity."""
    return _persons(spark, data_dir).groupBy("PRSN_AIRBAG_ID", "PRSN_INJRY_SEV_ID").agg(
        _n().alias("n_persons")
    )


def age_band_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows and killed persons per ten-year age band, ages read leniently from text."""
    band = (F.floor(person_age() / F.lit(10)) * F.lit(10)).cast("int")
    out = _persons(spark, data_dir).groupBy(band.alias("age_band")).agg(
        _n().alias("n_persons"), _killed_count().alias("n_killed")
    )
    return out.withColumn("killed_rate", F.col("n_killed").cast("double") / F.col("n_persons"))


def alcohol_positive_by_license_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per licence state, persons with an alcohol result and how many were positive."""
    result = trimmed_upper("PRSN_ALC_RSLT_ID")
    tested = _persons(spark, data_dir).where(result.isin("POSITIVE", "NEGATIVE"))
    return tested.groupBy("DRVR_LIC_STATE_ID").agg(
        _n().alias("n_tested"), F.count(F.when(result == "POSITIVE", 1)).alias("n_positive")
    )


def drug_positive_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with a positive drug result per recorded drug category."""
    positive = _persons(spark, data_dir).where(trimmed_upper("PRSN_DRG_RSLT_ID") == "POSITIVE")
    return positive.groupBy("DRVR_DRG_CAT_1_ID").agg(
        _n().alias("n_persons"), _killed_count().alias("n_killed")
    )


def unlicensed_driver_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes with an unlicensed person, and how many of them carry a licence-related charge."""
    crashes = (
        _persons(spark, data_dir)
        .where(F.col("CRASH_ID").isNotNull() & (F.col("DRVR_LIC_TYPE_ID") == "UNLICENSED"))
        .select("CRASH_ID")
        .distinct()
    )
    charged = (
        read_table(spark, data_dir, "crash_charges")
        .where(F.col("CHARGE").contains("LICENSE"))
        .select("CRASH_ID")
        .distinct()
        .withColumn("_c", F.lit(1))
    )
    return crashes.join(charged, "CRASH_ID", "left").agg(
        _n().alias("n_crashes"), F.count("_c").alias("n_charged")
    )


def killed_by_restraint_and_airbag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows, killed persons and killed share per (restraint, airbag) pair."""
    out = _persons(spark, data_dir).groupBy("PRSN_REST_ID", "PRSN_AIRBAG_ID").agg(
        _n().alias("n_persons"), _killed_count().alias("n_killed")
    )
    return out.withColumn("killed_rate", F.col("n_killed").cast("double") / F.col("n_persons"))


def charges_per_person_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ten-year age band: distinct persons, their charges and charges per person.

    A person is a distinct (crash, unit, person) key of crash_persons, aged by the smallest
    lenient age reading among its rows. Charges attach to persons on the full key; both sides are reduced to one row per key before the join, so the join is one-to-one.
    Charges whose person is not in crash_persons are not counted.
    """
    key = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
    people = (
        _persons(spark, data_dir)
        .where(F.col("CRASH_ID").isNotNull())
        .groupBy(*key)
        .agg(F.min(person_age()).alias("age"))
    )
    charged = (
        read_table(spark, data_dir, "crash_charges")
        .where(F.col("CRASH_ID").isNotNull())
        .groupBy(*key)
        .agg(_n().alias("_c"))
    )
    band = (F.floor(F.col("age") / F.lit(10)) * F.lit(10)).cast("int")
    out = people.join(charged, key, "left").groupBy(band.alias("age_band")).agg(
        _n().alias("n_persons"), F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_charges")
    )
    return out.withColumn("charges_per_person", F.col("n_charges").cast("double") / F.col("n_persons"))


BELTED = "SHOULDER & LAP BELT"


def restraint_death_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of death by restraint used, relative to belted persons in the same crashes.

    Comparing within crashes cancels out how violent they were; the Mantel-Haenszel ratio weighs each
    crash by the persons it has on both sides. Persons are counted per crash and restraint first, so a
    crash brings one row per restraint to the comparison.
    """
    persons = _persons(spark, data_dir).where(F.col("CRASH_ID").isNotNull()).distinct()
    counts = persons.groupBy("CRASH_ID", "PRSN_REST_ID").agg(_n().alias("n1"), _killed_count().alias("x1"))
    belted = F.col("PRSN_REST_ID").eqNullSafe(BELTED)
    crash = Window.partitionBy("CRASH_ID")
    compared = counts.select(
        "*",
        F.sum(F.when(belted, F.col("n1"))).over(crash).alias("n0"),
        F.sum(F.when(belted, F.col("x1"))).over(crash).alias("x0"),
    ).where(~belted & F.col("n0").isNotNull())
    n0, n1, x0, x1 = (F.col(c) for c in ("n0", "n1", "x0", "x1"))
    return compared.groupBy("PRSN_REST_ID").agg(
        _n().alias("n_crashes"),
        F.sum("n1").alias("n_persons"),
        F.sum("x1").alias("n_killed"),
        F.sum("n0").alias("n_belted"),
        F.sum("x0").alias("n_belted_killed"),
        F.try_divide(F.sum(x1 * n0 / (n0 + n1)), F.sum(x0 * n1 / (n0 + n1))).alias("risk_ratio"),
    )


# DuckDB SQL of the same results -----------------------------------------------------------------

_AGE_SQL = """CASE WHEN regexp_matches(trim(PRSN_AGE, ' '), '^[0-9]{1,3}$')
               AND CAST(trim(PRSN_AGE, ' ') AS INTEGER) BETWEEN 1 AND 110
              THEN CAST(trim(PRSN_AGE, ' ') AS INTEGER) END"""

FATAL_CRASHES_BY_GENDER_SQL = """
SELECT PRSN_GNDR_ID, COUNT(*) AS n_killed, COUNT(DISTINCT CRASH_ID) AS n_crashes
FROM crash_persons WHERE PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY 1
"""

LICENSE_STATE_COUNTS_BY_GENDER_SQL = """
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY PRSN_GNDR_ID ORDER BY n_persons DESC) AS INTEGER) AS rnk
FROM (SELECT PRSN_GNDR_ID, DRVR_LIC_STATE_ID, COUNT(*) AS n_persons FROM crash_persons GROUP BY 1, 2)
"""

CRASH_PERSON_SUMMARY_SQL = """
SELECT CRASH_ID, COUNT(*) AS n_persons, CAST(SUM(k) AS BIGINT) AS n_killed, CAST(SUM(u) AS BIGINT) AS n_unlicensed
FROM (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR,
             MAX(CASE WHEN PRSN_INJRY_SEV_ID = 'KILLED' THEN 1 ELSE 0 END) AS k,
             MAX(CASE WHEN DRVR_LIC_TYPE_ID = 'UNLICENSED' THEN 1 ELSE 0 END) AS u
      FROM crash_persons WHERE CRASH_ID IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY 1
"""

KILLED_BY_RESTRAINT_SQL = """
SELECT PRSN_REST_ID, COUNT(*) AS n_persons, COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS n_killed,
       CAST(COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS DOUBLE) / COUNT(*) AS killed_rate
FROM crash_persons GROUP BY 1
"""

AIRBAG_BY_SEVERITY_SQL = """
SELECT PRSN_AIRBAG_ID, PRSN_INJRY_SEV_ID, COUNT(*) AS n_persons FROM crash_persons GROUP BY 1, 2
"""

AGE_BAND_SEVERITY_SQL = f"""
SELECT CAST(10 * floor(age / 10) AS INTEGER) AS age_band, COUNT(*) AS n_persons,
       COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS n_killed,
       CAST(COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS DOUBLE) / COUNT(*) AS killed_rate
FROM (SELECT {_AGE_SQL} AS age, PRSN_INJRY_SEV_ID FROM crash_persons) GROUP BY 1
"""

ALCOHOL_POSITIVE_BY_LICENSE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, COUNT(*) AS n_tested,
       COUNT(*) FILTER (WHERE upper(trim(PRSN_ALC_RSLT_ID, ' ')) = 'POSITIVE') AS n_positive
FROM crash_persons WHERE upper(trim(PRSN_ALC_RSLT_ID, ' ')) IN ('POSITIVE', 'NEGATIVE') GROUP BY 1
"""

DRUG_POSITIVE_DRIVERS_SQL = """
SELECT DRVR_DRG_CAT_1_ID, COUNT(*) AS n_persons, COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS n_killed
FROM crash_persons WHERE upper(trim(PRSN_DRG_RSLT_ID, ' ')) = 'POSITIVE' GROUP BY 1
"""

UNLICENSED_DRIVER_CRASHES_SQL = """
SELECT COUNT(*) AS n_crashes,
       COUNT(*) FILTER (WHERE CRASH_ID IN (SELECT CRASH_ID FROM crash_charges WHERE contains(CHARGE, 'LICENSE'))) AS n_charged
FROM (SELECT DISTINCT CRASH_ID FROM crash_persons WHERE CRASH_ID IS NOT NULL AND DRVR_LIC_TYPE_ID = 'UNLICENSED')
"""

KILLED_BY_RESTRAINT_AND_AIRBAG_SQL = """
SELECT PRSN_REST_ID, PRSN_AIRBAG_ID, COUNT(*) AS n_persons,
       COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS n_killed,
       CAST(COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS DOUBLE) / COUNT(*) AS killed_rate
FROM crash_persons GROUP BY 1, 2
"""

CHARGES_PER_PERSON_BY_AGE_BAND_SQL = f"""
WITH people AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, MIN({_AGE_SQL}) AS age
  FROM crash_persons WHERE CRASH_ID IS NOT NULL GROUP BY 1, 2, 3),
charged AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, COUNT(*) AS c FROM crash_charges WHERE CRASH_ID IS NOT NULL GROUP BY 1, 2, 3)
SELECT CAST(10 * floor(age / 10) AS INTEGER) AS age_band, COUNT(*) AS n_persons,
       CAST(coalesce(SUM(c), 0) AS BIGINT) AS n_charges,
       CAST(coalesce(SUM(c), 0) AS DOUBLE) / COUNT(*) AS charges_per_person
FROM people LEFT JOIN charged USING (CRASH_ID, UNIT_NBR, PRSN_NBR)
GROUP BY 1
"""

RESTRAINT_DEATH_RISK_SQL = f"""
WITH c AS (SELECT CRASH_ID, PRSN_REST_ID, COUNT(*) AS n, COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS x
           FROM (SELECT DISTINCT * FROM crash_persons WHERE CRASH_ID IS NOT NULL) GROUP BY 1, 2)
SELECT o.PRSN_REST_ID, COUNT(*) AS n_crashes, CAST(SUM(o.n) AS BIGINT) AS n_persons, CAST(SUM(o.x) AS BIGINT) AS n_killed,
       CAST(SUM(b.n) AS BIGINT) AS n_belted, CAST(SUM(b.x) AS BIGINT) AS n_belted_killed,
       SUM(o.x * b.n / (b.n + o.n)) / nullif(SUM(b.x * o.n / (b.n + o.n)), 0) AS risk_ratio
FROM c o JOIN c b ON o.CRASH_ID = b.CRASH_ID AND b.PRSN_REST_ID = '{BELTED}'
WHERE o.PRSN_REST_ID IS DISTINCT FROM '{BELTED}' GROUP BY 1
"""
