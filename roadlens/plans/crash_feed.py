"""Analyses of the crash report feed.

The feed holds every delivery of every crash report: amendments are later rows of the same
crash and some rows are exact redeliveries. Each analysis first reduces the feed to one current
version per crash (the delivery received last) together with the first receipt time, then
aggregates. Calendar fields are read in UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import is_killed, lenient_int, utc_date, utc_hour, utc_weekday
from roadlens.operators.quantiles import nearest_rank_select
from roadlens.operators.versions import latest_versions
from roadlens.sources import read_table

LATE_HOURS = 720.0
_MICROS_PER_HOUR = 3_600_000_000


def current_crashes(crashes: DataFrame) -> DataFrame:
    """One row per crash: its latest delivery, plus ``first_received`` over all deliveries."""
    return latest_versions(crashes, "CRASH_ID", "RPT_RECEIVED_TS", first_col="first_received")


def with_delay(current: DataFrame) -> DataFrame:
    """Adds ``delay_us`` and ``delay_hours``: first receipt minus the current crash time."""
    delay_us = F.unix_micros("first_received") - F.unix_micros("CRASH_DATE")
    return current.withColumn("delay_us", delay_us).withColumn(
        "delay_hours", F.col("delay_us").cast("double") / F.lit(float(_MICROS_PER_HOUR))
    )


def crashes_by_month_of(crashes: DataFrame) -> DataFrame:
    cur = current_crashes(crashes)
    day = utc_date("CRASH_DATE")
    month = F.concat(
        F.year(day).cast("string"), F.lit("-"), F.lpad(F.month(day).cast("string"), 2, "0")
    )
    return cur.groupBy(month.alias("crash_month")).agg(
        F.count(F.lit(1)).alias("n_crashes"),
        F.count(F.when(is_killed("CRASH_SEV_ID"), 1)).alias("n_fatal"),
    )


def crashes_by_county_severity_of(crashes: DataFrame) -> DataFrame:
    cur = current_crashes(crashes)
    return cur.groupBy("CNTY_NAME", "CRASH_SEV_ID").agg(F.count(F.lit(1)).alias("n_crashes"))


def late_reported_of(crashes: DataFrame, late_hours: float = LATE_HOURS) -> DataFrame:
    cur = with_delay(current_crashes(crashes))
    return cur.where(F.col("delay_hours") > late_hours).select(
        "CRASH_ID", "CRASH_DATE", "first_received", "delay_hours"
    )


def report_delay_percentiles_of(crashes: DataFrame) -> DataFrame:
    cur = with_delay(current_crashes(crashes)).select(
        F.year(utc_date("CRASH_DATE")).alias("crash_year"), "delay_us"
    )
    picked = nearest_rank_select(
        cur,
        ["crash_year"],
        "delay_us",
        {"p50_hours": (50, 100), "p90_hours": (90, 100), "p99_hours": (99, 100)},
    )
    hours = F.col("delay_us").cast("double") / F.lit(float(_MICROS_PER_HOUR))
    return picked.groupBy("crash_year", "n").agg(
        *[
            F.first(F.when(F.col("_name") == name, hours), ignorenulls=True).alias(name)
            for name in ("p50_hours", "p90_hours", "p99_hours")
        ]
    ).select(
        F.col("crash_year").cast("int"),
        F.col("n").alias("n_crashes"),
        "p50_hours",
        "p90_hours",
        "p99_hours",
    )


def agency_late_share_of(crashes: DataFrame, late_hours: float = LATE_HOURS) -> DataFrame:
    cur = with_delay(current_crashes(crashes))
    out = cur.groupBy("RPT_AGENCY_NAME").agg(
        F.count(F.lit(1)).alias("n_crashes"),
        F.count(F.when(F.col("delay_hours") > late_hours, 1)).alias("n_late"),
    )
    return out.withColumn("late_share", F.col("n_late").cast("double") / F.col("n_crashes"))


def fatal_crash_grid_of(crashes: DataFrame) -> DataFrame:
    cur = current_crashes(crashes).where(
        is_killed("CRASH_SEV_ID") & F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
    )
    return cur.groupBy(
        F.floor(F.col("LATITUDE") * F.lit(10.0)).cast("int").alias("lat_cell"),
        F.floor(F.col("LONGITUDE") * F.lit(10.0)).cast("int").alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("n_crashes"))


def crash_day_hour_profile_of(crashes: DataFrame) -> DataFrame:
    cur = current_crashes(crashes)
    return cur.groupBy(
        utc_weekday("CRASH_DATE").alias("weekday"), utc_hour("CRASH_DATE").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("n_crashes"),
        F.count(F.when(is_killed("CRASH_SEV_ID"), 1)).alias("n_fatal"),
    )


def severity_by_speed_limit_of(crashes: DataFrame) -> DataFrame:
    """Crashes and fatal crashes per posted speed limit; NULL, 0 and negatives mean unknown."""
    cur = current_crashes(crashes)
    limit = F.when(F.col("CRASH_SPEED_LIMIT") > 0, F.col("CRASH_SPEED_LIMIT"))
    return _fatal_share(cur.groupBy(limit.alias("speed_limit")))


def county_fatality_rate_of(crashes: DataFrame) -> DataFrame:
    """Crashes, fatal crashes and the fatal share per county."""
    return _fatal_share(current_crashes(crashes).groupBy("CNTY_NAME"))


def _fatal_share(grouped) -> DataFrame:
    out = grouped.agg(
        F.count(F.lit(1)).alias("n_crashes"),
        F.count(F.when(is_killed("CRASH_SEV_ID"), 1)).alias("n_fatal"),
    )
    return out.withColumn("fatal_share", F.col("n_fatal").cast("double") / F.col("n_crashes"))


# Jobs over a data directory -------------------------------------------------------------------


def _crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crashes")


def latest_crash_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current crash table: one row per crash, its most recently received delivery."""
    return latest_versions(_crashes(spark, data_dir), "CRASH_ID", "RPT_RECEIVED_TS")


def crashes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes and fatal crashes per UTC calendar month of the current crash time."""
    return crashes_by_month_of(_crashes(spark, data_dir))


def crashes_by_county_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per county and current severity, each crash once."""
    return crashes_by_county_severity_of(_crashes(spark, data_dir))


def late_reported_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes first reported more than thirty days after they happened."""
    return late_reported_of(_crashes(spark, data_dir))


def report_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of report delay per crash year."""
    return report_delay_percentiles_of(_crashes(spark, data_dir))


def agency_late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting agency, its crashes and the share first reported more than 30 days late."""
    return agency_late_share_of(_crashes(spark, data_dir))


def fatal_crash_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatal crashes per tenth-of-a-degree grid cell."""
    return fatal_crash_grid_of(_crashes(spark, data_dir))


def crash_day_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes and fatal crashes by UTC day of week and hour of day."""
    return crash_day_hour_profile_of(_crashes(spark, data_dir))


def crash_severity_by_speed_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes, fatal crashes and fatal share per posted speed limit (unknown limits as NULL)."""
    return severity_by_speed_limit_of(_crashes(spark, data_dir))


def county_fatality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes, fatal crashes and fatal share per county, each crash by its current version."""
    return county_fatality_rate_of(_crashes(spark, data_dir))


def body_style_fatal_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per body style, the crashes its units were in and how many of them are currently fatal.

    Units are reduced to distinct (crash, body style) pairs before the join with the current
    crash versions, so a crash counts once per style however many such units it has; units of
    crashes missing from the feed are left out.
    """
    styles = (
        read_table(spark, data_dir, "crash_units")
        .where(F.col("CRASH_ID").isNotNull())
        .select("CRASH_ID", "VEH_BODY_STYL_ID")
        .distinct()
    )
    fatal = current_crashes(_crashes(spark, data_dir)).select(
        "CRASH_ID", is_killed("CRASH_SEV_ID").cast("int").alias("_fatal")
    )
    return _fatal_share_from_flag(styles.join(fatal, "CRASH_ID").groupBy("VEH_BODY_STYL_ID"))


def fatal_share_by_hour_and_speed_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes, fatal crashes and fatal share per (UTC hour, posted speed limit).

    Speed limits of NULL, 0 or below are unknown and grouped as NULL.
    """
    cur = current_crashes(_crashes(spark, data_dir))
    limit = F.when(F.col("CRASH_SPEED_LIMIT") > 0, F.col("CRASH_SPEED_LIMIT"))
    return _fatal_share(cur.groupBy(utc_hour("CRASH_DATE").alias("hour"), limit.alias("speed_limit")))


def fatal_crashes_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes, fatal crashes and fatal share per city of the current version.

    City text is exact, so NULL, ``NA`` and ``Unincorporated`` stay separate groups.
    """
    return _fatal_share(current_crashes(_crashes(spark, data_dir)).groupBy("CITY_NAME"))


def fatal_units_by_vehicle_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows and units of currently fatal crashes per vehicle age in years.

    Vehicle age is the UTC year of the crash's current time minus the unit's model year, read
    leniently (four digits, 1900 to 2021, else NULL, and then the age is NULL). Units are
    counted per (crash, model year) before the join with the current crash versions, so the
    join carries one row per crash and model year; units of crashes missing from the feed are
    left out.
    """
    per_crash = (
        read_table(spark, data_dir, "crash_units")
        .where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID", lenient_int("VEH_MOD_YEAR", "{4}", 1900, 2021).alias("_year"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    crashes = current_crashes(_crashes(spark, data_dir)).select(
        "CRASH_ID",
        F.year(utc_date("CRASH_DATE")).alias("_crash_year"),
        is_killed("CRASH_SEV_ID").alias("_fatal"),
    )
    joined = per_crash.join(crashes, "CRASH_ID")
    out = joined.groupBy((F.col("_crash_year") - F.col("_year")).cast("int").alias("vehicle_age")).agg(
        F.sum("_n").cast("long").alias("n_units"),
        F.coalesce(F.sum(F.when(F.col("_fatal"), F.col("_n"))), F.lit(0)).cast("long").alias("n_fatal_units"),
    )
    return out.withColumn("fatal_share", F.col("n_fatal_units").cast("double") / F.col("n_units"))


ALERT_WEEKS = 52


def county_crash_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a county had far more crashes than in the 52 weeks before.

    A week stands out with at least five crashes and more than three standard deviations above
    the mean. The comparison is in whole numbers, so it has no rounding. Weeks run from Monday,
    UTC; the first 52 weeks of the feed have too little history to be judged.
    """
    current = current_crashes(read_table(spark, data_dir, "crashes"))
    # 1970-01-01 was a Thursday, three days after a Monday.
    week = F.floor((F.unix_date(utc_date("CRASH_DATE")) + 3) / 7)
    weekly = current.groupBy("CNTY_NAME", week.alias("week")).agg(F.count("*").alias("n_crashes"))
    before = Window.partitionBy("CNTY_NAME").orderBy("week").rangeBetween(-ALERT_WEEKS, -1)
    n = F.col("n_crashes")
    judged = weekly.withColumns(
        {"s": F.coalesce(F.sum(n).over(before), F.lit(0)), "q": F.coalesce(F.sum(n * n).over(before), F.lit(0))}
    ).where(F.col("week") >= weekly.agg(F.min("week")).scalar() + ALERT_WEEKS)
    excess = ALERT_WEEKS * n - F.col("s")
    far = (excess > 0) & (excess * excess > 9 * (ALERT_WEEKS * F.col("q") - F.col("s") * F.col("s")))
    return judged.where((n >= 5) & far).select(
        "CNTY_NAME",
        F.date_from_unix_date((F.col("week") * 7 - 3).cast("int")).alias("week_start"),
        "n_crashes",
        (F.col("s") / ALERT_WEEKS).alias("expected"),
    )


def _fatal_share_from_flag(grouped) -> DataFrame:
    out = grouped.agg(F.count(F.lit(1)).alias("n_crashes"), F.sum("_fatal").cast("long").alias("n_fatal"))
    return out.withColumn("fatal_share", F.col("n_fatal").cast("double") / F.col("n_crashes"))


# DuckDB SQL of the same results -----------------------------------------------------------------

_CURRENT_SQL = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY RPT_RECEIVED_TS DESC) AS rn
    FROM crashes) WHERE rn = 1),
firsts AS (SELECT CRASH_ID, MIN(RPT_RECEIVED_TS) AS first_received FROM crashes GROUP BY 1),
state AS (
  SELECT cur.*, firsts.first_received,
         (epoch_us(firsts.first_received) - epoch_us(cur.CRASH_DATE)) / 3600000000.0 AS delay_hours,
         epoch_us(firsts.first_received) - epoch_us(cur.CRASH_DATE) AS delay_us,
         DATE '1970-01-01' + CAST(floor(epoch_us(cur.CRASH_DATE) / 86400000000) AS INTEGER) AS crash_day
  FROM cur JOIN firsts USING (CRASH_ID))
"""

LATEST_CRASH_VERSIONS_SQL = """
SELECT CRASH_ID, CRASH_DATE, RPT_RECEIVED_TS, CRASH_SEV_ID, CNTY_NAME, CITY_NAME, RPT_AGENCY_NAME,
       CRASH_SPEED_LIMIT, LATITUDE, LONGITUDE
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY RPT_RECEIVED_TS DESC) AS rn
      FROM crashes) WHERE rn = 1
"""

CRASHES_BY_MONTH_SQL = f"""
WITH {_CURRENT_SQL}
SELECT strftime(crash_day, '%Y-%m') AS crash_month, COUNT(*) AS n_crashes,
       COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS n_fatal
FROM state GROUP BY 1
"""

CRASHES_BY_COUNTY_SEVERITY_SQL = f"""
WITH {_CURRENT_SQL}
SELECT CNTY_NAME, CRASH_SEV_ID, COUNT(*) AS n_crashes FROM state GROUP BY 1, 2
"""

LATE_REPORTED_CRASHES_SQL = f"""
WITH {_CURRENT_SQL}
SELECT CRASH_ID, CRASH_DATE, first_received, delay_hours FROM state WHERE delay_hours > 720
"""

REPORT_DELAY_PERCENTILES_SQL = f"""
WITH {_CURRENT_SQL},
ranked AS (
  SELECT CAST(year(crash_day) AS INTEGER) AS crash_year, delay_hours,
         ROW_NUMBER() OVER (PARTITION BY year(crash_day) ORDER BY delay_us) AS pos,
         COUNT(*) OVER (PARTITION BY year(crash_day)) AS n
  FROM state)
SELECT crash_year, n AS n_crashes,
       MIN(delay_hours) FILTER (WHERE pos >= (n * 50 + 99) // 100) AS p50_hours,
       MIN(delay_hours) FILTER (WHERE pos >= (n * 90 + 99) // 100) AS p90_hours,
       MIN(delay_hours) FILTER (WHERE pos >= (n * 99 + 99) // 100) AS p99_hours
FROM ranked GROUP BY crash_year, n
"""

AGENCY_LATE_SHARE_SQL = f"""
WITH {_CURRENT_SQL}
SELECT RPT_AGENCY_NAME, COUNT(*) AS n_crashes, COUNT(*) FILTER (WHERE delay_hours > 720) AS n_late,
       CAST(COUNT(*) FILTER (WHERE delay_hours > 720) AS DOUBLE) / COUNT(*) AS late_share
FROM state GROUP BY 1
"""

FATAL_CRASH_GRID_SQL = f"""
WITH {_CURRENT_SQL}
SELECT CAST(floor(LATITUDE * 10) AS INTEGER) AS lat_cell, CAST(floor(LONGITUDE * 10) AS INTEGER) AS lon_cell,
       COUNT(*) AS n_crashes
FROM state WHERE CRASH_SEV_ID = 'KILLED' AND LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL
GROUP BY 1, 2
"""

CRASH_DAY_HOUR_PROFILE_SQL = f"""
WITH {_CURRENT_SQL}
SELECT CAST(isodow(crash_day) AS INTEGER) AS weekday,
       CAST((epoch_us(CRASH_DATE) // 3600000000) % 24 AS INTEGER) AS hour,
       COUNT(*) AS n_crashes, COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS n_fatal
FROM state GROUP BY 1, 2
"""

CRASH_SEVERITY_BY_SPEED_LIMIT_SQL = f"""
WITH {_CURRENT_SQL}
SELECT CASE WHEN CRASH_SPEED_LIMIT > 0 THEN CRASH_SPEED_LIMIT END AS speed_limit, COUNT(*) AS n_crashes,
       COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS n_fatal,
       CAST(COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS DOUBLE) / COUNT(*) AS fatal_share
FROM state GROUP BY 1
"""

COUNTY_FATALITY_RATE_SQL = f"""
WITH {_CURRENT_SQL}
SELECT CNTY_NAME, COUNT(*) AS n_crashes, COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS n_fatal,
       CAST(COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS DOUBLE) / COUNT(*) AS fatal_share
FROM state GROUP BY 1
"""

BODY_STYLE_FATAL_CRASHES_SQL = f"""
WITH {_CURRENT_SQL},
styles AS (SELECT DISTINCT CRASH_ID, VEH_BODY_STYL_ID FROM crash_units WHERE CRASH_ID IS NOT NULL)
SELECT VEH_BODY_STYL_ID, COUNT(*) AS n_crashes, COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS n_fatal,
       CAST(COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS DOUBLE) / COUNT(*) AS fatal_share
FROM styles JOIN state USING (CRASH_ID) GROUP BY 1
"""

FATAL_UNITS_BY_VEHICLE_AGE_SQL = f"""
WITH {_CURRENT_SQL},
units AS (
  SELECT CRASH_ID,
         CASE WHEN regexp_matches(trim(VEH_MOD_YEAR, ' '), '^[0-9]{{4}}$')
               AND CAST(trim(VEH_MOD_YEAR, ' ') AS INTEGER) BETWEEN 1900 AND 2021
              THEN CAST(trim(VEH_MOD_YEAR, ' ') AS INTEGER) END AS model_year
  FROM crash_units WHERE CRASH_ID IS NOT NULL)
SELECT CAST(year(crash_day) - model_year AS INTEGER) AS vehicle_age, COUNT(*) AS n_units,
       COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS n_fatal_units,
       CAST(COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS DOUBLE) / COUNT(*) AS fatal_share
FROM units JOIN state USING (CRASH_ID) GROUP BY 1
"""

FATAL_CRASHES_BY_CITY_SQL = f"""
WITH {_CURRENT_SQL}
SELECT CITY_NAME, COUNT(*) AS n_crashes, COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS n_fatal,
       CAST(COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS DOUBLE) / COUNT(*) AS fatal_share
FROM state GROUP BY 1
"""

FATAL_SHARE_BY_HOUR_AND_SPEED_LIMIT_SQL = f"""
WITH {_CURRENT_SQL}
SELECT CAST((epoch_us(CRASH_DATE) // 3600000000) % 24 AS INTEGER) AS hour,
       CASE WHEN CRASH_SPEED_LIMIT > 0 THEN CRASH_SPEED_LIMIT END AS speed_limit,
       COUNT(*) AS n_crashes, COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS n_fatal,
       CAST(COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS DOUBLE) / COUNT(*) AS fatal_share
FROM state GROUP BY 1, 2
"""

COUNTY_CRASH_ALERTS_SQL = """
WITH w AS (
  SELECT c AS CNTY_NAME, CAST(date_trunc('week', d) AS DATE) AS week_start, COUNT(*) AS n FROM (
    SELECT CRASH_ID, arg_max(CRASH_DATE, RPT_RECEIVED_TS) AS d, max_by(struct_pack(c := CNTY_NAME), RPT_RECEIVED_TS).c AS c
    FROM crashes GROUP BY 1) GROUP BY 1, 2),
p AS (SELECT a.CNTY_NAME, a.week_start, a.n, coalesce(SUM(b.n), 0) AS s, coalesce(SUM(b.n * b.n), 0) AS q
      FROM w a LEFT JOIN w b ON a.CNTY_NAME IS NOT DISTINCT FROM b.CNTY_NAME
        AND b.week_start < a.week_start AND b.week_start >= a.week_start - 364 GROUP BY 1, 2, 3)
SELECT CNTY_NAME, week_start, n AS n_crashes, s / 52 AS expected FROM p
WHERE week_start >= (SELECT MIN(week_start) FROM w) + 364 AND n >= 5 AND 52 * n > s
  AND (52 * n - s) * (52 * n - s) > 9 * (52 * q - s * s)
"""
