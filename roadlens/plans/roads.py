"""Crash rates by road: crashes set against the miles driven where they happened.

``crash_roads`` places each crash on a road segment and ``road_traffic`` gives each segment's class,
length and daily vehicles per year. Travel is in hundred million vehicle miles. Crashes are counted
per segment and year before they meet the traffic, so a busy segment costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import is_killed, utc_date
from roadlens.operators import join_per_key
from roadlens.plans.crash_feed import current_crashes
from roadlens.sources import read_table

#: One-sided 95 % quantile of the normal distribution, as used by the critical-rate method.
CRITICAL_QUANTILE = 1.645


def usable_traffic(traffic: DataFrame) -> DataFrame:
    """(ROAD_SEG_ID, TRAFFIC_YEAR, ROAD_CLASS, travel) of segment-years with a length and a count."""
    miles, vehicles, year = F.col("SEG_MILES"), F.col("DAILY_VEHICLES"), F.col("TRAFFIC_YEAR")
    days = F.datediff(F.make_date(year + 1, F.lit(1), F.lit(1)), F.make_date(year, F.lit(1), F.lit(1)))
    usable = (miles > 0) & (miles < float("inf")) & (vehicles > 0)
    return traffic.distinct().where(usable).select(
        "ROAD_SEG_ID", "TRAFFIC_YEAR", "ROAD_CLASS", (miles * vehicles * days / 1e8).alias("travel")
    )


def segment_crashes(crashes: DataFrame, roads: DataFrame) -> DataFrame:
    """Crashes, fatal ones and those on a wet surface, per road segment and UTC year."""
    placed = roads.where(F.col("ROAD_SEG_ID").isNotNull()).select("CRASH_ID", "ROAD_SEG_ID", "SURF_COND_ID").distinct()
    return (
        current_crashes(crashes)
        .join(placed, "CRASH_ID")
        .groupBy("ROAD_SEG_ID", F.year(utc_date("CRASH_DATE")).alias("TRAFFIC_YEAR"))
        .agg(
            F.count("*").alias("n_crashes"),
            F.count(F.when(is_killed("CRASH_SEV_ID"), 1)).alias("n_fatal"),
            F.count(F.when(F.col("SURF_COND_ID") == "WET", 1)).alias("n_wet"),
        )
    )


def exposed_segments(crashes: DataFrame, roads: DataFrame, traffic: DataFrame) -> DataFrame:
    """Usable segment-years with their crashes; those without any count zero."""
    counted = usable_traffic(traffic).join(segment_crashes(crashes, roads), ["ROAD_SEG_ID", "TRAFFIC_YEAR"], "left")
    return counted.fillna(0, ["n_crashes", "n_fatal", "n_wet"])


def _exposed(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposed_segments(*(read_table(spark, data_dir, t) for t in ("crashes", "crash_roads", "road_traffic")))


def crash_rate_by_road_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes and fatal crashes per hundred million vehicle miles, by road class and year."""
    totals = _exposed(spark, data_dir).groupBy("ROAD_CLASS", "TRAFFIC_YEAR").agg(
        *(F.sum(c).alias(c) for c in ("travel", "n_crashes", "n_fatal"))
    )
    return totals.withColumns(
        {"crash_rate": F.col("n_crashes") / F.col("travel"), "fatal_rate": F.col("n_fatal") / F.col("travel")}
    )


def high_crash_road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments whose crash rate is significantly above that of their road class.

    The critical-rate method: a segment stands out if its rate exceeds the class rate by more than
    chance explains for the travel it has. A segment belongs to the class of its latest year.
    """
    segments = (
        _exposed(spark, data_dir)
        .where(F.col("ROAD_CLASS").isNotNull())
        .groupBy("ROAD_SEG_ID")
        .agg(
            F.max_by("ROAD_CLASS", "TRAFFIC_YEAR").alias("ROAD_CLASS"),
            *(F.sum(c).alias(c) for c in ("n_crashes", "n_wet", "travel")),
        )
    )
    classes = segments.groupBy("ROAD_CLASS").agg((F.sum("n_crashes") / F.sum("travel")).alias("class_rate"))
    travel, class_rate = F.col("travel"), F.col("class_rate")
    critical = class_rate + CRITICAL_QUANTILE * F.sqrt(class_rate / travel) + 1 / (2 * travel)
    rated = join_per_key(segments, classes, "ROAD_CLASS").withColumns(
        {"crash_rate": F.col("n_crashes") / travel, "critical_rate": critical}
    )
    return rated.where(F.col("crash_rate") > F.col("critical_rate")).select(
        "ROAD_SEG_ID", "ROAD_CLASS", "n_crashes", "n_wet", "travel", "crash_rate", "critical_rate"
    )


def county_rain(rain: DataFrame) -> DataFrame:
    """(CNTY_NAME, crash_month, rainy_share): share of rainy ones among a county's measured gauge days."""
    inches = F.col("RAIN_IN")
    measured = rain.distinct().where((inches >= 0) & (inches < float("inf")))
    return measured.groupBy("CNTY_NAME", F.date_format("RAIN_DATE", "yyyy-MM").alias("crash_month")).agg(
        F.avg((inches > 0).cast("int")).alias("rainy_share")
    )


def wet_crashes(crashes: DataFrame, roads: DataFrame, traffic: DataFrame, rain: DataFrame) -> DataFrame:
    """Per road class and month, the share of crashes on wet roads beside that of rainy days at their places.

    Crashes are counted per segment, county and month before they meet traffic and rain, so neither a
    busy road nor a large county gathers its crashes in one task.
    """
    surface = F.col("SURF_COND_ID")
    placed = roads.where(~surface.isin("NA", "UNKNOWN")).select("CRASH_ID", "ROAD_SEG_ID", "SURF_COND_ID").distinct()
    day = utc_date("CRASH_DATE")
    counts = (
        current_crashes(crashes)
        .join(placed, "CRASH_ID")
        .groupBy("ROAD_SEG_ID", "CNTY_NAME", F.year(day).alias("TRAFFIC_YEAR"), F.date_format(day, "yyyy-MM").alias("crash_month"))
        .agg(F.count("*").alias("n"), F.count(F.when(surface == "WET", 1)).alias("wet"))
    )
    classes = traffic.select("ROAD_SEG_ID", "TRAFFIC_YEAR", "ROAD_CLASS").distinct()
    by_county = (
        counts.join(classes, ["ROAD_SEG_ID", "TRAFFIC_YEAR"])
        .groupBy("ROAD_CLASS", "crash_month", "CNTY_NAME")
        .agg(F.sum("n").alias("n"), F.sum("wet").alias("wet"))
    )
    totals = by_county.join(county_rain(rain), ["CNTY_NAME", "crash_month"]).groupBy("ROAD_CLASS", "crash_month").agg(
        F.sum("n").alias("n_crashes"), F.sum("wet").alias("n_wet"), F.sum(F.col("n") * F.col("rainy_share")).alias("rainy")
    )
    return totals.select(
        "ROAD_CLASS",
        "crash_month",
        "n_crashes",
        "n_wet",
        (F.col("n_wet") / F.col("n_crashes")).alias("wet_crash_share"),
        (F.col("rainy") / F.col("n_crashes")).alias("rainy_day_share"),
    )


def wet_road_crash_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether crashes happen on wet roads more often than it rains, by road class and month."""
    return wet_crashes(*(read_table(spark, data_dir, t) for t in ("crashes", "crash_roads", "road_traffic", "daily_rain")))


# DuckDB SQL of the same results -----------------------------------------------------------------

_EXPOSED_SQL = """
WITH cur AS (SELECT CRASH_ID, arg_max(CRASH_DATE, RPT_RECEIVED_TS) AS d, arg_max(coalesce(CRASH_SEV_ID, ''), RPT_RECEIVED_TS) AS s
             FROM crashes GROUP BY 1),
t AS (SELECT *, SEG_MILES * DAILY_VEHICLES * (CASE WHEN TRAFFIC_YEAR % 4 = 0 THEN 366 ELSE 365 END) / 1e8 AS travel
      FROM (SELECT DISTINCT * FROM road_traffic) WHERE SEG_MILES > 0 AND isfinite(SEG_MILES) AND DAILY_VEHICLES > 0),
c AS (SELECT ROAD_SEG_ID, year(d) AS y, COUNT(*) AS n, COUNT(*) FILTER (WHERE s = 'KILLED') AS f,
             COUNT(*) FILTER (WHERE SURF_COND_ID = 'WET') AS w
      FROM cur JOIN (SELECT DISTINCT * FROM crash_roads) USING (CRASH_ID) GROUP BY 1, 2),
e AS (SELECT t.*, coalesce(n, 0) AS n, coalesce(f, 0) AS f, coalesce(w, 0) AS w
      FROM t LEFT JOIN c ON t.ROAD_SEG_ID = c.ROAD_SEG_ID AND t.TRAFFIC_YEAR = c.y)
"""

CRASH_RATE_BY_ROAD_CLASS_SQL = _EXPOSED_SQL + """
SELECT ROAD_CLASS, TRAFFIC_YEAR, SUM(travel) AS travel, CAST(SUM(n) AS BIGINT) AS n_crashes, CAST(SUM(f) AS BIGINT) AS n_fatal,
       SUM(n) / SUM(travel) AS crash_rate, SUM(f) / SUM(travel) AS fatal_rate
FROM e GROUP BY 1, 2
"""

HIGH_CRASH_ROAD_SEGMENTS_SQL = _EXPOSED_SQL + """,
s AS (SELECT ROAD_SEG_ID, arg_max(ROAD_CLASS, TRAFFIC_YEAR) AS ROAD_CLASS, CAST(SUM(n) AS BIGINT) AS n_crashes,
             CAST(SUM(w) AS BIGINT) AS n_wet, SUM(travel) AS travel
      FROM e WHERE ROAD_CLASS IS NOT NULL GROUP BY 1),
r AS (SELECT ROAD_CLASS, SUM(n_crashes) / SUM(travel) AS r FROM s GROUP BY 1)
SELECT ROAD_SEG_ID, ROAD_CLASS, n_crashes, n_wet, travel, n_crashes / travel AS crash_rate,
       r + 1.645 * sqrt(r / travel) + 1 / (2 * travel) AS critical_rate
FROM s JOIN r USING (ROAD_CLASS) WHERE n_crashes / travel > r + 1.645 * sqrt(r / travel) + 1 / (2 * travel)
"""

WET_ROAD_CRASH_SHARE_SQL = """
WITH cur AS (SELECT CRASH_ID, arg_max(CRASH_DATE, RPT_RECEIVED_TS) AS d, arg_max(CNTY_NAME, RPT_RECEIVED_TS) AS county
             FROM crashes GROUP BY 1),
r AS (SELECT CNTY_NAME AS county, strftime(RAIN_DATE, '%Y-%m') AS m, AVG(CASE WHEN RAIN_IN > 0 THEN 1.0 ELSE 0.0 END) AS rainy
      FROM (SELECT DISTINCT * FROM daily_rain) WHERE isfinite(RAIN_IN) AND RAIN_IN >= 0 GROUP BY 1, 2)
SELECT ROAD_CLASS, m AS crash_month, COUNT(*) AS n_crashes, COUNT(*) FILTER (WHERE SURF_COND_ID = 'WET') AS n_wet,
       COUNT(*) FILTER (WHERE SURF_COND_ID = 'WET') / COUNT(*) AS wet_crash_share, AVG(rainy) AS rainy_day_share
FROM cur JOIN (SELECT DISTINCT * FROM crash_roads) s USING (CRASH_ID)
JOIN (SELECT DISTINCT * FROM road_traffic) t ON s.ROAD_SEG_ID = t.ROAD_SEG_ID AND year(d) = TRAFFIC_YEAR
JOIN r ON r.county = cur.county AND m = strftime(d, '%Y-%m')
WHERE SURF_COND_ID NOT IN ('NA', 'UNKNOWN') GROUP BY 1, 2
"""
