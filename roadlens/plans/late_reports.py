"""Crash counts of recent months, corrected for the reports that are still to come."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import utc_date
from roadlens.sources import read_table

AS_OF = datetime(2021, 1, 1, tzinfo=timezone.utc)


def month_number(timestamp: str) -> Column:
    """Months since year 0 of a timestamp, in UTC."""
    day = utc_date(timestamp)
    return F.year(day) * 12 + F.month(day) - 1


def expected_final_counts(crashes: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Per month, crashes known at ``as_of``, the number expected in the end, and the number reported by now.

    The chain-ladder method: how much the count of a month grows from one month of delay to the next is learned
    from all months old enough to show it, and a month's known crashes grow by every step still ahead of it.
    Crashes are counted per month and delay first, so everything after that is as small as the calendar.
    """
    last_month = as_of.year * 12 + as_of.month - 2
    first = crashes.where("CRASH_ID IS NOT NULL").groupBy("CRASH_ID").agg(
        F.min(F.struct("RPT_RECEIVED_TS", "CRASH_DATE")).alias("first")
    ).select("first.*")
    counts = (
        first.where(F.col("CRASH_DATE") < F.lit(as_of))
        .groupBy(
            month_number("CRASH_DATE").alias("month"),
            F.greatest(F.lit(0), month_number("RPT_RECEIVED_TS") - month_number("CRASH_DATE")).alias("delay"),
            (F.col("RPT_RECEIVED_TS") < F.lit(as_of)).alias("known"),
        )
        .agg(F.count("*").alias("n"))
    )
    months = counts.groupBy("month").agg(
        F.sum(F.when(F.col("known"), F.col("n"))).alias("n_known"), F.sum("n").alias("n_final")
    )
    months = months.where("n_known IS NOT NULL").withColumn("age", last_month - F.col("month"))

    # Step d leads from delays of at most d to those of at most d + 1, for the months that are old enough.
    age = last_month - F.col("month")
    steps = counts.where(F.col("delay") <= age).select(
        "n", "delay", F.explode(F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), age)).alias("step"), age.alias("age")
    )
    steps = steps.where(F.col("step") < F.col("age")).groupBy("step").agg(
        (F.sum("n") / F.sum(F.when(F.col("delay") <= F.col("step"), F.col("n")))).alias("growth")
    )
    ahead = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    growth = steps.select("step", F.product(F.coalesce("growth", F.lit(1.0))).over(ahead).alias("growth"))
    # Steps beyond the greatest age of all are not known and count as no growth.
    expected = months.join(growth, F.col("age") == F.col("step"), "left")
    year, month = F.floor(F.col("month") / 12), F.col("month") % 12 + 1
    return expected.select(
        F.format_string("%04d-%02d", year, month).alias("crash_month"),
        "n_known",
        (F.col("n_known") * F.coalesce("growth", F.lit(1.0))).alias("expected_final"),
        "n_final",
    )


def expected_final_crash_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known, expected and final crashes per month, as seen at the end of 2020."""
    return expected_final_counts(read_table(spark, data_dir, "crashes"))


EXPECTED_FINAL_CRASH_COUNTS_SQL = """
WITH f AS (SELECT CRASH_ID, arg_min(CRASH_DATE, RPT_RECEIVED_TS) AS t, MIN(RPT_RECEIVED_TS) AS r FROM crashes GROUP BY 1),
c AS (SELECT year(t) * 12 + month(t) - 1 AS m, r < TIMESTAMPTZ '2021-01-01 00:00:00+00' AS known,
             greatest(0, year(r) * 12 + month(r) - 1 - (year(t) * 12 + month(t) - 1)) AS d
      FROM f WHERE t < TIMESTAMPTZ '2021-01-01 00:00:00+00'),
months AS (SELECT m, 2021 * 12 - 1 - m AS age, COUNT(*) FILTER (WHERE known) AS n_known, COUNT(*) AS n_final FROM c GROUP BY 1),
steps AS (SELECT s AS step, COUNT(*) FILTER (WHERE d <= s + 1) / nullif(COUNT(*) FILTER (WHERE d <= s), 0) AS growth
          FROM c, range(0, 2000) t(s) WHERE 2021 * 12 - 1 - m >= s + 1 GROUP BY 1)
SELECT CAST(m // 12 AS VARCHAR) || '-' || lpad(CAST(m % 12 + 1 AS VARCHAR), 2, '0') AS crash_month, n_known,
       n_known * coalesce((SELECT product(coalesce(growth, 1)) FROM steps WHERE step >= age), 1) AS expected_final, n_final
FROM months WHERE n_known > 0
"""
