"""Crash counts per county, kept current while reports arrive, with a log of what changed on each day.

Only a crash's last report of each day matters, so only those are stored. When reports arrive, the changes that
their crashes had caused so far are taken back and those of their new state are added. All other crashes stay as
they are, and a report that turns up late corrects days logged before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions import is_killed, utc_date
from roadlens.session import job_dir
from roadlens.streaming.jobs import _start_batches
from roadlens.streaming.sources import BatchTable, read_batch_table, read_table_stream, table_source

CHANGES = "CNTY_NAME string, day int, crash_change long, fatal_change long"
REPORTS = "CRASH_ID long, day int, received timestamp, CNTY_NAME string, is_fatal boolean"


def last_of_day(reports: DataFrame) -> DataFrame:
    """The last of a crash's ``reports`` on each day. Every task keeps one per day before rows are shuffled."""
    last = F.max_by(F.struct("received", "CNTY_NAME", "is_fatal"), "received").alias("last")
    return reports.groupBy("CRASH_ID", "day").agg(last).select("CRASH_ID", "day", "last.*")


def changes_of(reports: DataFrame, sign: int = 1) -> DataFrame:
    """What the crashes in ``reports`` add to county figures on each day, or take from them if ``sign`` is -1."""
    next_day = F.lead("day").over(Window.partitionBy("CRASH_ID").orderBy("day"))
    fatal = F.col("is_fatal").cast("long")

    def change(day: str, by: int) -> Column:
        return F.struct(F.col(day).alias("day"), F.lit(by).cast("long").alias("crash_change"), (by * fatal).alias("fatal_change"))

    steps = F.explode(F.array(change("day", sign), change("next_day", -sign)))
    held = last_of_day(reports).withColumn("next_day", next_day)
    return held.select("CNTY_NAME", steps.alias("step")).select("CNTY_NAME", "step.*").where("day IS NOT NULL")


def summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("CNTY_NAME", "day").agg(*(F.sum(c).alias(c) for c in ("crash_change", "fatal_change")))


def run_county_changes(
    spark: SparkSession,
    source: str,
    log_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream crash reports from ``source`` and add to ``log_dir`` what each micro-batch changes.

    A batch that is repeated after a failure replaces its own part of the log, so no report counts twice.
    """
    stored = BatchTable(spark, f"{log_dir}/reports", REPORTS, checkpoint)
    log = BatchTable(spark, f"{log_dir}/changes", CHANGES, checkpoint)

    def add(batch: DataFrame, number: int) -> None:
        arrived = batch.where("CRASH_ID IS NOT NULL").select(
            "CRASH_ID",
            F.unix_date(utc_date("RPT_RECEIVED_TS")).alias("day"),
            F.col("RPT_RECEIVED_TS").alias("received"),
            "CNTY_NAME",
            is_killed("CRASH_SEV_ID").alias("is_fatal"),
        )
        arrived = last_of_day(arrived)
        before = stored.read_before(number).join(arrived.select("CRASH_ID").distinct(), "CRASH_ID", "left_semi")
        log.write(summed(changes_of(before.unionByName(arrived)).unionByName(changes_of(before, -1))), number)
        stored.write(arrived, number)

    stream = read_table_stream(spark, source, "crashes", max_files_per_trigger)
    return _start_batches(stream, add, checkpoint, available_now)


def read_county_changes(spark: SparkSession, log_dir: str) -> DataFrame:
    """Per county and day with a change: the change, and the figures at the end of the day."""
    changes = summed(read_batch_table(spark, f"{log_dir}/changes", CHANGES))
    so_far = Window.partitionBy("CNTY_NAME").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return changes.where("crash_change <> 0 OR fatal_change <> 0").select(
        "CNTY_NAME",
        F.date_from_unix_date("day").alias("received_day"),
        F.sum("crash_change").over(so_far).alias("n_crashes"),
        F.sum("fatal_change").over(so_far).alias("n_fatal"),
        "crash_change",
        "fatal_change",
    )


def live_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crash feed of ``data_dir`` and return the log of county figures."""
    base = job_dir(spark, "county_changes")
    run_county_changes(spark, table_source(data_dir, "crashes"), f"{base}/log", f"{base}/checkpoint")
    return read_county_changes(spark, f"{base}/log")


LIVE_REPORT_CHANGES_SQL = """
WITH d AS (SELECT CRASH_ID, CAST(RPT_RECEIVED_TS AT TIME ZONE 'UTC' AS DATE) AS day,
                  arg_max(struct_pack(c := CNTY_NAME, f := coalesce(CRASH_SEV_ID = 'KILLED', false)), RPT_RECEIVED_TS) AS v
           FROM crashes GROUP BY 1, 2),
s AS (SELECT day, v, lead(day) OVER (PARTITION BY CRASH_ID ORDER BY day) AS until FROM d),
e AS (SELECT v.c AS c, day, 1 AS n, CAST(v.f AS INTEGER) AS f FROM s
      UNION ALL SELECT v.c, until, -1, -CAST(v.f AS INTEGER) FROM s WHERE until IS NOT NULL),
g AS (SELECT c, day, CAST(SUM(n) AS BIGINT) AS n, CAST(SUM(f) AS BIGINT) AS f FROM e GROUP BY 1, 2)
SELECT c AS CNTY_NAME, day AS received_day, CAST(SUM(n) OVER w AS BIGINT) AS n_crashes, CAST(SUM(f) OVER w AS BIGINT) AS n_fatal,
       n AS crash_change, f AS fatal_change
FROM g WHERE n <> 0 OR f <> 0 WINDOW w AS (PARTITION BY c ORDER BY day)
"""
