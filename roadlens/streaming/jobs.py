"""Structured Streaming jobs over arriving crash rows.

Every job is checkpointed: restarting with the same checkpoint folder resumes from the saved
offsets, and a batch that is replayed replaces what it wrote before, so a row counts once even
across a stop and restart. ``available_now=True`` processes everything present and stops, which
is how a scheduled job runs; ``False`` keeps the query running.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions import utc_date
from roadlens.functions.columns import row_hashes
from roadlens.operators.joins import broadcast_if_few
from roadlens.plans import batch_report
from roadlens.schemas import CHILD_TABLES, SCHEMAS
from roadlens.session import job_dir
from roadlens.streaming.sources import BatchTable, read_batch_table, read_sink, read_table_stream, table_source

_MICROS_PER_DAY = 86_400_000_000


def _start(
    df: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool,
    output_mode: str = "append",
    name: str | None = None,
    trigger_seconds: int = 30,
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .option("path", out_dir)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def _start_batches(
    stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _finish(writer.start(), available_now)


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        _raise_failure(query)
    return query


def _raise_failure(query: StreamingQuery) -> None:
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------------------------------------
# Unit rows without exact repeats
# --------------------------------------------------------------------------------------------

UNIT_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["crash_units"].fields)
_ROW_KEY = ("_row_key_1", "_row_key_2")


def run_unit_dedup(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Pass unit rows on to ``out_dir``, leaving out rows equal in all columns to an earlier one.

    Rows are recognised by 128 bits of hashes over all columns (NULL equal to NULL), the only columns
    of the output that a batch reads back. By these a batch first finds which rows occur in it more
    than once or came before. All others pass straight on, so only repeated rows are gathered whole.
    """
    columns = SCHEMAS["crash_units"].fieldNames()
    table = BatchTable(spark, out_dir, f"{UNIT_SCHEMA}, {_ROW_KEY[0]} long, {_ROW_KEY[1]} long", checkpoint)
    keys = dict(zip(_ROW_KEY, row_hashes(columns).values()))

    def apply(batch: DataFrame, number: int) -> None:
        rows = batch.withColumns(keys)
        known = table.read_before(number).select(*_ROW_KEY, F.lit(True).alias("known"))
        counts = rows.groupBy(*_ROW_KEY).agg(F.count("*").alias("n")).join(known, list(_ROW_KEY), "left")
        path = f"{job_dir(spark, 'unit_dedup')}/repeated"
        counts.where((F.col("n") > 1) | F.col("known")).drop("n").write.parquet(path)
        repeated = spark.read.parquet(path)
        single = rows.join(broadcast_if_few(repeated), list(_ROW_KEY), "left_anti")
        first = rows.join(broadcast_if_few(repeated.where("known IS NULL")), list(_ROW_KEY), "left_semi").dropDuplicates()
        table.write(single.select(*columns, *_ROW_KEY).union(first.select(*columns, *_ROW_KEY)), number)

    stream = read_table_stream(spark, source, "crash_units", max_files_per_trigger)
    return _start_batches(stream, apply, checkpoint, available_now)


def read_distinct_units(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows that ``run_unit_dedup`` passed on."""
    return read_batch_table(spark, out_dir, UNIT_SCHEMA)


def stream_unit_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream crash_units from ``data_dir`` and return the de-duplicated table it wrote."""
    base = job_dir(spark, "unit_dedup")
    run_unit_dedup(spark, table_source(data_dir, "crash_units"), f"{base}/out", f"{base}/checkpoint")
    return read_distinct_units(spark, f"{base}/out")


# --------------------------------------------------------------------------------------------
# One alert per fatal crash
# --------------------------------------------------------------------------------------------

ALERT_SCHEMA = "CRASH_ID long, alert_received timestamp, CRASH_DATE timestamp, correction boolean"


def first_fatal_deliveries(crashes: DataFrame) -> DataFrame:
    """Per crash reported fatal, the receipt and crash time of its earliest such delivery."""
    fatal = crashes.where(F.col("CRASH_SEV_ID") == "KILLED")
    first = F.min(F.struct(F.col("RPT_RECEIVED_TS").alias("alert_received"), "CRASH_DATE"))
    return fatal.groupBy("CRASH_ID").agg(first.alias("first")).select("CRASH_ID", "first.*")


def run_fatal_alerts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Write one alert the first time a crash is reported fatal.

    If a fatal delivery with an earlier receipt turns up later, it is written with ``correction``
    set: not a second alert, but the receipt that ``read_alerts`` then gives.
    """
    table = BatchTable(spark, out_dir, ALERT_SCHEMA, checkpoint)

    def apply(batch: DataFrame, number: int) -> None:
        known = table.read_before(number).groupBy("CRASH_ID").agg(F.min("alert_received").alias("known"))
        found = first_fatal_deliveries(batch).join(known, "CRASH_ID", "left")
        news = found.where(F.col("known").isNull() | (F.col("alert_received") < F.col("known")))
        table.write(news.withColumn("correction", F.col("known").isNotNull()).drop("known"), number)

    stream = read_table_stream(spark, source, "crashes", max_files_per_trigger)
    return _start_batches(stream, apply, checkpoint, available_now)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per alerted crash, with its earliest fatal receipt known so far."""
    first = F.min(F.struct("alert_received", "CRASH_DATE")).alias("first")
    alerts = read_batch_table(spark, out_dir, ALERT_SCHEMA)
    return alerts.groupBy("CRASH_ID").agg(first).select("CRASH_ID", "first.*")


def stream_fatal_crash_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crash feed of ``data_dir`` and return the alerts it raised."""
    base = job_dir(spark, "fatal_alerts")
    run_fatal_alerts(spark, table_source(data_dir, "crashes"), f"{base}/out", f"{base}/checkpoint")
    return read_alerts(spark, f"{base}/out")


# --------------------------------------------------------------------------------------------
# Daily crash counts with a lateness bound
# --------------------------------------------------------------------------------------------

LEDGER_SCHEMA = "crash_day date, CRASH_ID long, on_time boolean"


def daily_ledger(crashes: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Per delivery, its UTC crash day and whether it came on time.

    A delivery is on time when received before the end of its crash day plus ``lateness_days``.
    That depends on the row alone, so the stream keeps no state and the ledger is the same
    however the feed is split into batches.
    """
    day = utc_date("CRASH_DATE")
    deadline = (F.unix_date(day).cast("long") + F.lit(lateness_days + 1)) * F.lit(_MICROS_PER_DAY)
    return crashes.select(
        day.alias("crash_day"), "CRASH_ID", (F.unix_micros("RPT_RECEIVED_TS") < deadline).alias("on_time")
    )


def daily_counts(ledger: DataFrame) -> DataFrame:
    """Fold the ledger into one row per crash day: distinct crashes on time, and late deliveries."""
    # Repeats of a crash are reduced to one row per task before the shuffle.
    per_crash = ledger.groupBy("crash_day", "CRASH_ID").agg(
        F.max(F.col("on_time").cast("long")).alias("crash"), F.count(F.when(~F.col("on_time"), 1)).alias("late")
    )
    return per_crash.groupBy("crash_day").agg(F.sum("crash").alias("n_crashes"), F.sum("late").alias("n_late"))


def run_daily_ledger(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    lateness_days: int = 7,
) -> StreamingQuery:
    """Stream the crash feed into the daily ledger; ``daily_counts`` folds what it wrote."""
    stream = read_table_stream(spark, source, "crashes", max_files_per_trigger)
    return _finish(_start(daily_ledger(stream, lateness_days), out_dir, checkpoint, available_now), available_now)


def stream_daily_crashes_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crash feed of ``data_dir`` and return the daily on-time and late counts."""
    base = job_dir(spark, "daily_crashes")
    run_daily_ledger(spark, table_source(data_dir, "crashes"), f"{base}/out", f"{base}/checkpoint")
    return daily_counts(spark.read.schema(LEDGER_SCHEMA).parquet(f"{base}/out"))


# --------------------------------------------------------------------------------------------
# The batch report kept current over arriving rows
# --------------------------------------------------------------------------------------------


def ingest_tables(
    spark: SparkSession,
    sources: dict[str, str],
    store_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    trigger_seconds: int = 30,
) -> list[StreamingQuery]:
    """Append each table's arriving rows to ``store_dir/<table>`` exactly once.

    ``sources`` maps a table name to the folder or pattern its files arrive under.
    """
    queries = []
    for name, source in sources.items():
        stream = read_table_stream(spark, source, name, max_files_per_trigger)
        queries.append(
            _start(
                stream,
                f"{store_dir}/{name}",
                f"{checkpoint_dir}/{name}",
                available_now,
                trigger_seconds=trigger_seconds,
            )
        )
    return queries


def refresh_report(spark: SparkSession, store_dir: str, out_dir: str) -> DataFrame:
    """Recompute the eight report folders from the rows stored so far."""
    tables = {name: read_sink(spark, f"{store_dir}/{name}", name) for name in CHILD_TABLES}
    batch_report.write_report(tables, out_dir)
    return batch_report.read_report(spark, out_dir)


def run_report_stream(
    spark: SparkSession,
    sources: dict[str, str],
    work_dir: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    refresh_seconds: float = 60.0,
    trigger_seconds: int = 30,
) -> DataFrame:
    """Keep the report in ``out_dir`` current while the four tables keep arriving.

    Rows are ingested by four checkpointed streams into ``work_dir/store`` (a restart resumes
    them without counting any row twice). Without ``available_now`` the streams keep running and
    the report is recomputed from the stored rows whenever a stream has committed a new batch
    (checked every ``refresh_seconds``) until the streams are stopped; with ``available_now``
    the streams stop once all present rows are stored and the report is refreshed once. If an
    input stream fails, its error is raised and the report is not refreshed again.
    """
    queries = ingest_tables(
        spark,
        sources,
        f"{work_dir}/store",
        f"{work_dir}/checkpoints",
        max_files_per_trigger,
        available_now,
        trigger_seconds,
    )
    if available_now:
        for q in queries:
            _finish(q, True)
        return refresh_report(spark, f"{work_dir}/store", out_dir)
    seen: dict[str, int] = {}
    while any(q.isActive for q in queries):
        time.sleep(refresh_seconds)
        for q in queries:  # without one of its inputs the report would be wrong
            _raise_failure(q)
        progress = {q.id: (q.lastProgress or {}).get("batchId", -1) for q in queries}
        if progress != seen:
            seen = progress
            refresh_report(spark, f"{work_dir}/store", out_dir)
    for q in queries:
        _raise_failure(q)
    return refresh_report(spark, f"{work_dir}/store", out_dir)


def stream_crash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the four crash tables of ``data_dir`` and return the final report lines."""
    base = job_dir(spark, "report_stream")
    sources = {name: table_source(data_dir, name) for name in CHILD_TABLES}
    return run_report_stream(spark, sources, base, f"{base}/report")


# DuckDB SQL of the final state of each stream over all rows -------------------------------------

STREAM_UNIT_DEDUP_SQL = "SELECT DISTINCT * FROM crash_units"

STREAM_FATAL_CRASH_ALERTS_SQL = """
SELECT CRASH_ID, MIN(RPT_RECEIVED_TS) AS alert_received, arg_min(CRASH_DATE, RPT_RECEIVED_TS) AS CRASH_DATE
FROM crashes WHERE CRASH_SEV_ID = 'KILLED' GROUP BY 1
"""

STREAM_DAILY_CRASHES_WATERMARK_SQL = """
WITH f AS (
  SELECT CRASH_ID, CAST(floor(epoch_us(CRASH_DATE) / 86400000000) AS BIGINT) AS d, RPT_RECEIVED_TS FROM crashes),
g AS (SELECT CRASH_ID, DATE '1970-01-01' + CAST(d AS INTEGER) AS crash_day,
             epoch_us(RPT_RECEIVED_TS) < (d + 8) * 86400000000 AS on_time FROM f)
SELECT crash_day, COUNT(DISTINCT CRASH_ID) FILTER (WHERE on_time) AS n_crashes,
       COUNT(*) FILTER (WHERE NOT on_time) AS n_late
FROM g GROUP BY 1
"""

STREAM_CRASH_REPORT_SQL = batch_report.CRASH_REPORT_BATCH_SQL
