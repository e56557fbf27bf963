"""The full history of every crash report, kept from a stream of deliveries.

All distinct deliveries are stored, also those that changed nothing: a delivery received earlier
than stored ones can turn up later and make one of them a change. The history is derived from
them, so it depends neither on the order of deliveries nor on their batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.schemas import CRASHES
from roadlens.session import job_dir
from roadlens.streaming.current_table import SCHEMA
from roadlens.streaming.jobs import _start_batches
from roadlens.streaming.sources import BatchTable, read_batch_table, read_table_stream, table_source

REPORTED = [c for c in CRASHES.fieldNames() if c not in ("CRASH_ID", "RPT_RECEIVED_TS")]


def version_history(deliveries: DataFrame) -> DataFrame:
    """One row per version of a crash report, with the time from which and until which it held.

    A delivery starts a version if it differs from the one received before it, NULL equal to NULL.
    """
    by_receipt = Window.partitionBy("CRASH_ID").orderBy("RPT_RECEIVED_TS")
    report = F.struct(*REPORTED)
    changed = deliveries.distinct().withColumn("_before", F.lag(report).over(by_receipt))
    versions = changed.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(report))
    return versions.select(
        "CRASH_ID",
        F.row_number().over(by_receipt).alias("version_nbr"),
        F.col("RPT_RECEIVED_TS").alias("valid_from"),
        F.lead("RPT_RECEIVED_TS").over(by_receipt).alias("valid_to"),
        *REPORTED,
    )


def run_delivery_log(
    spark: SparkSession,
    source: str,
    log_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Store the distinct deliveries of each micro-batch in ``log_dir``."""
    table = BatchTable(spark, log_dir, SCHEMA, checkpoint)
    stream = read_table_stream(spark, source, "crashes", max_files_per_trigger)
    return _start_batches(stream, lambda batch, n: table.write(batch.distinct(), n), checkpoint, available_now)


def publish_history(spark: SparkSession, log_dir: str, path: str) -> DataFrame:
    """Write the history of all stored deliveries to ``path``, replacing an earlier one, and read it."""
    history = version_history(read_batch_table(spark, log_dir, SCHEMA))
    history.write.mode("overwrite").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def crash_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crash feed of ``data_dir`` and return the history of every crash report."""
    base = job_dir(spark, "version_history")
    run_delivery_log(spark, table_source(data_dir, "crashes"), f"{base}/log", f"{base}/checkpoint")
    return publish_history(spark, f"{base}/log", f"{base}/history")


_SAME = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in REPORTED)
CRASH_VERSION_HISTORY_SQL = f"""
WITH v AS (
  SELECT * FROM (SELECT *, {_SAME} AND lag(CRASH_ID) OVER w IS NOT NULL AS same FROM (SELECT DISTINCT * FROM crashes)
                 WINDOW w AS (PARTITION BY CRASH_ID ORDER BY RPT_RECEIVED_TS))
  WHERE NOT same)
SELECT CRASH_ID, CAST(row_number() OVER w AS INTEGER) AS version_nbr, RPT_RECEIVED_TS AS valid_from,
       lead(RPT_RECEIVED_TS) OVER w AS valid_to, {', '.join(REPORTED)}
FROM v WINDOW w AS (PARTITION BY CRASH_ID ORDER BY RPT_RECEIVED_TS)
"""
