"""The current crash table, kept up to date by upserting report deliveries as they arrive.

Each micro-batch is reduced to its latest delivery per crash and added to the table as a folder of
its own, so a batch costs only what it brings. Reading merges: per crash the delivery with the
latest receipt wins. The result depends only on the set of deliveries seen, so their order, their
split into batches and repeated batches change nothing, and a stream that starts anew with a new
checkpoint adds to the table that is there.

``publish_current`` writes the merged table for readers who use it often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators.versions import latest_versions
from roadlens.schemas import CRASHES
from roadlens.session import job_dir
from roadlens.streaming.jobs import _start_batches
from roadlens.streaming.sources import BatchTable, read_batch_table, read_table_stream, table_source

SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CRASHES.fields)


def run_current_table(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream report deliveries from ``source`` and upsert each micro-batch into the table."""
    table = BatchTable(spark, table_dir, SCHEMA, checkpoint)

    def apply(batch: DataFrame, number: int) -> None:
        table.write(latest_versions(batch, "CRASH_ID", "RPT_RECEIVED_TS"), number)

    stream = read_table_stream(spark, source, "crashes", max_files_per_trigger)
    return _start_batches(stream, apply, checkpoint, available_now)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per crash: its most recently received version; no rows if there is no table yet."""
    return latest_versions(read_batch_table(spark, table_dir, SCHEMA), "CRASH_ID", "RPT_RECEIVED_TS")


def publish_current(spark: SparkSession, table_dir: str, path: str) -> DataFrame:
    """Write the merged table to ``path``, replacing an earlier one, and read it back."""
    read_current(spark, table_dir).write.mode("overwrite").parquet(path)
    return spark.read.schema(CRASHES).parquet(path)


def latest_crash_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crash feed of ``data_dir`` into a current crash table and return the table."""
    base = job_dir(spark, "current_crashes")
    run_current_table(spark, table_source(data_dir, "crashes"), f"{base}/table", f"{base}/checkpoint")
    return publish_current(spark, f"{base}/table", f"{base}/current")
