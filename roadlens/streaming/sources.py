"""Streaming scans of the crash tables, and tables written batch by batch.

A table arrives as Parquet files appended to a folder. Every stream is read with the table's
fixed schema, since a file stream never infers one.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from roadlens.schemas import SCHEMAS


def table_source(data_dir: str, name: str) -> str:
    """Stream path of ``<name>.parquet`` in ``data_dir``, be it one file or a folder of part files.

    The braces make it a pattern, which a file stream expands to either; a plain path would have
    to be a folder.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table_stream(
    spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the rows of table ``name`` from the Parquet files under ``source``, a folder or pattern."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def read_sink(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read what a file sink committed (only files listed in its ``_spark_metadata`` log)."""
    reader = spark.read
    if name:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


class BatchTable:
    """A table to which each micro-batch of a stream adds one folder.

    A batch that is replayed after a failure replaces its own folder, so no row counts twice.
    Folders are named by the identity that the stream's checkpoint holds and by batch number: a
    stream started anew on the same table, with a new checkpoint, adds to what is there.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, checkpoint: str) -> None:
        self.spark, self.path, self.schema, self.checkpoint = spark, path.rstrip("/"), schema, checkpoint

    def _folder(self, batch: int) -> str:
        stream = json.loads(self.spark.read.text(f"{self.checkpoint}/metadata").first()[0])["id"]
        return f"{self.path}/stream={stream}/batch=b{batch:012d}"

    def write(self, rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(self._folder(batch))

    def read(self) -> DataFrame:
        return read_batch_table(self.spark, self.path, self.schema)

    def read_before(self, batch: int) -> DataFrame:
        """The rows of all batches but this one, which an earlier attempt may have left."""
        own = self._folder(batch).rsplit("/", 2)
        rows = read_batch_table(self.spark, self.path, f"{self.schema}, stream string, batch string", partitions=True)
        stream, number = own[1].removeprefix("stream="), own[2].removeprefix("batch=")
        return rows.where((rows["stream"] != stream) | (rows["batch"] != number)).drop("stream", "batch")


def read_batch_table(spark: SparkSession, path: str, schema: str, partitions: bool = False) -> DataFrame:
    """All rows that streams have written to a ``BatchTable``; none if there is no table yet."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    if not root.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(root):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows if partitions else rows.drop("stream", "batch")
