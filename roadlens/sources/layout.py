"""A bucketed layout of the crash tables for repeated analysis.

Most analyses aggregate per crash and join on the crash number. Written once as catalog tables
bucketed (and sorted) by ``CRASH_ID``, the tables let Spark plan those per-crash aggregations
and crash joins without any shuffle: both sides already sit in matching buckets. The layout
pays one shuffle at write time and saves one or more per analysis afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.schemas import CHILD_TABLES
from roadlens.sources.tables import read_table


def write_bucketed_tables(
    spark: SparkSession,
    data_dir: str,
    database: str,
    buckets: int,
    names: tuple[str, ...] = CHILD_TABLES,
) -> None:
    """Write each table of ``data_dir`` as ``database.<table>`` bucketed by ``CRASH_ID``.

    ``buckets`` should give buckets of a few hundred megabytes; all tables use the same count so
    their buckets line up. Existing tables are never replaced.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        (
            read_table(spark, data_dir, name)
            .write.bucketBy(buckets, "CRASH_ID")
            .sortBy("CRASH_ID")
            .mode("errorifexists")
            .format("parquet")
            .saveAsTable(f"{database}.{name}")
        )


def read_bucketed_tables(
    spark: SparkSession, database: str, names: tuple[str, ...] = CHILD_TABLES
) -> dict[str, DataFrame]:
    """The bucketed tables of ``database``, keyed by table name."""
    return {name: spark.table(f"{database}.{name}") for name in names}
