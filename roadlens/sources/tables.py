"""Parquet scans of the crash tables.

Each table is one Parquet dataset named ``<table>.parquet`` under a data directory. The scan is
lazy: Catalyst prunes it to the columns a query uses and pushes its filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one crash table, cast to its fixed schema so types never depend on the writer."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
