"""An archive of the crash tables divided by year of crash.

Every row lies in the folder of its crash's year, so a query that asks for some years reads those alone:
``read_archived(spark, archive, "crash_units").where("crash_year = 2020")``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadlens.functions import utc_date
from roadlens.operators import latest_versions
from roadlens.schemas import ALL_TABLES
from roadlens.session import job_dir
from roadlens.sources import read_table
from roadlens.sources.tables import table_path

ARCHIVED_TABLES = (*ALL_TABLES, "crash_roads")

# Between the texts of a packed row, and in place of a NULL. Rows that hold these characters are not packed.
_NEXT, _NULL = "\x01", "\x02"


def crash_years(crashes: DataFrame) -> DataFrame:
    """(CRASH_ID, crash_year) per crash: the UTC year of its latest report's crash time."""
    dated = crashes.select("CRASH_ID", F.year(utc_date("CRASH_DATE")).alias("crash_year"), "RPT_RECEIVED_TS")
    return latest_versions(dated, "CRASH_ID", "RPT_RECEIVED_TS").select("CRASH_ID", "crash_year")


def with_crash_year(table: DataFrame, years: DataFrame) -> DataFrame:
    """All rows of ``table`` with the ``crash_year`` that ``years`` gives for their crash, or NULL.

    Each row travels to its crash's year with its texts joined into one. The crash tables consist mostly of
    short labels, and as columns of their own these take more than twice the room in a shuffle.
    """
    texts = [f.name for f in table.schema if f.dataType == StringType() and f.name != "CRASH_ID"]
    others = [c for c in table.columns if c not in texts]
    packed = F.concat_ws(_NEXT, *[F.coalesce(c, F.lit(_NULL)) for c in texts])
    values = F.concat_ws("", *texts)
    packable = F.is_valid_utf8(packed) & ~values.contains(_NEXT) & ~values.contains(_NULL)
    rows = table.select(
        *others, F.when(packable, packed).alias("_packed"), F.when(~packable, F.array(*texts)).alias("_texts")
    )
    dated = rows.join(years, "CRASH_ID", "left").withColumn("_parts", F.split("_packed", _NEXT))
    restored = {
        name: F.when(F.col("_packed").isNull(), F.col("_texts")[i]).otherwise(F.nullif(F.col("_parts")[i], F.lit(_NULL)))
        for i, name in enumerate(texts)
    }
    return dated.select(*[restored[c].alias(c) if c in restored else c for c in table.columns], "crash_year")


def write_archive(tables: dict[str, DataFrame], archive: str) -> DataFrame:
    """Write ``tables`` into ``archive`` by year of crash, in place of an earlier archive there.

    Rows stay as they are, repeats included; those without a crash in ``crashes`` have no year. Returns
    rows and crashes per table and year, read from the archive. Raises if a table was not stored whole.
    The archive must not be the folder that the tables are read from.
    """
    spark = tables["crashes"].sparkSession
    # A plain table as the other side lets adaptive execution split a crash that holds very many rows.
    years = f"{job_dir(spark, 'archive')}/years"
    crash_years(tables["crashes"]).write.parquet(years)
    summaries = []
    for name, table in tables.items():
        dated = with_crash_year(table, spark.read.parquet(years))
        dated.write.mode("overwrite").partitionBy("crash_year").parquet(table_path(archive, name))
        stored = spark.read.schema(dated.schema).parquet(table_path(archive, name))
        n_input, n_stored = table.count(), stored.count()
        if n_input != n_stored:
            raise RuntimeError(f"{name}: {n_stored} of {n_input} rows are in the archive")
        summaries.append(
            stored.groupBy(F.lit(name).alias("table_name"), "crash_year").agg(
                F.count("*").alias("n_rows"), F.count_distinct("CRASH_ID").alias("n_crashes")
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def read_archived(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """One table of an archive, with the ``crash_year`` by which it is divided."""
    return spark.read.parquet(table_path(archive, name)).withColumn("crash_year", F.col("crash_year").cast("int"))


def crash_archive_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and crashes per table and year of an archive written into a fresh folder."""
    tables = {name: read_table(spark, data_dir, name) for name in ARCHIVED_TABLES}
    return write_archive(tables, f"{job_dir(spark, 'archive')}/tables")


# DuckDB SQL of the same result ------------------------------------------------------------------

CRASH_ARCHIVE_BY_YEAR_SQL = """
WITH y AS (SELECT CRASH_ID, CAST(year(arg_max(CRASH_DATE, RPT_RECEIVED_TS)) AS INTEGER) AS crash_year FROM crashes GROUP BY 1)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, crash_year, COUNT(*) AS n_rows, COUNT(DISTINCT t.CRASH_ID) AS n_crashes
FROM {name} t LEFT JOIN y ON t.CRASH_ID = y.CRASH_ID GROUP BY 2
"""
    for name in ARCHIVED_TABLES
)
