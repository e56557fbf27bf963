"""Data-quality profiles of the five crash tables.

Each profile aggregates every table in a single pass (one ``agg`` per table) and unions the
per-table rows; exact repeats are found by grouping equal rows, which Spark combines inside
each map task before the shuffle, so a row copied many times travels as one row per task. Hashes
stand for the rows there, which keeps the memory of a task small however wide a table is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions import trimmed_upper
from roadlens.functions.columns import ROW_HASHES, row_hashes
from roadlens.schemas import ALL_TABLES, CHILD_TABLES, SCHEMAS
from roadlens.sources import read_table


def _n() -> F.Column:
    return F.count(F.lit(1))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _hashes(df: DataFrame) -> list[F.Column]:
    return [value.alias(name) for name, value in row_hashes(df.columns).items()]


def _cells(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """One row per (column, value) cell: ``column_name`` and ``v``, the value as exact text.

    Values are compared as their text: timestamps as epoch microseconds and doubles with
    negative zero folded into zero, so equal values give equal text.
    """

    def as_text(c: str, dtype: str) -> F.Column:
        if dtype == "timestamp":
            return F.unix_micros(F.col(c)).cast("string")
        if dtype == "double":
            return F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).cast("string")
        return F.col(c).cast("string")

    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c, t).alias("v")) for c, t in columns])
    )
    return df.select(cells.alias("cell")).select("cell.*")


def distinct_crash_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows, rows with a crash number, distinct crash numbers without and with NULL."""
    frames = []
    for name in ALL_TABLES:
        df = read_table(spark, data_dir, name)
        frames.append(
            df.agg(
                _n().alias("n_rows"),
                F.count("CRASH_ID").alias("n_with_id"),
                F.count_distinct("CRASH_ID").alias("n_distinct"),
            ).select(
                F.lit(name).alias("table_name"),
                "n_rows",
                "n_with_id",
                "n_distinct",
                (
                    F.col("n_distinct")
                    + F.when(F.col("n_rows") > F.col("n_with_id"), 1).otherwise(0)
                ).alias("n_distinct_with_null"),
            )
        )
    return _union(frames)


def complete_rows_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, rows and rows with no NULL in any column."""
    frames = []
    for name in ALL_TABLES:
        df = read_table(spark, data_dir, name)
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in df.columns])
        frames.append(
            df.agg(_n().alias("n_rows"), F.count(F.when(complete, 1)).alias("n_complete")).select(
                F.lit(name).alias("table_name"), "n_rows", "n_complete"
            )
        )
    return _union(frames)


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, rows, distinct rows, repeats and distinct rows occurring more than once."""
    frames = []
    for name in ALL_TABLES:
        df = read_table(spark, data_dir, name)
        copies = df.select(*_hashes(df)).groupBy(*ROW_HASHES).agg(_n().alias("_c"))
        frames.append(
            copies.agg(
                F.sum("_c").cast("long").alias("n_rows"),
                _n().alias("n_distinct"),
                F.count(F.when(F.col("_c") > 1, 1)).alias("n_repeated_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"),
                "n_distinct",
                (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("n_distinct")).alias("n_repeats"),
                "n_repeated_rows",
            )
        )
    return _union(frames)


def _every_column(counts: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Counts per column with a row for each column, zeros for those without any cell."""
    spark = counts.sparkSession
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    measures = [c for c in counts.columns if c != "column_name"]
    return names.join(counts, "column_name", "left").select(
        F.lit(table).alias("table_name"), "column_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in measures)
    )


def placeholder_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column of every table: NULL, blank, NA and UNKNOWN counts.

    Each table is unpivoted into (column, value) cells and counted per column, so the
    aggregation has five counters per column instead of five per column in one wide row.
    """
    frames = []
    for name in ALL_TABLES:
        df = read_table(spark, data_dir, name)
        text_cols = [(f.name, "string") for f in SCHEMAS[name].fields if isinstance(f.dataType, T.StringType)]
        cells = _cells(df, text_cols)
        norm = trimmed_upper("v")
        frames.append(
            cells.groupBy("column_name").agg(
                _n().alias("n_rows"),
                F.count(F.when(F.col("v").isNull(), 1)).alias("n_null"),
                F.count(F.when(F.trim(F.col("v")) == "", 1)).alias("n_blank"),
                F.count(F.when(norm == "NA", 1)).alias("n_na"),
                F.count(F.when(norm == "UNKNOWN", 1)).alias("n_unknown"),
            )
        )
        frames[-1] = _every_column(frames[-1], name, [c for c, _ in text_cols])
    return _union(frames)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of every table: NULL count and number of distinct non-NULL values.

    Each table is unpivoted into (column, value) cells; cells are counted per distinct value
    (partial aggregation absorbs repeats in every map task) and then per column.
    """
    frames = []
    for name in ALL_TABLES:
        df = read_table(spark, data_dir, name)
        per_value = _cells(df, df.dtypes).groupBy("column_name", "v").agg(_n().alias("_c"))
        frames.append(
            per_value.groupBy("column_name").agg(
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("_c"))), F.lit(0)).cast("long").alias("n_null"),
                F.count("v").alias("n_distinct"),
            )
        )
        frames[-1] = _every_column(frames[-1], name, df.columns)
    return _union(frames)


def conflicting_unit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit keys (crash, unit number) that carry at least two different rows."""
    units = read_table(spark, data_dir, "crash_units").where(F.col("CRASH_ID").isNotNull())
    rows = units.select("CRASH_ID", "UNIT_NBR", *_hashes(units))
    versions = rows.groupBy("CRASH_ID", "UNIT_NBR", *ROW_HASHES).agg(_n().alias("_c"))
    out = versions.groupBy("CRASH_ID", "UNIT_NBR").agg(
        F.sum("_c").cast("long").alias("n_rows"), _n().alias("n_versions")
    )
    return out.where(F.col("n_versions") >= 2)


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per child table: rows, rows without a crash number, rows and crashes absent from the feed."""
    known = (
        read_table(spark, data_dir, "crashes")
        .select("CRASH_ID")
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    frames = []
    for name in CHILD_TABLES:
        per_crash = read_table(spark, data_dir, name).groupBy("CRASH_ID").agg(_n().alias("_c"))
        marked = per_crash.join(known, "CRASH_ID", "left")
        orphan = F.col("CRASH_ID").isNotNull() & F.col("_known").isNull()
        frames.append(
            marked.agg(
                F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_rows"),
                F.coalesce(F.sum(F.when(F.col("CRASH_ID").isNull(), F.col("_c"))), F.lit(0))
                .cast("long")
                .alias("n_null_id"),
                F.coalesce(F.sum(F.when(orphan, F.col("_c"))), F.lit(0)).cast("long").alias("n_orphan"),
                F.count(F.when(orphan, 1)).alias("n_orphan_crashes"),
            ).select(F.lit(name).alias("table_name"), "n_rows", "n_null_id", "n_orphan", "n_orphan_crashes")
        )
    return _union(frames)


# DuckDB SQL of the same results -----------------------------------------------------------------

DISTINCT_CRASH_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, COUNT(*) AS n_rows, COUNT(CRASH_ID) AS n_with_id,
       COUNT(DISTINCT CRASH_ID) AS n_distinct,
       COUNT(DISTINCT CRASH_ID) + CASE WHEN COUNT(*) > COUNT(CRASH_ID) THEN 1 ELSE 0 END AS n_distinct_with_null
    FROM {t}"""
    for t in ALL_TABLES
)

DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(coalesce(SUM(c), 0) AS BIGINT) AS n_rows, COUNT(*) AS n_distinct,
       CAST(coalesce(SUM(c), 0) AS BIGINT) - COUNT(*) AS n_repeats, COUNT(*) FILTER (WHERE c > 1) AS n_repeated_rows
    FROM (SELECT COUNT(*) AS c FROM {t} GROUP BY ALL_COLUMNS_{t})"""
    for t in ALL_TABLES
)
for _t in ALL_TABLES:
    DUPLICATE_ROW_REPORT_SQL = DUPLICATE_ROW_REPORT_SQL.replace(
        f"ALL_COLUMNS_{_t}", ", ".join(f.name for f in SCHEMAS[_t].fields)
    )

COMPLETE_ROWS_BY_TABLE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE {' AND '.join(f.name + ' IS NOT NULL' for f in SCHEMAS[t].fields)}) AS n_complete
    FROM {t}"""
    for t in ALL_TABLES
)

CONFLICTING_UNIT_KEYS_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, CAST(SUM(c) AS BIGINT) AS n_rows, COUNT(*) AS n_versions
FROM (SELECT CRASH_ID, UNIT_NBR, COUNT(*) AS c FROM crash_units WHERE CRASH_ID IS NOT NULL
      GROUP BY {', '.join(f.name for f in SCHEMAS['crash_units'].fields)})
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

ORPHAN_CHILD_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE CRASH_ID IS NULL) AS n_null_id,
       COUNT(*) FILTER (WHERE CRASH_ID IS NOT NULL AND CRASH_ID NOT IN (SELECT CRASH_ID FROM crashes)) AS n_orphan,
       COUNT(DISTINCT CRASH_ID) FILTER (WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM crashes)) AS n_orphan_crashes
    FROM {t}"""
    for t in CHILD_TABLES
)

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name,
       COUNT(*) FILTER (WHERE {f.name} IS NULL) AS n_null, COUNT(DISTINCT {f.name}) AS n_distinct FROM {t}"""
    for t in ALL_TABLES
    for f in SCHEMAS[t].fields
)

PLACEHOLDER_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE {f.name} IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE trim({f.name}, ' ') = '') AS n_blank,
       COUNT(*) FILTER (WHERE upper(trim({f.name}, ' ')) = 'NA') AS n_na,
       COUNT(*) FILTER (WHERE upper(trim({f.name}, ' ')) = 'UNKNOWN') AS n_unknown FROM {t}"""
    for t in ALL_TABLES
    for f in SCHEMAS[t].fields
    if isinstance(f.dataType, T.StringType)
)
