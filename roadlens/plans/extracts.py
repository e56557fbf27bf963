"""Extracts of the crash tables for other users: cleaned tables, case files and public counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import lenient_int
from roadlens.functions.columns import ROW_HASHES, row_hashes
from roadlens.operators import latest_versions
from roadlens.operators.joins import broadcast_if_few
from roadlens.schemas import CHILD_TABLES
from roadlens.session import job_dir
from roadlens.sources import read_table

# --------------------------------------------------------------------------------------------
# Cleaned tables with a quarantine
# --------------------------------------------------------------------------------------------

#: The columns that identify a row of each table.
ROW_KEYS = {
    "crash_units": ("CRASH_ID", "UNIT_NBR"),
    "crash_persons": ("CRASH_ID", "UNIT_NBR", "PRSN_NBR"),
    "crash_charges": ("CRASH_ID", "UNIT_NBR", "PRSN_NBR"),
    "crash_damages": ("CRASH_ID",),
}
#: Tables in which two different rows cannot share a key.
UNIQUE_KEYS = ("crash_units", "crash_persons")


def judged_rows(table: DataFrame, name: str, crashes: DataFrame, accepted_units: DataFrame | None) -> DataFrame:
    """The ``outcome`` for the rows of each key of a table, with their number (``n_rows``) and how many differ.

    All rows of a key share their outcome. They are told apart by the ``ROW_HASHES`` of their values and counted
    per key before anything is looked up, so the joins move one short row per key.
    """
    rows = table.withColumns(row_hashes(table.columns))
    rows = rows.groupBy(*ROW_KEYS[name], *ROW_HASHES).agg(F.count("*").alias("n_rows"))
    rows = rows.groupBy(*ROW_KEYS[name]).agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_distinct"))
    known = crashes.select("CRASH_ID").distinct().withColumn("_known", F.lit(True))
    rows = rows.join(known, "CRASH_ID", "left")
    outcome = F.when(F.col("CRASH_ID").isNull(), "no_crash_number").when(F.col("_known").isNull(), "unknown_crash")
    if name in UNIQUE_KEYS:
        outcome = outcome.when(F.col("n_distinct") > 1, "conflicting")
    if accepted_units is not None:
        units = accepted_units.select("CRASH_ID", "UNIT_NBR").withColumn("_unit", F.lit(True))
        rows = rows.join(units, ["CRASH_ID", "UNIT_NBR"], "left")
        outcome = outcome.when(F.col("_unit").isNull(), "unknown_unit")
    return rows.select(*ROW_KEYS[name], outcome.otherwise("accepted").alias("outcome"), "n_rows", "n_distinct")


def write_clean_extract(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean the four tables into ``out_dir`` and count the outcomes per row key.

    ``clean/<table>`` holds the distinct accepted rows, ``quarantine/<table>`` the distinct others
    with their outcome. Values stay as they are. Keys with rejected or repeated rows are few; only
    their rows are set aside and compared whole. All others go from the input to the clean table
    without a shuffle.
    """
    crashes = read_table(spark, data_dir, "crashes")
    summaries, accepted_units = [], None

    def written(rows: DataFrame, path: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{out_dir}/{path}")
        return spark.read.parquet(f"{out_dir}/{path}")

    for name in CHILD_TABLES:  # units come first, as persons and charges refer to them
        table = read_table(spark, data_dir, name)
        judged = judged_rows(table, name, crashes, accepted_units if "UNIT_NBR" in ROW_KEYS[name] else None)
        judged = written(judged, f"judged/{name}")
        special = judged.where((F.col("outcome") != "accepted") | (F.col("n_rows") > F.col("n_distinct")))
        special = special.select(*(F.col(k).alias(f"_{k}") for k in ROW_KEYS[name]), "outcome")
        special = broadcast_if_few(written(special, f"special/{name}"))
        same_key = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in ROW_KEYS[name]))
        aside = written(table.join(special, same_key).select(*table.columns, "outcome").distinct(), f"aside/{name}")
        accepted = table.join(special, same_key, "left_anti")
        accepted = accepted.union(aside.where(F.col("outcome") == "accepted").drop("outcome"))
        accepted.write.mode("overwrite").parquet(f"{out_dir}/clean/{name}")
        aside.where(F.col("outcome") != "accepted").write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
        if name == "crash_units":
            accepted_units = judged.where(F.col("outcome") == "accepted")
        keys = [F.col(k) if k in ROW_KEYS[name] else F.lit(None).cast("int").alias(k) for k in ROW_KEYS["crash_persons"]]
        summaries.append(judged.select(F.lit(name).alias("table_name"), *keys, "outcome", "n_rows", "n_distinct"))
    return reduce(DataFrame.unionByName, summaries)


def clean_crash_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes per row key of cleaning the four crash tables into a fresh folder."""
    return write_clean_extract(spark, data_dir, job_dir(spark, "clean_extract"))


# --------------------------------------------------------------------------------------------
# Case files
# --------------------------------------------------------------------------------------------

#: Lists of a case file: (name, table, fields).
CASE_LISTS = (
    ("units", "crash_units", ("UNIT_NBR", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "CONTRIB_FACTR_1_ID")),
    ("persons", "crash_persons", ("UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID")),
    ("charges", "crash_charges", ("UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR")),
    ("damages", "crash_damages", ("DAMAGED_PROPERTY",)),
)
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def case_files(tables: dict[str, DataFrame]) -> DataFrame:
    """One nested row per reported crash: its current report, its place, and all that belongs to it."""
    report = ("CRASH_ID", "CRASH_DATE", "CRASH_SEV_ID", "CNTY_NAME")
    # The latest version of a report moves with all columns it is given.
    current = latest_versions(tables["crashes"].select(*report, "RPT_RECEIVED_TS"), "CRASH_ID", "RPT_RECEIVED_TS")
    place = ("CRASH_ID", "ROAD_SEG_ID", "WTHR_COND_ID", "SURF_COND_ID")
    files = current.select(*report).join(tables["crash_roads"].select(*place).distinct(), "CRASH_ID", "left")
    for name, table, fields in CASE_LISTS:
        # A set of structs keeps NULL values, which a set of plain values would leave out.
        rows = tables[table].groupBy("CRASH_ID").agg(F.sort_array(F.collect_set(F.struct(*fields))).alias(name))
        files = files.join(rows, "CRASH_ID", "left").withColumn(name, F.coalesce(name, F.array()))
    return files.withColumn("damages", F.transform("damages", lambda d: d["DAMAGED_PROPERTY"]))


def crash_case_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the case files as JSON lines and read them back."""
    names = ("crashes", "crash_roads", *(table for _, table, _ in CASE_LISTS))
    files = case_files({name: read_table(spark, data_dir, name) for name in names})
    path = out_dir or f"{job_dir(spark, 'case_files')}/cases"
    files.write.mode("overwrite").options(**JSON_TIMES, ignoreNullFields="false").json(path)
    return spark.read.schema(files.schema).options(**JSON_TIMES).json(path)


# --------------------------------------------------------------------------------------------
# Public counts without small groups
# --------------------------------------------------------------------------------------------

TRAITS = ("zip3", "age_band", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID")
LEAST_GROUP = 10


def group_size(count: str = "n_persons") -> Column:
    return F.sum(count).over(Window.partitionBy(*TRAITS))


def public_person_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons by coarse traits and injury, with every released group of at least ten persons.

    Persons in smaller groups lose their ZIP area first; who is still in a small group is left
    out. Persons are counted before any group is sized, so only counts are gathered.
    """
    zip_code = F.when(F.col("DRVR_ZIP").rlike(r"^[0-9]{5}\z") & (F.col("DRVR_ZIP") != "00000"), F.col("DRVR_ZIP"))
    age = lenient_int("PRSN_AGE", "{1,3}", 1, 110)
    persons = read_table(spark, data_dir, "crash_persons").distinct()
    counts = persons.groupBy(
        F.substring(zip_code, 1, 3).alias("zip3"),
        (F.floor(age / 10) * 10).cast("int").alias("age_band"),
        "PRSN_GNDR_ID",
        "PRSN_ETHNICITY_ID",
        "PRSN_INJRY_SEV_ID",
    ).agg(F.count("*").alias("n_persons"))
    sized = counts.withColumn("_size", group_size())
    coarser = sized.withColumn("zip3", F.when(F.col("_size") >= LEAST_GROUP, F.col("zip3")))
    again = coarser.groupBy(*TRAITS, "PRSN_INJRY_SEV_ID").agg(F.sum("n_persons").alias("n_persons"))
    return again.withColumn("_size", group_size()).where(F.col("_size") >= LEAST_GROUP).drop("_size")


# DuckDB SQL of the same results -----------------------------------------------------------------


def _clean_sql(table: str) -> str:
    keys = ROW_KEYS[table]
    conflict = f"COUNT(*) OVER (PARTITION BY {', '.join(keys)}) > 1" if table in UNIQUE_KEYS else "false"
    unit = "(CRASH_ID, UNIT_NBR) NOT IN (SELECT (CRASH_ID, UNIT_NBR) FROM ok)" if "PRSN_NBR" in keys else "false"
    columns = ", ".join(k if k in keys else f"CAST(NULL AS INTEGER) AS {k}" for k in ROW_KEYS["crash_persons"])
    return f"""SELECT '{table}' AS table_name, {columns}, outcome, CAST(SUM(c) AS BIGINT) AS n_rows, COUNT(*) AS n_distinct FROM (
      SELECT *, CASE WHEN CRASH_ID IS NULL THEN 'no_crash_number'
        WHEN CRASH_ID NOT IN (SELECT CRASH_ID FROM crashes) THEN 'unknown_crash'
        WHEN {conflict} THEN 'conflicting' WHEN {unit} THEN 'unknown_unit' ELSE 'accepted' END AS outcome
      FROM (SELECT *, COUNT(*) AS c FROM {table} GROUP BY ALL)) GROUP BY ALL"""


CLEAN_CRASH_EXTRACT_SQL = """WITH ok AS (
  SELECT CRASH_ID, UNIT_NBR FROM (SELECT DISTINCT * FROM crash_units)
  WHERE CRASH_ID IN (SELECT CRASH_ID FROM crashes) GROUP BY 1, 2 HAVING COUNT(*) = 1)
""" + " UNION ALL ".join(_clean_sql(t) for t in CHILD_TABLES)

PUBLIC_PERSON_EXTRACT_SQL = """
WITH p AS (
  SELECT CASE WHEN regexp_full_match(DRVR_ZIP, '[0-9]{5}') AND DRVR_ZIP <> '00000' THEN left(DRVR_ZIP, 3) END AS zip3,
         CASE WHEN regexp_full_match(trim(PRSN_AGE, ' '), '[0-9]{1,3}') THEN CAST(trim(PRSN_AGE, ' ') AS INTEGER) END AS age,
         PRSN_GNDR_ID AS g, PRSN_ETHNICITY_ID AS e, PRSN_INJRY_SEV_ID AS s FROM (SELECT DISTINCT * FROM crash_persons)),
a AS (SELECT * REPLACE (CASE WHEN age BETWEEN 1 AND 110 THEN CAST(age // 10 * 10 AS INTEGER) END AS age) FROM p),
b AS (SELECT * REPLACE (CASE WHEN COUNT(*) OVER (PARTITION BY zip3, age, g, e) >= 10 THEN zip3 END AS zip3) FROM a),
c AS (SELECT *, COUNT(*) OVER (PARTITION BY zip3, age, g, e) AS n FROM b)
SELECT zip3, age AS age_band, g AS PRSN_GNDR_ID, e AS PRSN_ETHNICITY_ID, s AS PRSN_INJRY_SEV_ID, COUNT(*) AS n_persons
FROM c WHERE n >= 10 GROUP BY ALL
"""
