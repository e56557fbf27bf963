"""Analyses of charges, citations, damaged property and vehicle identification numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import normalized_text, valid_vin
from roadlens.operators import top_k
from roadlens.sources import read_table


def _n() -> F.Column:
    return F.count(F.lit(1))


def charges_per_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crash, its charge rows and distinct citation numbers."""
    charges = read_table(spark, data_dir, "crash_charges")
    return charges.groupBy("CRASH_ID").agg(
        _n().alias("n_charges"), F.count_distinct("CITATION_NBR").alias("n_citations")
    )


def top_charges(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent charge texts with their charge and crash counts."""
    charges = read_table(spark, data_dir, "crash_charges").where(F.col("CHARGE").isNotNull())
    counts = charges.groupBy("CHARGE").agg(
        _n().alias("n_charges"), F.count_distinct("CRASH_ID").alias("n_crashes")
    )
    return top_k(counts, "n_charges", k, ["CHARGE"])


def repeated_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation numbers on more than one distinct charge row."""
    charges = read_table(spark, data_dir, "crash_charges").where(
        F.col("CITATION_NBR").isNotNull() & (F.col("CITATION_NBR") != "NA")
    )
    distinct_rows = charges.distinct()
    out = distinct_rows.groupBy("CITATION_NBR").agg(
        _n().alias("n_rows"), F.count_distinct("CRASH_ID").alias("n_crashes")
    )
    return out.where(F.col("n_rows") >= 2)


def damaged_property_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damaged-property descriptions normalised for case and spacing, with row and crash counts."""
    damages = read_table(spark, data_dir, "crash_damages")
    prop = normalized_text("DAMAGED_PROPERTY")
    kept = damages.select(prop.alias("property"), "CRASH_ID").where(
        F.col("property").isNotNull() & (F.col("property") != "")
    )
    return kept.groupBy("property").agg(
        _n().alias("n_rows"), F.count_distinct("CRASH_ID").alias("n_crashes")
    )


def repeat_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed VINs seen in at least two distinct crashes.

    ``count_distinct`` is planned as a de-duplication on (VIN, crash) before the per-VIN count,
    so a masked VIN shared by a large share of all rows is spread over many tasks.
    """
    units = read_table(spark, data_dir, "crash_units").where(
        F.col("CRASH_ID").isNotNull() & valid_vin("VIN")
    )
    out = units.groupBy("VIN").agg(
        F.count_distinct("CRASH_ID").alias("n_crashes"), _n().alias("n_units")
    )
    return out.where(F.col("n_crashes") >= 2)


# DuckDB SQL of the same results -----------------------------------------------------------------

CHARGES_PER_CRASH_SQL = """
SELECT CRASH_ID, COUNT(*) AS n_charges, COUNT(DISTINCT CITATION_NBR) AS n_citations
FROM crash_charges GROUP BY 1
"""

TOP_CHARGES_SQL = """
SELECT CHARGE, COUNT(*) AS n_charges, COUNT(DISTINCT CRASH_ID) AS n_crashes
FROM crash_charges WHERE CHARGE IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""

REPEATED_CITATIONS_SQL = """
SELECT CITATION_NBR, COUNT(*) AS n_rows, COUNT(DISTINCT CRASH_ID) AS n_crashes
FROM (SELECT DISTINCT * FROM crash_charges WHERE CITATION_NBR IS NOT NULL AND CITATION_NBR <> 'NA')
GROUP BY 1 HAVING COUNT(*) >= 2
"""

REPEAT_VEHICLES_SQL = """
SELECT VIN, COUNT(DISTINCT CRASH_ID) AS n_crashes, COUNT(*) AS n_units
FROM crash_units WHERE CRASH_ID IS NOT NULL AND regexp_matches(VIN, '^[0-9A-HJ-NPR-Z]{17}$')
GROUP BY 1 HAVING COUNT(DISTINCT CRASH_ID) >= 2
"""
