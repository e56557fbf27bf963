"""Crashes linked through vehicles seen in more than one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import valid_vin
from roadlens.operators.components import connected_components
from roadlens.operators.joins import join_per_key
from roadlens.sources import read_table

# A vehicle number found in more crashes than this is a shared placeholder and links nothing.
MAX_CRASHES_PER_VIN = 20


def crash_vin_links(units: DataFrame, max_crashes: int = MAX_CRASHES_PER_VIN) -> DataFrame:
    """Distinct (crash, VIN) pairs of well-formed VINs found in 2 to ``max_crashes`` crashes.

    The distinct pairs are formed first, spread over (VIN, crash), and crashes are counted with
    partial sums, so a masked VIN that covers a large share of all rows never lands in one task.
    """
    pairs = (
        units.where(F.col("CRASH_ID").isNotNull() & valid_vin("VIN"))
        .select("CRASH_ID", "VIN")
        .distinct()
    )
    sizes = pairs.groupBy("VIN").agg(F.count(F.lit(1)).alias("_k"))
    linking = sizes.where((F.col("_k") >= 2) & (F.col("_k") <= max_crashes)).select("VIN")
    return join_per_key(pairs, linking, "VIN", "left_semi")


def linked_groups(units: DataFrame, max_crashes: int = MAX_CRASHES_PER_VIN) -> DataFrame:
    """(CRASH_ID, group_id, group_size) for crashes linked to at least one other crash."""
    labels = connected_components(crash_vin_links(units, max_crashes), "CRASH_ID", "VIN")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return join_per_key(labels, sizes, "component").select(
        "CRASH_ID", F.col("component").alias("group_id"), "group_size"
    )


def linked_crash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of crashes connected through shared vehicle numbers."""
    return linked_groups(read_table(spark, data_dir, "crash_units"))


LINKED_CRASH_GROUPS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT CRASH_ID, VIN FROM crash_units
  WHERE CRASH_ID IS NOT NULL AND regexp_matches(VIN, '^[0-9A-HJ-NPR-Z]{17}$')),
links AS (SELECT * FROM pairs WHERE VIN IN (SELECT VIN FROM pairs GROUP BY VIN HAVING COUNT(*) BETWEEN 2 AND 20)),
edges AS (SELECT DISTINCT a.CRASH_ID AS src, b.CRASH_ID AS dst FROM links a JOIN links b USING (VIN)),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
comp AS (SELECT src AS CRASH_ID, MIN(dst) AS group_id FROM reach GROUP BY 1)
SELECT CRASH_ID, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM comp
"""
