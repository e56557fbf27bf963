"""Estimates from bounded memory, and a crash-level random sample.

- Distinct crashes per licence state: HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation, so 5% is five standard deviations.
- Frequent makes: a frequent-items sketch (``approx_top_k``) tracking 10,000 values, error below
  0.0005 N over N rows, reported from 0.0095 N.
- Age quartiles: ``percentile_approx`` with accuracy 10,000, a rank error of at most 0.0001 n.
- Sample: a hash of the crash number decides, so a crash comes with all of its unit rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.sampling import sample_by_key
from roadlens.plans.persons import person_age
from roadlens.sources import read_table

DISTINCT_RSD = 0.01
HEAVY_SHARE = 0.0095
HEAVY_ITEMS = 10_000
QUANTILE_ACCURACY = 10000
SAMPLE_FRACTION = 0.01


def approx_distinct_crashes_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct crashes per vehicle licence state (HyperLogLog++)."""
    units = read_table(spark, data_dir, "crash_units").where(F.col("CRASH_ID").isNotNull())
    return units.groupBy("VEH_LIC_STATE_ID").agg(
        F.approx_count_distinct("CRASH_ID", rsd=DISTINCT_RSD).cast("double").alias("n_crashes_est")
    )


def approx_top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes holding at least about one percent of unit rows, with estimated counts."""
    units = read_table(spark, data_dir, "crash_units")
    top = F.expr(f"approx_top_k(VEH_MAKE_ID, {int(1 / HEAVY_SHARE)}, {HEAVY_ITEMS})")
    found = units.agg(F.count("*").alias("n"), top.alias("top")).select("n", F.inline("top"))
    return found.where(F.col("count") >= HEAVY_SHARE * F.col("n")).select(
        F.col("item").alias("VEH_MAKE_ID"), F.col("count").cast("double").alias("n_units_est")
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age quartiles per recorded gender, ages read leniently from text."""
    persons = read_table(spark, data_dir, "crash_persons").select(
        "PRSN_GNDR_ID", person_age().alias("age")
    )
    q = F.percentile_approx(F.col("age"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    out = persons.where(F.col("age").isNotNull()).groupBy("PRSN_GNDR_ID").agg(q.alias("q"))
    return out.select(
        "PRSN_GNDR_ID",
        *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(("q25", "q50", "q75"))],
    )


def sampled_crash_units(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """All unit rows of a one-percent random sample of crashes."""
    units = read_table(spark, data_dir, "crash_units")
    return sample_by_key(units, "CRASH_ID", SAMPLE_FRACTION, seed)
