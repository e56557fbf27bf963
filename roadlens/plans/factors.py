"""Contributing factors that occur together in fatal crashes, and how deadly each combination is."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import is_killed
from roadlens.plans.crash_feed import current_crashes
from roadlens.plans.report import FACTOR_COLUMNS
from roadlens.session import job_dir
from roadlens.sources import read_table

#: A combination is reported from this many fatal crashes on, and from this percentage of all of them.
LEAST_FATAL, LEAST_PERCENT = 2, 1


def crash_factors(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """Per reported crash, whether it is fatal, and the distinct factors of all its units in ascending order."""
    cited = units.where("CRASH_ID IS NOT NULL").select("CRASH_ID", F.explode(F.array(*FACTOR_COLUMNS)).alias("factor"))
    factors = cited.where("factor <> 'NA'").groupBy("CRASH_ID").agg(F.array_sort(F.collect_set("factor")).alias("factors"))
    known = current_crashes(crashes).select("CRASH_ID", is_killed("CRASH_SEV_ID").alias("is_fatal"))
    return known.join(factors, "CRASH_ID", "left")


def frequent_combinations(
    crashes: DataFrame, least_fatal: int = LEAST_FATAL, least_percent: int = LEAST_PERCENT
) -> DataFrame:
    """Combinations of two or more ``factors`` that are frequent in the fatal ones of ``crashes``.

    FP-growth finds the combinations among fatal crashes, which are few. To count them in all crashes, equal sets
    of factors are counted first; a set then meets only combinations that begin with one of its factors.
    """
    spark = crashes.sparkSession
    path = f"{job_dir(spark, 'factor_combinations')}/crashes"
    crashes.write.parquet(path)
    crashes = spark.read.parquet(path)
    fatal = crashes.where("is_fatal")
    least = max(least_fatal, -(-fatal.count() * least_percent // 100))
    several = crashes.where(F.size("factors") > 1)
    fatal = several.where("is_fatal").select("factors")
    # Half a crash less keeps rounding from raising the limit by one.
    support = min(1.0, (least - 0.5) / max(1, fatal.count()))
    frequent = FPGrowth(itemsCol="factors", minSupport=support).fit(fatal).freqItemsets
    combinations = frequent.where((F.size("items") > 1) & (F.col("freq") >= least)).select(
        F.array_sort("items").alias("combination"), F.col("freq").alias("n_fatal")
    )

    sets = several.groupBy("factors").agg(F.count("*").alias("n")).withColumn("first", F.explode("factors"))
    held = sets.join(combinations.withColumn("first", F.col("combination")[0]), "first").where(
        F.size(F.array_except("combination", "factors")) == 0
    )
    return held.groupBy("combination", "n_fatal").agg(F.sum("n").alias("n_crashes")).select(
        F.array_join("combination", " + ").alias("factors"),
        F.size("combination").alias("n_factors"),
        "n_fatal",
        "n_crashes",
        (F.col("n_fatal") / F.col("n_crashes")).alias("fatal_share"),
    )


def factor_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors that occur together in at least one percent of fatal crashes."""
    return frequent_combinations(
        crash_factors(read_table(spark, data_dir, "crashes"), read_table(spark, data_dir, "crash_units"))
    )
