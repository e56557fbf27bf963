"""Fatality risk model: the chance that a person in a crash is killed.

A Spark ML pipeline over person records: categorical fields (trimmed and upper-cased, so case
variants fall together) are indexed and one-hot encoded, age is read leniently with a missing
flag, and a few crash-level context counts come from the other person rows of the same crash
(how many persons, pedestrians, riders and ejected persons it has; never their injuries). A
logistic regression learns the killed probability. Rows whose crash number is divisible by 5
are held out for scoring and never seen in training. The fitted pipeline is saved, and scoring
loads it back, so a later run can score new persons with the same model.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import trimmed_upper
from roadlens.operators import join_per_key
from roadlens.plans.persons import person_age
from roadlens.session import job_dir
from roadlens.sources import read_table

# Person fields used as categories.
CATEGORICAL = (
    "PRSN_TYPE_ID",
    "PRSN_OCCPNT_POS_ID",
    "PRSN_EJCT_ID",
    "PRSN_REST_ID",
    "PRSN_AIRBAG_ID",
    "PRSN_HELMET_ID",
    "PRSN_SOL_FL",
    "PRSN_ALC_SPEC_TYPE_ID",
    "PRSN_ALC_RSLT_ID",
    "PRSN_DRG_SPEC_TYPE_ID",
    "PRSN_DRG_RSLT_ID",
    "DRVR_DRG_CAT_1_ID",
    "PRSN_GNDR_ID",
    "PRSN_ETHNICITY_ID",
    "DRVR_LIC_TYPE_ID",
    "DRVR_LIC_CLS_ID",
)
NUMERIC = ("age", "age_missing", "crash_persons", "crash_pedestrians", "crash_riders", "crash_ejected")
HOLDOUT_MODULUS = 5


def labelled_persons(persons: DataFrame) -> DataFrame:
    """Persons with a crash number and a severity, with ``label`` and model features."""
    rows = persons.where(F.col("CRASH_ID").isNotNull() & F.col("PRSN_INJRY_SEV_ID").isNotNull())
    context = persons.where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).cast("double").alias("crash_persons"),
        F.count(F.when(trimmed_upper("PRSN_TYPE_ID").contains("PEDESTRIAN"), 1)).cast("double").alias("crash_pedestrians"),
        F.count(F.when(trimmed_upper("PRSN_TYPE_ID").contains("MOTORCYCLE"), 1)).cast("double").alias("crash_riders"),
        F.count(F.when(trimmed_upper("PRSN_EJCT_ID").isin("YES", "PARTIAL"), 1)).cast("double").alias("crash_ejected"),
    )
    age = person_age()
    features = rows.select(
        "CRASH_ID",
        "UNIT_NBR",
        "PRSN_NBR",
        (F.col("PRSN_INJRY_SEV_ID") == "KILLED").cast("double").alias("label"),
        F.coalesce(age.cast("double"), F.lit(0.0)).alias("age"),
        F.when(age.isNull(), 1.0).otherwise(0.0).alias("age_missing"),
        *[F.coalesce(trimmed_upper(c), F.lit("<NULL>")).alias(c) for c in CATEGORICAL],
    )
    return join_per_key(features, context, "CRASH_ID")


def is_holdout(col: str = "CRASH_ID") -> F.Column:
    return F.pmod(F.col(col), F.lit(HOLDOUT_MODULUS)) == 0


def risk_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + list(NUMERIC), outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01, tol=1e-4, elasticNetParam=0.0, standardization=True),
        ]
    )


def train_risk_model(persons: DataFrame, model_path: str) -> PipelineModel:
    """Fit the pipeline on the training rows only and save it to ``model_path``.

    The training rows are persisted (memory, spilling to disk) for the duration of the fit: the
    indexer pass and the optimiser's passes then read them instead of recomputing the join with
    the per-crash context each time. A lost block is recomputed from lineage.
    """
    train = labelled_persons(persons).where(~is_holdout()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = risk_pipeline().fit(train)
    finally:
        train.unpersist()
    model.write().overwrite().save(model_path)
    return model


def score_persons(persons: DataFrame, model_path: str) -> DataFrame:
    """Score the held-out persons with the saved model: (CRASH_ID, UNIT_NBR, PRSN_NBR, p_killed, label)."""
    model = PipelineModel.load(model_path)
    scored = model.transform(labelled_persons(persons).where(is_holdout()))
    return scored.select(
        "CRASH_ID",
        "UNIT_NBR",
        "PRSN_NBR",
        vector_to_array(F.col("probability"))[1].alias("p_killed"),
        "label",
    )


def area_under_roc(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(
        rawPredictionCol="p_killed", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored)


def fatality_risk_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on persons of crashes not divisible by 5, save the model, score the others."""
    persons = read_table(spark, data_dir, "crash_persons")
    path = model_path or f"{job_dir(spark, 'fatality_risk')}/model"
    train_risk_model(persons, path)
    return score_persons(persons, path).drop("label")
