import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from roadlens.operators.versions import latest_versions, merge_versions
from roadlens.plans import charges, risk_model
from roadlens.sources import read_table
from tests.compare import normalized


def test_damaged_property_keywords_brute_force(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        table = pq.read_table(os.path.join(d, "crash_damages.parquet")).to_pylist()
        expected = {}
        for r in table:
            text = r["DAMAGED_PROPERTY"]
            if text is None:
                continue
            prop = re.sub(r"\s+", " ", text).strip(" ").upper()
            if not prop:
                continue
            n, crashes = expected.get(prop, (0, set()))
            if r["CRASH_ID"] is not None:
                crashes = crashes | {r["CRASH_ID"]}
            expected[prop] = (n + 1, crashes)
        got = {r[0]: (r[1], r[2]) for r in charges.damaged_property_keywords(spark, d).collect()}
        assert got == {k: (n, len(c)) for k, (n, c) in expected.items()}


def test_unicode_case_and_spacing(spark):
    # Made-up property descriptions.
    df = spark.createDataFrame(
        [(1, " Fence "), (2, "FENCE"), (3, "Straße  sign"), (3, "STRASSE SIGN"), (4, "   "), (5, None)],
        "CRASH_ID long, DAMAGED_PROPERTY string",
    )
    from roadlens.functions import normalized_text

    out = sorted(
        df.select(normalized_text("DAMAGED_PROPERTY").alias("p"))
        .where("p IS NOT NULL AND p <> ''")
        .groupBy("p")
        .count()
        .collect()
    )
    assert [tuple(r) for r in out] == [("FENCE", 2), ("STRASSE SIGN", 2)]


def test_merge_versions_is_order_and_batch_independent(spark, sf001):
    crashes = read_table(spark, sf001, "crashes")
    whole = normalized(latest_versions(crashes, "CRASH_ID", "RPT_RECEIVED_TS").collect())
    a, b = crashes.randomSplit([0.5, 0.5], seed=3)
    current = latest_versions(b, "CRASH_ID", "RPT_RECEIVED_TS")
    merged = merge_versions(current, a, "CRASH_ID", "RPT_RECEIVED_TS")
    assert normalized(merged.collect()) == whole
    again = merge_versions(merged, a, "CRASH_ID", "RPT_RECEIVED_TS")
    assert normalized(again.collect()) == whole


def test_risk_model_trains_on_training_rows_and_scores_holdout(spark, sf001, scratch_dir):
    persons = read_table(spark, sf001, "crash_persons")
    path = os.path.join(scratch_dir, "model")
    risk_model.train_risk_model(persons, path)
    scored = risk_model.score_persons(persons, path)
    assert scored.where(F.pmod("CRASH_ID", F.lit(5)) != 0).count() == 0
    expected = persons.where(
        "CRASH_ID IS NOT NULL AND PRSN_INJRY_SEV_ID IS NOT NULL AND pmod(CRASH_ID, 5) = 0"
    ).count()
    assert scored.count() == expected
    assert scored.where("p_killed < 0 OR p_killed > 1 OR p_killed IS NULL").count() == 0
    assert risk_model.area_under_roc(scored) >= 0.70


def test_held_out_labels_do_not_reach_the_risk_model(spark, sf0001, scratch_dir):
    persons = read_table(spark, sf0001, "crash_persons")
    swapped = F.when(F.col("PRSN_INJRY_SEV_ID") == "KILLED", "NOT INJURED").otherwise("KILLED")
    changed = persons.withColumn("PRSN_INJRY_SEV_ID", F.when(risk_model.is_holdout(), swapped).otherwise(F.col("PRSN_INJRY_SEV_ID")))
    fitted = [
        risk_model.train_risk_model(rows, f"{scratch_dir}/{name}").stages[-1]
        for name, rows in (("as_is", persons), ("changed", changed))
    ]
    assert abs(fitted[0].coefficients.toArray() - fitted[1].coefficients.toArray()).max() < 1e-9
    assert abs(fitted[0].intercept - fitted[1].intercept) < 1e-9
