"""Language mixtures: held-out accuracy, recovered proportions and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from roadlens.llm.jobs import document_languages
from roadlens.llm.language_mix import fit_proportions, gram_buckets, languages_of, train_languages

ENGLISH = "the house that stands on the hill was sold to another family this year"
GERMAN = "das haus auf dem berg wurde in diesem jahr an eine andere familie verkauft"
SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_documents_get_their_language(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    found = document_languages(spark, folder).join(labels, "doc_id").where("held_out and lang is not null").toPandas()
    assert len(found) > 100
    assert (found.lang == found.lang_pred).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_mixture_and_odd_texts(spark):
    rows = [(i, text, lang, None) for i, (text, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 3)]
    rows += [(7, None, "en", None), (8, "xyz", None, None)]
    model = train_languages(spark.createDataFrame(rows, SCHEMA))
    assert model.languages == ["de", "en"]
    asked = [ENGLISH, f"{ENGLISH}. {ENGLISH}. {GERMAN}.", None, "", "12 345 !?", "the " * 50_000]
    docs = spark.createDataFrame([(i, t, "de", "x") for i, t in enumerate(asked)], SCHEMA)
    one, two, *none, long = [r[0] for r in docs.orderBy("doc_id").select(languages_of(docs, F.col("text"), model)).collect()]
    assert (one.lang_pred, one.languages) == ("en", ["en"]) and one.score == 1
    assert two.languages == ["en", "de"] and 0.55 < two.score < 0.75
    assert all((r.lang_pred, r.score, r.languages) == ("und", 0, []) for r in none)
    assert long.lang_pred == "en"


def test_no_labels_give_no_languages(spark):
    docs = spark.createDataFrame([(1, ENGLISH, None, None)], SCHEMA)
    model = train_languages(docs)
    assert model.languages == []
    assert docs.select(languages_of(docs, F.col("text"), model)).first()[0].lang_pred == "und"


def test_proportions_are_recovered():
    rng = np.random.default_rng(1)
    likelihood = rng.dirichlet(np.full(200, 0.1), 3) + 1e-9
    counts = rng.multinomial(50_000, np.array([0.6, 0.3, 0.1]) @ likelihood / likelihood.sum(axis=1).mean())
    share, _ = fit_proportions(likelihood, counts)
    assert np.abs(share - [0.6, 0.3, 0.1]).max() < 0.03


def test_trigrams_ignore_case_and_other_characters():
    assert gram_buckets("Ab, c!").tolist() == gram_buckets("...ab --  C").tolist()
    assert [len(gram_buckets(t)) for t in (None, "", "12", "a", "a b")] == [0, 0, 0, 1, 3]
