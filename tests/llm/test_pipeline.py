"""The corpus pipeline on a small made-up corpus, stage by stage."""

import random

import corpus_pipeline
from roadlens.llm.secrets import REPLACEMENT

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part int"


def test_stages_keep_clean_documents_and_apply_their_decisions(spark, scratch_dir):
    draw = random.Random(2)
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "glass") for b in ("ing", "ed", "ly", "ness", "er")]
    text = lambda: " ".join(draw.choices(words, k=120))
    clean = [text() for _ in range(20)]
    secret = text() + ' token = "9f2c4be17a60d35e8841bb02c7fa96d3e05b1c7a"'  # made up
    texts = [*clean, secret, clean[0], clean[0], None, "", "123 456", "12.5 %"]
    rows = [(i, t, "en", "web", len(t or ""), None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, scratch_dir)
        assert out.schema.names == docs.schema.names
        out.write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        kept.append({r.doc_id: r for r in docs.collect()})
    assert sorted(kept[0]) == list(range(23))
    assert sorted(kept[1]) == list(range(21))
    assert [kept[2][i].text for i in range(20)] == clean
    assert kept[2][20].text.endswith(f'token = "{REPLACEMENT}"') and kept[2][20].n_chars == len(kept[2][20].text)

    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.collect()} == set(range(21))


def test_empty_and_unlabelled_documents(spark, scratch_dir):
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch_dir).count() == 0
    unlabelled = spark.createDataFrame([(1, "some words", None, None, 10, None)], SCHEMA)
    assert corpus_pipeline.STAGES[0][1](spark, unlabelled, scratch_dir).count() == 1


def test_documents_in_no_language_go(spark):
    # Made-up words, and made-up strings of random letters.
    draw = random.Random(6)
    words = ["".join(draw.choices("aeiou", k=1) + draw.choices("lmnrst", k=2) + ["a"]) for _ in range(60)]
    rows = [(i, " ".join(draw.choices(words, k=400)), "en") for i in range(200)]
    letters = [chr(c) for c in range(0x4E00, 0x9000)]
    rows += [(1000 + i, "".join(draw.choices(letters, k=300)), None) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(200))


def test_columns_of_other_names_stay(spark):
    text = " ".join(str(i) for i in range(50))
    docs = spark.createDataFrame([(1, text, "a"), (2, text, "b"), (3, "short", "c")], "doc_id long, text string, row_key string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.row_key for r in kept.collect()) == ["a", "c"]
    assert corpus_pipeline.redact_secrets(spark, docs, "").columns == docs.columns


def test_one_row_of_each_group_of_copies_stays(spark):
    draw = random.Random(4)
    first, second, third, fourth = (" ".join(str(draw.random()) for _ in range(80)) for _ in range(4))
    rows = [(5, first), (5, second), (2, first), (None, third), (None, third), (7, fourth), (7, fourth), (None, first)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t), None) for i, t in rows], SCHEMA)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(2, first), (5, second), (None, third), (7, fourth)], key=str)
