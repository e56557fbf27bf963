"""Token operations against the public tokenizer libraries, on ordinary and odd texts."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.llm.byte_bpe import ChunkCache, encoder, read_file, vocabulary_path
from roadlens.llm.prefix_counts import PrefixCounter, prefix_token_counts, token_budget
from roadlens.llm.sentencepiece_bpe import PieceCodec, decoded, encoded, piece_model, round_trip_digest

JSON = vocabulary_path("byte_bpe_50k.json")
RANKS = vocabulary_path("byte_bpe_50k.tiktoken")
PARTS = [*"abcdeé ßñ  \n\t'sltrvm123,.!<|>\x1c\x85\xa0　中文一²½٣\U0001f600́",
         "<|endoftext|>", "'ll", "'re", " the", "    ", "-------", " internationalization"]


def random_texts(count, seed):
    draw = random.Random(seed)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 25))) for _ in range(count)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(JSON)


def test_counts_at_every_prefix_are_those_of_encoding_the_prefix(library):
    counts = PrefixCounter(read_file(JSON)).counts
    for text in [*random_texts(400, 1), "a" * 300, "well, they'll go\n\n  home  "]:
        assert counts(text).tolist() == [
            len(library.encode(text[: n + 1], add_special_tokens=False).ids) for n in range(len(text))
        ], repr(text)


def test_codec_gives_the_ids_of_the_rank_file():
    codec, reference = PieceCodec(piece_model(read_file(RANKS))), encoder(read_file(RANKS))
    assert isinstance(reference, tiktoken.Encoding)
    for text in [*random_texts(2000, 2), "z" * 5000, "ab " * 3000]:
        ids = codec.encode(text)
        assert ids.tolist() == reference.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_full_cache_starts_again_and_keeps_results_right(monkeypatch):
    monkeypatch.setattr(ChunkCache, "MOST_CHUNKS", 3)
    cache = ChunkCache(str.encode)
    text = "one two three four five two one " + "x" * 100
    assert cache.of_text(text) == text.encode()
    assert len(cache) <= 3


ROWS = [(1, None), (2, ""), (3, "one two  three"), (3, "one two  three"), (None, "<|endoftext|> é" * 50)]


def frame(spark, rows=ROWS):
    """Documents with further columns that bear the names of results."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.withColumns({"n_tokens": F.lit("other"), "part": F.lit(None).cast("int")})


def test_budget_answers_match_re_encoding(spark, library):
    docs = frame(spark)
    found = docs.select("text", token_budget(docs, F.col("text"), read_file(JSON), 3).alias("a")).collect()
    assert len(found) == len(ROWS)
    for text, answer in found:
        text = text or ""
        count = lambda n: len(library.encode(text[:n], add_special_tokens=False).ids)
        longest = max(n for n in range(len(text) + 1) if count(n) <= 3)
        assert tuple(answer) == (len(text.encode()), count(len(text)), longest)
    counts = docs.where("doc_id = 3").select(prefix_token_counts(docs, F.col("text"), read_file(JSON))).first()[0]
    assert len(counts) == len("one two  three")


def test_digests_and_round_trip_columns(spark):
    docs = frame(spark)
    reference = encoder(read_file(RANKS))
    ids = encoded(docs, F.col("text"), read_file(RANKS))
    back = docs.select("text", ids.alias("ids")).select("text", "ids", decoded(docs, F.col("ids"), read_file(RANKS)))
    for text, found, data in back.collect():
        assert found == reference.encode_ordinary(text or "") and bytes(data) == (text or "").encode()
    digest = round_trip_digest(docs, F.col("text"), read_file(RANKS))
    for text, got in docs.select("text", digest).collect():
        want = np.array(reference.encode_ordinary(text or ""), dtype="<u4")
        assert tuple(got) == (
            len(want), hashlib.sha256(want.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()
        )
    empty = frame(spark, [])
    assert empty.select(round_trip_digest(empty, F.col("text"), read_file(RANKS))).count() == 0
