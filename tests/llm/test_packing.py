"""Packing: every token of every document lies in exactly one place, within all limits."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadlens.llm.byte_bpe import read_file, vocabulary_path
from roadlens.llm.packing import Limits, pack_documents, plan_sequences

VOCABULARY = vocabulary_path("byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, length string, part int"


def expected_ids(text):
    ids = Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 0], dtype="<u4")


def test_every_piece_holds_its_documents_ids(spark):
    texts = [None, "", "a", "the cat sat " * 40, "one two", "one two", "x<|endoftext|>y é", "z" * 500, "\n \n"]
    rows = [(i, t, "other column", None) for i, t in enumerate(texts)] + [(None, "no id", None, None)]
    limits = Limits(max_tokens=16, max_documents=4, max_attention=260)
    packed = pack_documents(spark.createDataFrame(rows, SCHEMA), read_file(VOCABULARY), limits).toPandas()
    for doc_id, text, *_ in rows:
        ids = expected_ids(text)
        own = packed[packed.doc_id.isna() if doc_id is None else packed.doc_id == doc_id].sort_values("piece")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() == len(ids)
        assert own.length[1:].eq(16).all()
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s : s + n]) for s, n in zip(own.start, own.length)]
    packed = packed.sort_values("offset")
    by_sequence = packed.groupby("sequence_id")
    assert (packed.offset == by_sequence.length.cumsum() - packed.length).all()
    assert by_sequence.length.sum().max() <= 16
    assert by_sequence.size().max() <= 4
    assert by_sequence.length.apply(lambda n: (n**2).sum()).max() <= 260


def test_very_long_white_space(spark):
    text = "a" + " " * 1_100_000 + "b<|endoftext|>"
    packed = pack_documents(spark.createDataFrame([(1, text, "", 0)], SCHEMA), read_file(VOCABULARY), Limits(2048, 2048, 2048**2))
    ids = expected_ids(text)
    assert [r.ids_crc32 for r in packed.orderBy("piece").collect()] == [
        zlib.crc32(ids[r.start : r.start + r.length]) for r in packed.orderBy("piece").collect()
    ]
    assert packed.groupBy().sum("length").first()[0] == len(ids)


def test_empty_table_gives_no_rows(spark):
    limits = Limits(max_tokens=16, max_documents=16, max_attention=256)
    assert pack_documents(spark.createDataFrame([], SCHEMA), read_file(VOCABULARY), limits).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_plan_numbers_each_piece_once_and_keeps_all_limits(rule):
    rng = np.random.default_rng(5)
    counts = {int(n): int(rng.integers(1, 60)) for n in rng.choice(np.arange(1, 101), 40, replace=False)}
    limits = Limits(max_tokens=100, max_documents=5, max_attention=9000, rule=rule, weights=(1.0, 0.3, 0.2))
    counts = {n: c for n, c in counts.items() if n * n <= limits.max_attention}
    sequences: dict[int, list[tuple[int, int]]] = {}
    numbered: dict[int, list[int]] = {}
    for length, first, last, sequence, per, offset in plan_sequences(counts, limits):
        for nth in range(first, last):
            at = sequence + (nth - first) // per
            sequences.setdefault(at, []).append((offset + (nth - first) % per * length, length))
            numbered.setdefault(length, []).append(nth)
    assert {n: sorted(v) for n, v in numbered.items()} == {n: list(range(c)) for n, c in counts.items()}
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 100 and len(held) <= 5 and sum(n * n for _, n in held) <= 9000


def test_plan_is_as_small_as_the_tokens_allow():
    rng = np.random.default_rng(6)
    lengths, counts = np.unique(rng.integers(1, 2049, 20_000), return_counts=True)
    plan = plan_sequences(dict(zip(lengths.tolist(), counts.tolist())), Limits(2048, 2048, 2048**2))
    used = (plan[:, 3] - (plan[:, 1] - plan[:, 2]) // plan[:, 4]).max()
    assert used <= 1.01 * (lengths * counts).sum() / 2048
