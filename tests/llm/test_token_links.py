"""Token links against a plain count over all pairs of tokens."""

import hashlib
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.llm import token_links
from roadlens.llm.byte_bpe import byte_characters, read_file, vocabulary_path

JSON, PIECES = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
PARTS = [*"abcé ßñ  \n\t123,.!=", "<|endoftext|>", "<s>", "<0x41>", " internationalization", "中文", "😀", "▁", " the", "=" * 40]


@pytest.fixture(scope="module")
def groups_of():
    """Groups of a text as lists of (ids by the first tokenizer, ids by the second)."""
    first = Tokenizer.from_file(JSON)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    to_byte = byte_characters()

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def groups(text):
        if not text:
            return []
        a = [(i, bytes(to_byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, piece_bytes(i)) for i in second.encode(text)]
        if any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
            return []
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
        found, begin = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            found.append(tuple([i for (i, _), e in zip(side, end) if begin < e <= cut] for side, end in zip((a, b), ends)))
            begin = cut
        return found

    return groups


def expected(texts, groups_of):
    """Per text the values that the operator returns, and the number of documents and links per pair."""
    groups = [groups_of(t) for t in texts]
    links = [Counter(pair for a, b in g for pair in product(a, b)) for g in groups]
    count, total = Counter(pair for one in links for pair in one), sum(links, Counter())
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    rows = []
    for g, one in zip(groups, links):
        written = ";".join("|".join(",".join(map(str, side)) for side in pair) for pair in g)
        rows.append((
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), one.total(),
            sum(n for pair, n in one.items() if count[pair] == best[pair[0]]),
            sum(n * count[pair] for pair, n in one.items()),
            hashlib.sha256(written.encode()).hexdigest() if g else "",
        ))
    return rows, {pair: (count[pair], total[pair]) for pair in count}


@pytest.mark.parametrize("block_links", [8_000_000, 500])
def test_links_and_counts_are_those_of_all_pairs(spark, groups_of, monkeypatch, block_links):
    monkeypatch.setattr(token_links, "BLOCK_LINKS", block_links)
    draw = random.Random(3)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 30))) for _ in range(300)]
    texts += [None, "", "the cat", "the cat", "=" * 3001, "a▁b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.withColumns({"block": F.lit("other"), "id": F.lit(1), "pair": F.lit(2)}).repartition(3)
    found = token_links.align_tokens(docs, read_file(JSON), read_file(PIECES))
    rows, pairs = expected(texts, groups_of)
    assert [tuple(r)[1:] for r in found.documents.orderBy("doc_id").collect()] == rows
    assert {(r.a, r.b): (r.n_documents, r.n_links) for r in found.pairs.collect()} == pairs


def test_chunks_give_the_ids_of_the_whole_text():
    aligner = token_links.Aligner(read_file(JSON), read_file(PIECES))
    draw = random.Random(4)
    for _ in range(5000):
        text = "".join(draw.choice(PARTS) for _ in range(draw.randint(1, 30))).replace("▁", " ")
        a, b = aligner.encode(text)
        assert a.tolist() == aligner.first.ids(" " + text, special=False).tolist(), text
        assert b.tolist() == aligner.second.encode(text), text


def test_slices_change_nothing(monkeypatch):
    aligner = token_links.Aligner(read_file(JSON), read_file(PIECES))
    texts = ["internationalization 中文😀 " * 50, None, "=" * 999, "the cat"]
    rows, links = aligner.align(texts, 5)
    monkeypatch.setattr(token_links, "SLICE_LINKS", 3)
    again, sliced = aligner.align(texts, 5)
    assert rows == again and len(sliced) > len(links) == 1
    for whole, parts in zip(links[0], token_links.summed(*(np.concatenate(c) for c in zip(*sliced)))):
        assert (whole == parts).all()
    monkeypatch.setattr(token_links, "SLICE_BYTES", 1000)
    batch = pa.RecordBatch.from_pydict({"text": texts})
    assert [part.column("text").to_pylist() for part in token_links.text_slices(batch)] == [texts[:1], texts[1:3], texts[3:]]


def test_odd_rows(spark):
    rows = [(None, "one two"), (1, "one two"), (1, "one two"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = token_links.align_tokens(docs, read_file(JSON), read_file(PIECES)).documents.collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in found) == [(0, 2, 6), (1, 2, 6), (1, 2, 6), (2, 0, 0)]
    for empty in (docs.limit(0), docs.where("text IS NULL")):
        assert token_links.align_tokens(empty, read_file(JSON), read_file(PIECES)).documents.count() == empty.count()
