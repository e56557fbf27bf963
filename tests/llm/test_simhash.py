"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from roadlens.llm.simhash import linked_groups, near_duplicates, segment_variants, text_fingerprint

SCHEMA = "doc_id long, text string, fingerprint string, component string"


def plain_fingerprint(text):
    """The definition, word by word and bit by bit."""
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, max_bits):
    """Component of every position by repeated comparison of all pairs."""
    found = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and found[j] < found[i]:
                    found[i], changed = found[j], True
    return found


def test_groups_are_those_of_all_pairs(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["É", "Ünd", "THE"]
    texts = [None, "", "   ", "one", "One two", "one TWO three", "one two three"]
    for _ in range(12):
        base = [draw.choice(words) for _ in range(400)]
        for _ in range(draw.randint(1, 6)):
            base[draw.randrange(400)] = draw.choice(words)
            texts.append(" ".join(base))
    texts += texts[-3:]
    rows = [(i, t, "other", None) for i, t in enumerate(texts)]
    prints = [plain_fingerprint(t) for t in texts]
    component = smallest_reachable(prints, 3)
    assert len(set(component)) < len(set(prints)) < len(texts)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=3, max_bits=3).collect()
    assert sorted((i, f % 2**64, c) for i, f, c in found) == [(i, prints[i], component[i]) for i in range(len(texts))]


def test_empty_table_gives_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA), 3, 3).count() == 0


def test_long_text_is_counted_in_blocks(monkeypatch):
    text = " ".join(str(i % 97) for i in range(1000))
    whole = text_fingerprint(text, 3)
    monkeypatch.setattr("roadlens.llm.simhash.HASH_BLOCK", 64)
    assert text_fingerprint(text, 3) == whole == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 5, 7])
def test_near_fingerprints_share_a_variant(max_bits):
    draw = random.Random(max_bits)
    for _ in range(200):
        a = draw.getrandbits(64)
        b = a
        for bit in draw.sample(range(64), max_bits):
            b ^= 1 << bit
        keys = segment_variants(np.array([a, b], dtype=np.uint64), max_bits // 2 + 1)
        assert (keys[:, 0] == keys[:, 1]).any()


def test_linked_groups_follow_chains():
    values = np.array([0, 0b111, 0b111111, 1 << 40, 0b111 << 60, 0b1 << 41], dtype=np.uint64)
    assert [sorted(g) for g in linked_groups(values, 3)] == [[0, 1, 2, 3, 4, 5]]
    assert [sorted(g) for g in linked_groups(values[[1, 3, 5]], 2)] == [[1, 2]]
