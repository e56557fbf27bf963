"""Nearest binary codes against a comparison with every code."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import hamming_search
from roadlens.llm.hamming_search import nearest_codes, sign_code


def signed(code):
    return code - 2**64 if code >= 2**63 else code


@pytest.mark.parametrize(("count", "k"), [(300, 5), (4, 10)])
def test_neighbours_are_those_of_a_full_comparison(spark, count, k):
    draw = random.Random(count)
    codes = [draw.getrandbits(64) for _ in range(count // 2)]
    codes += [codes[0]] * (count // 4)  # a code that many rows share
    while len(codes) < count:
        codes.append(codes[draw.randrange(len(codes))] ^ 1 << draw.randrange(64))
    rows = [(i, signed(c), "x") for i, c in enumerate(codes)] + [(count, None, "x")]
    items = spark.createDataFrame(rows, "id long, code long, distance string")
    found = {}
    for r in nearest_codes(items, items.where("id % 7 = 0"), k).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.distance, r.id))
    asked = [i for i in range(count) if i % 7 == 0]
    assert sorted(found) == asked
    for q in asked:
        best = sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes) if i != q)[:k]
        assert sorted(found[q]) == [(n + 1, *b) for n, b in enumerate(best)]


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, 5)], "id long, code long")
    assert nearest_codes(items.limit(0), items.limit(0), 3).count() == 0
    assert nearest_codes(items.limit(0), items, 3).count() == 0
    assert nearest_codes(items, items, 3).count() == 0


def test_codes_of_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [2.0, 4.0]), (2, [-1.0, -2.0]), (3, None), (4, []), (5, [None, 1.0]), (6, [float("nan"), 1.0])]
    docs = spark.createDataFrame(rows, "id long, v array<float>")
    codes = [r[0] for r in docs.orderBy("id").select(sign_code(F.col("v"))).collect()]
    assert codes[0] == codes[1] and codes[0] ^ codes[2] == -1
    assert codes[3:] == [None] * 4


def test_distant_neighbours_take_few_jobs(spark):
    # Random codes have distant neighbours, so each query looks up hundreds of values.
    codes = spark.range(4000).select("id", F.xxhash64("id").alias("code"))
    spark.sparkContext.setJobGroup("distant", "")
    assert nearest_codes(codes, codes.where("id % 100 = 0"), 10).count() == 400
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("distant")
    spark.sparkContext.setJobGroup("", "")
    assert len(jobs) < 25


def test_search_in_parts_and_batches(spark, monkeypatch):
    draw = np.random.default_rng(3)
    codes = draw.integers(0, 2**63, 500, dtype=np.uint64)
    codes[100:200] = codes[0] ^ (np.uint64(1) << draw.integers(0, 64, 100, dtype=np.uint64))  # a dense group
    codes = np.unique(codes)
    monkeypatch.setattr(hamming_search, "BATCH", 64)
    query, code, distance = hamming_search.nearest_in_part(codes, np.ones(len(codes), int), codes[::9], 5)
    every = np.bitwise_count(codes[::9, None] ^ codes).astype(int)
    for q, row in enumerate(every):
        best = np.lexsort([np.arange(len(codes)), row])[:6]
        assert code[query == q].tolist() == best.tolist() and distance[query == q].tolist() == row[best].tolist()
    monkeypatch.setattr(hamming_search, "PART_CODES", 100)
    items = spark.createDataFrame(list(enumerate(codes.view(np.int64).tolist())), "id long, code long")
    found = nearest_codes(items, items.where("id % 9 = 0"), 5).orderBy("query_id", "rank").collect()
    assert [r.distance for r in found] == np.sort(every, axis=1)[:, 1:6].ravel().tolist()
