"""The prefix trie against one built turn by turn; all turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadlens.llm import conversation_trie
from roadlens.llm.conversation_trie import NODE, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def expected_nodes(conversations):
    """Nodes of ``conversations``, a dictionary of lists of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    def saved(node):
        return (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0

    return sorted(
        (
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]),
            sum(not children[n] for n in below(node)), sum(saved(n) for n in below(node)),
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node, ids in members.items()
    )


def sorted_nodes(found):
    assert found.columns == list(NODE)
    return sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("cell_bits", [26, 16])
def test_trie_is_that_of_all_prefixes(spark, monkeypatch, cell_bits):
    # A tiny sketch in which most cells are shared proves few singletons, and the trie stays the same.
    monkeypatch.setattr(conversation_trie, "MOST_CELL_BITS", cell_bits)
    draw = random.Random(1)
    texts = ["", "hi", "é", "a", "b"]
    conversations = {}
    for conv_id in range(-200, 70_000, 170):
        shared = [("user", draw.choice(texts)) for _ in range(draw.randint(0, 5))]
        own = [("assistant", f"{conv_id} {i}") for i in range(draw.choice([0, 0, 1, 4]))]
        conversations[conv_id] = shared + own
    rows = [(c, 3 * i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({"depth": F.lit("other"), "alone": F.lit(1)})
    found = prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert sorted_nodes(found) == expected_nodes(conversations)


def test_sketch_never_takes_a_shared_prefix_for_a_singleton(spark):
    digests = [n % 90_000 for n in range(100_000)]
    prefixes = spark.createDataFrame([(n, 1, 0) for n in digests], "key_1 long, depth int, parent_1 long").repartition(5)
    prefixes = prefixes.withColumn("key_1", F.xxhash64("key_1"))
    screened = conversation_trie.with_singletons(prefixes, 16).groupBy("key_1").agg(F.count("*").alias("n"), F.max("alone").alias("a"))
    found = {(r.n, r.a): r["count"] for r in screened.groupBy("n", "a").count().collect()}
    assert (2, True) not in found and found[(2, False)] == 10_000 and found[(1, True)] > 10_000


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, None, "", ""), (2, 1, "user", "a"), (2, 1, "user", "a"), (None, 0, "user", "a")]
    assert sorted_nodes(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == expected_nodes(
        {1: [("", ""), ("user", "a")], 2: [("", ""), ("user", "a"), ("user", "a")]}
    )
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).collect() == []
    only_ids = spark.createDataFrame([(5,), (3,), (3,)], "conv_id long")
    assert sorted_nodes(prefix_trie(empty, only_ids)) == expected_nodes({3: [], 5: []})
