"""The prefix trie of a set of conversations: which beginnings they share and what sharing saves.

A node is a distinct sequence of first turns. Its members are the conversations that begin with it. Turns are
digested where they are read, so texts are never shuffled, and a prefix is known by the running digest of its turns.

Most prefixes belong to one conversation only. A count-min sketch over all prefix digests tells most of them: it
never counts too low, so an estimate of one proves a singleton. Its node is written where it stands, and only
prefixes that may be shared are shuffled and grouped exactly. The sketch has a fixed largest size. A corpus that
outgrows it has fewer proven singletons, and more to shuffle, but the same trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.shipping import ship_library
from roadlens.session import job_dir

#: Binary logarithm of the most cells in each of the sketch's two rows: 8 MB per row where it is sent.
MOST_CELL_BITS = 26
#: Cells are merged in strips of this many.
STRIP = 1 << 16
#: Conversation ids are joined to text in ranges of this many ids.
ID_RANGE = 1 << 16

NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


# --------------------------------------------------------------------------------------------
# The sketch
# --------------------------------------------------------------------------------------------


def cells(digests: np.ndarray, cell_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each digest in both rows of the sketch: its lowest and its highest bits."""
    digests = digests.view(np.uint64)
    return digests & np.uint64((1 << cell_bits) - 1), digests >> np.uint64(64 - cell_bits)


def merged_strips(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Cells hit at all and cells hit repeatedly over several counts of one strip, both as packed bits."""
    once, more = np.zeros((2, STRIP // 8), dtype=np.uint8)
    for own_once, own_more in zip(rows["once"], rows["more"]):
        own_once, own_more = (np.frombuffer(bits.as_buffer(), dtype=np.uint8) for bits in (own_once, own_more))
        more |= own_more | (once & own_once)
        once |= own_once
    return once, more


def repeated_cells(digests: DataFrame, cell_bits: int) -> np.ndarray:
    """For each row of the sketch, packed bits of the cells that hold more than one of ``digests``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << cell_bits), dtype=np.uint8)
        task = 0
        for batch in batches:
            task = batch.column("task")[0].as_py() if len(batch) else task
            for row, hit in zip(counts, cells(batch.column("digest").to_numpy(), cell_bits)):
                hit, times = np.unique(hit, return_counts=True)
                row[hit] = np.minimum(row[hit] + np.minimum(times, 2), 2)
        strips = counts.reshape(-1, STRIP)
        for strip in np.flatnonzero(strips.any(axis=1)):
            once, more = (np.packbits(strips[strip] >= least, bitorder="little").tobytes() for least in (1, 2))
            yield pa.RecordBatch.from_pydict({"strip": [int(strip)], "task": [task], "once": [once], "more": [more]})

    def merge(rows: pa.Table) -> pa.Table:
        once, more = merged_strips(rows)
        return pa.table({"strip": rows["strip"][:1], "task": rows["task"][:1], "once": [once.tobytes()], "more": [more.tobytes()]})

    schema = "strip long, task long, once binary, more binary"
    strips = digests.select("digest", F.spark_partition_id().alias("task")).mapInArrow(count, schema)
    # Tasks are merged in two steps, so that no group holds the counts of all of them.
    for groups in (F.col("task") % 64, F.lit(0)):
        strips = strips.groupBy("strip", groups.alias("group")).applyInArrow(merge, schema)
    found = np.zeros((2 << cell_bits) // 8, dtype=np.uint8).reshape(-1, STRIP // 8)
    for strip, more in strips.select("strip", "more").toLocalIterator():  # at most the size of the sketch
        found[strip] = np.frombuffer(more, dtype=np.uint8)
    return found.reshape(2, -1)


def with_singletons(prefixes: DataFrame, cell_bits: int) -> DataFrame:
    """Adds ``alone`` and ``parent_alone``: whether a prefix, and the one before it, is proven a singleton."""
    repeated = repeated_cells(prefixes.select(F.col("key_1").alias("digest")), cell_bits)
    sketch = prefixes.sparkSession.sparkContext.broadcast(repeated)

    def alone(digests: np.ndarray) -> np.ndarray:
        repeated = np.ones(len(digests), dtype=bool)
        for row, cell in zip(sketch.value, cells(digests, cell_bits)):
            repeated &= (row[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return ~repeated

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The root, before the first turn, is never taken for a singleton. What follows a singleton is one.
            parent_alone = alone(batch.column("parent_1").to_numpy()) & (batch.column("depth").to_numpy() > 1)
            own = alone(batch.column("key_1").to_numpy()) | parent_alone
            yield batch.append_column("alone", pa.array(own)).append_column("parent_alone", pa.array(parent_alone))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema)
    return prefixes.mapInArrow(screen, f"{columns}, alone boolean, parent_alone boolean")


# --------------------------------------------------------------------------------------------
# The trie
# --------------------------------------------------------------------------------------------


def prefix_rows(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: the digests of that prefix and of the one before it.

    A prefix digest is the exclusive or of its turns' digests, each taken with the turn's place: 128 bits in all.
    """
    content = (F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    digested = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.xxhash64(F.lit(1), *content).alias("turn_1"),
        F.xxhash64(F.lit(2), *content).alias("turn_2"),
        F.octet_length(content[1]).cast("long").alias("n_bytes"),
    )
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "turn_1", "turn_2")
    placed = digested.withColumn("depth", F.row_number().over(by_turn))
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    so_far = by_depth.rowsBetween(Window.unboundedPreceding, 0)
    for side in "12":
        placed = placed.withColumn(f"turn_{side}", F.xxhash64("depth", f"turn_{side}"))
    keys = {f"key_{side}": F.bit_xor(f"turn_{side}").over(so_far) for side in "12"}
    keyed = placed.withColumns({**keys, "is_last": F.lead("depth").over(by_depth).isNull()})
    parents = (F.col(f"key_{side}").bitwiseXOR(F.col(f"turn_{side}")).alias(f"parent_{side}") for side in "12")
    return keyed.select("conv_id", "depth", "key_1", "key_2", *parents, "n_bytes", "is_last")


def id_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` values of each (key_1, key_2).

    Ids are joined in ranges, in parallel, and a group's ranges then stream through one hash in order. So a
    group may hold any number of ids.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ranges = members.groupBy("key_1", "key_2", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            done = []
            for *next_key, ids in zip(*(batch.column(c).to_pylist() for c in ("key_1", "key_2", "ids"))):
                if next_key != key:
                    done += [(*key, running.hexdigest())] if key else []
                    key, running = next_key, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield as_batch(done)
        yield as_batch([(*key, running.hexdigest())] if key else [])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ((), (), ())
        types = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(column, type=t) for column, t in zip(columns, types)], names=["key_1", "key_2", "ends_sha256"]
        )

    in_order = ranges.repartition("key_1", "key_2").sortWithinPartitions("key_1", "key_2", "range")
    return in_order.select("key_1", "key_2", "ids").mapInArrow(digest, "key_1 long, key_2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` names all conversations in its column ``conv_id``, for those without any turn; by default
    there are none. Ids are whole numbers; rows without one are left out. Turns are ordered by ``turn``, NULL first,
    and equal ones by a digest of their content. A NULL role or text counts as empty. Repeated rows are turns like
    any other, and other columns are ignored. Without conversations there are no rows.

    Returns per node (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256). A
    node is named by its depth and its smallest member; ``n_leaves`` counts the childless nodes below it or itself;
    ``saved_tokens`` sums, over it and all nodes below, the bytes of a node's last text for each member but one;
    ``ends_sha256`` digests the members that end there.
    """
    ship_library()
    spark = turns.sparkSession
    work = job_dir(spark, "conversation_trie")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    key, parent = ["key_1", "key_2"], ["parent_1", "parent_2"]
    prefixes = written(prefix_rows(turns), "prefixes")
    cell_bits = min(MOST_CELL_BITS, max(16, (4 * prefixes.count()).bit_length()))
    screened = written(with_singletons(prefixes, cell_bits), "screened")
    shared = screened.where(~F.col("alone"))

    ids = (conversations if conversations is not None else turns).select("conv_id").where("conv_id IS NOT NULL").distinct()
    least, n_convs = ids.agg(F.min("conv_id"), F.count("*")).first()
    if not n_convs:
        return spark.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
                                         "n_leaves long, saved_tokens long, ends_sha256 string")

    nodes = written(
        shared.groupBy(*key, *parent, "depth").agg(
            F.min("conv_id").alias("least"),
            F.count("*").alias("n_convs"),
            F.max("n_bytes").alias("n_bytes"),
            F.max(~F.col("is_last")).alias("goes_on"),
        ),
        "nodes",
    )

    # What a node saves, and whether it is a leaf, is put down to its smallest member. Every node above it has that
    # member too, so sums over members' rows are sums over subtrees.
    own = shared.join(nodes.select(*key, "least", "n_convs", "goes_on"), key)
    is_least = F.col("conv_id") == F.col("least")
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    saved = F.sum(F.when(is_least, (F.col("n_convs") - 1) * F.col("n_bytes")).otherwise(0)).over(upwards)
    # A conversation that goes on after its last shared prefix has a leaf of its own.
    leaf = F.first(F.when(F.col("is_last"), (is_least & ~F.col("goes_on")).cast("long")).otherwise(1)).over(upwards)
    sums = own.select(*key, saved.alias("saved"), leaf.alias("leaf")).groupBy(*key).agg(
        F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves")
    )

    tops = screened.where(F.col("alone") & ~F.col("parent_alone"))
    children = nodes.select(*parent).unionByName(tops.select(*parent)).groupBy(*parent).count()
    children = children.toDF(*key, "n_children")
    ends = id_digests(shared.where("is_last").select(*key, "conv_id"))
    counted = written(
        nodes.join(sums, key).join(children, key, "left").join(ends, key, "left").fillna(0, ["n_children"]), "counted"
    )

    names = nodes.select(F.col("key_1").alias("parent_1"), F.col("key_2").alias("parent_2"), F.col("least").alias("parent_least"))
    no_end = F.sha2(F.lit(""), 256)

    def parent_id(member: str) -> Column:
        # A parent that is no shared node is a singleton and has the same only member.
        return F.when(F.col("depth") == 1, F.lit(least)).otherwise(F.coalesce("parent_least", member))

    def single(rows: DataFrame, parent_of: Column) -> DataFrame:
        end = F.when(F.col("is_last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(no_end)
        values = (parent_of, F.lit(1), (~F.col("is_last")).cast("long"), F.lit(1), F.lit(0), end)
        return as_nodes(rows, "conv_id", *values)

    def as_nodes(rows: DataFrame, member: str, *values: Column) -> DataFrame:
        columns = [F.col(member), F.col("depth"), *values]
        return rows.select(*(c.cast("string" if n == "ends_sha256" else "long").alias(n) for c, n in zip(columns, NODE)))

    counts = (F.col(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    shared_nodes = as_nodes(counted.join(names, parent, "left"), "least", parent_id("least"), *counts, F.coalesce("ends_sha256", no_end))
    top_nodes = single(tops.join(names, parent, "left"), parent_id("conv_id"))
    tail_nodes = single(screened.where("parent_alone"), F.col("conv_id"))

    # The root sums up the nodes of first turns.
    turnless = ids.join(prefixes.select("conv_id").where("depth = 1"), "conv_id", "left_anti")
    turnless = id_digests(turnless.select(F.lit(0).cast("long").alias("key_1"), F.lit(0).cast("long").alias("key_2"), "conv_id"))
    first = counted.where("depth = 1").select("n_leaves", "saved_tokens").unionByName(
        tops.where("depth = 1").select(F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"))
    )
    totals = first.agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    root = as_nodes(
        totals.withColumns({"depth": F.lit(0), "least": F.lit(least)}).join(turnless.select("ends_sha256"), how="left"),
        "least",
        F.lit(None),
        F.lit(n_convs),
        F.col("n_children"),
        F.coalesce("n_leaves", F.lit(1)),
        F.coalesce("saved_tokens", F.lit(0)),
        F.coalesce("ends_sha256", no_end),
    )
    return root.unionByName(shared_nodes).unionByName(top_nodes).unionByName(tail_nodes)
