"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into ``m`` segments and indexed by each. If two codes differ in at most
``m (r + 1) - 1`` bits, some segment differs in at most ``r``. So after looking up every value
within ``r`` bits of a query's segments, all codes up to that distance have been seen and their
true distances verified. The radius grows segment by segment, and a query leaves as soon as its
k-th neighbour lies within the distance covered: the result equals a full comparison.

The values to look up are many more than the queries, so they never become rows. The codes are cut
into parts and the queries into blocks; a task indexes one part, answers one block from it and hands
on the nearest codes alone. Equal codes are indexed and searched once, whatever number of rows share
them.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.shipping import ship_library
from roadlens.session import job_dir

BITS = 64
#: Most codes that a task indexes and most queries that it answers, on average.
PART_CODES = 1 << 22
BLOCK_QUERIES = 1 << 12
#: Blocks that even a few queries are dealt to, so that several tasks share them.
LEAST_BLOCKS = 8
#: Values looked up, and codes compared, at a time.
BATCH = 1 << 20


def sign_code(vector: Column, seed: int = 5) -> Column:
    """A vector's side of 64 random hyperplanes as a 64-bit code; close directions share most bits.

    NULL for a vector that is NULL, empty or has a NULL or non-finite component.
    """

    ship_library()
    @F.pandas_udf("long")
    def codes(vectors: pd.Series) -> pd.Series:
        planes: dict[int, np.ndarray] = {}
        found = []
        for v in vectors:
            v = np.zeros(0) if v is None else np.asarray(v, dtype=np.float64)
            if not len(v) or not np.isfinite(v).all():
                found.append(None)
                continue
            if len(v) not in planes:
                planes[len(v)] = np.random.default_rng([seed, len(v)]).normal(size=(BITS, len(v)))
            found.append(int(np.packbits(planes[len(v)] @ v > 0, bitorder="little").view("<i8")[0]))
        return pd.Series(found, dtype="Int64")

    return codes(vector)


def segment_edges(segments: int) -> list[tuple[int, int]]:
    """(lowest bit, number of bits) of each segment."""
    cuts = [BITS * s // segments for s in range(segments + 1)]
    return [(low, high - low) for low, high in itertools.pairwise(cuts)]


def search_steps(edges: list[tuple[int, int]], codes: int) -> Iterator[tuple[tuple[int, int], int, int]]:
    """The segments to look up in turn, each with its radius and the distance covered after it.

    Where a segment has more values at a radius than there are codes, comparing every code is less
    work. That is a last step on a segment without bits, whose only value all codes share.
    """
    for radius in range(min(width for _, width in edges) + 1):
        for segment, edge in enumerate(edges):
            if math.comb(edge[1], radius) > codes:
                yield (0, 0), 0, BITS
                return
            # Once every value of a segment has been looked up, every code has been seen.
            yield edge, radius, BITS if edge[1] == radius else len(edges) * radius + segment


def segment_index(codes: np.ndarray, low: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the codes by their value of a segment, and where each value starts among them."""
    values = (codes >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << width))])
    return np.argsort(values, kind="stable").astype(np.int32), starts.astype(np.int32)


def candidates(
    codes: np.ndarray, index: tuple[np.ndarray, np.ndarray], queries: np.ndarray, edge: tuple[int, int], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query, code, distance), by position, where a segment differs in exactly ``radius`` bits."""
    (order, starts), (low, width) = index, edge
    flips = np.array([sum(1 << b for b in bits) for bits in itertools.combinations(range(width), radius)], dtype=np.int64)
    own = (queries >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
    rows = max(1, BATCH // len(flips))
    for first in range(0, len(queries), rows):
        values = (own[first : first + rows, None] ^ flips).ravel()
        sizes = starts[values + 1] - starts[values]
        held = np.flatnonzero(sizes)
        ends = np.cumsum(sizes[held], dtype=np.int64)
        # Very many codes may share a value, so they too are compared a batch at a time.
        for begin in range(0, int(ends[-1]) if len(ends) else 0, BATCH):
            nth = np.arange(begin, min(begin + BATCH, int(ends[-1])))
            at = np.searchsorted(ends, nth, side="right")
            code = order[starts[values[held[at]] + 1] - (ends[at] - nth)].astype(np.int64)
            query = first + held[at] // len(flips)
            yield query, code, np.bitwise_count(codes[code] ^ queries[query]).astype(np.int64)


def nearest_in_part(codes: np.ndarray, copies: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, code, distance), by position, of the ``k + 1`` codes nearest to each query.

    Ties go to the earlier code. ``copies`` says how many rows share a code; codes beyond the first
    ``k + 1`` rows may be missing.
    """
    # Segments of about log2(n) bits hold about one code per value.
    edges = segment_edges(max(1, min(BITS // 2, round(BITS / max(1.0, math.log2(max(2, len(codes))))))))
    indexes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    best = np.zeros(0, dtype=np.int64)  # query, distance and code in one number, in this order
    farthest = np.full(len(queries), BITS)
    pending = np.arange(len(queries))

    def keep(best: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
        best = np.unique(np.concatenate([best, *found]))
        query = best >> 40
        nth = np.arange(len(best)) - np.searchsorted(query, query)
        farthest[query[nth == k]] = best[nth == k] >> 32 & 127
        return best[nth <= k]

    for edge, radius, covered in search_steps(edges, len(codes)):
        if edge not in indexes:
            indexes[edge] = segment_index(codes, *edge)
        found: list[np.ndarray] = []
        for row, code, distance in candidates(codes, indexes[edge], queries[pending], edge, radius):
            query = pending[row]
            near = distance <= farthest[query]
            found.append(query[near] << 40 | distance[near] << 32 | code[near])
            if sum(map(len, found)) > BATCH // 4:
                best, found = keep(best, found), []
        best = keep(best, found)
        within = best[(best >> 32 & 127) <= covered]
        rows = np.bincount(within >> 40, weights=copies[within & 0xFFFFFFFF], minlength=len(queries))
        pending = pending[rows[pending] <= k]
        if not len(pending) or covered >= BITS:
            break
    return best >> 40, best & 0xFFFFFFFF, best >> 32 & 127


def nearest_codes(items: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other items of every query, exactly; ties go to the smaller id.

    ``items`` and ``queries`` have the columns id and code, the code a ``long``; rows without a
    code take no part. Returns (query_id, rank, id, distance). An item with the query's own id is
    not its neighbour. A query gets fewer than ``k`` rows only if there are fewer other items.
    """
    spark = items.sparkSession
    work = job_dir(spark, "hamming_search")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    # Of the rows that share a code, only the first k + 1 can be among any query's neighbours.
    nth = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    first = items.select("id", "code").dropna().withColumn("nth", nth).where(F.col("nth") <= k + 1)
    codes = written(first.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    asked = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).dropna(subset=["query"])
    sought = written(asked.select("query").distinct(), "queries")
    parts = max(1, math.ceil(codes.count() / PART_CODES))
    blocks = max(LEAST_BLOCKS, math.ceil(sought.count() / BLOCK_QUERIES))

    def dealt(code: str, groups: int) -> Column:
        return F.pmod(F.xxhash64(code), F.lit(groups)).cast("int")

    def every(groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    indexed = codes.select(
        dealt("code", parts).alias("part"), every(blocks).alias("block"), "code",
        F.col("ids")[0].alias("smallest"), F.size("ids").alias("copies"),
    )
    searched = sought.select(
        every(parts).alias("part"), dealt("query", blocks).alias("block"), F.col("query").alias("code"),
        F.lit(0).cast(items.schema["id"].dataType).alias("smallest"), F.lit(0).alias("copies"),
    )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        query = rows["code"][rows["copies"] == 0].to_numpy()
        part = rows[rows["copies"] > 0].sort_values("smallest")
        code = part["code"].to_numpy()
        if not len(query) or not len(code):
            return pd.DataFrame({"query": query[:0], "code": code[:0], "distance": code[:0]})
        near = nearest_in_part(code.view(np.uint64), part["copies"].to_numpy(), query.view(np.uint64), k)
        return pd.DataFrame({"query": query[near[0]], "code": code[near[1]], "distance": near[2]})

    ship_library()
    found = indexed.union(searched).groupBy("part", "block").applyInPandas(search, "query long, code long, distance int")

    # Per query code, the first k + 1 ids in order; every query with that code then leaves itself out.
    neighbours = found.join(codes, "code").select("query", "distance", F.explode("ids").alias("id"))
    ranked = neighbours.withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy("distance", "id")))
    lists = ranked.where(F.col("nth") <= k + 1).groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("near")
    )
    others = F.slice(F.filter("near", lambda n: ~n.id.eqNullSafe(F.col("query_id"))), 1, k)
    return (
        asked.join(written(lists, "neighbours"), "query")
        .select("query_id", F.posexplode(others).alias("rank", "n"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), "n.id", "n.distance")
    )
