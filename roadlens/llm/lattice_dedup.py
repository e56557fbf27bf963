"""Near-duplicate embeddings by lattice hashing.

Each table projects the unit vectors at random onto eight dimensions and decodes the result to the
nearest point of the E8 lattice, the densest packing there. A vector is filed under that point's
cell and under the nearest neighbouring cells, so two close vectors rarely miss each other in all
tables. Vectors that meet in a cell are compared by cosine in double precision.

Finding links that join a group takes far fewer comparisons than counting all of them, so the work
has two steps: cells give the connected groups, then each group's members are counted against
each other. Neither step lists pairs. A cell or group of very many members is cut into blocks
whose pairs are compared by separate tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.shipping import ship_library
from roadlens.operators.components import connected_components
from roadlens.session import job_dir

#: Members of a cell or group that one task compares with as many others.
BLOCK_ROWS = 4096
#: Rows of a similarity matrix computed at once.
MATRIX_ROWS = 1024


@dataclass(frozen=True)
class Lattice:
    """How vectors are filed.

    A larger ``scale`` makes cells smaller: fewer vectors meet by chance, and more tables or
    neighbours are needed to find a true pair. The defaults find over 99 % of the pairs of cosine
    0.9 on random directions, and any two unrelated vectors meet with a chance of about 0.01.
    """

    tables: int = 6
    neighbours: int = 4
    scale: float = 0.8
    seed: int = 7


def nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest integer points whose coordinates have an even sum."""
    rounded = np.round(points)
    error = points - rounded
    odd = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst = np.abs(error[odd]).argmax(axis=1)
    rounded[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return rounded


def decode_e8(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point: of even integer points and of those shifted by a half."""
    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


@cache
def e8_neighbours() -> np.ndarray:
    """The 240 shortest vectors of the lattice."""
    whole = [v for v in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    half = [v for v in itertools.product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0]
    return np.array([*whole, *half])


def cells(units: np.ndarray, lattice: Lattice) -> np.ndarray:
    """Cell numbers of unit vectors, one row for each table and cell that a vector is filed under."""
    rng = np.random.default_rng([lattice.seed, units.shape[1]])
    keys = []
    for table in range(lattice.tables):
        points = units @ rng.normal(size=(units.shape[1], 8)) * lattice.scale
        weights = rng.integers(1, 2**62, 9, dtype=np.int64)
        own = decode_e8(points)
        # |p - (c + r)|^2 is least where (p - c) . r is greatest, as all r have one length.
        nearest = np.argsort(-((points - own) @ e8_neighbours().T), axis=1, kind="stable")[:, : lattice.neighbours]
        for offset in [np.zeros((1, 8)), *(e8_neighbours()[nearest[:, i]] for i in range(lattice.neighbours))]:
            keys.append((2 * (own + offset)).astype(np.int64) @ weights[:8] + weights[8] * units.shape[1])
    return np.array(keys)


def unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Lists of one length as rows of length one, in double precision."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def linked_members(units: np.ndarray, cosine: float) -> list[np.ndarray]:
    """Positions of the vectors, grouped by links; vectors without one are left out."""
    linked = np.zeros(len(units), dtype=bool)
    for start in range(0, len(units), MATRIX_ROWS):
        linked[start : start + MATRIX_ROWS] = (units[start : start + MATRIX_ROWS] @ units.T >= cosine).sum(axis=1) > 1
    groups, rest = [], np.flatnonzero(linked)
    while len(rest):
        members, rest, reached = [rest[0]], rest[1:], 0
        while reached < len(members) and len(rest):
            near = units[rest] @ units[members[reached]] >= cosine
            members.extend(rest[near])
            rest = rest[~near]
            reached += 1
        groups.append(np.array(members))
    return groups


def in_blocks(rows: DataFrame, key: str, work: str) -> DataFrame:
    """Gather the rows of each key, those of a large key as pairs of blocks.

    ``rows`` has the columns ``key``, id, n and vector. Every two rows of a key meet in exactly one
    of the gathered ``members`` lists, unless they are of the same block, which meets itself where
    ``low = high``. No list holds more than about two blocks.
    """
    sizes = rows.groupBy(key).count().where(F.col("count") > BLOCK_ROWS)
    sizes.select(key, F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")).write.parquet(work)
    large = rows.sparkSession.read.parquet(work)
    blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("id"), blocks)
    placed = (
        rows.join(large, key, "left")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    )
    return (
        placed.groupBy(key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_list(F.struct("id", "n", "vector", "block")).alias("members"))
        .where(F.size("members") > 1)
    )


def find_links(vectors: DataFrame, cosine: float, lattice: Lattice, work: str) -> DataFrame:
    """(id, link): vectors with the same ``link`` are connected; those without links are left out."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):  # vectors of different lengths never meet
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                for cell in cells(unit_vectors(part.column("vector")), lattice):
                    yield pa.RecordBatch.from_arrays([pa.array(cell), *part.columns], names=["cell", *part.schema.names])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        for batch in batches:
            ids, links = [none], [none]
            for members in batch.column("members"):
                own = members.values.field("id").to_numpy()
                for group in linked_members(unit_vectors(members.values.field("vector")), cosine):
                    ids.append(own[group])
                    links.append(np.full(len(group), own[group].min()))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, links)], names=["id", "link"])

    filed = vectors.mapInArrow(file, "cell long, id long, n long, vector array<float>")
    return in_blocks(filed, "cell", work).select("members").mapInArrow(link, "id long, link long")


def count_links(grouped: DataFrame, cosine: float, work: str) -> DataFrame:
    """(id, n_links): how many vectors of its group each one links with, itself not counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, members in zip(*(batch.column(c) for c in ("low", "high", "members"))):
                rows = members.values
                ids, n, block = (rows.field(c).to_numpy() for c in ("id", "n", "block"))
                units = unit_vectors(rows.field("vector"))
                left, right = (np.flatnonzero(block == side.as_py()) for side in (low, high))
                found = np.zeros(len(ids), dtype=np.int64)
                for start in range(0, len(left), MATRIX_ROWS):
                    some = left[start : start + MATRIX_ROWS]
                    near = units[some] @ units[right].T >= cosine
                    found[some] += near @ n[right]
                    if low != high:
                        found[right] += n[some] @ near
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found)], names=["id", "n_links"])

    blocks = in_blocks(grouped, "component", work).select("low", "high", "members")
    return blocks.mapInArrow(count, "id long, n_links long").groupBy("id").agg(F.sum("n_links").alias("n_links"))


def near_duplicates(
    embeddings: DataFrame,
    cosine: float = 0.9,
    lattice: Lattice = Lattice(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Links and group of every vector.

    Returns (``id_col``, n_links, component_id, kept): the number of other vectors at ``cosine``
    or more, the smallest id reachable over such links, and whether it is the vector's own. A
    vector that is NULL, empty or zero, or has a NULL or non-finite component, links with nothing.
    Vectors of different lengths never link. Copies each count as a vector of their own; other
    columns are ignored; an empty table gives no rows.
    """
    spark = embeddings.sparkSession
    ship_library()
    work = job_dir(spark, "lattice_dedup")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col(vector_col)
    usable = F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))
    # Copies are one vector with a count. Two hashes stand for its 64-bit halves of a 128-bit key.
    own = embeddings.select(
        F.col(id_col).alias("id"),
        F.when(usable, vector.cast("array<float>")).alias("vector"),
        F.when(usable, F.xxhash64(vector)).alias("key"),
        F.when(usable, F.xxhash64(F.lit(1), vector)).alias("key2"),
    )
    distinct = own.where("key is not null").groupBy("key", "key2")
    distinct.agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("vector").alias("vector")).write.parquet(
        f"{work}/distinct"
    )
    distinct = spark.read.parquet(f"{work}/distinct")
    vectors = distinct.select("id", "n", "vector")
    groups = connected_components(find_links(vectors, cosine, lattice, f"{work}/large_cells"), "id", "link")
    counts = count_links(vectors.join(groups, "id"), cosine, f"{work}/large_groups")
    distinct.join(groups, "id", "left").join(counts, "id", "left").select(
        "key",
        "key2",
        # A linked vector's count includes its own copies.
        (F.coalesce("n_links", "n") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    ).write.parquet(f"{work}/found")
    return own.join(spark.read.parquet(f"{work}/found"), ["key", "key2"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )
