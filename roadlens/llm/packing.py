"""Packing tokenised documents into fixed-size training sequences by vector best-fit.

Every piece of a document asks for three things of the sequence that takes it: its tokens, one
document slot, and its attention cost (the square of its length, as attention stays within a
piece). A piece goes to the open sequence with the tightest fit that has room for all three.

All three follow from the piece's length alone, so pieces of one length are interchangeable, and
the choice of sequences needs only the number of pieces of each length: a table of at most
``max_tokens`` rows however large the corpus. ``plan_sequences`` makes that choice for runs of
equal pieces at once; the pieces themselves never leave the executors. Each finds its place in
the plan by its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.byte_bpe import text_encoder
from roadlens.llm.shipping import ship_library
from roadlens.session import job_dir

PIECES = "piece int, start long, length long, ids_crc32 long, source_part int, nth long"
PLACED = "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold, and how its remaining room is weighed when choosing it.

    ``rule`` is ``norm`` (least weighted norm of the room left after placing the piece) or
    ``dot`` (least weighted dot product of the piece and the room before placing it); both take
    room and piece as shares of the limits.
    """

    max_tokens: int
    max_documents: int
    max_attention: int
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    rule: str = "norm"


def plan_sequences(counts: dict[int, int], limits: Limits) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length, longest first.

    Returns rows (length, first, last, sequence, per_sequence, offset): pieces numbered ``first``
    to ``last - 1`` of that length fill the sequences from ``sequence`` on, ``per_sequence`` in
    each, beginning at token ``offset``. Open sequences with equal room are held as ranges, so
    the work depends on the number of distinct lengths, not on the number of pieces.
    """
    full = np.array([limits.max_tokens, limits.max_documents, limits.max_attention], dtype=np.int64)
    weights = np.array(limits.weights)
    room = np.empty((1024, 3), dtype=np.int64)  # of each range of open sequences
    spans = np.empty((1024, 2), dtype=np.int64)
    used, sequences, plan = 0, 0, []

    def open_range(left: np.ndarray, begin: int, end: int) -> None:
        nonlocal room, spans, used
        if end <= begin or left[0] <= 0 or left[1] <= 0 or left[2] <= 0:
            return
        if used == len(room):
            room, spans = np.concatenate([room, room]), np.concatenate([spans, spans])
        room[used], spans[used] = left, (begin, end)
        used += 1

    for length in sorted(counts, reverse=True):
        piece = np.array([length, 1, length * length], dtype=np.int64)
        if (piece > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the limits of an empty sequence")
        first, total = 0, counts[length]
        while first < total:
            fits = np.flatnonzero((room[:used] >= piece).all(axis=1))
            if len(fits):
                left = room[fits] / full
                if limits.rule == "dot":
                    score = (left * (piece / full)) @ weights
                else:
                    score = ((left - piece / full) ** 2) @ weights
                chosen = fits[np.argmin(score)]
                left, (begin, end) = room[chosen].copy(), spans[chosen].copy()
                used -= 1
                room[chosen], spans[chosen] = room[used], spans[used]
            else:
                left, begin = full, sequences
                per = int((full // piece).min())
                end = begin + -(-(total - first) // per)
                sequences = end
            # Once a piece is placed its sequence is the tightest for the next equal one.
            per = int((left // piece).min())
            whole = min(int(end - begin), (total - first) // per)
            offset = int(full[0] - left[0])
            if whole:
                plan.append((length, first, first + whole * per, begin, per, offset))
                open_range(left - per * piece, begin, begin + whole)
                first += whole * per
            rest = min(total - first, per) if begin + whole < end else 0
            if rest:
                plan.append((length, first, first + rest, begin + whole, rest, offset))
                open_range(left - rest * piece, begin + whole, begin + whole + 1)
                first += rest
            open_range(left, begin + whole + bool(rest), end)
    return np.array(plan, dtype=np.int64).reshape(-1, 6)


def token_pieces(documents: DataFrame, id_col: str, text_col: str, vocabulary: bytes, max_tokens: int, end_id: int) -> DataFrame:
    """Encode each text, end it with ``end_id`` and cut what exceeds ``max_tokens``.

    A cut document's first piece takes the remainder and all others are full. A NULL text counts
    as empty and gives one piece holding only ``end_id``. ``nth`` numbers the pieces of one length
    within their partition (``source_part``).
    """
    ship_library()
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(shared.value).ids
        seen = [0] * (max_tokens + 1)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text, special=True) if text else end[:0]
                ids = np.concatenate([ids.astype("<u4", copy=False), end])
                start = 0
                for piece in range(-(-len(ids) // max_tokens)):
                    length = (len(ids) - start - 1) % max_tokens + 1
                    rows.append((row, piece, start, length, zlib.crc32(ids[start : start + length]), seen[length]))
                    seen[length] += 1
                    start += length
            row, piece, start, length, crc, nth = np.array(rows, dtype=np.int64).reshape(-1, 6).T
            ids, part = (batch.column(c).take(pa.array(row)) for c in ("id", "part"))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc)), part, pa.array(nth)],
                names=["id", "piece", "start", "length", "ids_crc32", "source_part", "nth"],
            )

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.spark_partition_id().alias("part"))
    return rows.mapInArrow(cut, f"id {documents.schema[id_col].dataType.simpleString()}, {PIECES}")


def pack_documents(
    documents: DataFrame,
    vocabulary: bytes,
    limits: Limits,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
) -> DataFrame:
    """Pack all documents into sequences within ``limits``; one row per piece.

    Returns (``id_col``, piece, start, length, ids_crc32, sequence_id, offset). The pieces of a
    sequence lie end to end from offset 0. Repeated rows are packed once each; an empty table
    gives no rows. Other columns of ``documents`` are ignored.
    """
    spark = documents.sparkSession
    work = job_dir(spark, "packing")
    # Encoding is the costly step and its rows are needed twice, so they are written once.
    token_pieces(documents, id_col, text_col, vocabulary, limits.max_tokens, end_id).write.parquet(f"{work}/pieces")
    pieces = spark.read.parquet(f"{work}/pieces")

    by_part = pieces.groupBy("length", "source_part").count()
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_sequences(counts, limits))

    earlier = Window.partitionBy("length").orderBy("source_part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "source_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plan.value
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        keys = (rows[:, 0] << 44) + rows[:, 1]
        for batch in batches:
            before, nth, length = (batch.column(c).to_numpy() for c in ("before", "nth", "length"))
            nth = before + nth
            _, first, _, sequence, per, offset = rows[np.searchsorted(keys, (length << 44) + nth, side="right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")),
                    pa.array(sequence + (nth - first) // per),
                    pa.array(offset + (nth - first) % per * length),
                ],
                names=["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    id_type = documents.schema[id_col].dataType.simpleString()
    placed = pieces.join(before, ["length", "source_part"]).mapInArrow(place, f"id {id_type}, {PLACED}")
    return placed.withColumnRenamed("id", id_col)
