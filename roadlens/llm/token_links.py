"""How two tokenizers' tokens correspond over a corpus, counted with inverted bitmaps.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the same byte, the text
falls into groups, and every token of one tokenizer is linked with every token of the other in its group.

For each pair of linked token ids the corpus holds a posting per block of documents: a bitmap of the block's
documents with that pair, and bit planes that add up to how often each document links it. Bitmaps are held
as their non-zero 64-bit words. Those of the slices of a block are OR-merged, and their set bits, summed over
the blocks, count the documents that hold the pair. The postings then carry these counts back to the documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from roadlens.llm.byte_bpe import CHUNK_START, ChunkCache, parse_vocabulary, text_encoder
from roadlens.llm.shipping import ship_library
from roadlens.session import job_dir

#: Documents in a block: 64 words of 64 bits.
BLOCK_DOCUMENTS = 4096
WORDS = BLOCK_DOCUMENTS // 64
#: A block also ends once it holds this many different (pair, document) links.
BLOCK_LINKS = 8_000_000
#: Texts are aligned in slices of about this many bytes, and links listed in slices of this many.
SLICE_BYTES = 1_000_000
SLICE_LINKS = 4_000_000
#: A pair is the first id shifted by this many bits, plus the second id.
ID_BITS = 20

DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTING = "pair long, n_docs long, n_times long, slots array<int>, bits array<long>"
SCORED = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Alignment(NamedTuple):
    """``documents``: one row per text. ``pairs``: how many documents hold each pair of ids, and how many links."""

    documents: DataFrame
    pairs: DataFrame


def byte_pieces(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes each piece of a sentencepiece model stands for."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(pieces)
    ]


class Aligner:
    """Encodes texts with both tokenizers and finds their groups and links."""

    def __init__(self, vocabulary: bytes, model: bytes) -> None:
        self.first = text_encoder(vocabulary)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.second_bytes = byte_pieces(self.second)
        ranks, special = parse_vocabulary(vocabulary)
        self.size_a, self.size_b = max([*ranks.values(), *special.values()]) + 1, len(self.second_bytes)
        self.length_a = np.zeros(self.size_a, dtype=np.int64)
        self.length_a[list(ranks.values())] = [len(token) for token in ranks]
        self.length_b = np.array([len(token) for token in self.second_bytes], dtype=np.int64)
        # How ids are written: within a group, and as the last of their tokenizer in it.
        self.written = [
            f"{i}{end}" for size, ends in ((self.size_a, ",|"), (self.size_b, ",;")) for end in ends for i in range(size)
        ]

        if any(re.search(rb"[^ ] ", token) for token in self.second_bytes):
            raise ValueError("a piece goes on after a space, so texts cannot be encoded in chunks")
        self.chunks_a = ChunkCache(lambda chunk: self.first.ids(chunk, special=False).tobytes())
        # The second tokenizer puts a space before what it encodes.
        self.chunks_b = ChunkCache(lambda chunk: np.array(self.second.encode(chunk[1:]), dtype=np.uint32).tobytes())

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids by both tokenizers; None if there is no text or either does not give its bytes back."""
        if not text or "▁" in text:  # the second tokenizer gives this character back as a space
            return None
        data = b" " + text.encode()
        chunks = CHUNK_START.split(" " + text)
        a, b = (
            np.frombuffer(b"".join(map(cache.__getitem__, chunks)), dtype=np.uint32).astype(np.int64)
            for cache in (self.chunks_a, self.chunks_b)
        )
        if self.length_a[a].sum() != len(data) or b"".join(map(self.second_bytes.__getitem__, b.tolist())) != data:
            return None
        return a, b

    def align(self, texts: list[str | None], position: int) -> tuple[list[tuple], list[tuple]]:
        """Per text the values of ``DOCUMENT``, and what ``links`` yields for all of them.

        ``position`` is the place of the first text in its block.
        """
        encoded = [self.encode(text) for text in texts]
        rows = [(0, 0, 0, 0, "")] * len(texts)
        present = [i for i, ids in enumerate(encoded) if ids is not None]
        if not present:
            return rows, []
        a, b = (np.concatenate([encoded[i][side] for i in present]) for side in (0, 1))
        # Both sides of a text have as many bytes, so one running count of bytes serves all texts.
        end_a, end_b = self.length_a[a].cumsum(), self.length_b[b].cumsum()
        same = np.searchsorted(end_b, end_a)
        last_a = end_b[same] == end_a
        last_b = np.zeros(len(b), dtype=bool)
        last_b[same[last_a]] = True
        group_a, group_b = last_a.cumsum() - last_a, last_b.cumsum() - last_b
        until_a, until_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        from_a, from_b = np.append(0, until_a), np.append(0, until_b)

        written = np.empty(len(a) + len(b), dtype=np.int64)
        written[np.arange(len(a)) + from_b[group_a]] = a + last_a * self.size_a
        written[np.arange(len(b)) + from_a[group_b + 1]] = b + 2 * self.size_a + last_b * self.size_b
        links = np.append(0, (np.diff(from_a) * np.diff(from_b)).cumsum())
        stop_a, stop_b = (np.cumsum([len(encoded[i][side]) for i in present]) for side in (0, 1))
        stop_group = np.searchsorted(until_a, stop_a, side="right")
        document = position + np.repeat(present, np.diff(stop_group, prepend=0))
        begin = (0, 0, 0)
        for i, *stop in zip(present, stop_a, stop_b, stop_group):
            ids = written[begin[0] + begin[1] : stop[0] + stop[1]].tolist()
            digest = hashlib.sha256("".join(map(self.written.__getitem__, ids))[:-1].encode()).hexdigest()
            n_a, n_b, n_groups = (int(s - t) for s, t in zip(stop, begin))
            rows[i] = (n_a, n_b, n_groups, int(links[stop[2]] - links[begin[2]]), digest)
            begin = stop
        return rows, list(self.links(a, b, group_a, group_b, document))

    def links(
        self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, document: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Arrays (key, times) of the links, the key being pair * BLOCK_DOCUMENTS + document.

        An id that a group repeats is paired once and its times are multiplied, so long repetitive groups
        stay small.
        """
        (a, times_a), (b, times_b) = (
            np.unique(group * size + ids, return_counts=True)
            for group, ids, size in ((group_a, a, self.size_a), (group_b, b, self.size_b))
        )
        (group_a, a), (group_b, b) = np.divmod(a, self.size_a), np.divmod(b, self.size_b)
        from_b = np.searchsorted(group_b, np.arange(len(document) + 1))
        partners = np.diff(from_b)[group_a]
        total = partners.cumsum()
        begin = 0
        while begin < len(a):
            done = total[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(total, done + SLICE_LINKS, side="right")))
            which = np.repeat(np.arange(begin, stop), partners[begin:stop])
            other = np.arange(len(which)) - (total - partners)[which] + done + from_b[group_a[which]]
            pair = (a[which] << ID_BITS) + b[other]
            yield summed(pair * BLOCK_DOCUMENTS + document[group_a[which]], times_a[which] * times_b[other])
            begin = stop


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sum of their times."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[starts], np.add.reduceat(times[order], starts) if len(keys) else times


def bitmap_words(keys: np.ndarray, plane: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pair, slot, bits): the non-zero words of each pair's bitmap. A slot is a word of a plane."""
    words, bits = keys >> 6, np.uint64(1) << (keys & 63).astype(np.uint64)
    starts = np.flatnonzero(np.diff(words, prepend=-1))
    pair, word = np.divmod(words[starts], WORDS)
    return pair, plane * WORDS + word, np.bitwise_or.reduceat(bits, starts)


def plane_weight(plane: np.ndarray) -> np.ndarray:
    """What a bit of a plane adds to a document's links: 1 in planes 0 and 1, then 2, 4 and so on."""
    return 1 << np.maximum(plane - 1, 0)


def postings(links: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.Array]:
    """The columns of ``POSTING`` for one block of documents, in order of their pairs.

    Plane 0 is the bitmap of the documents that hold the pair. The planes above it hold, bit by bit, how many
    further links each of them has.
    """
    keys, times = summed(*(np.concatenate(parts) for parts in zip(*links)))
    planes, further = [bitmap_words(keys, 0)], times - 1
    for plane in range(1, int(further.max()).bit_length() + 1):
        in_plane = (further >> (plane - 1)) & 1 == 1
        if in_plane.any():
            planes.append(bitmap_words(keys[in_plane], plane))
    pair, slot, bits = (np.concatenate(parts) for parts in zip(*planes))
    order = np.argsort(pair, kind="stable")
    pair, slot, bits = pair[order], slot[order], bits[order]
    starts = np.flatnonzero(np.diff(pair, prepend=-1))
    set_bits = np.bitwise_count(bits).astype(np.int64)
    offsets = pa.array(np.append(starts, len(pair)).astype(np.int32))
    return [
        pa.array(pair[starts]),
        pa.array(np.add.reduceat(set_bits * (slot < WORDS), starts)),
        pa.array(np.add.reduceat(set_bits * plane_weight(slot // WORDS), starts)),
        pa.ListArray.from_arrays(offsets, pa.array(slot.astype(np.int32))),
        pa.ListArray.from_arrays(offsets, pa.array(bits.view(np.int64))),
    ]


def block_scores(postings: pa.Table) -> np.ndarray:
    """Per document of a block: its links with an id's commonest partner, and the pairs' counts summed over links."""
    scores = np.zeros((BLOCK_DOCUMENTS, 2), dtype=np.int64)
    for batch in postings.to_batches(max_chunksize=10_000):
        row = np.repeat(np.arange(len(batch)), batch.column("slots").value_lengths().to_numpy())
        plane, word = np.divmod(batch.column("slots").flatten().to_numpy(), WORDS)
        bits = batch.column("bits").flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        entry, bit = np.nonzero(np.unpackbits(bits, axis=1, bitorder="little"))
        document, times = word[entry] * 64 + bit, plane_weight(plane[entry])
        for column, name in enumerate(("is_best", "count")):
            weight = batch.column(name).cast(pa.int64()).to_numpy()
            np.add.at(scores[:, column], document, weight[row[entry]] * times)
    return scores


@lru_cache(maxsize=1)
def aligner(vocabulary: bytes, model: bytes) -> Aligner:
    """The aligner of two tokenizers, built once in each Python worker."""
    return Aligner(vocabulary, model)


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of at most a block's documents and about ``SLICE_BYTES``."""
    begin, size = 0, 0
    for row, length in enumerate(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()):
        if row > begin and (size + length > SLICE_BYTES or row - begin == BLOCK_DOCUMENTS):
            yield batch.slice(begin, row - begin)
            begin, size = row, 0
        size += length
    yield batch.slice(begin)


def aligned_blocks(documents: DataFrame, vocabulary: bytes, model: bytes, id_col: str, text_col: str) -> DataFrame:
    """Align all texts. A row is a document (``pair`` is NULL) or a posting of a block (``position`` is NULL)."""
    ship_library()
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, model))
    rows = documents.select(F.spark_partition_id().alias("part"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"block long, id {documents.schema[id_col].dataType.simpleString()}, position int, {DOCUMENT}, {POSTING}"
    fields = to_arrow_schema(documents.sparkSession.createDataFrame([], schema).schema)

    def as_batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        length = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(length, f.type) for f in fields], schema=fields
        )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = aligner(*shared.value).align
        block, position, links = None, 0, []

        def block_postings() -> Iterator[pa.RecordBatch]:
            if links:
                names = ("pair", "n_docs", "n_times", "slots", "bits")
                columns = dict(zip(names, postings(links)))
                yield as_batch({"block": pa.repeat(block, len(columns["pair"])), **columns})

        for batch in batches:
            if block is None and len(batch):
                block = batch.column("part")[0].as_py() << 32
            for part in text_slices(batch) if len(batch) else ():
                if position + len(part) > BLOCK_DOCUMENTS or sum(len(keys) for keys, _ in links) > BLOCK_LINKS:
                    yield from block_postings()
                    block, position, links = block + 1, 0, []
                found, new_links = aligned(part.column("text").to_pylist(), position)
                links.extend(new_links)
                names = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")
                yield as_batch({
                    "block": pa.repeat(block, len(part)),
                    "id": part.column("id"),
                    "position": pa.array(range(position, position + len(part))),
                    **{name: pa.array(values) for name, values in zip(names, zip(*found))},
                })
                position += len(part)
        yield from block_postings()

    return rows.mapInArrow(align, schema)


def align_tokens(
    documents: DataFrame, vocabulary: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> Alignment:
    """Align the tokens of a byte-level vocabulary (ids ``a``) and a sentencepiece model (ids ``b``) over all texts.

    ``vocabulary`` and ``model`` are the contents of their files. Special tokens' strings in a text are plain text.
    The first tokenizer reads a text behind one space, as the second adds that space itself.

    ``documents`` of the result has, per row, (``id_col``, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256): tokens, groups and links; the links whose pair is held by most documents among the pairs of its
    first id; the number of documents that hold a link's pair, summed over links; and a digest of the groups,
    written as ``a1,a2|b1;a3|b2,b3``. Texts that are NULL, empty or not given back by both tokenizers have zeros and
    an empty digest. Repeated rows count once each; an empty table gives no rows.
    """
    spark = documents.sparkSession
    work = job_dir(spark, "token_links")
    aligned_blocks(documents, vocabulary, model, id_col, text_col).write.parquet(f"{work}/blocks")
    # Read apart for each side, as Spark does not group two uses of one table together.
    rows, blocks = spark.read.parquet(f"{work}/blocks"), spark.read.parquet(f"{work}/blocks")
    rows = rows.where(F.col("position").isNotNull())
    postings = blocks.where(F.col("pair").isNotNull()).select("block", "pair", "n_docs", "n_times", "slots", "bits")
    first = F.shiftright("pair", ID_BITS)
    counts = postings.groupBy("pair").agg(F.sum("n_docs").alias("count"), F.sum("n_times").alias("n_links"))
    # An id has at most as many partners as the other tokenizer has ids.
    is_best = F.col("count") == F.max("count").over(Window.partitionBy(first))
    counts.withColumn("is_best", is_best).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")

    scored_postings = postings.select("block", "pair", "slots", "bits").join(
        counts.select("pair", "count", "is_best"), "pair"
    )
    schema = f"id {documents.schema[id_col].dataType.simpleString()}, {SCORED}"

    def score(rows: pa.Table, postings: pa.Table) -> pa.Table:
        n_best, count_sum = block_scores(postings)[rows["position"].to_numpy()].T
        columns = [rows[c] for c in ("id", "n_a", "n_b", "n_groups", "n_links")]
        names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        return pa.table([*columns, pa.array(n_best), pa.array(count_sum), rows["groups_sha256"]], names=names)

    scored = rows.groupBy("block").cogroup(scored_postings.groupBy("block")).applyInArrow(score, schema)
    pairs = counts.select(
        first.cast("int").alias("a"),
        F.col("pair").bitwiseAND((1 << ID_BITS) - 1).cast("int").alias("b"),
        F.col("count").alias("n_documents"),
        "n_links",
    )
    return Alignment(scored.withColumnRenamed("id", id_col), pairs)
