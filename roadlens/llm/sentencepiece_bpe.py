"""Byte-level BPE encoding and decoding through a sentencepiece model.

The model is serialised directly from a byte-level vocabulary, without training: each token's
bytes become a piece of printable characters, its score is its negated rank, so that the merge
of the lowest rank comes first, and normalisation is the identity. Texts are split into
pre-tokens, each is encoded on its own, and decoding maps ids back to their bytes.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from roadlens.llm.byte_bpe import SPLIT_PATTERN, ChunkCache, byte_characters, parse_vocabulary
from roadlens.llm.shipping import ship_library

DIGEST = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def piece_model(vocabulary: bytes) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks of ``vocabulary``."""
    character = {b: c for c, b in byte_characters().items()}
    ranks, _ = parse_vocabulary(vocabulary)
    by_rank = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in by_rank] != list(range(len(by_rank))):
        raise ValueError("the vocabulary's ranks are not the numbers from 0 on")
    model = model_pb2.ModelProto()
    for rank, token in enumerate(by_rank):
        model.pieces.add(piece="".join(character[b] for b in token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class PieceCodec:
    """Encodes texts to ids and ids to bytes with a model made by ``piece_model``."""

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        to_byte = byte_characters()
        self.characters = {b: c for c, b in to_byte.items()}
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size() - 1)]
        self.tokens = [bytes(to_byte[c] for c in piece) for piece in pieces]
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words = ChunkCache(self._encode_word)
        self.chunks = ChunkCache(self._encode_chunk)

    def _encode_word(self, word: str) -> bytes:
        ids = self.processor.encode(word.encode().decode("latin-1").translate(self.characters))
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split(chunk)))

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.chunks.of_text(text), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once in each Python worker."""
    return PieceCodec(model)


def encoded(documents: DataFrame, text: Column, vocabulary: bytes) -> Column:
    """The ids of ``text`` as ``array<int>``; a NULL text has none."""
    ship_library()
    shared = documents.sparkSession.sparkContext.broadcast(piece_model(vocabulary))

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = codec(shared.value).encode
        for texts in batches:
            yield pd.Series([encode(t or "").astype(np.int32) for t in texts])

    return ids(text)


def decoded(documents: DataFrame, ids: Column, vocabulary: bytes) -> Column:
    """The bytes that ``ids`` stand for; NULL ids give no bytes."""
    ship_library()
    shared = documents.sparkSession.sparkContext.broadcast(piece_model(vocabulary))

    @F.pandas_udf("binary")
    def data(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode = codec(shared.value).decode
        for lists in batches:
            yield pd.Series([b"" if i is None else decode(np.asarray(i)) for i in lists], dtype=object)

    return data(ids)


def round_trip_digest(documents: DataFrame, text: Column, vocabulary: bytes) -> Column:
    """Encode ``text``, decode the ids again, and digest both: a struct of ``DIGEST``.

    Both directions run in one pass over each batch, so ids never travel between processes.
    ``ids_sha256`` is taken over the ids as little-endian unsigned 32-bit integers. A NULL text
    counts as empty.
    """
    ship_library()
    shared = documents.sparkSession.sparkContext.broadcast(piece_model(vocabulary))

    @F.pandas_udf(DIGEST)
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        both = codec(shared.value)
        for texts in batches:
            rows = []
            for text in texts:
                ids = both.encode(text or "")
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(both.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
