"""Byte-level BPE vocabularies and encoders shared by the token operations.

A vocabulary file is read once where the job is declared and travels to the tasks as bytes, so
executors need no copy of the file. Two formats are read: a ``tokenizers`` JSON file and a
``tiktoken`` rank file.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging, in the syntax of the ``regex`` package.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_file(path: str) -> bytes:
    with open(path, "rb") as fh:
        return fh.read()


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a ``tokenizers`` vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from
    U+0100 on, in byte order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def parse_vocabulary(data: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """(token bytes -> id, special string -> id) of a vocabulary file's contents.

    In both formats a token's id is also its merge priority: the lower id merges first.
    """
    if data.lstrip()[:1] == b"{":
        spec = json.loads(data)
        to_byte = byte_characters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(to_byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        return ranks, special
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}, {}


@lru_cache(maxsize=2)
def encoder(data: bytes) -> tiktoken.Encoding:
    """An encoder for a vocabulary file's contents, built once in each Python worker."""
    ranks, special = parse_vocabulary(data)
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class TextEncoder:
    """Encodes whole texts with a ``tokenizers`` JSON vocabulary, however they look.

    ``tiktoken`` is the faster library but gives up on about a million white-space characters in a
    row. Such texts go to ``tokenizers``, which gives the same ids.
    """

    def __init__(self, data: bytes) -> None:
        self.data = data
        self.fast = encoder(data)

    def ids(self, text: str, special: bool) -> np.ndarray:
        """Ids of ``text``; with ``special``, strings of special tokens in it become those tokens."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:
            tokenizer = Tokenizer.from_str(self.data.decode())
            tokenizer.encode_special_tokens = not special
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def text_encoder(data: bytes) -> TextEncoder:
    """The encoder of a JSON vocabulary, built once in each Python worker."""
    return TextEncoder(data)


#: A space between two other characters always begins a new pre-token, whatever surrounds it. The
#: chunks between such spaces can be encoded apart, and a corpus repeats most of them.
CHUNK_START = re.compile(r"(?<=\S)(?= \S)")


class ChunkCache(dict):
    """Results by chunk, computed on first use by ``compute`` and kept within a bounded size.

    Long chunks are not kept, and a full cache starts again, so memory stays bounded on any input
    while the frequent chunks of a corpus are computed about once in each worker.
    """

    MOST_CHUNKS = 800_000
    LONGEST_KEPT = 64

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        self.compute = compute

    def __missing__(self, chunk: str) -> bytes:
        value = self.compute(chunk)
        if len(chunk) <= self.LONGEST_KEPT:
            if len(self) >= self.MOST_CHUNKS:
                self.clear()
            self[chunk] = value
        return value

    def of_text(self, text: str) -> bytes:
        """The joined results of a text's chunks."""
        return b"".join(map(self.__getitem__, CHUNK_START.split(text)))
