"""Exact token counts at every prefix of a text, by dynamic programming.

The BPE encoding of a prefix that ends with token ``t`` is the encoding of the shorter prefix
before ``t``, followed by ``t``, whenever the two tokens at that seam stay apart when encoded
together; and exactly one token meets that at each position. So a single pass from left to right
finds the last token and the token count of every prefix of a pre-token, in time proportional to
its length. With the counts stored, truncation and budget questions ("how many tokens have the
first n characters?", "how much of the text fits into n tokens?") need no further encoding.
"""

from __future__ import annotations

import itertools
import json
import operator
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.byte_bpe import SPLIT_PATTERN, ChunkCache, byte_characters
from roadlens.llm.shipping import ship_library

#: Lengths to try after any longer tokens.
SHORT = (2, 1)
ANSWERS = "n_bytes long, n_tokens long, fitting_chars long"


class PrefixCounter:
    """Counts the tokens of every prefix of a text as a ``tokenizers`` byte-level BPE file would."""

    MOST_PAIRS = 500_000

    def __init__(self, vocabulary: bytes) -> None:
        spec = json.loads(vocabulary)
        to_byte = byte_characters()
        ids = spec["model"]["vocab"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.merged = {}  # (left id, right id) -> (order of the merge, id it makes)
        self.parts = {}  # id -> (order of the merge that makes it, left id, right id)
        for order, (left, right) in enumerate(spec["model"]["merges"]):
            made = ids[left + right]
            self.merged[ids[left], ids[right]] = order
            self.parts.setdefault(made, (order, ids[left], ids[right]))
        self.apart: dict[tuple[int, int], bool] = {}
        self.tokens = {}
        lengths = defaultdict(set)
        stable = set()
        for text, i in sorted(ids.items(), key=lambda item: self.parts.get(item[1], (-1,))[0]):
            if text in self.special:
                continue
            token = bytes(to_byte[c] for c in text)
            order, left, right = self.parts.get(i, (-1, -1, -1))
            # Some tokens may never be the encoding of their own bytes; they end no prefix.
            if order < 0 or (left in stable and right in stable and self._stay_apart(left, right, order)):
                stable.add(i)
                self.tokens[token] = i
                if len(token) > 2:
                    lengths[token[-3:]].add(len(token))
        #: Of the tokens that end in three given bytes, longest first.
        self.lengths = {tail: (*sorted(found, reverse=True), *SHORT) for tail, found in lengths.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.specials = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.words = ChunkCache(self._count_word)
        self.chunks = ChunkCache(self._count_chunk)

    def _stay_apart(self, left: int, right: int, until: float) -> bool:
        """Whether no merge before the one of order ``until`` joins two neighbouring tokens.

        Undoes the merges that made the two, latest first. At each step the parts that then met
        at the seam must not have had a merge due before the next one that did take place.
        """
        while True:
            if self.merged.get((left, right), until) < until:
                return False
            made_left, made_right = self.parts.get(left, (-1,))[0], self.parts.get(right, (-1,))[0]
            if made_left < 0 and made_right < 0:
                return True
            # Equal merges take place from left to right, so a seam's merge precedes the same one
            # to its right but not the same one to its left.
            if made_left > made_right:
                until, left = made_left, self.parts[left][2]
            else:
                until, right = made_right + 0.5, self.parts[right][1]

    def _neighbours(self, seam: tuple[int, int]) -> bool:
        if len(self.apart) >= self.MOST_PAIRS:
            self.apart.clear()
        apart = self.apart[seam] = self._stay_apart(*seam, float("inf"))
        return apart

    def _count_word(self, word: str) -> tuple[int, ...]:
        """Token counts of a pre-token's prefixes, one for each character."""
        data = word.encode()
        token_of, lengths_of, apart = self.tokens.get, self.lengths.get, self.apart.get
        last, counts = [-1], [0]
        for end in range(1, len(data) + 1):
            for length in lengths_of(data[max(0, end - 3) : end], SHORT):
                before = end - length
                if before < 0 or (token := token_of(data[before:end])) is None:
                    continue
                if before and (known := apart((last[before], token))) is not True:
                    if known is False or not self._neighbours((last[before], token)):
                        continue
                last.append(token)
                counts.append(counts[before] + 1)
                break
        if len(data) == len(word):
            return tuple(counts[1:])
        ends = itertools.accumulate(len(c.encode()) for c in word)  # prefixes end between characters only
        return tuple(counts[end] for end in ends)

    def _count_chunk(self, chunk: str) -> bytes:
        """Changes of the token count from each character's prefix to the next, as 16-bit integers."""
        counts, total, previous = [0], 0, ""
        for word in self.split(chunk):
            own = self.words[word]
            at = len(counts)
            counts += [total + n for n in own]
            if word in ("'ll", "'re", "'ve"):  # without its last letter it is two pre-tokens
                counts[at + 1] = total + 2
            if previous.isspace() and word[0].isspace():
                # A text that ends here ends in white space, which is then a single pre-token.
                counts[at] = total - self.words[previous][-1] + self.words[previous + word[0]][-1]
            total += own[-1]
            previous = word
        return struct.pack(f"<{len(counts) - 1}h", *map(operator.sub, counts[1:], counts))

    def _plain_counts(self, text: str) -> np.ndarray:
        return np.frombuffer(self.chunks.of_text(text), dtype="<i2").cumsum(dtype=np.int64)

    def counts(self, text: str) -> np.ndarray:
        """Token counts of the first 1, 2, ... characters of ``text``."""
        if not text:
            return np.zeros(0, dtype=np.int64)
        if not self.specials or not (found := list(self.specials.finditer(text))):
            return self._plain_counts(text)
        parts, at, total = [], 0, 0
        for match in found:  # until its last character, a special string is ordinary text
            part = total + self._plain_counts(text[at : match.end()])
            before = match.start() - at
            total = part[-1] = (part[before - 1] if before else total) + 1
            parts.append(part)
            at = match.end()
        if at < len(text):
            parts.append(total + self._plain_counts(text[at:]))
        return np.concatenate(parts)


@lru_cache(maxsize=1)
def counter(vocabulary: bytes) -> PrefixCounter:
    """The counter of a vocabulary file's contents, built once in each Python worker."""
    return PrefixCounter(vocabulary)


def prefix_token_counts(documents: DataFrame, text: Column, vocabulary: bytes) -> Column:
    """``array<int>`` whose n-th entry is the number of tokens of the first n characters.

    An empty text has no entries, a NULL text gives NULL.
    """
    ship_library()
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(shared.value).counts
        for texts in batches:
            yield pd.Series([None if t is None else count(t).astype(np.int32) for t in texts], dtype=object)

    return counts(text)


def token_budget(documents: DataFrame, text: Column, vocabulary: bytes, budget: int) -> Column:
    """A struct of ``ANSWERS`` about each text, read off its prefix counts.

    ``fitting_chars`` is the length of the longest prefix of at most ``budget`` tokens. A NULL
    text counts as empty: all three are 0.
    """
    ship_library()
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf(ANSWERS)
    def answers(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = counter(shared.value).counts
        for texts in batches:
            rows = []
            for text in texts:
                counts = count(text or "")
                total = int(counts[-1]) if text else 0
                # A longer prefix may have fewer tokens, so the last that fits is the longest.
                fits = np.flatnonzero(counts <= budget) if total > budget else [len(counts) - 1]
                rows.append((len((text or "").encode()), total, fits[-1] + 1 if len(fits) else 0))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_tokens", "fitting_chars"])

    return answers(text)
