"""Secret scans whose false positives a random forest removes.

A pattern finds everything that could be a credential; most of it is not. The forest judges each
finding by its length, how its characters follow one another, how much of it dictionary words
cover, whether it lies in a path, and the words beside it. It is trained from labelled findings.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.licence_texts import all_templates
from roadlens.llm.secret_examples import PUBLIC_NAMES, SECRET_NAMES, WORDS, labelled_findings
from roadlens.llm.shipping import ship_library

SCAN = "redacted string, secrets array<struct<start:int,end:int,score:double>>"
REPLACEMENT = "<SECRET>"
NAME = r"(?<![\w\-])%s[\w\-]++[\"'\]]*+\s*+(?:=>|[=:])\s*+[\"']?"
VALUE = r"([\w+/=\-!@#$%%^&*.]{%d,}[\w+/=\-!@#$%%^&*])"
TELLING = r"token|secret|key|pass|pwd|cred|auth"
#: What may be a credential, the surest first: a whole private key, a password in a connection address, a
#: value after a telling name, a long run of token characters, and a value after any other name.
PATTERNS = [
    re.compile(r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----)"),
    re.compile(r"""://[^\s/?#:@]*+:([^\s/?#"'<>]+)@"""),
    re.compile(NAME % rf"(?=[\w\-]*?(?:{TELLING}))" + VALUE % 4, re.I | re.A),
    re.compile(r"([A-Za-z0-9+/_\-]{16,}={0,2})"),
    re.compile(NAME % "" + VALUE % 7, re.A),
]
#: A telling name directly before a value.
TOLD = re.compile(rf"(?:{TELLING})[\w\-]*[\"'\]]*\s?(?:=>|[=:])\s?[\"']?$", re.I | re.A)
#: How keys of well-known services begin.
KEY_START = re.compile(r"-----BEGIN|A[KS]IA[A-Z2-7]{16}$|gh[opsru]_|glpat-|sk-|xox[abprs]-|AIza")
NEARBY = 40
NAME_PARTS = re.compile(r"[a-z0-9]+")
LETTERS = re.compile(r"[a-z]{4,}")
#: A date or a time of day, which may go on after the value.
MOMENT = re.compile(r"(?:\d{4}-?\d\d-?\d\d|\d\d-\d\d-\d{4})(?:[T_ -]?\d\d(?:[:.-]?\d\d)*[\d.]*(?:Z|[+-]\d\d(?::?\d\d)?)?)?$")
SECRET_WORDS = frozenset(w for name in SECRET_NAMES for w in NAME_PARTS.findall(name.lower().replace("_", " ")))
PUBLIC_WORDS = frozenset(w for name in PUBLIC_NAMES for w in NAME_PARTS.findall(name.lower().replace("_", " ")))
LONGEST_WORD = 14


@cache
def dictionary() -> frozenset[str]:
    """English words of 4 to ``LONGEST_WORD`` letters: those of the bundled licence texts, and of programs."""
    texts = " ".join(wording for _, wording in all_templates()).lower()
    return frozenset(w for w in [*re.findall(r"[a-z]+", texts), *WORDS] if 4 <= len(w) <= LONGEST_WORD)


def letters_in_words(value: str) -> int:
    """How many characters of a lower-case value dictionary words cover, taking the longest word at each place."""
    words, covered = dictionary(), 0
    for run in LETTERS.findall(value):
        at = 0
        while at <= len(run) - 4:
            size = next((n for n in range(min(LONGEST_WORD, len(run) - at), 3, -1) if run[at : at + n] in words), 0)
            covered += size
            at += size or 1
    return covered


def candidates(text: str) -> list[tuple[int, int]]:
    """(start, end) of the values in a text that may be credentials; where two overlap, the surer one."""
    spans: list[tuple[int, int]] = []
    for pattern in PATTERNS:
        found = []
        for start, end in (m.span(1) for m in pattern.finditer(text)):
            at = bisect_left(spans, (start,))
            if (at == len(spans) or end <= spans[at][0]) and (not at or spans[at - 1][1] <= start):
                found.append((start, end))
        spans = sorted(spans + found)
    return spans


def text_before(text: str, start: int) -> str:
    """The ``NEARBY`` characters before a position, each run of white space counted as one."""
    taken: list[str] = []
    while start and len(taken) < NEARBY:
        start -= 1
        if not text[start].isspace():
            taken.append(text[start])
        elif not taken or taken[-1] != " ":
            taken.append(" ")
    return "".join(reversed(taken))


def in_address(text: str, start: int, end: int) -> bool:
    """Whether a value stands where a connection address has its password."""
    if text[start - 1 : start] != ":" or text[end : end + 1] != "@":
        return False
    at = start - 1
    while at and text[at - 1] not in ":/@" and not text[at - 1].isspace():
        at -= 1
    return text.endswith("://", 0, at)


def kind(character: str) -> int:
    return 0 if character.islower() else 1 if character.isupper() else 2 if character.isdigit() else 3


def describe(text: str, start: int, end: int) -> list[float]:
    """The features by which the forest judges a finding."""
    value = text[start:end]
    lower, size = value.lower(), end - start
    before, after = text_before(text, start), text[end : end + NEARBY]
    words = NAME_PARTS.findall(before.lower().replace("_", " "))[-4:]
    shares = np.array(list(Counter(lower).values())) / size
    kinds = np.bincount([kind(c) for c in value], minlength=4) / size
    letters = [c for c in lower if c.isalpha()]
    vowels = sum((a in "aeiou") != (b in "aeiou") for a, b in zip(letters, letters[1:]))
    return [
        size,
        sum(kind(a) != kind(b) for a, b in zip(value, value[1:])) / size,
        vowels / max(1, len(letters) - 1),
        sum(a == b for a, b in zip(value, value[1:])) / size,
        float(-(shares * np.log2(shares)).sum()),
        *kinds,
        letters_in_words(lower) / size,
        MOMENT.match(value) is not None,
        all(c in "0123456789abcdef-" for c in lower),
        KEY_START.match(value) is not None,
        in_address(text, start, end),
        TOLD.search(before) is not None,
        value.count("-") == 4,
        value.count("/"),
        before.endswith(("/", ".", "@")) or after.startswith(("/", "(", "@")),
        sum(w in SECRET_WORDS for w in words),
        sum(w in PUBLIC_WORDS for w in words),
        bool(words) and words[-1] in SECRET_WORDS,
        before.rstrip("\"' ").endswith(("=", ":")),
        before.endswith(("'", '"')),
    ]


@dataclass(frozen=True)
class Forest:
    """Binary trees as arrays: a node's feature, threshold, children and share of secrets."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    share: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Mean share of secrets over the leaves that each row reaches."""
        at = np.repeat(self.roots[None], len(rows), axis=0)
        inner = self.feature[at] >= 0
        while inner.any():
            low = np.take_along_axis(rows, np.maximum(self.feature[at], 0), axis=1) <= self.threshold[at]
            at = np.where(inner, np.where(low, self.below[at], self.above[at]), at)
            inner = self.feature[at] >= 0
        return self.share[at].mean(axis=1)


def grow_forest(rows: np.ndarray, secret: np.ndarray, trees: int = 40, depth: int = 10, seed: int = 1) -> Forest:
    """Grow trees on resampled rows, each split chosen among a random few of the features."""
    rng = np.random.default_rng(seed)
    nodes: list[list[float]] = []

    def grow(x: np.ndarray, y: np.ndarray, left: int) -> int:
        node = len(nodes)
        nodes.append([-1, 0, 0, 0, y.mean()])
        if not left or len(y) < 4 or y.min() == y.max():
            return node
        best = (np.inf, 0, 0.0)
        for f in rng.choice(x.shape[1], int(np.sqrt(x.shape[1])) + 1, replace=False):
            order = np.argsort(x[:, f], kind="stable")
            values, hits = x[order, f], np.cumsum(y[order])
            cuts = np.flatnonzero((values[:-1] + values[1:]) / 2 < values[1:])
            if len(cuts):
                n, low = cuts + 1, hits[cuts]
                high, m = hits[-1] - low, len(y) - n
                impurity = low * (1 - low / n) + high * (1 - high / m)
                if impurity.min() < best[0]:
                    cut = cuts[impurity.argmin()]
                    best = (impurity.min(), int(f), (values[cut] + values[cut + 1]) / 2)
        if best[0] < np.inf:
            low = x[:, best[1]] <= best[2]
            nodes[node][:4] = [best[1], best[2], grow(x[low], y[low], left - 1), grow(x[~low], y[~low], left - 1)]
        return node

    roots = []
    for _ in range(trees):
        sample = rng.integers(0, len(rows), len(rows))
        roots.append(grow(rows[sample], secret[sample], depth))
    feature, threshold, below, above, share = np.array(nodes).T
    return Forest(np.array(roots), feature.astype(int), threshold, below.astype(int), above.astype(int), share)


def train_filter(findings: Iterable[tuple[str, int, int, bool]]) -> Forest:
    """Train on labelled findings, each (text, start, end, whether it is a secret).

    They are read into memory, so pass a bounded sample; some thousands are enough.
    """
    rows = [(describe(text, start, end), real) for text, start, end, real in findings]
    return grow_forest(np.array([r for r, _ in rows], dtype=float), np.array([real for _, real in rows], dtype=float))


@cache
def default_filter() -> Forest:
    """The forest trained on the bundled example findings."""
    return train_filter(labelled_findings())


def scan_secrets(documents: DataFrame, text: Column, forest: Forest | None = None, least: float = 0.5) -> Column:
    """A struct of ``SCAN``: the text with its secrets replaced, and where they were.

    Positions count characters of the original text. A NULL text stays NULL and holds no secrets.
    """
    ship_library()
    shared = documents.sparkSession.sparkContext.broadcast(forest or default_filter())

    @F.pandas_udf(SCAN)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            spans = [candidates(t) if t else [] for t in texts]
            rows = [describe(t, *span) for t, found in zip(texts, spans) for span in found]
            scores = iter(shared.value.score(np.array(rows, dtype=float)).tolist() if rows else [])
            redacted, secrets = [], []
            for t, found in zip(texts, spans):
                kept = [(*span, score) for span, score in zip(found, scores) if score >= least]
                parts, at = [], 0
                for start, end, _ in kept:
                    parts += [t[at:start], REPLACEMENT]
                    at = end
                redacted.append("".join([*parts, t[at:]]) if kept else t)
                secrets.append([dict(zip(("start", "end", "score"), s)) for s in kept])
            yield pd.DataFrame({"redacted": pd.Series(redacted, dtype=object), "secrets": pd.Series(secrets, dtype=object)})

    return scan(text)
