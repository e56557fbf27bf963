"""Language identification by multilingual mixture inference.

A document is taken to mix languages: each of its character trigrams is drawn from one language's
trigram distribution. Expectation-maximisation estimates the proportions, and languages whose
removal costs less likelihood than the penalty on their number are removed, so a text in one
language is explained by that language alone.

The distributions are counted over all labelled documents. Trigrams are hashed to a fixed number
of buckets, so the model has ``GRAM_BUCKETS`` numbers per language whatever the corpus size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.shipping import ship_library

GRAM_BUCKETS = 1 << 16
UNDETERMINED = "und"
MIX = "lang_pred string, score double, languages array<string>, proportions array<double>, evidence double"


@dataclass(frozen=True)
class LanguageModel:
    """Trigram distributions: ``grams[i, b]`` is the probability of bucket ``b`` in language ``i``."""

    languages: list[str]
    grams: np.ndarray


@cache
def letter_codes() -> np.ndarray:
    """For each code point: itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.uint32)


def gram_buckets(text: str | None) -> np.ndarray:
    """The bucket of each of a text's lower-case letter trigrams.

    Runs of other characters are one gap, and a gap also surrounds the text. A text without
    letters has no trigrams.
    """
    codes = letter_codes()[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4")]
    padded = np.zeros(len(codes) + 3, dtype=np.uint64)
    padded[2:-1] = codes
    padded = padded[1:][(padded[1:] != 0) | (padded[:-1] != 0)]
    if len(padded) < 2:
        return np.zeros(0, dtype=np.int64)
    padded = np.concatenate([padded[-1:], padded]) if padded[0] else padded
    mixed = (padded[:-2] * np.uint64(0x1F123BB5) + padded[1:-1]) * np.uint64(0x1F123BB5) + padded[2:]
    return (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)


def train_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count trigrams over all rows with a text and a label.

    Each task sums its own rows, so a language that holds most of the corpus costs no more to
    shuffle than a rare one. A corpus without labels gives a model without languages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(GRAM_BUCKETS, dtype=np.int64))
        for batch in batches:
            grams = defaultdict(list)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                grams[lang].append(gram_buckets(text))
            for lang, found in grams.items():
                totals[lang] += np.bincount(np.concatenate(found), minlength=GRAM_BUCKETS)
        for lang, grams in totals.items():
            used = np.flatnonzero(grams)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(grams[used])],
                names=["lang", "gram", "n"],
            )

    ship_library()
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.toPandas()  # at most GRAM_BUCKETS rows per language
    languages = sorted(table["lang"].unique())
    grams = np.full((len(languages), GRAM_BUCKETS), 0.5)  # so that no trigram is impossible
    np.add.at(grams, (np.searchsorted(languages, table["lang"]), table["gram"].to_numpy(dtype=np.int64)), table["n"])
    return LanguageModel(languages, grams / grams.sum(axis=1, keepdims=True))


def fit_proportions(likelihood: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, float]:
    """Mixture proportions of the rows of ``likelihood`` by expectation-maximisation.

    Returns them with the log-likelihood of the counts.
    """
    share = np.full(len(likelihood), 1 / len(likelihood))
    weights = counts / counts.sum()
    for _ in range(rounds if len(share) > 1 else 0):
        new = share * (likelihood @ (weights / (share @ likelihood)))
        settled = np.abs(new - share).max() < 1e-3
        share = new
        if settled:
            break
    return share, float(counts @ np.log(share @ likelihood))


def language_mix(grams: np.ndarray, buckets: np.ndarray, penalty: float) -> list[tuple[int, float]]:
    """(language, proportion) of the languages that explain a text's trigrams, largest first.

    From all languages on, the one of least proportion is dropped as long as the log-likelihood
    falls by less than ``penalty`` times the logarithm of the number of trigrams.
    """
    used, counts = np.unique(buckets, return_counts=True)
    likelihood = grams[:, used]
    allowed = penalty * np.log(len(buckets) + 1)
    chosen = np.arange(len(grams))
    share, fit = fit_proportions(likelihood, counts)
    while len(chosen) > 1:
        keep = np.delete(np.arange(len(chosen)), share.argmin())
        less_share, less_fit = fit_proportions(likelihood[chosen[keep]], counts)
        if fit - less_fit > allowed:
            break
        chosen, share, fit = chosen[keep], less_share, less_fit
    order = np.argsort(-share, kind="stable")
    return [(int(chosen[i]), float(share[i])) for i in order]


def evidence(grams: np.ndarray, buckets: np.ndarray, mix: list[tuple[int, float]]) -> float:
    """By how much a mix explains a text's trigrams better than chance, as mean log-likelihood ratio.

    Chance gives every trigram the same probability. Below 0 the text is in none of the languages.
    """
    languages, shares = zip(*mix)
    return float(np.log(np.array(shares) @ grams[np.ix_(languages, buckets)] * GRAM_BUCKETS).mean())


def languages_of(documents: DataFrame, text: Column, model: LanguageModel, penalty: float = 2.0) -> Column:
    """A struct of ``MIX`` for each text: its main language, that one's share, the whole mix and its ``evidence``.

    A NULL text, one without letters, and any text under a model without languages give ``und``
    with score 0, an empty mix and NULL evidence.
    """
    ship_library()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(MIX)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, grams = shared.value.languages, shared.value.grams
        for texts in batches:
            rows = []
            for text in texts:
                buckets = gram_buckets(text)
                mix = language_mix(grams, buckets, penalty) if names and len(buckets) else []
                main, score = (names[mix[0][0]], min(1.0, mix[0][1])) if mix else (UNDETERMINED, 0.0)
                known = evidence(grams, buckets, mix) if mix else None
                rows.append((main, score, [names[i] for i, _ in mix], [p for _, p in mix], known))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "languages", "proportions", "evidence"])

    return identify(text)
