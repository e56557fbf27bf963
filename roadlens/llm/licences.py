"""Licence scans: passages that match a licence text by the Dice coefficient of word bigrams.

Texts and templates are normalised to lower-case words. A passage matches a template if twice
their common bigrams reach ``least`` times all their bigrams together. That bounds the sizes of
texts that can match, so templates too long for a text are left out unread; in longer texts each
template is compared with the passages of its own length.

Notices of two versions of a licence differ in one word, so a passage matches a notice only if it names
the notice's version. Full texts differ by themselves.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.llm.licence_texts import all_templates
from roadlens.llm.shipping import ship_library

FOUND = "array<struct<licence:string,dice:double,first_word:int,words:int>>"
#: Spellings that count as one word.
SAME_WORDS = {"licence": "license", "licences": "licenses", "licenced": "licensed", "c": "copyright"}
#: A version number is one word, and 2.0 the same as 2.
WORD = re.compile(r"(?<![^\W_])v?(\d+(?:\.\d+)+)(?![^\W_])|([^\W_]+)")
VERSION = re.compile(r"-(\d+(?:\.\d+)*)")
#: Templates of fewer words are notices.
NOTICE_WORDS = 200


def normal_words(text: str | None) -> list[str]:
    same = SAME_WORDS.get
    found = WORD.findall((text or "").lower().replace("©", " copyright "))
    return [version.removesuffix(".0") if version else same(word, word) for version, word in found]


def notice_version(name: str, words: list[str]) -> str | None:
    """The version in a licence's identifier, if the template is a notice that names it."""
    version = VERSION.search(name)
    version = version and version[1].removesuffix(".0")
    return version if len(words) < NOTICE_WORDS and version in words else None


class LicenceScanner:
    """Compares texts with (identifier, wording) templates."""

    def __init__(self, templates: list[tuple[str, str]], least: float) -> None:
        self.least = least
        templates = sorted(templates, key=lambda template: len(normal_words(template[1])))
        self.names = [name for name, _ in templates]
        words = [normal_words(text) for _, text in templates]
        self.bigrams = [Counter(zip(w, w[1:])) for w in words]
        self.sizes = [len(w) - 1 for w in words]
        self.versions = [notice_version(name, w) for name, w in zip(self.names, words)]
        self.templates_of = defaultdict(list)
        for number, bigrams in enumerate(self.bigrams):
            for bigram in bigrams:
                self.templates_of[bigram].append(number)

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(identifier, Dice coefficient, first word, number of words) of the matching passages.

        Where matches overlap, the best one stays; of equals the longest, then the first listed.
        """
        words = normal_words(text)
        bigrams = list(zip(words, words[1:]))
        # The first templates, by size, that can have enough bigrams in common with a text of this length.
        fitting = bisect_right(self.sizes, len(bigrams) * (2 / self.least - 1) + 1e-6)
        shared = defaultdict(list)
        for at in [i for i, b in enumerate(bigrams) if b in self.templates_of]:
            for number in self.templates_of[bigrams[at]]:
                if number >= fitting:
                    break
                shared[number].append(at)
        named, known_versions = defaultdict(list), set(self.versions)
        for at, word in enumerate(words):
            if word in known_versions:
                named[word].append(at)
        matches = []
        for number, places in shared.items():
            size = self.sizes[number]
            span = min(size, len(bigrams))
            enough = self.least * (size + span) / 2
            if span < enough:  # they cannot have that many bigrams in common
                continue
            wanted, window = self.bigrams[number], Counter()
            common = entered = left = 0
            for start in dict.fromkeys(min(place, len(bigrams) - span) for place in places):
                while entered < len(places) and places[entered] < start + span:
                    bigram = bigrams[places[entered]]
                    common += window[bigram] < wanted[bigram]
                    window[bigram] += 1
                    entered += 1
                while places[left] < start:
                    bigram = bigrams[places[left]]
                    window[bigram] -= 1
                    common -= window[bigram] < wanted[bigram]
                    left += 1
                version = self.versions[number]
                at = bisect_left(named[version], start) if version else 0
                if common >= enough and (not version or named[version][at : at + 1] and named[version][at] <= start + span):
                    matches.append((-2 * common / (size + span), -size, number, start))
        found, taken = [], []
        for dice, size, number, start in sorted(matches):
            end = start + min(-size, len(bigrams))
            if all(end < a or start > b for a, b in taken):
                taken.append((start, end))
                found.append((self.names[number], -dice, start, end - start + 1))
        return sorted(found, key=lambda match: match[2])


def licences(text: Column, least: float = 0.85, templates: list[tuple[str, str]] | None = None) -> Column:
    """The licence passages of each text, in text order, as ``FOUND``; none for a NULL text.

    By default all bundled notices and full texts are templates.
    """
    ship_library()
    scanners: list[LicenceScanner] = []

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.Series:
        if not scanners:  # built in the task
            scanners.append(LicenceScanner(templates or all_templates(), least))
        names = ("licence", "dice", "first_word", "words")
        return pd.Series([[dict(zip(names, match)) for match in scanners[0].scan(t)] for t in texts], dtype=object)

    return scan(text)
