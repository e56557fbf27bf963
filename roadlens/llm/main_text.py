"""Main text of web pages by a linear-chain conditional random field.

A page is read as a sequence of leaf blocks: runs of text that no block-level tag interrupts. A
block's features are its ancestor tags, their class names and simple properties of its text. The
field scores each block by them and each pair of neighbours by whether the article goes on, and
Viterbi decoding picks the best labelling of the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.page_examples import labelled_pages
from roadlens.llm.shipping import ship_library

#: Elements that interrupt a run of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html iframe ins label legend li main menu nav ol option p pre "
    "section select summary table tbody td textarea tfoot th thead title tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = frozenset("title script style template noscript svg select textarea button".split())
#: Elements that say what part of a page they hold.
SECTION_TAGS = frozenset("article aside body dialog footer form header main nav section head".split())
TAG_START = re.compile(r"<[a-zA-Z/!?]")


@dataclass
class Block:
    text: str
    features: list[str] = field(default_factory=list)


class BlockReader(HTMLParser):
    """Collects a page's leaf blocks in order.

    With ``known``, elements give only those features to what they hold. That bounds the work for
    each block, however deep it lies.
    """

    def __init__(self, known: Container[str] | None = None) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []  # (tag, features it gives to what it holds)
        self.known = known
        self.given: dict[str, int] = {}  # how many open elements give each feature
        self.open_blocks: list[int] = []  # positions in ``open``
        self.open_sections: list[str] = []
        self.parts: list[str] = []
        self.linked = 0
        self.hidden = 0
        self.n_open: Counter[str] = Counter()
        self.anchors = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            # A paragraph ends where the next block begins, with any inline elements left open in it.
            inner = self.leaf()
            if inner == "p" or inner == tag == "li":
                self.close(self.open_blocks[-1])
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        names = [v for k, v in attrs if k in ("class", "id", "role") and v]
        marks = {f"name:{w}" for name in names for w in re.findall(r"[a-z]+", name.lower())}
        given = tuple(f for f in (f"in:{tag}", *sorted(marks)) if self.known is None or f in self.known)
        for f in given:
            self.given[f] = self.given.get(f, 0) + 1
        if tag in BLOCK_TAGS:
            self.open_blocks.append(len(self.open))
        if tag in SECTION_TAGS:
            self.open_sections.append(tag)
        self.open.append((tag, given))
        self.n_open[tag] += 1
        self.hidden += tag in HIDDEN_TAGS
        self.anchors += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if not self.n_open[tag]:  # a stray end tag
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.close(i)
                return

    def close(self, depth: int) -> None:
        for tag, given in self.open[depth:]:
            self.n_open[tag] -= 1
            self.hidden -= tag in HIDDEN_TAGS
            self.anchors -= tag == "a"
            for f in given:
                self.given[f] -= 1
                if not self.given[f]:
                    del self.given[f]
            if tag in BLOCK_TAGS:
                self.open_blocks.pop()
            if tag in SECTION_TAGS:
                self.open_sections.pop()
        del self.open[depth:]

    def leaf(self) -> str:
        """The innermost open element that interrupts text."""
        return self.open[self.open_blocks[-1]][0] if self.open_blocks else "none"

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.anchors else 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split()) if self.parts else ""
        if text:
            self.blocks.append(Block(text, self.features(text)))
        self.parts, self.linked = [], 0

    def features(self, text: str) -> list[str]:
        words = text.count(" ") + 1
        return [
            *self.given,
            "within:" + "/".join(self.open_sections[-2:]),
            "leaf:" + self.leaf(),
            f"words:{min(words, 64).bit_length()}",
            f"links:{4 * min(self.linked, len(text)) // len(text)}",
            f"sentence:{text[-1] in '.!?:'}",
            f"mark:{text[0] in '©|·»'}",
        ]


def read_blocks(html: str | None, known: Container[str] | None = None) -> list[Block]:
    """Leaf blocks of a page, without a tag left unfinished at its end; for ``known`` see ``BlockReader``."""
    html = html or ""
    # The parser would look for the end of each such tag again and again.
    unfinished = TAG_START.search(html, html.rfind(">") + 1)
    reader = BlockReader(known)
    reader.feed(html[: unfinished.start()] if unfinished else html)
    HTMLParser.close(reader)
    reader.end_block()
    return reader.blocks


@dataclass(frozen=True)
class ChainField:
    """Scores of the label "main text" against "other": by feature, and by label and next label."""

    weights: dict[str, float]
    follows: np.ndarray

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The best labelling of a page's blocks, by the Viterbi algorithm."""
        if not blocks:
            return []
        (oo, om), (mo, mm) = self.follows.tolist()
        other, main, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            own = sum(self.weights.get(f, 0.0) for f in block.features)
            if i:
                back.append((main + mo > other + oo, main + mm > other + om))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += own
        labels = [main > other]
        for from_main in reversed(back):
            labels.append(from_main[labels[-1]])
        return labels[::-1]


def train_field(pages: Iterable[tuple[str, list[str]]], steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> ChainField:
    """Fit the field to labelled pages, each (html, texts of its main blocks), by gradient ascent.

    The pages are read into memory, so pass a bounded sample; some hundreds are enough.
    """
    read = [(blocks, set(main)) for html, main in pages if (blocks := read_blocks(html))]
    names = {f: i for i, f in enumerate(dict.fromkeys(f for blocks, _ in read for b in blocks for f in b.features))}
    longest = max(len(blocks) for blocks, _ in read)
    widest = max(len(b.features) for blocks, _ in read for b in blocks)
    feature = np.full((len(read), longest, widest), len(names))  # the last weight stays zero
    label = np.zeros((len(read), longest), dtype=np.int64)
    there = np.zeros((len(read), longest), dtype=bool)
    for p, (blocks, main) in enumerate(read):
        for t, block in enumerate(blocks):
            feature[p, t, : len(block.features)] = [names[f] for f in block.features]
            label[p, t], there[p, t] = block.text in main, True

    pairs = there[:, 1:]
    seen_follows = np.zeros((2, 2))
    np.add.at(seen_follows, (label[:, :-1][pairs], label[:, 1:][pairs]), 1)
    weights, follows = np.zeros(len(names) + 1), np.zeros((2, 2))
    moments = [np.zeros_like(weights), np.zeros_like(follows)]
    for _ in range(steps):
        own = np.stack([np.zeros(label.shape), weights[feature].sum(axis=2)], axis=2)
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[:, 0] = own[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(before[:, t - 1, :, None] + follows, axis=1) + own[:, t]
            before[:, t] = np.where(there[:, t, None], step, before[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(follows + (own[:, t + 1] + after[:, t + 1])[:, None, :], axis=2)
            after[:, t] = np.where(there[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(before[:, -1], axis=1)
        main = np.exp(before[..., 1] + after[..., 1] - total[:, None])
        joint = before[:, :-1, :, None] + follows + (own + after)[:, 1:, None, :] - total[:, None, None, None]
        slope = np.zeros_like(weights)
        np.add.at(slope, feature[there], (label - main)[there][:, None])
        slope[-1] = 0
        slopes = [slope / len(read) - decay * weights, (seen_follows - np.exp(joint[pairs]).sum(axis=0)) / len(read)]
        for values, moment, slope in zip((weights, follows), moments, slopes):
            moment += slope**2
            values += rate * 5 * slope / np.sqrt(moment + 1e-8)
    return ChainField({f: float(weights[i]) for f, i in names.items()}, follows)


@cache
def default_field() -> ChainField:
    """The field trained on the bundled example pages."""
    return train_field(labelled_pages())


def main_blocks(html: str | None, chain: ChainField) -> list[str]:
    """Texts of the blocks that belong to a page's main text."""
    blocks = read_blocks(html, chain.weights)
    return [b.text for b, main in zip(blocks, chain.decode(blocks)) if main]


def main_text(pages: DataFrame, html: Column, chain: ChainField | None = None) -> Column:
    """The main text of each page, its blocks joined by an empty line.

    Character references are decoded and white space within a block is one space. A NULL or empty
    page, or one without main text, gives an empty string.
    """
    ship_library()
    shared = pages.sparkSession.sparkContext.broadcast(chain or default_field())

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series(["\n\n".join(main_blocks(page, shared.value)) for page in html], dtype=object)

    return extract(html)
