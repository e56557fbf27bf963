"""Personal data in texts, found by anchor expansion.

One Aho-Corasick automaton finds the anchors of a text in a single pass: at-signs, plus signs, digits,
address schemes such as ``mailto:`` and cues such as ``IBAN``. At each anchor a small deterministic parser
reads outwards to the bounds of the candidate and checks it. Parsers never read the same characters twice
for one kind, so the work is in proportion to the text.

Base kinds, each leftmost and non-overlapping among its own:

- ``email``: a mail address of ASCII characters with a dotted domain
- ``ip``: four dotted numbers of at most 255
- ``card``: 13 to 19 digits with a valid check digit, single blanks or hyphens between them
- ``phone``: an international number of 9 to 15 digits, from its plus sign on

Further kinds, which only the anchors' context tells:

- ``contact``: what follows ``mailto:``, ``sip:``, ``xmpp:`` or ``tel:``, unless it is a base span itself
- ``login``: the user part of a web address, ``name:password`` in ``https://name:password@host``
- ``account``: the number after a cue such as ``IBAN``, ``SSN`` or ``passport no.``; an IBAN needs valid check digits
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.llm.shipping import ship_library

BASE_KINDS = ("email", "ip", "card", "phone")
FURTHER_KINDS = ("contact", "login", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

CONTACT_SCHEMES = ("mailto:", "sip:", "xmpp:")
CONTACT = re.compile(r"""[^\s<>"'?,;@:/]+@[^\s<>"'?,;@:/]*[^\s<>"'?,;@:/.!)]""")
DIALLED = re.compile(r"[0-9][0-9().-]*[0-9]")
LOGIN = re.compile(r"""[^\s<>"'@/?#]++(?=@[^\s<>"'@/?#])""")
#: Words before an identifying number. Each is looked for in lower case, capitalised and in capitals.
ACCOUNT_CUES = (
    "iban", "ssn", "social security", "passport", "account", "konto", "compte", "cuenta", "driver license",
    "driving licence", "tax id", "national id", "dni", "personalausweis",
)
BETWEEN = r"(?i:\s?(?:number|no|nr|num|n°|nummer))?[.:#=\s]{0,4}"
NUMBER = re.compile(BETWEEN + r"((?![0-9]{4}-[0-9]{2}-[0-9]{2})[A-Z]{0,3}[0-9](?:[ -]?[0-9])*+[A-Z]?)(?!\w)")
IBAN = re.compile(BETWEEN + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
SHORTEST_IBAN = 15


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_end(value: str) -> int:
    """Where a valid IBAN at the start of ``value`` ends, 0 if there is none.

    Its length depends on the country, so the longest beginning whose check digits agree is taken.
    """
    for end in range(len(value), SHORTEST_IBAN - 1, -1):
        digits = "".join(str(int(c, 36)) for c in (value[4:end] + value[:4]).replace(" ", ""))
        if value[end - 1] != " " and not value[end : end + 1].isalnum() and int(digits) % 97 == 1:
            return end
    return 0


def digits_of(text: str) -> str:
    return "".join(DIGITS.findall(text))


class Finder:
    """Holds the automaton; ``spans`` gives the spans of one text."""

    def __init__(self) -> None:
        anchors: dict[str, Callable] = {"@": self._email, "+": self._phone, "://": self._login, "tel:": self._dialled}
        anchors |= dict.fromkeys("0123456789", self._digits) | dict.fromkeys(CONTACT_SCHEMES, self._contact)
        for cue in ACCOUNT_CUES:
            anchors |= dict.fromkeys((cue, cue.capitalize(), cue.upper()), self._account)
        self.automaton = ahocorasick.Automaton()
        for anchor, parser in anchors.items():
            self.automaton.add_word(anchor, (len(anchor), parser))
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """All spans, in the order of the kinds above and then of their places."""
        found: dict[str, list[Span]] = {kind: [] for kind in (*BASE_KINDS, *FURTHER_KINDS)}
        # Up to where the text has been read for each kind.
        read = dict.fromkeys(found, 0)
        for last, (length, parser) in self.automaton.iter(text):
            parser(text, last + 1 - length, last + 1, found, read)
        base = {span[1:] for kind in BASE_KINDS for span in found[kind]}
        found["contact"] = [s for s in found["contact"] if s[1:] not in base]
        return [span for spans in found.values() for span in spans]

    @staticmethod
    def _email(text: str, at: int, after: int, found: dict, read: dict) -> None:
        start = at
        while start > read["email"] and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, after) if start < at else None
        # What was passed over cannot begin an address, as the at-sign ends every local part.
        read["email"] = domain.end() if domain else after
        if domain:
            found["email"].append(Span("email", start, domain.end()))

    @staticmethod
    def _phone(text: str, start: int, after: int, found: dict, read: dict) -> None:
        number = PHONE.match(text, start)
        if number and 9 <= len(digits_of(number[0])) <= 15:
            found["phone"].append(Span("phone", start, number.end()))

    @staticmethod
    def _digits(text: str, start: int, after: int, found: dict, read: dict) -> None:
        if start >= read["ip"]:
            address = IP.match(text, start)
            read["ip"] = address.end() if address else DIGITS.match(text, start).end()
            if address and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in address[0].split(".")):
                found["ip"].append(Span("ip", start, address.end()))
        if start >= read["card"]:
            number = CARD.match(text, start)
            read["card"] = number.end() if number else after
            if number and number.end() - start >= 13:
                digits = digits_of(number[0])
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    found["card"].append(Span("card", start, number.end()))

    @staticmethod
    def _contact(text: str, start: int, after: int, found: dict, read: dict) -> None:
        address = CONTACT.match(text, after) if after >= read["contact"] else None
        if address:
            read["contact"] = address.end()
            found["contact"].append(Span("contact", after, address.end()))

    @staticmethod
    def _dialled(text: str, start: int, after: int, found: dict, read: dict) -> None:
        number = DIALLED.match(text, after) if after >= read["contact"] else None
        if number and not text[start - 1 : start].isalnum():
            read["contact"] = number.end()
            if 5 <= len(digits_of(number[0])) <= 15:
                found["contact"].append(Span("contact", after, number.end()))

    @staticmethod
    def _login(text: str, start: int, after: int, found: dict, read: dict) -> None:
        user = LOGIN.match(text, after) if after >= read["login"] else None
        if user:
            read["login"] = user.end()
            found["login"].append(Span("login", after, user.end()))

    @staticmethod
    def _account(text: str, start: int, after: int, found: dict, read: dict) -> None:
        if start < read["account"] or text[start - 1 : start].isalnum():
            return
        is_iban = text[start:after].lower() == "iban"
        number = (IBAN if is_iban else NUMBER).match(text, after)
        if not number:
            return
        length = iban_end(number[1]) if is_iban else len(number[1])
        if length and (is_iban or 6 <= len(digits_of(number[1])) <= 20):
            read["account"] = number.start(1) + length
            found["account"].append(Span("account", number.start(1), number.start(1) + length))


@lru_cache(maxsize=1)
def finder() -> Finder:
    """The finder, built once in each Python worker."""
    return Finder()


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, ``<EMAIL>``; of overlapping spans the first one counts."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            parts += [text[done : span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def personal_data(text: Column) -> Column:
    """The spans of personal data in ``text``, ``array<struct<kind, start, end>>``.

    Places count characters, the end is exclusive. Spans are ordered by kind, as listed in ``BASE_KINDS`` and
    ``FURTHER_KINDS``, and then by place. A NULL or empty text has none.
    """
    ship_library()

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = finder().spans
        for texts in batches:
            yield pd.Series([[s._asdict() for s in find(t)] if t else [] for t in texts], dtype=object)

    return spans(text)


def without_personal_data(text: Column) -> Column:
    """``text`` with personal data replaced by its kind; NULL stays NULL."""
    ship_library()

    @F.pandas_udf("string")
    def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = finder().spans
        for texts in batches:
            yield pd.Series([redact(t, find(t)) if t else t for t in texts], dtype=object)

    return redacted(text)
