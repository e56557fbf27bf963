"""Personal data spans against plain patterns; every address and number here is made up for the test."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from roadlens.llm.jobs import personal_data_spans
from roadlens.llm.personal_data import BASE_KINDS, finder, passes_luhn, personal_data, redact, without_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text):
    """The base spans by searching each pattern over the whole text."""
    for kind in BASE_KINDS:
        for match in re.finditer(PATTERNS[kind], text):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == "ip" and any(int(p) > 255 for p in match[0].split(".")):
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and passes_luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            yield kind, match.start(), match.end()


def base_spans(text):
    return [tuple(s) for s in finder().spans(text) if s.kind in BASE_KINDS]


PARTS = [*"0123456789", *"0123456789", *"..--  @@++()", "a", "é", "_", "%", "\n", "x@y.z", "192.168.0.1", "4111111111111111",
         "4111 1111 1111 1111", "+49 30 1234567", "mailto:", "tel:", "://", "IBAN ", "٣", "255", "256", "0000001"]


def test_base_spans_are_those_of_the_patterns():
    draw = random.Random(1)
    found = dict.fromkeys(BASE_KINDS, 0)
    for _ in range(30_000):
        text = "".join(draw.choice(PARTS) for _ in range(draw.randint(0, 40)))
        expected = list(by_pattern(text))
        assert base_spans(text) == expected, text
        for kind, *_ in expected:
            found[kind] += 1
    assert min(found.values()) > 500


@pytest.mark.parametrize("unit", ["1", "1.", "1 ", "a@", "a.", "@", "+1", "+1 ", "1@1.", "mailto:a", "a://b", "IBAN DE89 "])
def test_long_repetitions_take_time_in_proportion(unit):
    assert base_spans(unit * 1000) == list(by_pattern(unit * 1000))
    begin = time.process_time()
    finder().spans(unit * (400_000 // len(unit)))
    assert time.process_time() - begin < 10


@pytest.mark.parametrize(
    ("text", "kind", "span"),
    [
        ("write to mailto:jürgen@post.example now", "contact", "jürgen@post.example"),
        ("call tel:030-123456.", "contact", "030-123456"),
        ("git clone https://ann:pa55@host.example/x", "login", "ann:pa55"),
        ("IBAN: DE89 3704 0044 0532 0130 00 BIC COBADEFF", "account", "DE89 3704 0044 0532 0130 00"),
        ("Account no. 12345678, closed", "account", "12345678"),
        ("SSN 078-05-1120", "account", "078-05-1120"),
    ],
)
def test_kinds_told_by_their_context(text, kind, span):
    assert [text[s.start : s.end] for s in finder().spans(text) if s.kind == kind] == [span]


@pytest.mark.parametrize(
    "text",
    ["IBAN DE88 3704 0044 0532 0130 00", "on account of 2 men", "Account 2024-05-06", "https://example.com/@home", "hotel:12345",
     "mailto:ann@example.com"],
)
def test_what_is_not_personal_or_is_known_already(text):
    assert [s for s in finder().spans(text) if s.kind not in BASE_KINDS] == []


def test_redaction_covers_overlapping_spans():
    text = "SSN 4111 1111 1111 1111 ann@example.com."
    spans = finder().spans(text)
    assert [s.kind for s in spans] == ["email", "card", "account"]
    assert redact(text, spans) == "SSN <CARD> <EMAIL>."


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "😀 ann@example.com"), (3, "😀 ann@example.com"), (None, "plain")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kind", F.lit("other"))
    found = docs.select("text", personal_data("text").alias("spans"), without_personal_data(F.col("text"))).collect()
    assert [len(r.spans) for r in found] == [0, 0, 1, 1, 0]
    assert tuple(found[2].spans[0]) == ("email", 2, 17) and found[2][2] == "😀 <EMAIL>" and found[0][2] is None
    assert docs.limit(0).select(personal_data("text")).count() == 0


def test_job_reports_every_document(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = personal_data_spans(spark, sf0001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        expected = list(by_pattern(texts[row.doc_id]))
        joined = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert row.spans.startswith(joined)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(e[0] == k for e in expected) for k in BASE_KINDS]
