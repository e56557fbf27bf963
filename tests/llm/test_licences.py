"""Licence scans against a comparison of every passage with every template."""

import random
from collections import Counter

from pyspark.sql import functions as F

from roadlens.llm.licence_texts import FULL_LICENCES, PERMISSION_MIT, TEMPLATES, all_templates
from roadlens.llm.licences import LicenceScanner, licences, normal_words


def best_dice(text, name, template):
    """The best Dice coefficient of any passage that has the template's length and names its version."""
    version = name.split("-")[-1].removesuffix(".0") if name[-1].isdigit() else None
    words, wanted = normal_words(text), normal_words(template)
    ours, theirs = list(zip(words, words[1:])), Counter(zip(wanted, wanted[1:]))
    span = min(len(ours), theirs.total())
    return max((2 * (Counter(ours[i : i + span]) & theirs).total() / (span + theirs.total())
                for i in range(len(ours) - span + 1) if version is None or version in words[i : i + span + 1]), default=0)


def test_matches_are_those_of_all_passages():
    draw = random.Random(5)
    scanner = LicenceScanner(TEMPLATES, 0.8)
    matched = 0
    for _ in range(150):
        _, template = draw.choice(TEMPLATES)
        words = template.split()
        for _ in range(draw.randint(0, max(1, len(words) // 6))):
            words[draw.randrange(len(words))] = draw.choice(["the", "software", "other", "of"])
        text = " ".join([*draw.choices(["of", "the", "rain", "license"], k=draw.randint(0, 20)), *words, "and so on"])
        scores = [best_dice(text, *template) for template in TEMPLATES]
        found = scanner.scan(text)
        assert bool(found) == (max(scores) >= 0.8)
        if found:
            matched += 1
            assert abs(max(f[1] for f in found) - max(scores)) < 1e-9
    assert 50 < matched < 150


def test_columns_and_odd_texts(spark):
    texts = [
        "A tool.\nReleased under the MIT licence.\nLicensed under CC BY-NC 4.0.",
        f"(c) 2020 A. Name\n\n{PERMISSION_MIT.upper()}",
        "The license plate was released under the car.", None, "", "license", "the of " * 50_000,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    found = [r[0] for r in docs.orderBy("doc_id").select(licences(F.col("text"))).collect()]
    assert [[f.licence for f in each] for each in found] == [["MIT", "CC-BY-NC-4.0"], ["MIT"], [], [], [], [], []]
    assert found[0][0].dice == 1 and (found[0][0].first_word, found[0][0].words) == (2, 5)
    assert docs.limit(0).select(licences(F.col("text"))).count() == 0


def test_versions_are_told_apart():
    scanner = LicenceScanner(all_templates(), 0.85)
    statement = "This work is licensed under the GNU {}General Public License, version {}."
    free = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
        Documentation License, Version {} or any later version published by the Free Software Foundation"""
    for text, names in [
        (statement.format("Lesser ", "2.1"), ["LGPL-2.1"]), (statement.format("", "1"), ["GPL-1.0"]),
        (statement.format("", "2.0"), ["GPL-2.0"]), (statement.format("", "9"), []), (free.format("1.1"), ["GFDL-1.1"]),
        (free.format("1.7"), []), ("This work is under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("""This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
            Public License version 2 as published by the Free Software Foundation.""", ["GPL-2.0"]),
    ]:
        assert [m[0] for m in scanner.scan("A tool. " + text + " Enjoy it.")] == names, text


def test_gnu_notices_and_full_texts():
    scanner = LicenceScanner(all_templates(), 0.85)
    notice = """This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public
        License as published by the Free Software Foundation; either version {} of the License, or (at your option) any
        later version."""
    for work, kind, version, name in [("program", "Affero", "3", "AGPL-3.0"), ("library", "Lesser", "2.1", "LGPL-2.1"),
                                      ("library", "Lesser", "3", "LGPL-3.0"), ("program", "", "3", "GPL-3.0")]:
        assert [m[0] for m in scanner.scan("A tool. " + notice.format(work, kind, version) + " Enjoy.")] == [name]
    texts = dict(all_templates()[len(TEMPLATES) :])
    for name in FULL_LICENCES:
        found = scanner.scan("Copyright 2020 A. Name. " + texts[name].replace("warranty", "guarantee") + " The end.")
        assert {m[0] for m in found} == {name}, name
