"""Main-text extraction: held-out pages, decoding against all labellings, and odd markup."""

import itertools
import time

import numpy as np
from pyspark.sql import functions as F

from roadlens.llm.main_text import Block, ChainField, default_field, main_blocks, main_text, read_blocks
from roadlens.llm.page_examples import labelled_pages


def test_held_out_pages():
    right = wrong = whole = 0
    pages = labelled_pages(200, seed=99)
    for html, main in pages:
        found = main_blocks(html, default_field())
        whole += found == main
        right += len(set(found) & set(main))
        wrong += len(set(found) ^ set(main))
    assert whole > 0.85 * len(pages)
    assert wrong < 0.03 * right


def test_article_without_its_surroundings():
    page = """<!DOCTYPE html><html><head><title>Night trains</title><style>p{}</style><script>var t="</p>";</script></head>
      <body><header><a href="/">Home</a></header><nav><ul><li><a href="/a">News</a></li></ul></nav>
      <div class="cookie-notice"><p>We use cookies to make this site better for you.</p></div>
      <article><h1>Night &amp; trains</h1><p><b>They   are
      back.<br><p>More cities have <a href="/x">sleeper</a> lines again&nbsp;&mdash; and seats sell fast.</p>
      <div class="ad">Buy a mattress today, it is cheap.</div><p>Be quick.</p></article>
      <aside><h3>Related</h3><a href="/y">Day trains</a></aside>
      <section id="comments"><p>I liked reading this a lot, thank you.</p></section>
      <form><label>Mail</label><button>Send</button></form><footer>&copy; 2024 The Paper</footer></body></html>"""
    assert main_blocks(page, default_field()) == [
        "Night & trains", "They are back.", "More cities have sleeper lines again — and seats sell fast.", "Be quick."
    ]


def test_decoding_is_the_best_of_all_labellings():
    rng = np.random.default_rng(8)
    for _ in range(40):
        chain = ChainField({str(i): rng.normal() * 2 for i in range(6)}, rng.normal(size=(2, 2)))
        blocks = [Block("x", [str(i) for i in rng.integers(0, 8, 3)]) for _ in range(6)]
        own = [sum(chain.weights.get(f, 0) for f in b.features) for b in blocks]
        score = lambda labels: sum(o for o, m in zip(own, labels) if m) + sum(
            chain.follows[a, b] for a, b in itertools.pairwise(labels)
        )
        best = max(itertools.product((0, 1), repeat=6), key=score)
        assert chain.decode(blocks) == [bool(x) for x in best]


def test_odd_markup(spark):
    pages = [None, "", "   ", "plain words without any tag at all.", "<p>unfinished <a href='", "</div></p><li>", "<b>" * 3000 + "x",
             "<article>" + "<p>Long paragraphs stay whole.</p>" * 5000 + "</article>"]
    docs = spark.createDataFrame([(i, h, "other") for i, h in enumerate(pages)], "page_id long, html string, text string")
    found = [r[0] for r in docs.orderBy("page_id").select(main_text(docs, F.col("html"))).collect()]
    assert found[:3] == ["", "", ""] and None not in found
    assert found[-1] == "\n\n".join(["Long paragraphs stay whole."] * 5000)
    assert docs.limit(0).select(main_text(docs, F.col("html"))).count() == 0
    assert [b.text for b in read_blocks("<p>a<b>b</b>c<br>d<div>e")] == ["abc d", "e"]
    assert [b.text for b in read_blocks("<p>1 < 2</p>3 < 4 <a href='x")] == ["1 < 2", "3 < 4"]


def test_broken_markup_takes_time_in_proportion():
    for part in ("<a ", '<a b="', "<div>x", "<b>x", "<p>x", "&", "<"):
        started = time.process_time()
        read_blocks(part * 20_000)
        assert time.process_time() - started < 15, part


def test_marks_behind_layout_classes_count():
    page = """<html><body><article><h1>Night trains</h1><p>More cities have sleeper lines again, and seats sell fast.</p></article>
      <div class="{}"><p>Our readers also liked this story about day trains.</p></div></body></html>"""
    layout = page.format("col-xs-12 col-sm-4 hidden-print pull-right sidebar")
    assert "name:sidebar" in read_blocks(layout)[-1].features
    assert main_blocks(layout, default_field()) == main_blocks(page.format("sidebar"), default_field())


def test_all_open_elements_count():
    for inner in ("<div>", "<font>", "<table><tr><td>"):
        page = '<section class="comments">' + inner * 60 + "<p>I liked reading this a lot, thank you.</p>"
        assert {"name:comments", "in:section", "within:section"} <= set(read_blocks(page)[0].features), inner
    closed = read_blocks('<div class="comments"><div class="comments">a</div>b</div><p>c')
    assert ["name:comments" in b.features for b in closed] == [True, True, False]


def test_deep_pages_of_many_names_take_time_in_proportion():
    letters = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    page = "".join(f'<div class="{letters(i)}">x' for i in range(20_000))
    chain = default_field()
    started = time.process_time()
    assert len(read_blocks(page, chain.weights)) == 20_000
    assert time.process_time() - started < 15


def test_form_fields_and_stray_end_tags():
    fields = "<select><option>Red</select><textarea>Say it</textarea><button>Send</button>"
    assert [b.text for b in read_blocks(f"<article><p>One.{fields}</p><p>Two.</p></article>")] == ["One.", "Two."]
    started = time.process_time()
    assert len(read_blocks("<b>" * 20_000 + "text" + "</i>" * 20_000)) == 1
    assert time.process_time() - started < 5
