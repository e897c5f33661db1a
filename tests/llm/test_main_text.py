"""Main text of web pages, on pages and layouts made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from lodgelens.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>The harbour</title><style>p > b {margin:0}</style>
<script>if (a < b) document.write("<p>not text</p>")</script></head>
<body><nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a><li><a href="/x">More</ul></nav><!-- ad > 5 -->
<div class="ad">Buy our boats today!</div>
<article><h1>The harbour</h1><p><b>It was  early,
and&nbsp;the <i>sea</i> was calm.<br>Nobody spoke.<p>Fish &amp; bread &lt;warm&gt; were 5 &euro; then.</p>
<form action="/join"><label>Your address</label><button>Subscribe</button></form>
<p>Then the boats came in.</p></article>
<section id="comments"><article class="comment"><p>I liked this story a lot.</p></article></section>
<footer>&copy; 2020 The Harbour &middot; All rights reserved.</footer>"""
TEXT = """The harbour
It was early, and the sea was calm. Nobody spoke.
Fish & bread <warm> were 5 € then.
Then the boats came in."""


@pytest.fixture(scope="module")
def model():
    return main_text.train(main_text.labelled_pages())


def test_blocks_decode_text_and_end_open_elements():
    found = list(main_text.blocks("<div id='siteNav'>a<b>b</b><p>c &#233;<p>d<br>e</div>f<td title='>'>g</td><p"))
    assert [t for t, _ in found] == ["ab", "c é", "d e", "f", "g"]
    assert {"in div", "named site", "named nav", "in p", "on p"} <= set(found[2][1]) and "in div" not in found[3][1]
    assert list(main_text.blocks("")) == list(main_text.blocks(" <p> \n</p>")) == []


def test_labels_are_the_likeliest_of_all_labellings(model):
    page = "<div>One two</div><p>Three.</p><nav><a>Four</a></nav><h2>Five</h2><div class=ad>Six seven.</div><p>Eight</p>"
    found = list(main_text.blocks(page))
    odds = [sum(model.weights.get(f, 0) for f in features) for _, features in found]
    best = max(np.ndindex(*[2] * len(found)), key=lambda y: sum(o for o, label in zip(odds, y) if label)
               + sum(model.follows[a][b] for a, b in zip(y, y[1:])))
    assert model.main_blocks(page) == [t for (t, _), label in zip(found, best) if label]


def test_new_pages_are_read_as_their_labels_say(model):
    pages = main_text.labelled_pages(200, seed=7)
    assert np.mean(["\n".join(model.main_blocks(page)) == text for page, text in pages]) > 0.95


def test_column_of_odd_pages(spark, model):
    long = "A long story. " * 100_000
    pages = [PAGE, None, "", "plain words without any markup.", f"<article><p>{long}", "<nav><a>Home</a></nav>", PAGE]
    df = spark.createDataFrame([(i, p, "own", "old") for i, p in enumerate(pages)], "page_id long, html string, url string, text string")
    rows = sorted(main_text.add_main_text(df.repartition(3), model).collect())
    assert [r["text"] for r in rows] == [TEXT, "", "", pages[3], long.strip(), "", TEXT] and rows[0]["url"] == "own"
    assert main_text.add_main_text(df.limit(0), model).count() == 0
