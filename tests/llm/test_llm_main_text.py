"""Main text of pages.  All pages are made up for the tests."""

import itertools
import re

import pytest

from marketlens.llm.labelled_pages import LAYOUTS
from marketlens.llm.main_text import Marks, Weights, learned, main_texts, page_blocks

# Layouts as in the labelled pages, none of which is used for learning.
UNSEEN = """
<div id="top-menu"><ul><li><a>O1</a></li><li><a>O2</a></li></ul></div><div id="main-content"><h1>M6</h1><p>M40</p><p>M2 <a>M3</a></p></div><div id="page-footer"><p>O22</p></div>

<body class="home"><header role="banner"><p>O7</p></header><div class="story-body"><h2>M5</h2><p>M30</p><figure><figcaption>M8</figcaption></figure><p>M50</p></div><div class="reader-comments"><p>O30</p></div></body>

<div class="ad-banner">O12</div><table><tr><td><h1>M4</h1><p>M60</p><p>M30</p></td></tr></table><div class="footer-links"><a>O2</a> <a>O2</a></div>

<aside class="cookie-notice"><p>O20</p></aside><article><header><h1>M6</h1></header><p>M1</p></article><aside><p>O70</p></aside><form><p>O8</p></form>

<nav>O3</nav><main><section><h2>M3</h2><p>M25</p><ul><li>M5</li></ul></section><div class="ad">O5</div><section><h2>M3</h2><p>M35</p></section></main><footer>O40</footer>
""".strip().split("\n\n")


@pytest.fixture(scope="module")
def weights():
    return learned(LAYOUTS)


def test_unseen_layouts_come_out_whole(weights):
    for layout, part in itertools.product(UNSEEN, (1, 5)):
        page = page_blocks(re.sub(r"\b([MO])(\d+)\b", lambda x: " ".join([x[1]] * max(1, int(x[2]) // part)), layout), Marks())
        assert weights.main_blocks(page) == [x for x in page if "M" in x.text], layout


def test_best_region_matches_every_region():
    """Against trying all regions, with weights that make each word 1 or -1."""
    weights = Weights({"nav": -2.0}, 1.0, 0.0, -9.0, 0.4)
    for sizes in itertools.product((-3, -1, 1, 2), repeat=5):
        page = page_blocks("".join(f"<{'nav' if n < 0 else 'div'}>{' w' * abs(n)}</{'nav' if n < 0 else 'div'}>" for n in sizes), Marks())
        total = lambda a, b: sum(sizes[a:b]) - 0.4 * 2 * (b - a - 1)
        best = max(((a, b) for b in range(1, 6) for a in range(b)), key=lambda x: round(total(*x), 6))
        got = weights.main_blocks(page)
        if total(*best) <= 0:
            assert got == []
        else:
            assert sum(x.words for x in got) >= max(n for n in sizes)
            assert any(got == [x for x, n in zip(page[a:b], sizes[a:b]) if n > 0] for b in range(1, 6) for a in range(b) if abs(total(a, b) - total(*best)) < 1e-6)


PAGES = {
    "<article><p>A&amp;B &copy; x&nbsp;\n y<br>z</p><script>var t='</p><p>no';</script><p><b>bo</b>ld <i>i</i></article>": "A&B © x y z\nbold i",
    "<article><p title='a>b' class=\"x>y\">one<p>two<!-- <p>no</p> --> 1 < 2</article>": "one\ntwo 1 < 2",
    "<article><ul><li>a<li>b<ul><li>c</ul><li>d</ul></article></div></p>": "a\nb\nc\nd",
    "<article><select><option>no</select>yes<svg><title>no</title></svg><noscript>no</noscript></article>": "yes",
    "<article><select>open <p>still read</article>": "open\nstill read",
    "plain words": "plain words",
    "<nav>menu</nav>": "",
    "<article><p>cut <scr": "cut",
    "<article>a<style>unclosed": "a",
    "": "",
    None: "",
}


def test_odd_pages(spark):
    rows = [(i, "u", page, "t") for i, page in enumerate([*PAGES, "<article><p>" + "word " * 500_000 + "</article>"])] + [(None, None, "<p>x</p>", "t"), (0, "u", next(iter(PAGES)), "t")]
    table = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    got = main_texts(table).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    texts = {r.page_id: r.text for r in got}
    assert [texts[i] for i in range(len(PAGES))] == list(PAGES.values())
    assert texts[len(PAGES)] == " ".join(["word"] * 500_000) and texts[None] == "x"
    assert main_texts(table.limit(0)).count() == 0
