"""Main text of made-up web pages."""

import random

import numpy as np
import pytest

from tablelearn.llm import pages
from tablelearn.session import run_dir

ARTICLE = """<!doctype html><html><head><title>Site</title><script>var a = "<p>no</p>";</script></head><body class="no-sidebar">
<header><h2>Site</h2></header><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>A &amp; B</h1></header><p>One <b>tw</b>o\n  three<br>four<p class="ad">Buy<p>five&nbsp;&lt;
<aside>Aside</aside><form>Name <input> <button>Go</button></form><div id="comments"><article>First!</article></div></article>
<div>More from us</div><footer>&copy; Site</footer>"""


def test_marked_article_is_kept_without_what_surrounds_it():
    assert pages.page_lines(ARTICLE) == (["A & B", "One two three", "four", "five <"], True)


@pytest.mark.parametrize("cells", [1 << 26, 8])
def test_alignment_is_a_longest_one(monkeypatch, cells):
    monkeypatch.setattr(pages, "CELLS", cells)
    for seed in range(200):
        draw = random.Random(seed)
        a, b = ([draw.randrange(4) for _ in range(draw.randrange(15))] for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        found, rest = pages.common_lines(np.array(a), np.array(b)), iter(b)
        assert len(found) == best[-1, -1] and all(a[i] in rest for i in found)


def test_neighbours_by_url_delete_what_they_share(spark):
    # Made-up pages without an article element: a site's lines around each page's own; two pages are copies of another.
    def page(own: str) -> str:
        return f"<div>Good morning from the site</div><div>{own}</div><p>All rights reserved</p>"

    rows = [(i, f"http://A.example/{i:02}#x", page(f"own text of page {i}, which is much longer than the lines around it " * 4), "h") for i in range(9)]
    rows += [(9, "http://a.example/03b", rows[3][2], "h"), (10, "http://a.example/03c", rows[3][2], "h"), (11, "http://b.example/1", page("alone"), "h")]
    rows += [(12, None, None, "h"), (13, "http://a.example/14", "", None), (None, "http://a.example/15", ARTICLE, "h"), rows[0]]
    found = pages.main_text(spark.createDataFrame(rows, "page_id int, url string, html string, host string"), run_dir(spark, "test", "pages")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and texts[12] == texts[13] == "" and texts[None] == "A & B One two three four five <"
    assert all(texts[i] == ("own text of page %d, which is much longer than the lines around it " % (3 if i > 8 else i) * 4).strip() for i in range(11))
    assert texts[11] == "Good morning from the site alone All rights reserved"


def test_neighbours_decide_between_marked_articles(spark):
    # Made-up pages that mark their article and a teaser alike; all quote the same sentence.
    def page(own: str) -> str:
        return f"<article><p>Read our new series</p></article><article><h1>{own}</h1><p>To be or not to be</p><p>{own * 9}</p></article>"

    rows = [(i, f"http://a.example/{i}", page(f"Story {i} ")) for i in range(5)]
    found = pages.main_text(spark.createDataFrame(rows, "page_id int, url string, html string"), run_dir(spark, "test", "pages")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i} To be or not to be " + (f"Story {i} " * 9).strip() for i in range(5)}


def test_no_pages(spark):
    assert pages.main_text(spark.createDataFrame([], "page_id long, url string, html string"), run_dir(spark, "test", "pages")).count() == 0
