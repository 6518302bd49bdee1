"""Templates and texts of web pages. All pages here are made up for the tests."""

from __future__ import annotations

import functools
import html
import itertools
import re

import pytest

from mailscope.llm import html_text
from tests.conftest import folder


def learned(*pages):
    return functools.reduce(html_text.align, map(html_text.page_template, pages))


def text_of(page, *others):
    return html_text.main_text(page, html_text.content_plan(learned(page, *others)))


def test_mismatches_become_optional_repeated_and_slots():
    pages = ["<div><h2>Same</h2><p>one</p></div>", "<div><h2>Same</h2><p>two</p><p>three</p><ul><li>x</ul></div>"]
    assert str(learned(*pages)) == "div(h2(#(Same)) p(#(#))+ ul(li(#(x)))?)"
    mixed = "<div><p>a</p><h3>b</h3><p>c</p></div>"
    assert str(learned(mixed)) == "div((h3(#(b))? p(#(#))?)+)"


def test_templates_do_not_depend_on_the_order_of_pages():
    pages = ["<nav>m</nav><p>a</p>", "<p>b</p><p>c</p>", "<nav>m</nav><h1>t</h1><p>d</p>"]
    assert {str(learned(*order)) for order in itertools.permutations(pages)} == {
        "nav!(#(m))? h1(#(t))? p(#(#))+"
    }


ARTICLE = """<!DOCTYPE html><HTML><head><title>No</title><style>p{}</style></head><body class=home>
<header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div><nav><a href=/>Home</a></nav>
<main><article><header><h1>Title &amp;  more</h1></header><p>One<br>line &lt;b&gt; <b>bold<p>Two &eacute; 1 < 2
<script>var t = "</p>";</script> end<div class='ad banner'><p>Buy</p></div><ul><li>first<li>second</ul>
<form><p>Your name</p></form><table><tr><td>x<td>y</table></article><section id="comments"><p>Nice!</p></section></main>
<aside>More</aside><!-- <p>gone</p> --><footer>Imprint</footer></body></HTML>"""


def test_article_without_what_stands_beside_it():
    assert text_of(ARTICLE) == "Title & more\nOne line <b> bold\nTwo é 1 < 2 end\nfirst\nsecond\nx\ny"


def test_host_without_article_elements():
    def page(n):
        return f"""<body><div class=top><a href=/>Home</a> <a href=/n>News</a></div><div id=story7 class="x1 story"><div>Call us today</div>
        <h1>Story {n}</h1><p>{f"Sentence {n} of a story. " * 9}</p><p>End {n}</p></div><div class=next><a href=/x{n}>Next {n}</a></div>"""

    pages = [page(n) for n in range(6)]
    assert text_of(*pages) == f"Story 0\n{('Sentence 0 of a story. ' * 9).strip()}\nEnd 0"


@pytest.mark.parametrize("page", [None, "", " ", "<", "<p", "<!--", "<script>x", "</p></div>", "<a href='", "<article></article>"])
def test_pages_without_text(page):
    assert text_of(page) in ("", "<", "<p", "<a href='")


def test_plain_text_and_deep_nesting():
    assert text_of("just  words") == "just words"
    assert text_of("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"
    assert text_of("<p>" + "a" * 10**6).endswith("aaa")


def test_tables_of_pages(spark):
    pages = spark.read.parquet(f"{folder('sf0.01')}/pages.parquet")
    odd = spark.read.parquet(f"{folder('odd')}/pages.parquet")
    clash = odd.selectExpr("*", "'x' AS host", "'y' AS plan", "1 AS n_pages", "'t' AS text", "2 AS part")
    for table in (pages.repartition(7), clash.repartition(70), pages.limit(0)):
        expected = []
        for r in table.select("page_id", "url", "html").collect():
            article = re.search("<article>(.*)</article>", r["html"] or "<article></article>", re.S)[1]
            blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
            expected.append((r["page_id"], r["url"], "\n".join(b for b in blocks if b)))
        found = html_text.extract_text(table)
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
