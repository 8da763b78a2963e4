"""Main-text extraction on made-up pages, and exact marginals against enumeration."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from formcast.llm import page_text as p

PAGES = [
    ("<html><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Four</article><footer>c</footer>", "A & B\n\nOne two three\n\nFour"),
    ("<body><div class=sidebar><p>no</p></div><div class='content'><p>yes <i>i</i>t</p></div></body>", "yes it"),
    ("<article><h1>T</h1><p>x</p><section class='comments'><p>nice</p></section><form><p>mail</p></form></article>", "T\n\nx"),
    ("<article><p>cut &lt;b&gt; of</p><script>var t='<p>no</p>'</script><p>the e", "cut <b> of\n\nthe e"),
    ("<p>plain", "plain"),
    ("no markup at all", "no markup at all"),
    ("<div class='cookie-notice'>We use cookies</div><p>Text.</p><!-- <p>hidden</p> -->", "Text."),
    ("<article><p>a<", "a<"),
    ("<html><head><title>no</title><meta charset=utf-8><body><article><p>open head</p></article>", "open head"),
    ("<head><title>no<body><article><p>open title</p></article>", "open title"),
    ("<article><p>a</p><svg class='x'/><p>b</p><iframe src='/v' /><p>c</p></article>", "a\n\nb\n\nc"),
    ("<article><p>a</p><iframe src=/v/>no</iframe><p>b</p></article>", "a\n\nb"),
    ("<article><video-player></video-player><p>custom</p></article>", "custom"),
    ("<article><p>a</p><video src='v'>no<p>b</p><video>no</video><p>c</p></article>", "a\n\nb\n\nc"),
    ("<article><p>a</p><svg><svg></svg><text>no</text></svg><p>b</p><script>var t='<p>no</p>'", "a\n\nb"),
    ("<div class='post'><h2><a href='/x'>Linked title</a></h2><p>One.</p><p>Two.</p><p>Three.</p></div>", "Linked title\n\nOne.\n\nTwo.\n\nThree."),
    ("<article><p><a href=x>A linked paragraph.</a></p><p>A plain one.</p></article>", "A linked paragraph.\n\nA plain one."),
    ("<nav><a>Home</a></nav><article><h1><a>On rivers</a></h1><p>They flow.</p><h2>References</h2><ol><li><a>Floods</a><li><a>Dams</a></ol></article>", "On rivers\n\nThey flow.\n\nReferences\n\nFloods\n\nDams"),
    ("<article><p>First.</p><p class='market-share'>A third.</p><p>So <math><mi>x</mi></math> holds.</p></article>", "First.\n\nA third.\n\nSo x holds."),
    (
        "<header class='site-header'><a href=/>Blog</a></header><article><header class='entry-header'><h1 class='entry-title'>My title</h1></header>"
        "<div class='entry-content'><p>Words.</p><p>More.</p></div><footer class='entry-footer'><a>Cat</a></footer></article>",
        "My title\n\nWords.\n\nMore.",
    ),
    ("<article><p>open</p>" + "<div>" * 20_000 + "</em></section>" * 20_000 + "<p>end</p>", "open\n\nend"),
    ("", ""),
    (None, ""),
    ("<article>" + "<div>" * 3000 + "<p>deep</p>", "deep"),
    ("<article>" + "<p>long text</p>" * 5000 + "</article>", "\n\n".join(["long text"] * 5000)),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_main_text(html, text):
    assert p.main_text(html, p.default_model()) == text


def test_marginals_equal_enumeration():
    model = p.default_model()
    nodes = p.parse_page("<div class='menu'><a>x</a></div><article><p>y</p></article>")
    total = np.zeros((len(nodes), 3))
    for parts in itertools.product(range(3), repeat=len(nodes)):
        if parts[0] == 0:
            edges = [model.potential(n.clues)[parts[n.parent], parts[i]] for i, n in enumerate(nodes) if i]
            for i, part in enumerate(parts):
                total[i, part] += np.prod(edges)
    assert np.allclose(total / total.sum(axis=1, keepdims=True), p.marginals(nodes, model), atol=1e-9)


def test_column_function_on_all_pages(spark):
    pages = spark.createDataFrame([(i, h, "clash") for i, (h, _) in enumerate(PAGES)] * 2, "page_id long, html string, text string")
    rows = pages.withColumn("text", p.extract_text(F.col("html"))).collect()
    assert [r.text for r in rows] == [t for _, t in PAGES] * 2
    assert pages.limit(0).select(p.extract_text(F.col("html"))).count() == 0
