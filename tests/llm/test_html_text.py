"""Page extraction on pages made up for the tests and on the crawled pages."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from crashlens.llm.html_text import extract_text, main_text, page_texts, smoothed, two_clusters
from tests.conftest import data_dir

LONG = "The river rose in the night and by morning the lower fields were under water, so the cattle had to be moved. "
AROUND = '<nav><ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul></nav>', "<footer>&copy; All rights reserved. Write to us.</footer>"


def page(body):
    return f"<html><head><title>T</title><script>var a='</p>';</script></head><body>{AROUND[0]}{body}{AROUND[1]}</body></html>"


def test_crawled_pages(spark):
    folder = data_dir("sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = page_texts(spark, folder).collect()
    assert len(found) == len(pages)
    for r in found:
        article = re.search(r"<article>(.*?)</article>", pages[r.page_id], re.DOTALL)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]+>", " ", x)).split()) for x in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(x for x in blocks if x)
        assert r.n_chars == len(r.text)


@pytest.mark.parametrize(
    "body",
    [
        "<article><h1>Flood</h1><p>{0}</p><p>Short.</p>{1}<p>{0}</p></article>",
        "<div><h1>Flood</h1><p>{0}<p>Short.<p>{0}</div>{1}",
        '<header><a href="/">Logo</a> Daily</header>{1}<div class="content"><h1>Flood</h1><p>{0}</p><p>Short.</p><p>{0}</p></div>',
        "<main><section><h1>Flood</h1><p>{0}</p></section><section><p>Short.</p></section><p>{0}</p>{1}</main>",
        "<div><h1>Flood</h1><p>{0}</p><p>Short.</p><p>{0}</p></div><div><p><a href=x>More</a></p><p><a href=y>Next</a></p><p><b>Tags</b></p></div>",
    ],
)
@pytest.mark.parametrize(
    "other",
    [
        "",
        '<aside><p>{0}</p></aside>',
        '<div class="cookie-notice"><p>{0}</p></div>',
        '<section id="comments"><p>{0}</p><p>I disagree.</p></section>',
        '<form><p>{0}</p><input name=q><button>Go</button></form>',
        '<div class="ad">{0}</div>',
        '<style>p {{}}</style><!-- <p>{0}</p> -->',
    ],
)
def test_layouts(body, other):
    text = LONG * 3
    expected = "\n\n".join(["Flood", text.strip(), "Short.", text.strip()])
    assert main_text(page(body.format(text, other.format(text)))) == expected


@pytest.mark.parametrize("wrapper", ['<div class="content has-sidebar">', '<div class="site no-sidebar">', '<form action="/page.aspx">', '<div class="widget">'])
@pytest.mark.parametrize("article", ["article", "div"])
def test_wrapped_pages(wrapper, article):
    """A block around the whole page is read; comments and adverts in it are still left out."""
    text = LONG * 3
    others = f'<div class="ad">{LONG}</div><section id="comments"><article><p>{LONG}</p></article></section>' if article == "article" else f'<div class="ad">{LONG}</div>'
    body = f"{wrapper}<{article}><h1>Flood</h1><p>{text}</p></{article}>{others}</{wrapper[1:].split()[0]}>"
    assert main_text(page(body)) == "Flood\n\n" + text.strip()


def test_odd_pages(spark):
    pages = [None, "", "plain &amp; simple\n text", "<p>a<br>b&nbsp;c &lt;d&gt;</p>", "<div>" * 3000 + "deep", "<article><p>open", "<p>" + "x " * 200_000]
    expected = ["", "", "plain & simple text", "a b c <d>", "deep", "open", ("x " * 200_000).strip()]
    rows = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(pages)], "page_id int, html string, text string")
    found = rows.select("page_id", extract_text(rows["html"]).alias("t")).collect()
    assert [r.t for r in sorted(found)] == expected
    assert rows.limit(0).select(extract_text(rows["html"])).collect() == []


def test_smoothing_and_clusters():
    assert np.allclose(smoothed(np.full(7, 3.0), 1.5), 3.0)
    assert smoothed(np.array([0, 0, 9.0, 0, 0]), 1)[1] > 1
    assert 2 < two_clusters(np.array([1, 9, 2, 8.5, 1.5])) < 8.5


def test_formulas_and_named_paragraphs_belong_to_the_article():
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>"
    body = f'<article><p>{LONG}</p><p class="search">We search where {formula} holds.</p><div class="notice"><p>Buy now.</p></div><blockquote id="side">Quoted.</blockquote></article>'
    assert main_text(page(body)) == "\n\n".join([LONG.strip(), "We search where x=2 holds.", "Quoted."])
