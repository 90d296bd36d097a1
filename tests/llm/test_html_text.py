"""Which parts of a page count as its text, on small made-up pages."""

from __future__ import annotations

import pytest

from trendlens.llm.html_text import extract_text, main_text, parse

LONG = "a long text " * 9


def text_of(html: str) -> str:
    return main_text(parse(html), None, set())


@pytest.mark.parametrize(("html", "text"), [
    ('<body class="has-sidebar"><p>text', "text"),
    ('<body class="search"><p>text', "text"),
    ('<body class="skin-vector-search-vue"><p>text', "text"),
    ('<div class="elementor-widget"><p>text</div><p>more', "text\nmore"),
    ('<div id="search"><main><p>text</main></div>' + LONG, "text"),
    ('<div class="widget"><article>one</article></div><div class="widget"><article>two</article></div>', "one\ntwo"),
    ('<form id="page"><p>text</form>', "text"),
    ('<div class="widget">' + LONG + "</div><p>text", LONG.strip() + "\ntext"),
])
def test_elements_that_hold_the_article_stay(html, text):
    assert text_of(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ('<p>text of the page<div class="site-footer">imprint</div>', "text of the page"),
    ('<main><article>post</article><div id="comments"><article>' + LONG + "</article></div></main>", "post"),
    ('<div class="sidebar"><article>teaser</article></div><p>' + LONG, LONG.strip()),
    ("<nav>" + LONG + "</nav><p>text", "text"),
    ('<p>text <span class="share">Share <span>this</span> now</span> goes on to the end', "text goes on to the end"),
])
def test_parts_around_the_article_go(html, text):
    assert text_of(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ("<html><head><title>T</title><body><p>text", "text"),
    ("<html><head><title>T</title><p>text", "text"),
    ('<p>a <span class="share">Share</p><p>text', "a\ntext"),
    ("<body><button>Share<p>text</p><p>more", "text\nmore"),
    ("<ul><li>a<button>Share<li>b</ul>c", "a\nb\nc"),
    ('<div class="widget"><button>Share<article>text</article></div>', "text"),
    ("<p>a <button><div>Share</div></button>b", "a\nb"),
])
def test_missing_end_tags_lose_no_text(html, text):
    assert text_of(html) == text


def test_formulas_are_text():
    assert text_of("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> hold.</article>") == "Let x=1 hold."


def texts_of(spark, hosts: dict[str, list[str]]) -> dict[str, list[str]]:
    rows = [(host, i, f"http://{host}/{i}", html) for host, pages in hosts.items() for i, html in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, "host string, i int, url string, html string")).orderBy("host", "i").collect()
    return {host: [r["text"] for r in found if r["host"] == host] for host in hosts}


def test_templates_take_nothing_of_the_articles(spark):
    found = texts_of(spark, {
        "copies.example": [f'<div class="ad">advert {i}</div><h1>One title</h1><p>One text, longer than its adverts' for i in range(12)],
        "marked.example": [f"<div>slogan</div><article><h2>Background</h2><p>text {i}</article>" for i in range(12)],
        "rare.example": [f"<div>slogan</div><p>text {i}" + f"<h4>note {i}</h4>" * (i < 2) for i in range(9)]
                        + [f"<div>slogan</div><p>text {i}<h4>note {i}</h4>" for i in range(9, 12)],
        "large.example": [f"<div>slogan</div><h5>by author {i % 12}</h5><p>text {i}" for i in range(72)],
    })
    assert found["copies.example"] == ["One title\nOne text, longer than its adverts"] * 12
    assert found["marked.example"] == [f"Background\ntext {i}" for i in range(12)]
    assert found["rare.example"] == [f"text {i}" + f"\nnote {i}" * (i < 2 or i > 8) for i in range(12)]
    assert found["large.example"] == [f"by author {i % 12}\ntext {i}" for i in range(72)]


def test_small_hosts_have_templates_of_equal_text(spark):
    page = "<div>our menu</div><h5>by author {0}</h5><p>text {1}"
    found = texts_of(spark, {f"{n}.example": [page.format(i // (n - 1), i) for i in range(n)] for n in (2, 3, 9)})
    assert found == {
        "2.example": [f"our menu\nby author {i}\ntext {i}" for i in range(2)],
        **{f"{n}.example": [f"by author {i // (n - 1)}\ntext {i}" for i in range(n)] for n in (3, 9)}}


def test_pages_with_thousands_of_nested_elements(spark):
    deep = "<div>" * 5_000
    pages = [(i, "http://a.example/x", f"<div><p>Menu of the site</div>{deep}<p>article {i}") for i in range(4)] + [(9, None, None)]
    found = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {**{i: f"article {i}" for i in range(4)}, 9: ""}


def test_text_of_no_pages(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string, text string")).isEmpty()
