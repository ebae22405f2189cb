"""The pages are made up for the tests."""

from __future__ import annotations

import html as html_lib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.llm import main_text as mt

LOREM = "The river rose all night and by morning the lower road was under water, as it had been every spring. "
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(6)) + "</ul>"


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_marked_article_with_everything_around_it():
    html = page(
        f"""<header class="site"><h1>The Paper</h1>{MENU}</header><div class="cookie-notice"><p>{LOREM}</p></div>
        <div class="wrapper with-sidebar"><article><header><h1>High &amp; dry&hellip;</h1></header><p>{LOREM}<br>Second
        line.<p>{LOREM * 3}<div class="ad"><p>Buy now!</p></div><p>Short.</p>
        <form action="/s"><label>Mail</label><input name=m><p>Subscribe to our letter</p></form></article>
        <aside><p>{LOREM * 2}</p></aside></div><section id="comments"><h2>Comments</h2><article class="comment"><p>{LOREM * 9}</p></article></section>
        <footer>&copy; The Paper</footer><script>document.write("<p>no</p>")</script>"""
    )
    assert mt.main_text(html).split("\n") == ["High & dry…", LOREM + "Second line.", (LOREM * 3).strip(), "Short."]


def test_density_finds_an_unmarked_article():
    html = page(
        f"""<div class="top">{MENU}</div><div class="x1"><h1>Title</h1><p>{LOREM}</p><p>{LOREM}</p><p>Brief.</p></div>
        <div class="x7"><div>Weather</div><div>Sunny</div><a href="/w">more</a></div><div>{MENU}</div>"""
    )
    assert mt.main_text(html) == "\n".join(["Title", LOREM.strip(), LOREM.strip(), "Brief."])


def test_parts_of_a_split_article_stay_together():
    part = '<div class="part-{}"><h2>Part {}</h2><p>{}</p><p>{}</p></div>'
    html = page(f"<div>{MENU}</div><div>" + "".join(part.format(i, i, LOREM * (4 - i), LOREM) for i in range(3)) + "</div><div>Imprint</div>")
    text = mt.main_text(html)
    assert [line for line in text.split("\n") if line.startswith("Part")] == ["Part 0", "Part 1", "Part 2"]
    assert "Imprint" not in text and "Section" not in text


def test_blocks_and_white_space():
    html = page("<article><p>a <b>b</b>\n\t c&nbsp;d<br>e</p>loose<ul><li>one<li>two</ul><pre>x\n  y</pre><table><tr><td>1<td>2<tr><td>3</table></article>")
    assert mt.main_text(html) == "a b c d e\nloose\none\ntwo\nx y\n1 2\n3"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cc"]), min_size=1), min_size=1, max_size=8), st.randoms())
def test_any_texts_come_back_from_an_article(texts, random):
    tags = [random.choice(["p", "h2", "div", "blockquote"]) for _ in texts]
    body = "".join(f"<{tag}>{html_lib.escape(text)}</{tag}>" for tag, text in zip(tags, texts, strict=True))
    expected = [" ".join(text.split()) for text in texts]
    assert mt.main_text(page(f"<nav>{MENU}</nav><article>{body}</article>")) == "\n".join(filter(None, expected))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<div>", "</div>", "<b>", "</a>", "<a>", "<table>", "<td>", "</tr>", "<li>", "</body>", "<h1>", "x ", "<!--", "-->", "<", "&am", "<script>", "</script>"])))
def test_broken_markup_never_fails(parts):
    mt.main_text("".join(parts))


def test_pages_table(spark):
    long_page = page("<article>" + f"<p>{LOREM}</p>" * 5_000 + "</article>")
    rows = [(1, None), (2, ""), (3, "plain words"), (None, page(MENU)), (5, long_page), (5, long_page), (6, "<div>" * 20_000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("clash"))
    found = {(r.page_id, r.text) for r in mt.extract_text(pages).collect()}
    assert found == {(1, ""), (2, ""), (3, "plain words"), (None, ""), (5, "\n".join([LOREM.strip()] * 5_000)), (6, "deep")}
    assert mt.extract_text(pages.limit(0)).isEmpty()
