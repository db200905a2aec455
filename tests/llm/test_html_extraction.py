"""Tests for HTML main text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallworks.llm import frames
from stallworks.llm.html_extraction import extract_main_text, vote_on_paths
from stallworks.llm.page_layout import PageLayout
from stallworks.llm.queries import page_texts
from tests.llm.corpus import connect_to_corpus, prose, with_extra_columns
from tests.support import assert_same_rows

SCHEMA = "page_id long, url string, html string"
ONE, TWO, CHATTER = (
    " ".join(prose(*args).split()) for args in enumerate((40, 30, 300))
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"


def make_site_page(page_number: int, article: str, boilerplate: str) -> str:
    """Build a page whose CSS classes do not indicate which container holds the article."""
    columns = f'<div class="k">{article}</div><div class="z">{boilerplate}</div>'
    return f'<div class="w p{page_number}">{columns}</div>'


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav><a href=/>Home</a></nav>{ARTICLE_HTML}<footer>Legal</footer>",
        f'<div class="cookie-notice">Agree</div><main>{ARTICLE_HTML}</main><aside>{CHATTER}</aside>',
        f'<article>{ARTICLE_HTML}<section id="comments"><article>{CHATTER}</article></section></article>',
        f"<article><header><h1>Title</h1></header><div><p>{ONE}<p>{TWO}</div></article><div>x",
        f'<div class=a><h1>Title</h1><p>{ONE}<div class="adSlot">Buy</div><p>{TWO}</div><div>x',
        f'<form><div class="has-sidebar"><div>{ARTICLE_HTML}</div><div id=sidebar>More</div></div></form>',
        f"<div><h1>Title</h1><section>{ONE}</section><section>{TWO}</section></div><div>x</div>",
        f'<div>{ARTICLE_HTML}<p hidden>x</p><i style="display: none">x</i><form>Mail<input></form></div>',
        f'<TITLE>x</TITLE><DIV title="a>b">{ARTICLE_HTML}<script>a="</div><p>x"</script><!-- <p>x -->',
        f"<div><ul>{f'<li><a href=/>{TWO}</a>' * 9}</ul></div><div>{ARTICLE_HTML}</div>",
        f'<article class="post tag-social category-search comments-open">{ARTICLE_HTML}</article>{TWO}',
        f"<div><div>{ARTICLE_HTML}</div><div><p>{ONE}<p>{TWO}</div><div>{TWO}</div></div>",
        f"<div>{ARTICLE_HTML}<div>Also: {'<a href=/>Another story</a> | ' * 4}</div></div>",
        f"<article><h1>Title</h1><div><div><div><div><p>{ONE}<p>{TWO}</article><div>x",
        f"<title>Title</title><div><h1>The Site</h1><div>{ARTICLE_HTML.replace('h1', 'h2')}</div><div>x",
        f"<table><tr><td>{'<a href=/>Menu</a><br>' * 9}<td>{ARTICLE_HTML}<td>{TWO}</table>",
        f"<main><header><h2 id=search-tips>Title</h2></header><p>{ONE}<p>{TWO}</main>",
        f"<div><div class=post-header><h1>Title</h1></div>{ONE}<pre><i class=comment>{TWO}</div>",
        f"<article>{ARTICLE_HTML}<aside><h1>Elsewhere</h1></aside><footer>Tags</footer></article>",
    ],
)
def test_extracts_article_from_common_layouts(page):
    assert PageLayout(page).main_text() == f"Title\n{ONE}\n{TWO}"


def test_renders_blocks_as_lines_with_entities_decoded_and_whitespace_collapsed():
    page = "<p> a\n\t<b>b</b>c &amp;lt; &#233;&nbsp;1 < 2<br>d<ul><li>e<li><a>f</a></ul></i>g"
    assert PageLayout(page).main_text() == "a bc &lt; é 1 < 2\nd\ne\nf\ng"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <div </div> <a <nav> " = & <!-- <style>'.split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "\n\n" not in PageLayout("".join(fragments)).main_text()


def test_host_path_vote_overrides_page_heuristic(either_session, monkeypatch):
    if either_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    misleading_page = make_site_page(99, ONE, CHATTER)
    rows = [
        (n, f"https://News.example/{n}", make_site_page(n, CHATTER, "ok"))
        for n in range(9)
    ]
    rows += [
        (10, "http://me@news.example:80/x", misleading_page),
        (11, "//lone.example", misleading_page),
    ]
    rows += [(12, "https://news.example/other-template", ARTICLE_HTML)]
    pages = either_session.createDataFrame(rows, SCHEMA)

    assert_same_rows(vote_on_paths(pages), [("news.example", ["/div.p#.w/div.k"])])
    actual = dict(extract_main_text(pages).select("page_id", "text").collect())
    assert (actual[0], actual[10], actual[11]) == (CHATTER, ONE, CHATTER)
    assert actual[12] == f"Title\n{ONE}\n{TWO}"


def test_handles_edge_case_rows(spark):
    cases = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (3, None, "bare text", "bare text"),
        (4, "no url", "<nav>only a menu</nav>", ""),
        (5, "http://b.example/", "<p>word" * 30_000, "\n".join(["word"] * 30_000)),
        (6, "http://b.example/", "<div>" * 20_000 + "deep", "deep"),
        (7, "http://c.example/", "<p>twice<p class='", "twice"),
        (7, "http://c.example/", "<p>twice<p class='", "twice"),
        (None, "http://c.example/", "<p>no id", "no id"),
    ]
    pages = spark.createDataFrame([case[:3] for case in cases], SCHEMA)
    actual = extract_main_text(
        with_extra_columns(pages, "host", "paths", "row", "text")
    )
    assert_same_rows(
        actual, [(*case[:3], "host", "paths", "row", case[3]) for case in cases]
    )


def test_handles_empty_input(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_page_texts_returns_article_blocks(spark, sample_dir):
    expected = []
    for page_id, url, page in (
        connect_to_corpus(sample_dir).sql("FROM pages").fetchall()
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir), expected)
