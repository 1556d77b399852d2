"""Tests for main text extraction from HTML. All test pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studydock.llm import jobs
from studydock.llm.main_text import extract_main_text, main_text
from tests.llm.build import (
    collect_by_id,
    make_text_df,
    read_table_rows,
    with_clashing_columns,
)

FIRST = "The harbour, long neglected, was dredged this spring, and the ferries have come back."
SECOND = (
    "Traders, pilots and the odd tourist now crowd the quay, which nobody had expected."
)
THIRD = (
    "Next year, if the money lasts, the lighthouse will be painted, says the council."
)
ARTICLE_HTML = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE_TEXT = f"{FIRST} {SECOND} {THIRD}"
LINK_LIST_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story, with a long title, to click</a>" * 6
    + "</ul>"
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> </h1> <b/> <!-- < x,".split()


def test_job_extracts_article_text_from_each_page(spark, medium_data):
    expected = {}
    for page_id, url, page_html in read_table_rows(
        medium_data, "pages", "page_id", "url", "html"
    ):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = " ".join(" ".join(map(html.unescape, text_nodes)).split())
        expected[page_id] = (url, text, len(text))
    assert collect_by_id(jobs.page_texts(spark, medium_data)) == expected


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>Home</nav><article>{ARTICLE_HTML}</article><footer>Imprint</footer>",
        f"<div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div><div>Small print</div>",
        f"<div class=x1><p>Buy now</p></div><div class=x2>{ARTICLE_HTML}{LINK_LIST_HTML}</div>",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<tr><td>Small print</table>",
        f"<main>{ARTICLE_HTML}<div id='comments'>{ARTICLE_HTML * 9}</div><aside>{ARTICLE_HTML}</aside></main>",
        f"<article>{ARTICLE_HTML}</article><div class='comment-list'><article>{ARTICLE_HTML * 3}</article></div>",
        f"<div class=post><p>{FIRST}<div class='ad-slot'>Buy</div><p>{SECOND}<p>{THIRD}</div>",
        f"<div>{ARTICLE_HTML}<form>Name <input></form><p hidden>No<p style='display: none'>No</div>",
        f"<div role=dialog>{ARTICLE_HTML}</div><div class='page has-sidebar'>{ARTICLE_HTML}</div>",
        f"<div><div><p>{FIRST}<p>{SECOND}</div></div><div>{LINK_LIST_HTML}</div><div><p>{THIRD}</div>",
        f"<article><section><p>{FIRST}<p>{SECOND}</section><section>{THIRD}</section></article>",
        f"<div><div>{FIRST}</div><div>{SECOND}</div><div>{THIRD}</div></div>{LINK_LIST_HTML}",
        f"<div>{FIRST}<br><br>{SECOND}<br/>{THIRD}</div><div><a href=/>Home</a></div>",
        f"<title>No</title><script>a('</p>No')</script><!--<p>No--><style>p{{}}</style>{ARTICLE_HTML}",
        ARTICLE_TEXT,
        f"<div class=cookiebar>{ARTICLE_HTML}</div><div>{ARTICLE_HTML}</div><ol class=commentlist>{ARTICLE_HTML * 3}",
        f"<div id=topnav><p>Home, news, sport</div><div>{ARTICLE_HTML}<p class=adbox>Buy</div>",
        f"<div class=commentary>{ARTICLE_HTML}</div><div class=sitefooter>{ARTICLE_HTML}</div>",
        f"<form><nav>Home</nav><div>{ARTICLE_HTML}</div><footer>Imprint</footer></form>",
        f"<div class=a>{ARTICLE_HTML}</div><div class=b><h3>12 Comments</h3><div>{ARTICLE_HTML * 4}</div></div>",
        f"<article>{ARTICLE_HTML}<div><h2>Comments:</h2></div><p>First, and best!<div>{ARTICLE_HTML}</article>",
    ],
)
def test_removes_boilerplate(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header>{ARTICLE_HTML}</article>",
        f"<form><nav>Home</nav><div><h1>Title</h1><div class=text>{ARTICLE_HTML}</div></div></form>",
        f"<div class=sidebar-layout><main><h2>Title</h3>{ARTICLE_HTML}</main><aside>No</aside></div>",
        f"<article><div class=entry-header><h1>Title</h1></div>{ARTICLE_HTML}</article>",
        f"<article class=comments-open><h1>Title</h1>{ARTICLE_HTML}</article><div id=comments>{ARTICLE_HTML * 3}",
        f"<article><h1>Title</h1>{ARTICLE_HTML}<header class=comments><h2>Your say</h2></header>",
    ],
)
def test_preserves_article_title(page):
    assert main_text(page) == f"Title {ARTICLE_TEXT}"


def test_preserves_article_section_titled_comments():
    page = f"<article><h1>Title</h1><h2>Comments</h2>{ARTICLE_HTML}<h2>Loops</h2>{ARTICLE_HTML}</article>"
    assert main_text(page) == f"Title Comments {ARTICLE_TEXT} Loops {ARTICLE_TEXT}"
    assert (
        main_text(f"<article><h2>Comments</h2>{ARTICLE_HTML}</article>")
        == f"Comments {ARTICLE_TEXT}"
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = """<article><h1>A&amp;B</h1><p title="1 > 0">un<b>broken</b>  &lt;p&gt;\n&#233;&#xE9;
        <a href=x>link</a>, 1 < 2 &amp;amp;<ul><li>one<li>two</ul><p><a>only a link</a></article>"""
    assert (
        main_text(page) == "A&B unbroken <p> éé link, 1 < 2 &amp; one two only a link"
    )


def test_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "<nav>Home</nav><div class=ad>Buy</div><article></article>": "",
        "<article>Hi</article><footer>A far longer footer, with commas, too</footer>": "Hi",
        "<p>cut <a href='x": "cut",
        "<div>" * 50_000 + "deep": "deep",
        "</b>" * 50_000 + "<p>" + "<" * 50_000: "<" * 50_000,
        "<p>&#" + "9" * 9000 + ";": "\ufffd",
        ARTICLE_HTML * 10_000: " ".join([ARTICLE_TEXT] * 10_000),
    }
    pages_df = with_clashing_columns(
        make_text_df(spark, enumerate([*cases, *cases]), ("page_id", "html"))
    )
    actual = collect_by_id(extract_main_text(pages_df), "text")
    assert [actual[page_id][0] for page_id in sorted(actual)] == 2 * list(
        cases.values()
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise_or_duplicate_text(fragments):
    assert main_text("".join(fragments)).count("x") <= fragments.count("x,")
