"""Tests for extracting the main text from web pages. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import get_query_plan, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, read_rows

PAGES_SCHEMA = "page_id long, url string, html string"
ONE, TWO, THREE = (
    f"Paragraph {name} tells, at some length, what happened, where it did, and who saw it happen."
    for name in ("one", "two", "three")
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
COMMENT_HTML = "<p>Well, I think, on the whole, that this is, frankly, not right, at all, you know.</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, just as good, number {n}</a>' for n in range(9)
)

LAYOUTS = {
    "semantic tags": f"<header>Site</header><nav><ul>{LINKS_HTML}</ul></nav><main><article>{ARTICLE_HTML}"
    f"</article><aside>{COMMENT_HTML}</aside></main><footer>{COMMENT_HTML}</footer>",
    "named boxes": f'<div id="topMenu">Home</div><div class="cookie-notice">{COMMENT_HTML}</div>'
    f'<div class="post-body">{ARTICLE_HTML}</div><div class="right_sidebar">{COMMENT_HTML * 3}</div>',
    "nameless boxes": f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Made by us</div>",
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<td>Buy now<tr><td>Made by us</table>",
    "more comments than story": f'<article>{ARTICLE_HTML}</article><section id="comments">'
    f"{f'<article>{COMMENT_HTML * 4}</article>' * 9}</section>",
    "furniture inside the article": f"<article><header><h1>Title</h1></header><p>{ONE}</p>"
    f'<div class="ad">{COMMENT_HTML}</div><p>{TWO}<script>say("</p>")</script></p><ul>{LINKS_HTML}</ul>'
    f"<form>{COMMENT_HTML}<button>Go</button></form><p hidden>Secret</p><p>{THREE}</p>"
    f'<p style="display: none">Secret</p><footer>Posted today</footer></article>',
    "a form around the page": f"<form><div>Home</div><div>{ARTICLE_HTML}</div></form>",
    "a wrapper named after its sidebar": f'<div class="page has-sidebar"><div>{ARTICLE_HTML}</div></div>',
    "split into sibling boxes": f'<div><h1>Title</h1><div class="part"><p>{ONE}</p><p>{TWO}</p>'
    f'</div><div><a href="/x">{THREE}</a></div><div class="part"><p>{THREE}</p></div></div>',
    "sections": f"<article><h1>Title</h1><section><div><p>{ONE}<p>{TWO}</div></section>"
    f"<section><p>{THREE}</section></article>",
    "boxes for paragraphs": f"<div>Home</div><div><h1>Title</h1><div>{ONE}</div><div>{TWO}</div>"
    f"<div>{THREE}</div></div>",
    "line breaks for paragraphs": f"<p>Home</p><div>Title<br><br>{ONE}<br> <br>{TWO}<br/><br/>"
    f"{THREE}</div>",
    "a bare notice beside the article": f"<h1>Site</h1>{COMMENT_HTML[:-4]} {ONE}<article>{ARTICLE_HTML}",
    "a title box beside the text": '<body class="single-post"><header><h1>Site</h1></header>'
    '<div class="post"><div class="post-header"><h1>Title</h1></div><div class="post-content">'
    f"<p>{ONE}<p>{TWO}<p>{THREE}</div></div>",
    "no top heading in a furniture wrapper": '<div class="sidebar-layout"><article>'
    f"{ARTICLE_HTML.replace('h1', 'h2')}</article><aside>{COMMENT_HTML}</aside></div>",
    "one long comment": f'<div>{ARTICLE_HTML}</div><div id="comments"><div class="text">{COMMENT_HTML * 9}',
    "missing end tags": f"<head><title>Site</title><body><div><h1>Title</h1><p><b>{ONE}<br>"
    f"<p>{TWO}</b></span><p>{THREE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == ["Title", ONE, TWO, THREE]


def test_strips_markup_and_extra_whitespace_preserving_block_order():
    page = (
        "<article><h2> A\n&amp;\tB </h2>bare<p>x&lt;y&#33; un<i>broken</i><br>line&nbsp;<!-- no -->"
        '<p><a href="/">A link</a><ul><li>one<li>two</ul><pre>a\n  b</pre>end</article>'
    )
    expected_blocks = [
        "A & B",
        "bare",
        "x<y! unbroken line",
        "A link",
        "one",
        "two",
        "a b",
        "end",
    ]
    assert main_text(page).split("\n\n") == expected_blocks


def test_handles_deeply_nested_and_long_pages():
    assert main_text("<div><span>" * 20_000 + ONE) == ONE
    assert main_text(f"<p>{ONE}" * 20_000) == "\n\n".join([ONE] * 20_000)


@pytest.mark.parametrize(
    "comment", ["<!-->", "<!--->", "<!-- x --!>", "<!--!> x ---!>"]
)
@pytest.mark.parametrize("later", ["", "<!-- y -->"])
def test_preserves_content_after_malformed_comments(comment, later):
    # The malformed comments are synthetic test cases.
    page = f"<p>{ONE} {comment} {TWO}</p>{later}<p>{THREE}</p>"
    assert main_text(page) == f"{ONE} {TWO}\n\n{THREE}"
    assert main_text(comment * 100_000 + ONE) == ONE


def test_handles_unterminated_markup_and_oversized_character_references():
    assert (
        main_text("text" + "<a " * 100_000)
        == main_text("text" + "<!-- " * 100_000)
        == "text"
    )
    assert main_text(f"&#{'0' * 5000}65; &#{'9' * 5000}; a &amp") == "A \ufffd a &"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["<", "</", ">", "<![", "<!", "&#", "p", "a", "li", "br", " ", "9"]
        )
    )
)
def test_handles_arbitrary_malformed_markup(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


def test_query_extracts_article_from_each_page(spark, data_dir, capsys):
    def extract_article(page):
        article_html = re.search("(?s)<article>(.*)</article>", page)[1]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", article_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_rows(data_dir, "pages")
    expected = [
        (p["page_id"], p["url"], text := extract_article(p["html"]), len(text))
        for p in pages
    ]
    result_df = queries.page_main_texts(spark, data_dir)
    assert "Exchange" not in get_query_plan(result_df, capsys)
    assert_rows_equal(result_df, expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "u", "<nav>Home</nav>"),
        *[(3, "u", "😀")] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, PAGES_SCHEMA)
    ).selectExpr("*", "'other' AS text")
    expected = [
        (None, None, "", 0),
        (1, "", "", 0),
        (2, "u", "", 0),
        *[(3, "u", "😀", 1)] * 2,
    ]
    assert_rows_equal(extract_main_text(pages_df), expected)
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).isEmpty()
