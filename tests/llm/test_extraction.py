"""Tests for main-text extraction. The HTML pages in this file are synthetic."""

import html
import re

import pytest

from lakekit.llm import jobs
from lakekit.llm.extraction import extract_main_text, main_text
from tests.llm.odd_rows import with_conflicting_columns
from tests.support import assert_rows_equal, get_query_plan

LINES = [
    f"Paragraph {i} tells" + " a good deal more about the matter" * (2 + i)
    for i in range(4)
]
ARTICLE_TEXT = "\n".join(["Title", *LINES[:2], "Yes.", *LINES[2:]])
FIRST_HALF_HTML = f"<p>{LINES[0]}</p><p>{LINES[1]}</p><p>Yes.</p>"
SECOND_HALF_HTML = f"<p>{LINES[2]}<p>{LINES[3]}"
MENU_HTML = (
    "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a>" for i in range(8)) + "</ul>"
)
COMMENT_TEXT = "A reader holds forth at length, and then some more. " * 30
UNMARKED_COMMENT_HTML = f"<div><a href=/kim>Kim</a><p>{COMMENT_TEXT[:700]}</p></div>"
FOOTER_HTML = "<div>Copyright by the owners. <a href=/terms>Terms</a></div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{MENU_HTML}</nav><article><h1>Title</h1>{FIRST_HALF_HTML}{SECOND_HALF_HTML}</article><footer>{COMMENT_TEXT}</footer>",
        f"<div>{MENU_HTML}</div><div>Buy our things today</div><div><h1>Title</h1>{FIRST_HALF_HTML}{SECOND_HALF_HTML}</div>{FOOTER_HTML}",
        f"<table><tr><td>{MENU_HTML}<td><h1>Title</h1>{FIRST_HALF_HTML}{SECOND_HALF_HTML}<td>Weather: fine</table>{FOOTER_HTML}",
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header><section>{FIRST_HALF_HTML}</section>"
        f"<aside>{COMMENT_TEXT}</aside><section>{SECOND_HALF_HTML}</section><div>{MENU_HTML}</div></article>",
        f"<main><div><h1>Title</h1>{FIRST_HALF_HTML}{SECOND_HALF_HTML}</div><div id=userComments><article>{COMMENT_TEXT}</article></div></main>",
        f"{MENU_HTML}<h1>Title</h1><div class=part>{FIRST_HALF_HTML}</div><div class=ad>{COMMENT_TEXT}</div><div class=part>{SECOND_HALF_HTML}</div>",
        f"{MENU_HTML}<div><div><h1>Title</h1>{FIRST_HALF_HTML}</div></div><div>{MENU_HTML}</div><div><div>{SECOND_HALF_HTML}</div></div>",
        f"<div>{MENU_HTML}</div><div><h1>Title</h1><div>{FIRST_HALF_HTML}{SECOND_HALF_HTML}</div></div>{FOOTER_HTML}",
        f"<div><div><h1><a href=/>Site</a></h1>{MENU_HTML}</div><div><h2>Title</h2>{FIRST_HALF_HTML}{SECOND_HALF_HTML}</div>{FOOTER_HTML}</div>",
        f"<div class=c1><h1>Title</h1><p>{LINES[0]}<p>{LINES[1]}</div><div class=c2><p>Yes.{SECOND_HALF_HTML}</div>",
        f"<div class=c1><h1>Title</h1>{FIRST_HALF_HTML}{SECOND_HALF_HTML}</div><div class=c2>{UNMARKED_COMMENT_HTML * 3}</div>",
        f"{MENU_HTML}<div class='post has-comments tag-ads'><h2>Title</h2>{FIRST_HALF_HTML}<div><a href=/>Buy</a></div>{SECOND_HALF_HTML}</div>",
        f"<form><div class=sidebar-layout><h1>Title</h1>{FIRST_HALF_HTML}{SECOND_HALF_HTML}<form>Sign up <input></form></div></form>",
        f"<div class='cookie-bar'>{COMMENT_TEXT}</div><h1>Title</h1>{FIRST_HALF_HTML}{SECOND_HALF_HTML}<p hidden>No<p style='display: none'>No",
    ],
    ids="""marked unmarked table sections comments split apart title_outside site_title lead_apart unmarked_comments
        traits wrapped bare""".split(),
)
def test_extracts_article_across_layouts(page):
    assert (
        main_text(
            f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{page}</body></html>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>Fish &amp;\n  chips&nbsp;&#8364;&#x35; &lt;b&gt; &amp;amp;</p>",
            "Fish & chips €5 <b> &amp;",
        ),
        (
            "<P>un<B>bro</B>ken <a href='a>b'>link</a><br>next<p><b>open<p>last",
            "unbroken link\nnext\nopen\nlast",
        ),
        (
            "<script>a = '</p><p>'</script><style>p {}</style><!-- <p>no --><p>1 < 2</p></i></div>",
            "1 < 2",
        ),
        (
            "<article><h1>A</h1><p><a href=x>Only a link</a><ul><li>b<li>c</ul></article>",
            "A\nOnly a link\nb\nc",
        ),
        (
            f"<div class=ad>{COMMENT_TEXT}</div><article><h1>Hi.</h1></article>{FOOTER_HTML}",
            "Hi.",
        ),
        (
            f"<nav>{MENU_HTML}</nav><article></article><footer>{COMMENT_TEXT}</footer>",
            "",
        ),
        ("﻿plain text", "plain text"),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>a&#" + "9" * 5000 + ";", "a�"),
    ],
    ids="entities inline unread links short no_article no_markup cut_off huge_entity".split(),
)
def test_converts_html_blocks_to_normalized_lines(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<p><b>", "</i>", "<table><tr><td>", "<article>", "<br>"],
)
def test_parses_deeply_nested_html_in_linear_time(opening):
    assert main_text(opening * 20_000 + "deep") == "deep"


def test_extracts_text_from_edge_case_rows(frame):
    long_page = "<article>" + "<p>line" * 30_000
    pages_df = frame(
        "html string, text string",
        (None, "a"),
        ("", "b"),
        (long_page, None),
        *[("<p>twice", "c")] * 2,
    )
    extracted_df = extract_main_text(with_conflicting_columns(pages_df))
    assert extracted_df.columns == with_conflicting_columns(pages_df).columns
    assert_rows_equal(
        extracted_df.select("text"),
        zip(["", "", "\n".join(["line"] * 30_000), "twice", "twice"]),
    )
    assert extract_main_text(frame("html string")).collect() == []


def test_extract_articles_matches_reference_without_shuffle(spark, data_dir):
    def extract_with_regex(page: str) -> tuple[str, int]:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("</?b>", "", block)).split())
            for block in blocks
        )
        return (text := "\n".join(filter(None, lines))), len(text)

    pages = spark.read.parquet(f"{data_dir}/pages.parquet").collect()
    articles_df = jobs.extract_articles(spark, data_dir)
    assert_rows_equal(
        articles_df,
        [(page.page_id, page.url, *extract_with_regex(page.html)) for page in pages],
    )
    assert "Exchange" not in get_query_plan(articles_df)
