"""Tests for main-text extraction on synthetic pages and prepared pages with known articles."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from zonecast.llm.html_extraction import (
    BlockRules,
    extract_main_text,
    extract_page_text,
)

FIRST_PARAGRAPH = " ".join(
    ["The ferry was late on the day of the storm, and it is still in port."] * 3
)
SECOND_PARAGRAPH = " ".join(
    ["It will be repaired by the yard that built it, as the owners have said."] * 3
)
BOILERPLATE_TEXT = " ".join(
    ["This is what a reader or the site has to say, and it is not the story."] * 4
)
NAV_LINKS_HTML = (
    "<ul><li><a href='/a'>Home</a><li><a href='/b'>News and weather</a></ul>"
)
MARKUP_FRAGMENTS = [*"<>/='\"& \n!-x", "p", "li", "a href", "article", "&#", "&nbsp;"]
MARKUP_FRAGMENTS += [
    "<span class=story>",
    "</span>",
    "<h1>",
    "<nav>",
    "<div id=ad>",
    "</div>",
    FIRST_PARAGRAPH,
]

BOILERPLATE_BLOCKS = [
    f"<nav>{NAV_LINKS_HTML}</nav>",
    f"<div>{NAV_LINKS_HTML}</div>",
    f"<header><p>{BOILERPLATE_TEXT}</p></header>",
    f"<footer>{BOILERPLATE_TEXT}</footer>",
    f"<aside><p>{BOILERPLATE_TEXT}</aside>",
    f"<div class='cookie-notice'><p>{BOILERPLATE_TEXT}</p></div>",
    f"<div id=sideBar class=sidebar><div>{BOILERPLATE_TEXT}</div></div>",
    f"<section id='comments'><h2>Replies</h2><article><p>{BOILERPLATE_TEXT}</p></article></section>",
    f"<div role='complementary'>{BOILERPLATE_TEXT}</div>",
    f"<div style='display: none'>{BOILERPLATE_TEXT}</div>",
    f"<form><label>{BOILERPLATE_TEXT}</label><textarea>{BOILERPLATE_TEXT}</textarea><button>Send</button></form>",
    f"<script>let a = '</p><p>{BOILERPLATE_TEXT}';</script><style>p {{}}</style><!-- <p>{BOILERPLATE_TEXT} -->",
]


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize("other", BOILERPLATE_BLOCKS)
def test_removes_boilerplate_at_any_position(wrapper, other):
    article = (
        f"<h1>Ferry late</h1><p>{FIRST_PARAGRAPH}</p>{other}<p>{SECOND_PARAGRAPH}</p>"
    )
    page = f"<title>Site</title><body class='has-nav'>{other}<{wrapper}>{article}</{wrapper}>{other}"
    assert (
        extract_page_text(page) == f"Ferry late\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


ARTICLE_HTML = f"<h1>Ferry late</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEASER_HTML = "<article><h3>Also today</h3><p>The bridge is to be shut for a week in May.</p></article>"
MISLEADING_LAYOUTS = {
    "wrapper named after the sidebar": "<div class='content-sidebar-wrap'><article>{}</article>",
    "unmarked story in such a wrapper": "<div class='sidebar-left'><div>{}</div></div>",
    "state of the comments": "<article class='post comments-open'>{}</article>",
    "teaser as the only article": f"{TEASER_HTML}<div>{{}}</div>{TEASER_HTML}",
    "unnamed replies": f"<main><article>{{}}</article>{f'<div><p>{BOILERPLATE_TEXT}</p></div>' * 9}</main>",
    "slash in a script's path": f"<article><script src=/a/b/>var x = '{BOILERPLATE_TEXT}'</script>{{}}",
    "slash in a script's tag": f"<article><script src='a'/>var x = '{BOILERPLATE_TEXT}'</script>{{}}",
    "script closed by its slash": "<script src='a'/><article>{}</article>",
}


@pytest.mark.parametrize("case", MISLEADING_LAYOUTS)
@pytest.mark.parametrize("headline", ["Ferry late", ""])
def test_extracts_article_despite_misleading_markup(case, headline):
    page = MISLEADING_LAYOUTS[case].format(ARTICLE_HTML.replace("Ferry late", headline))
    assert (
        extract_page_text(page)
        == f"{headline}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}".strip()
    )


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize("name", ["related-work", "social-history"])
def test_keeps_article_section_with_boilerplate_keyword_in_id(wrapper, name):
    section = f"<section id='{name}'><h2>Before</h2><p>It sank.</section>"
    page = f"<{wrapper}>{ARTICLE_HTML}{section}</{wrapper}>"
    assert (
        extract_page_text(page)
        == f"Ferry late\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nBefore\nIt sank."
    )


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_removes_non_prose_block_with_boilerplate_keyword_in_class(wrapper):
    ad_block = "<div class='ad-leaderboard'>Cheap tickets!</div>"
    page = f"<{wrapper}>{ARTICLE_HTML.replace('</p>', '</p>' + ad_block)}</{wrapper}>"
    assert (
        extract_page_text(page) == f"Ferry late\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_untagged_article_excludes_leading_and_trailing_boilerplate():
    page = f"<div><div>Log in</div>{ARTICLE_HTML}<div>© Site</div></div>"
    assert (
        extract_page_text(page) == f"Ferry late\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_finds_short_article_by_h1_or_lower_level_heading():
    replies = (
        f"<div><div><p>{BOILERPLATE_TEXT}</div><div><p>{BOILERPLATE_TEXT}</div></div>"
    )
    short_article = "<div><h1>Ferry late</h1><div><p>It is in port, and will be for a week.</div></div>"
    assert (
        extract_page_text(short_article + replies)
        == "Ferry late\nIt is in port, and will be for a week."
    )
    page = f"{NAV_LINKS_HTML}<div><h2>Ferry late</h2><p>{FIRST_PARAGRAPH}<p>The end.</div><div>Print</div>"
    assert extract_page_text(page) == f"Ferry late\n{FIRST_PARAGRAPH}\nThe end."


def test_prefers_article_without_heading_over_site_title():
    page = f"<div><h1>Gazette</h1><p>All the news</p></div>{NAV_LINKS_HTML}<div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>"
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_code_comments_and_removes_inline_buttons():
    code = "<pre>x = 1 <span class='hljs-comment'># one</span> <i class=comment># two</i></pre>"
    page = f"<article>{ARTICLE_HTML}{code}<p>The <button>Copy</button>end.</article>"
    assert extract_page_text(page).endswith("\nx = 1 # one # two\nThe end.")


def test_keeps_only_headline_from_article_header():
    header = "<header><h1>Ferry late</h1><p>By the desk</p></header>"
    page = f"<article>{header}<div class=entry-content><p>{FIRST_PARAGRAPH}</div></article>"
    assert extract_page_text(page) == f"Ferry late\n{FIRST_PARAGRAPH}"


@pytest.mark.parametrize(
    "other", [s for s in BOILERPLATE_BLOCKS if not re.match("<form|<section", s)]
)
def test_boilerplate_only_page_returns_empty_text(other):
    assert extract_page_text(other) == ""


@pytest.mark.parametrize(
    "without",
    [
        {"max_link_density": 1},
        {"low_stop_density": 0, "high_stop_density": 0},
        {"short_length": 0, "long_length": 0},
    ],
    ids=["links", "stop words", "length"],
)
def test_disabling_any_block_rule_changes_output(without):
    keywords = "ferry storm harbour tickets cheap offers islands timetable " * 5
    blocks = [
        FIRST_PARAGRAPH,
        f"<a href=/>{BOILERPLATE_TEXT}</a>",
        keywords,
        "Log in to the site",
    ]
    page = "".join(f"<p>{block}</p>{NAV_LINKS_HTML}" for block in blocks)
    assert (
        extract_page_text(page)
        == FIRST_PARAGRAPH
        != extract_page_text(page, BlockRules(**without))
    )


def test_block_rules_extract_prepared_pages_with_or_without_semantic_markup(prepared):
    pages = pq.read_table(f"{prepared}/pages.parquet")["html"].to_pylist()
    disabled_rules = BlockRules(0, 0, 0, 0, 1, 1)
    for page in pages:
        stripped_page = re.sub(r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        assert (
            extract_page_text(stripped_page)
            == extract_page_text(page)
            != extract_page_text(page, disabled_rules)
        )


def test_short_blocks_inherit_classification_from_neighbours():
    page = f"{NAV_LINKS_HTML}<div>Log in</div>{NAV_LINKS_HTML}<p>{FIRST_PARAGRAPH}<p>Why?<p>{SECOND_PARAGRAPH}"
    page += f"<div>Print</div>{NAV_LINKS_HTML}© Site"
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\nWhy?\n{SECOND_PARAGRAPH}"


def test_untagged_article_is_bounded_by_headline_container():
    article = f"<div><h1>Ferry late</h1><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>The end.</div></div>"
    page = f"<div>{BOILERPLATE_TEXT}</div>{article}<div><div><p>{BOILERPLATE_TEXT}</div><div><p>{BOILERPLATE_TEXT}</div></div>"
    assert (
        extract_page_text(page)
        == f"Ferry late\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nThe end."
    )


def test_stop_word_density_separates_prose_from_keywords():
    keywords = "ferry storm harbour tickets cheap offers islands timetable " * 5
    assert (
        extract_page_text(
            f"<p>{FIRST_PARAGRAPH}</p>{NAV_LINKS_HTML}<p>{keywords}</p>{NAV_LINKS_HTML}"
        )
        == FIRST_PARAGRAPH
    )


def test_normalises_html_entities_whitespace_and_inline_markup():
    page = "<article><p> A&amp;B &lt;p&gt;\n\t<b>bo</b>ld <a href=x>it</a>&#33;"
    page += "<br>next<br> <br>é&#x1F600;"
    assert extract_page_text(page) == "A&B <p> bold it! next\né😀"


def test_keeps_main_element_inside_sidebar_layout_class():
    page = f"<div class='sidebar-left'><main><p>{FIRST_PARAGRAPH}</main><div>{BOILERPLATE_TEXT}</div></div>"
    assert extract_page_text(page) == FIRST_PARAGRAPH


@pytest.mark.parametrize(
    "opening",
    [
        "<table><tr><td class=sidebar><font size=1>Links<td>",
        "<table><tr class=menu><td><b><i>Links<tr><td>",
        "<table><thead class=menu><tr><th>Links<tbody><tr><td>",
        "<ul><li><a href=/>Home<li>",
        "<dl><dt class=ad><span>Buy now<dd>",
    ],
)
def test_implicitly_closed_cell_or_list_item_closes_its_descendants(opening):
    assert (
        extract_page_text(f"{opening}<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}")
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_nested_table_does_not_close_parent_cell():
    sidebar = f"<td class=sidebar><b><table><tr><td>{BOILERPLATE_TEXT}<td>{BOILERPLATE_TEXT}</table>"
    assert (
        extract_page_text(f"<table><tr>{sidebar}<td>{FIRST_PARAGRAPH}")
        == FIRST_PARAGRAPH
    )


def test_form_wrapping_whole_page_is_not_boilerplate():
    assert (
        extract_page_text(f"<form>{NAV_LINKS_HTML}<p>{FIRST_PARAGRAPH}</p></form>")
        == FIRST_PARAGRAPH
    )


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<a b='", "<!--", "<div>", "</p>", "<script>", "&#1", "9"]
)
def test_parses_long_malformed_markup_in_one_pass(piece):
    assert extract_page_text(f"<p>{FIRST_PARAGRAPH}</p>&#" + piece * 50_000).startswith(
        FIRST_PARAGRAPH
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = extract_page_text("<main>" + "".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    long_page = f"<p>{FIRST_PARAGRAPH}</p>" * 5000
    rows = [
        (None, None, "old", 1),
        (1, "", "old", 2),
        (2, long_page, "old", 3),
        (2, long_page, "old", 3),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, html string, text string, count int"
    )
    expected_text = "\n".join([FIRST_PARAGRAPH] * 5000)
    actual = extract_main_text(pages_df).select("text", "count").collect()
    assert actual == [("", 1), ("", 2), (expected_text, 3), (expected_text, 3)]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_job_extracts_article_text(job_rows, prepared):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_words = (
            html.unescape(re.sub("</?b>", "", b.replace("<br>", " "))).split()
            for b in blocks
        )
        return "\n".join(" ".join(words) for words in block_words if words)

    pages = pq.read_table(f"{prepared}/pages.parquet").to_pylist()
    expected = [
        (p["page_id"], p["url"], text := extract_article(p["html"]), len(text))
        for p in pages
    ]
    assert sorted(job_rows("page_texts")) == sorted(expected)
