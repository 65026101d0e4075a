"""Tests for main-text extraction on the sample pages and synthetic HTML layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import jobs
from quotemill.llm.html_extraction import extract_main_text, extract_page_text
from tests.support import values

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower fields, the road and the mill were under water."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, although the bridge will stay closed for the rest of the week."
BOILERPLATE = "Buy now, save more, tell your friends, and never, ever miss one of our wonderful offers again."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = (
    f'<ul><li><a href="/a">{BOILERPLATE}</a><li><a href="/b">{BOILERPLATE}</a></ul>'
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <tr> <td> <a <nav> <article> <![ <!-- &# < > a , \n".split(
    " "
)


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main>{ARTICLE_HTML}</main><footer>{BOILERPLATE}</footer>",
        f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>All the news</div>",
        f'<div id="sideBar" class="sidebar">{BOILERPLATE * 9}</div><div class="post">{ARTICLE_HTML}</div>',
        f'<article>{ARTICLE_HTML}<section id="comments">{f"<article><p>{BOILERPLATE}</article>" * 9}</section></article>',
        f'<article><p>{FIRST_PARAGRAPH}<div class="ad-slot">{BOILERPLATE}</div><form>Name <input></form><p>{SECOND_PARAGRAPH}{LINKS_HTML}</article>',
        f'<div class="cookieNotice">{BOILERPLATE}</div><article>{ARTICLE_HTML}</article><p>{BOILERPLATE}</p><aside>{BOILERPLATE}</aside>',
        f"<div><div><p>{FIRST_PARAGRAPH}</p></div><div>{LINKS_HTML}</div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}</table>",
        f'<div>{ARTICLE_HTML}<p hidden>{BOILERPLATE}<p style="display: none">{BOILERPLATE}<script>"</p>"</script><!-- {BOILERPLATE} --></div>',
        f"<![if old]><![odd[ x ]]><ARTICLE><P><B>{FIRST_PARAGRAPH}<BR><P>{SECOND_PARAGRAPH}</p></span></ARTICLE><foot",
    ],
)
def test_extracts_main_text_across_layouts(page):
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


def test_preserves_article_title_lists_links_and_short_blocks():
    page = f"""<div class="has-sidebar"><article><header><h1>Flood</h1></header>
        <div>{ARTICLE_HTML}<p>Yes.</p><ul><li>One<li>Two</ul><p><a href="/x">The full report</a></p></div>
        <blockquote>It&#39;s <i>wet</i>ter &amp;\n\tcolder<br>&lt;here&gt;</blockquote></article></div>"""
    blocks = [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Yes.",
        "One",
        "Two",
        "The full report",
        "It's wetter & colder <here>",
    ]
    assert extract_page_text(page).split("\n\n") == blocks


def test_handles_deeply_nested_and_long_pages():
    assert (
        extract_page_text("<div><b>" * 20_000 + FIRST_PARAGRAPH + "</i>" * 20_000)
        == FIRST_PARAGRAPH
    )
    assert extract_page_text(ARTICLE_HTML * 10_000) == "\n\n".join(
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_normalized_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_extracts_article_element_from_sample_pages(spark, sample_dir):
    expected = []
    for page in jobs.read_table(spark, sample_dir, "pages").collect():
        article = re.search(r"<article>(.*?)(</article>|\Z)", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split(r"<[^>]*>?", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(map(tuple, jobs.page_texts(spark, sample_dir).collect())) == sorted(
        expected
    )


def test_handles_edge_case_rows(spark):
    schema = "page_id long, html string, text int, n_chars string"
    rows = [
        (1, None, 0, ""),
        (2, "", 0, ""),
        (3, f"<nav>{BOILERPLATE}</nav>", 0, ""),
        *[(None, "<p>😀é", None, None)] * 2,
    ]
    extracted_df = extract_main_text(spark.createDataFrame(rows, schema))
    assert values(extracted_df) == [
        (1, "", 0),
        (2, "", 0),
        (3, "", 0),
        (None, "😀é", 2),
        (None, "😀é", 2),
    ]
    assert extract_main_text(spark.createDataFrame([], schema)).collect() == []
