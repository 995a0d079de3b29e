"""Test main text extraction on synthetic page layouts and randomly malformed HTML."""

import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gablecast.llm import queries
from gablecast.llm.html_text import extract_articles, extract_main_text
from gablecast.sources.tables import create_small_df
from tests.llm.made_up import add_conflicting_columns

ONE = "The mill, built of brick, stood by the river for a century, and nobody thought much of it."
SECOND_PARAGRAPH = "When it closed, the town, to its own surprise, found that it missed the noise at night."
BOILERPLATE_PARAGRAPH = "Some other words, with commas, which are long enough, by far, to pass for a paragraph."
STORY = f"<h1>The mill</h1><p>{ONE}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"The mill\n{ONE}\n{SECOND_PARAGRAPH}"
STORY_WITH_H2 = STORY.replace("h1", "h2")
LINKS = "".join(
    f'<li><a href="/{n}">A section with a long name, number {n}</a>' for n in range(9)
)
COMMENTS = f"<div><b>reader</b><p>{BOILERPLATE_PARAGRAPH}</p></div>" * 6

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{STORY}</article>"
    f"<aside><p>{BOILERPLATE_PARAGRAPH}</p></aside><footer>{BOILERPLATE_PARAGRAPH}</footer>",
    "named": f'<div id="cookieNotice">{BOILERPLATE_PARAGRAPH}</div><div class="post">{STORY}</div>'
    f'<div class="comment-list">{COMMENTS}</div>',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div><div>{STORY}</div></div><div>Imprint</div>",
    "unnamed comments": f"<article>{STORY}</article><section>{COMMENTS}</section>",
    "furniture inside": f'<article><h1>The mill</h1><div class="ad">{BOILERPLATE_PARAGRAPH}</div><p>{ONE}</p>'
    f"<form><p>{BOILERPLATE_PARAGRAPH}</p></form><ul>{LINKS}</ul><p hidden>{BOILERPLATE_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></article>",
    "own header": f"<article><header><h1>The mill</h1></header><div><p>{ONE}<p>{SECOND_PARAGRAPH}</div>",
    "siblings": f"<div><h1>The mill</h1><div><p>{ONE}</div><ul>{LINKS}</ul><div><p>{SECOND_PARAGRAPH}</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td>Imprint</table>",
    "wrapped": f'<form><div class="sidebar-layout"><main>{STORY}</main><p>{BOILERPLATE_PARAGRAPH}</div></form>',
    "wrapper named as furniture": f'<div class="content-sidebar-wrap"><article>{STORY_WITH_H2}</article>'
    f'<div class="sidebar"><p>{BOILERPLATE_PARAGRAPH}<p>{BOILERPLATE_PARAGRAPH}</div></div><div>Imprint</div>',
    "article named as furniture": f'<article class="post section-social">{STORY_WITH_H2}</article>',
    "page in a form": f'<form id="aspnetForm"><div class="content">{STORY_WITH_H2}</div></form>',
    "title outside": f'<h1>The mill</h1><article class="post comments-open"><p>{ONE}<p>{SECOND_PARAGRAPH}',
    "chapter": f'<article><h1>The mill</h1><p>{ONE}<section id="discussion"><p>{SECOND_PARAGRAPH}</section>'
    f'<section id="comments"><p>{BOILERPLATE_PARAGRAPH}</section></article>',
    "inline furniture": f'<article><h1>The <span class="ad">Buy now</span> mill</h1><p>{ONE}</p>'
    f'<cookie-notice class="cookie">{BOILERPLATE_PARAGRAPH}</cookie-notice><p>{SECOND_PARAGRAPH}</p></article>',
    "comment in code": f'<h1>The mill</h1><p>{ONE}<pre><span class="comment">{SECOND_PARAGRAPH}</span></pre>',
    "comments beside": f"<div><div>{STORY}</div><div>{COMMENTS}</div></div>",
    "comments below": f"<div>{STORY}{COMMENTS}</div>",
    "endless comments": f'<div>{STORY}</div><div class="comments">{("<p>" + BOILERPLATE_PARAGRAPH) * 500}</div>',
    "line breaks": f"<div>The mill<br>{ONE}<BR/><br>{SECOND_PARAGRAPH}</div>",
    "unclosed": f"<title>Site</title><h1>The mill</h1><p><b>{ONE}<p>{SECOND_PARAGRAPH}<!-- {BOILERPLATE_PARAGRAPH}",
    "scripts": f'<script>"</p>{BOILERPLATE_PARAGRAPH}"</script ><style>p>a{{}}</style><div title="a>b">{STORY}',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_each_layout(layout):
    assert extract_main_text(LAYOUTS[layout]) == TEXT


def test_selects_first_container_on_tie():
    first = f"<div><article>{STORY}</article></div>"
    assert extract_main_text(first + first.replace("mill", "dock")) == TEXT


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_main_text(
            f'<div class="cookie-notice"><p>{BOILERPLATE_PARAGRAPH}</p></div>'
        )
        == ""
    )


def test_preserves_all_article_content():
    html = (
        f"<article><p> a&amp;b &lt;i&gt;\n\t&#233;&#x1F642;&nbsp;un<i>broken</i> 1 < 2</p><p>{ONE}"
        '<h2>Short</h2><ul><li>one<li>two</ul><p><a href="/">Only a link</a></p></article>'
    )
    assert (
        extract_main_text(html)
        == f"a&b <i> é🙂 unbroken 1 < 2\n{ONE}\nShort\none\ntwo\nOnly a link"
    )


@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>", "".join(LAYOUTS.values())) + [*"<>&\"' x"]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{BOILERPLATE_PARAGRAPH}</footer>", ""),
        ("just 🙂", "just 🙂"),
        ("<div>" * 50_000 + "deep", "deep"),
        ("<a " * 100_000, ""),
        ("<![odd[ x ]]>&#" + "9" * 5000, "\N{REPLACEMENT CHARACTER}"),
        (STORY * 10_000, "\n".join([TEXT] * 10_000)),
    ] * 2
    rows = [(None, None, html) for html, _ in cases]
    pages_df = add_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )
    actual = Counter(row[2:] for row in extract_articles(pages_df).collect())
    assert actual == Counter((text, len(text)) for _, text in cases)
    assert extract_articles(pages_df.limit(0)).count() == 0


def test_crawled_articles_match_reference(spark, medium_dir):
    pages_df = spark.read.parquet(f"{medium_dir}/pages.parquet").select(
        "page_id", "html"
    )
    expected = {}
    for page_id, html in pages_df.collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        expected[page_id] = "\n".join(
            " ".join(unescape(b).split()) for b in blocks if b.strip()
        )
    actual_df = queries.article_texts(spark, medium_dir).select("page_id", "text")
    assert dict(actual_df.collect()) == expected
