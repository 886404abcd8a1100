"""Tests for main-text extraction from synthetic HTML pages with different layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.html_text import (
    high_cluster_mask,
    extract_article_text,
    gaussian_smooth,
)
from tests.llm.support import random_text, sample
from tests.support import data_dir

BLOCKS = [
    "A headline",
    random_text(1, 60),
    "Short.",
    random_text(2, 90),
    random_text(3, 40),
    "The end.",
]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader{n}</b><p>{random_text(20 + n, 120)}</p></div>" for n in range(6)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>
        <section id="comments">{COMMENTS}</section></main>
        <aside>{random_text(9, 300)}</aside><footer>{random_text(8, 30)}</footer>""",
    "named": f"""<div class="cookieNotice">{random_text(9, 50)}</div><div class="page has-sidebar"><div id="content">{BODY}
        <div class="share-bar">Share this</div></div><div class="left_sidebar">{random_text(8, 80)}</div></div>""",
    "anonymous": f"""<div><div>{LINKS}</div><div>{random_text(9, 9)}</div><div>{BODY}</div>
        <div><h3>More</h3>{LINKS}</div><div><span>{random_text(8, 12)}</span></div></div>""",
    "anonymous comments": f"""<div><div>{BODY}</div><div><h3>6 remarks</h3>{COMMENTS}</div></div>
        <div>{random_text(8, 40)}</div>""",
    "in sections": f"<div>Site</div><div><section>{BODY.replace('<p>Short', '</section><section><p>Short')}</div>",
    "no container": f"<div>Site</div>{LINKS}{BODY}{LINKS}<div>Imprint</div>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br> <br/>'.join(BLOCKS)}</div><div>Imprint</div>",
    "table": f"<table><tr><td colspan=2>Site<tr><td>{LINKS}<td>{BODY}<td>{random_text(9, 6)}<tr><td>Imprint</table>",
    "wrapped in a form": f"<form><div>{LINKS}</div><div>{BODY}</div><input name=q><button>Go</button></form>",
    "interrupted": "<article>"
    + BODY.replace(
        "<p>Short",
        f'<div class="ad">{random_text(9, 20)}</div><script>"<p>x</p>"</script><p hidden>x<p>Short',
    )
    + "<form><label>Name</label><textarea>x</textarea></form></article>",
    "unclosed": f"<nav>{LINKS}</nav><div>"
    + BODY.replace("</p>", "").replace("<p>", "<p><b>"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}</body>"
    assert extract_article_text(page) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize("tag", ["div", "article"])
def test_extracts_all_dense_text_regions(tag):
    blocks = [
        "A headline",
        random_text(1, 50),
        "A heading",
        random_text(2, 85),
        random_text(3, 85),
        "The end.",
    ]
    page = '<{tag} class="intro"><h1>{}</h1><p>{}</p></{tag}><div class="text"><h2>{}</h2><p>{}<p>{}<p>{}</div>'
    assert extract_article_text(
        f"{LINKS}{page.format(*blocks, tag=tag)}<div>Imprint</div>"
    ) == "\n\n".join(blocks)


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b &lt;i&gt;\n\t&#233;&#x1F600; un<em>bro</em>ken "
    page += "<a href=x>link</a><br>on<!-- x --></p><li>item"
    assert extract_article_text(page) == "a&b <i> é😀 unbroken link on\n\nitem"


def test_page_without_article_returns_empty_text():
    assert (
        extract_article_text(
            f"<nav>{LINKS}</nav><div>{LINKS}</div><footer>{random_text(1, 50)}</footer>"
        )
        == extract_article_text("")
        == ""
    )


def test_long_deeply_nested_page_is_not_truncated():
    assert extract_article_text(
        "<div>" * 20_000 + "<p><b>word" * 20_000
    ) == "\n\n".join(["word"] * 20_000)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </b> <b> <td> <![x]> <![ <!-- <? <script> < > &# x é".split()
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    text = extract_article_text("".join(fragments))
    assert text == text.strip()


def test_smoothing_puts_short_line_between_long_lines_in_high_cluster():
    ratios = np.array([1, 2, 1, 1, 1, 90, 100, 3, 100, 90, 1, 1, 2, 1.0])
    assert np.flatnonzero(high_cluster_mask(gaussian_smooth(ratios, 1.0))).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]
    assert not high_cluster_mask(ratios)[7]


def test_page_texts_query_extracts_article_from_each_sample_page(spark):
    expected = {}
    for page in sample("pages", "sf0.01"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row.page_id: row[1:]
        for row in queries.page_texts(spark, data_dir("sf0.01")).collect()
    } == expected
