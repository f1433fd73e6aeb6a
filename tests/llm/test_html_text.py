"""Test article extraction on the sample pages and on synthetic pages with other layouts."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallwise.llm import queries
from stallwise.llm.html_text import (
    cluster_threshold,
    extract_text,
    extract_main_text,
    gaussian_smooth,
)
from tests.llm.corpus import random_text, sample_rows
from tests.support import assert_rows, create_df

TITLE = "A short title"
BLOCKS = [
    random_text(1, 40),
    "Yes.",
    random_text(2, 90),
    random_text(3, 25),
    "The end.",
]
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{random_text(i, 2)}</a>' for i in range(8))
    + "</ul>"
)
NOISE = random_text(7, 12)
RANT = random_text(8, 300)
ARTICLE = f"<h1>{TITLE}</h1>{BODY}"
COMMENT_THREAD = "".join(
    f"<div><b>Reader {i}</b><p>{random_text(i, 30)}</p></div>" for i in range(20, 26)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS}</header><main><article><header><h1>{TITLE}</h1>
        <span>By someone</span></header>{BODY}<footer>{NOISE}</footer></article>
        <section><article><p>{RANT}</p></article></section></main><aside>{RANT}</aside>""",
    "classes": f"""<body class="sidebar"><div class="cookieNotice"><p>{NOISE}</p></div>
        <div class="page has-sidebar"><div class="post"><h1>{TITLE}</h1>{BODY}</div>
        <div id="comments"><p>{RANT}</p></div></div><div class="site-footer">{NOISE}</div>""",
    "unlabelled": f"""<div>{LINKS}</div><div class="a"><b>Buy</b> <i>now</i></div>
        <div class="b"><h1>{TITLE}</h1>{BODY}</div><div class="c">{LINKS}<p>{NOISE}</p></div>""",
    "bare divs": f"""<div>{LINKS}</div><div>{NOISE}</div><div><h1>{TITLE}</h1>{BODY}</div>
        <div>{LINKS}</div><div>{NOISE}</div>""",
    "div paragraphs": f"""<div>{LINKS}</div><div><h1>{TITLE}</h1>{BODY.replace("p>", "div>")}</div>
        <div>{NOISE}</div>""",
    "flat": f"""<body>{LINKS}<div>{NOISE}</div><h1>{TITLE}</h1><div class="x">{NOISE}</div>{BODY}
        <div><div><b>Someone</b><p>{NOISE}</p></div></div><div>{NOISE}</div>""",
    "outweighed": f"""<title>{TITLE} | Site</title><div><h1>Site</h1></div><h2>{TITLE}</h2>
        <div class="x">{BODY}</div><div class="y"><b>Someone</b><p>{RANT}</p></div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{"<br>".join(BLOCKS)}
        <tr><td><a href="/">Home</a> | <a href="/about">About</a></table>""",
    "form wrapper": f"""<form><nav>{LINKS}</nav><h1>{TITLE}</h1><div class="text">{BODY}</div>
        <div><input><button>Send it</button></div></form>""",
    "interrupted": f"""<div class="main"><h1>{TITLE}</h1><div class="part"><p>{BLOCKS[0]}
        <p>{BLOCKS[1]}</div><div class="ad-slot">{NOISE}</div><div>{LINKS}</div><div class="part">
        <p>{BLOCKS[2]}<script>document.write("<p>{NOISE}</p>")</script><p hidden>{NOISE}
        <form><label>{NOISE}</label></form><p>{BLOCKS[3]}<!-- {NOISE} --><p>{BLOCKS[4]}</div>""",
    "header in main": f"""<header>{LINKS}</header>
        <main><header><h1>{TITLE}</h1><span>By someone</span></header>{BODY}</main>""",
    "named header": f"""<div>{LINKS}</div><div class="post-header"><h1>{TITLE}</h1><p>By someone
        </div><div class="post-body">{BODY}</div>""",
    "heading called header": f"""<h1 class="site-header">Site</h1>
        <div><h1 class="page-header">{TITLE}</h1>{BODY}</div>""",
    "summary": f"""<div class="top"><h1>{TITLE}</h1><p>By someone<p>{BLOCKS[0]}</div>
        <div class="text"><p>{"<p>".join(BLOCKS[1:])}</div>""",
    "state classes": f"""<app-shell class="sidebar-layout"><div class="content-sidebar-wrap">
        <article class="post comments-open">{ARTICLE}</article></div></app-shell>
        <div id="comments"><p>{RANT}</p></div>""",
    "announced comments": f"""<article>{ARTICLE}<div><div><h3>6 Comments</h3></div>{COMMENT_THREAD}</div>
        </article>""",
    "comments in a like box": f"""<main><section>{ARTICLE}</section>
        <section><h2>Kommentare (1)</h2><p>{RANT}</p></section></main>""",
    "comments in the same box": f"<div>{ARTICLE}<h3>Reader comments</h3><p>{RANT}</p></div>",
    "labelled comments": f"""<article>{ARTICLE}<div itemprop="comment"><p>{RANT}</p></div>
        <section aria-label="Comments"><p>{RANT}</p></section></article>""",
    "nested comments": f"""<article>{ARTICLE}
        <section>{COMMENT_THREAD.replace("div>", "article>")}</section></article>""",
    "nested body": f"<article><h1>{TITLE}</h1><article>{BODY}</article></article>",
    "many classes": f"""<article>{ARTICLE}<div class="{"wide " * 50_000}comments">{RANT}</div>""",
}
TAGS = sorted(set(re.findall("<[^>]{1,80}>", "".join(LAYOUTS.values()))))


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in sample_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_articles(spark, sample_dir), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == [TITLE, *BLOCKS]


def test_form_is_boilerplate_unless_it_wraps_page():
    assert (
        extract_main_text(f"<form>{LINKS}<div>{BODY}</div></form>").split("\n")
        == BLOCKS
    )
    assert (
        extract_main_text(f"<div>{BODY}</div><form><p>{RANT}</p><input></form>").split(
            "\n"
        )
        == BLOCKS
    )


def test_keeps_article_content_with_boilerplate_keywords():
    page = f"""<article>{ARTICLE}<h2>Comments</h2><pre>x = 1 <span class="comment"># why</span></pre>
        <h2 class="section-header">Types</h2><table><tr class="header"><th>Name<tr><td>int</table>
        <section aria-label="Social types"><p>{NOISE}</p></section></article>"""
    extra_lines = ["Comments", "x = 1 # why", "Types", "Name", "int", NOISE]
    assert extract_main_text(page).split("\n") == [TITLE, *BLOCKS, *extra_lines]


def test_converts_blocks_to_lines_and_strips_inline_markup():
    page = """<article><h2 id="comments">Fish &amp;\n chips</h3>un<b>break</b>able&nbsp; &#x1F600;
        &lt;p&gt;<ul><li>one<li>two <a href=x>links</a> here</ul><p><a href=y>Read on</a></p>
        <table><tr><td>1<td>2</table><pre> a\n\tb </pre></article>"""
    expected = (
        "Fish & chips|unbreakable \U0001f600 <p>|one|two links here|Read on|1|2|a b"
    )
    assert extract_main_text(page) == expected.replace("|", "\n")


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just text, 1 < 2", "just text, 1 < 2"),
        ("<p>cut off<a href='x", "cut off"),
        ("<p>open<!-- never <b>closed</b>", "open"),
        ("<![bogus]><p>a</i></div>b", "ab"),
        ("<p>&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "\ufffdA"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<table><td>x" * 20_000, "\n".join("x" * 20_000)),
        (f"<nav>{LINKS}</nav><footer>{NOISE}</footer>", ""),
    ],
    ids=range(8),
)
def test_handles_malformed_and_pathological_html(page, text):
    assert extract_main_text(page) == text


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TAGS) | st.sampled_from("ab <>&")))
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(2, 5.0), 2.0) == pytest.approx([5, 5])
    assert gaussian_smooth(np.array([0.0] * 4 + [1.0] + [0.0] * 4), 1.0)[
        4
    ] == pytest.approx(0.399, abs=1e-3)
    assert cluster_threshold(np.array([0.5, 6.0, 1.0, 5.0, 0.2, 7.0])) == 5.0
    assert cluster_threshold(np.array([5.0, 6.0, 7.0])) == 5.0


def test_handles_edge_case_rows(spark):
    long_page = "<p>word</p>" * 30_000
    pages = [
        (None, "old"),
        ("", "old"),
        ("<p>a", None),
        ("<p>a", None),
        (long_page, "old"),
    ]
    result_df = extract_text(create_df(spark, pages, "html string, text string"))
    texts = ["", "", "a", "a", "\n".join(["word"] * 30_000)]
    assert_rows(result_df, [(page, text) for (page, _), text in zip(pages, texts)])
    assert extract_text(create_df(spark, [], "html string")).collect() == []
