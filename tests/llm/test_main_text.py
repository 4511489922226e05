"""Main text of web pages; all pages are made up for these tests."""

from __future__ import annotations

import pytest

from sightline.llm.main_text import main_text, with_main_text

LONG = "The river rose for three days and the town moved its market to the hill. " * 3

PAGES = {
    "named article": (
        f"<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy now</div>"
        f"<article><h1>Flood</h1><p><b>Day one<br><p>{LONG}</p><p>Yes.</p></article><footer>&copy; site</footer></body>",
        f"Flood Day one {LONG}Yes.",
    ),
    "divisions only": (
        f"<body><div id='header'>The Daily</div><div id=menu><ul><li><a href=a>News</a><li><a href=b>Sport</a></ul></div>"
        f"<div id=post><h2>Flood</h2><div class=entry><p>{LONG}<p>Short.</div></div>"
        f"<div class='comments'><p>{LONG}</p></div><div class='sidebar'>{LONG}</div></body>",
        f"Flood {LONG}Short.",
    ),
    "parts within the article": (
        f"<main><article><header><h1>A</h1></header><p>{LONG}</p><aside>More</aside><form>Mail <input></form>"
        f"<script>if (a</b) p('</p>')</script><div class='cookie-notice'>We use</div><ul><li>one<li>two</ul>"
        f"<section class=related><a href=x>{LONG}</a></section></article>"
        f"<section id='comments'><article class='comment'><p>{LONG}</p></article></section></main>",
        f"A {LONG}one two",
    ),
    "references and blanks": ("<article><p>a&amp;b &lt;i&gt;\n\n  c&nbsp;d <i>e</i>f &#228;</p></article>", "a&b <i> c d ef ä"),
    "hidden parts": (f"<article><p hidden>x</p><p style='display: none'>y</p><p>{LONG}</p><svg><text>z</text></svg></article>", LONG.strip()),
    "stray tags": ("</div><article></b><p>one</i></p></span>two</article></article>", "one two"),
    "odd declarations": ("<![if !IE]><article><![CDATA[x]]><p>one</p></article>", "one"),
    "no tags": ("just  text", "just text"),
    "only menus": ("<nav><a href=/>Home</a></nav>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_page(name):
    html, text = PAGES[name]
    assert main_text(html) == " ".join(text.split())


def test_long_page_stays_whole():
    paragraphs = [f"Paragraph {i} of a very long page, with some words." for i in range(20_000)]
    assert main_text("<article><p>" + "<p>".join(paragraphs) + "</article>") == " ".join(paragraphs)


def test_rows_keep_their_other_columns(spark):
    rows = [(1, PAGES["named article"][0], "x"), (1, PAGES["named article"][0], "x"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, _text string")
    found = with_main_text(pages)
    assert found.columns == ["page_id", "html", "_text", "text"]
    texts = sorted(row["text"] for row in found.collect())
    assert texts == ["", *[" ".join(PAGES["named article"][1].split())] * 2]
    assert with_main_text(pages.limit(0)).count() == 0
