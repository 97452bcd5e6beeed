"""Main text of pages made up for the test."""

import re
from html import unescape

import pytest

from talentlake.llm.html_text import decide, extract_text, labelled_rows, main_text, page_texts, train_tree

LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen"


@pytest.fixture(scope="module")
def tree(spark):
    return train_tree(spark)


def test_tree_fits_its_table(tree):
    rows, labels = labelled_rows()
    assert sum(decide(tree, r) == y for r, y in zip(rows, labels)) >= len(labels) - 2


CASES = {
    "layout": (
        f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=x>Home</a></nav><div class='cookie notice'>We {LONG}</div>"
        f"<article><h1>A &amp; B</h1><p><b>{LONG}<br><p>Short.</p><script>var t='</p>';</script><div class=ad>Buy {LONG}</div><ul><li>x<li>y</ul>"
        f"<section id=comments><p>I think {LONG}</p></section></article><aside>{LONG}</aside><form><label>{LONG}</label></form><footer>&copy; {LONG}</footer>",
        f"A & B\n\n{LONG}\n\nShort.\n\nx\n\ny",
    ),
    "cut off": (f"<body><article><p>{LONG} &am", f"{LONG} &am"),
    "header": (f"<header><h2>Site</h2></header><main><header><h1>Title</h1></header><p>a\n  b&nbsp;c</p></main><header>{LONG}</header>", "Title\n\na b c"),
    "no hints": (f"<div><a>Home</a></div><div><a>News</a></div><div>{LONG} {LONG} {LONG}</div><div>{LONG} {LONG}</div><div><a>Next page</a></div>", f"{LONG} {LONG} {LONG}\n\n{LONG} {LONG}"),
    "open theme class": (f"<article class='post comments-open'><p>{LONG}</p></article>", LONG),
    "open head": (f"<head><title>x</title><body><article><p>{LONG}</p></article>", LONG),
    "links and short lines": ("<article><p><a>all of this links</a><p>six words that follow a link<p><a>more</a><p>one<p><a>x</a></article>", "all of this links\n\nsix words that follow a link\n\nmore\n\none\n\nx"),
    "wrapper named after its parts": (f"<div class='content-sidebar-wrap'><article><p>{LONG}</p><div class=ad>Buy {LONG}</div></article><div class=sidebar><p>{LONG}</p></div></div>", LONG),
    "wrapper named after its layout": (f"<div class='layout has-sidebar'><main><p>{LONG}</p></main><aside>{LONG}</aside></div>", LONG),
    "wrapper with open comments": (f"<div class='single comments-open'><article><p>{LONG}</p></article></div>", LONG),
    "comments as articles": (f"<article><p>{LONG}</p></article><div class='comments-area'><article class='comment-body'><p>I think {LONG}</p></article></div>", LONG),
    "page in one form": (f"<form id=aspnetForm><div class=menu><a>Home</a></div><div><h1>Title</h1><p>{LONG} {LONG}</p><p>{LONG} {LONG}</p></div><div class=footer>&copy; {LONG}</div></form>", f"Title\n\n{LONG} {LONG}\n\n{LONG} {LONG}"),
    "article in one form": (f"<form><nav><a>Home</a></nav><article><p>{LONG}</p></article><aside>{LONG}</aside></form>", LONG),
    "form below the text": (f"<div><p>{LONG} {LONG}</p><p>{LONG} {LONG}</p></div><form><p>Write to us and {LONG}</p></form>", f"{LONG} {LONG}\n\n{LONG} {LONG}"),
    "body named after its subject": (f"<article><h1>Terms</h1><div class='privacy-policy-text'><p>{LONG}</p><p>{LONG}</p></div></article>", f"Terms\n\n{LONG}\n\n{LONG}"),
    "main by role": (f"<div class=menu>{LONG}</div><div role='main' class='page social-news'><h1>News</h1><p>{LONG}</p></div>", f"News\n\n{LONG}"),
    "long notice, short article": (f"<div class='cookie-notice'>{LONG} {LONG}</div><article><p>{LONG}</p></article>", LONG),
    "short lines without hints": ("<div><p>Roses are red tonight</p><p>Violets are blue again</p><p>Sugar is sweet my dear</p><p>And so are you</p></div>", "Roses are red tonight\n\nViolets are blue again\n\nSugar is sweet my dear\n\nAnd so are you"),
    "nothing": ("", ""),
    "null": (None, ""),
    "plain markup": ("<p><!-- a --></p><hr>", ""),
}


@pytest.mark.parametrize("name", CASES)
def test_main_text(tree, name):
    html, want = CASES[name]
    assert main_text(html, tree) == want


def test_all_rows_are_kept(spark):
    rows = [(1, "u", f"<article>{LONG}</article>", "x"), (1, None, None, "x"), (None, "v", "<p>" * 50_000, None)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id or 0, r.n_chars) for r in found) == [(0, 0), (1, 0), (1, len(LONG))]


def test_tree_asks_for_neighbours(tree):
    def asked(node):
        return {node[0]} | asked(node[2]) | asked(node[3]) if isinstance(node, tuple) else set()

    assert asked(tree) & {2, 3, 4, 5, 6}


def test_article_of_every_input_page(spark, mid_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{mid_dir}/pages.parquet").collect()}
    for r in page_texts(spark, mid_dir).collect():
        inner = pages[r.page_id].partition("<article>")[2].partition("</article>")[0]
        blocks = [re.sub(r"<br>", " ", b) for b in re.split(r"</?(?:p|h\d|ul|ol|li|div|table|tr|td|blockquote|pre|section)\b[^>]*>", inner)]
        blocks = [" ".join(unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in blocks]
        assert r.text == "\n\n".join(b for b in blocks if b)
