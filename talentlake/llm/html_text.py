"""The main text of web pages.

A page becomes a flat row of text blocks.  Each block is described by its word
count and link density, those of its two neighbours, its page's longest block,
and what its enclosing elements say.  A decision tree trained on a small labelled
table tells main text from the rest.

A form, or an element with a telling word in its name, can also be a wrapper
around the page's own text: some servers put every page into one form.  Such a
mark does not count where it holds most of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Hashable
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.common import read_table, slices

# Blocks of made-up pages in page order: main text (1) or not (0), words, share
# of the words in links, enclosing elements with their names.
LABELLED_BLOCKS = """
0 6 1.0 nav.menu
0 9 0.0 div.ad
1 8 0.0 article
1 1 0.0 article
1 60 0.0 article
1 25 0.1 article
1 3 1.0 article
0 12 0.0 article div.ad
1 40 0.0 article
0 30 0.0 article section.comments
0 12 0.2 footer

0 3 0.3 header
0 1 1.0 header nav
0 1 1.0 header nav
0 25 0.1 div.cookie-notice
1 7 0.0 div.content
1 90 0.05 div.content
1 2 0.0 div.content
0 35 0.0 aside.sidebar
0 6 0.0 form
0 50 0.0 div.comments
0 70 0.0 div.comments
0 14 0.5 footer

0 4 1.0 div
0 3 1.0 div
0 5 1.0 div
1 9 0.0 div
1 55 0.0 div
1 80 0.1 div
1 15 0.0 div
1 48 0.0 div
0 6 0.9 div
0 4 1.0 div
0 7 0.0 div

0 2 1.0 td
0 2 1.0 td
0 3 0.8 td
1 30 0.0 td
1 110 0.0 td
1 45 0.02 td
0 12 0.7 td
0 5 0.6 td

0 45 0.0 div.banner
1 11 0.0 main
1 20 0.0 main article
1 4 0.0 main article header
0 40 0.0 main aside
1 33 0.3 main
0 9 0.1 main article footer
0 65 0.0 footer

1 18 0.0 article

1 2 0.0 article

1 4 1.0 article
1 7 0.0 article
1 4 1.0 article
1 6 0.0 article
1 2 1.0 article
1 7 0.0 article

1 12 0.0 div.post
1 3 1.0 div.post
1 6 0.6 div.post

0 40 0.0 article div.ad

0 3 1.0 div.content-sidebar-wrap nav
1 7 0.0 div.content-sidebar-wrap article
1 60 0.0 div.content-sidebar-wrap article
0 30 0.0 div.content-sidebar-wrap article div.ad
0 25 0.1 div.content-sidebar-wrap aside.sidebar

1 50 0.0 div.has-sidebar main
0 30 0.0 div.comments-area article.comment-body

1 40 0.0 div

1 60 0.0 div

1 30 0.0 div

1 1 0.0 article
1 6 1.0 article
1 8 0.5 article
1 7 0.0 article
1 2 1.0 article
1 12 0.9 article
1 6 0.0 article
1 30 0.6 article
1 5 1.0 article
1 7 0.0 article
1 1 1.0 article

0 4 1.0 div
1 6 0.0 div
1 60 0.0 div
1 3 0.0 div
1 75 0.0 div
1 2 0.0 div
1 50 0.0 div
0 5 0.9 div

0 2 1.0 div
0 1 1.0 div
1 5 0.0 div
1 7 0.0 div
1 6 0.0 div
1 8 0.0 div
1 4 0.0 div
0 2 1.0 div

1 4 0.0 p
1 6 0.0 p
1 3 0.0 p

0 2 0.0 div
0 5 0.0 div
0 3 0.0 div
0 7 0.2 div
0 6 0.0 div
1 10 0.0 div
1 70 0.0 div
1 35 0.0 div
0 4 0.0 div
0 6 0.0 div
0 3 0.0 div
"""

# Names (class, id, role) of elements around text that is not the page's own.
OTHER_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog discussion disqus gdpr login menu modal nav navbar navigation newsletter notice notices notification "
    "pagination popup privacy promo promotion related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription teaser toolbar widget".split()
)
# Parts of a page that hold articles of their own.
LISTING_NAMES = set("comment comments discussion disqus promo promotion related replies respond sponsor sponsored teaser widget".split())
# Beside one of these, a name says what a page has, as in has-sidebar or comments-open.
STATE_NAMES = set("closed has no open with without".split())
# Why text is not the page's own: a part of a name or a form, a whole name, or the element itself.
BY_PART, BY_NAME, BY_ELEMENT = 1, 2, 3
MAIN_NAMES = set("article content entry main post story".split())
OTHER_TAGS = set("aside dialog footer menu nav".split())
EDGE_NAMES = set("footer header masthead".split())
SILENT_TAGS = set("button canvas head iframe noscript object option script select style svg template textarea title".split())
BLOCK_TAGS = OTHER_TAGS | {"form"} | set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html "
    "legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
# What ends an open element of this kind when another begins, up to the given parents.
CLOSES = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}


# Enclosing elements that say text is not the page's own: how surely, which element,
# and whether it lies in the main part.
Marks = tuple[tuple[int, Hashable, bool], ...]


class Blocks(HTMLParser):
    """Collects a page's text blocks: text, words, words in links, main, marks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool, Marks]] = []
        self.open: list[tuple[str, bool, Marks]] = []
        self.elements = 0
        self.text: list[str] = []
        self.link_words = self.link = 0
        self.silent: str | None = None
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            main, marks = self.open[-1][1:] if self.open else (False, ())
            self.blocks.append((" ".join(words), len(words), min(self.link_words, len(words)), main, marks))
        self.text, self.link_words = [], 0

    def close_from(self, place: int) -> None:
        self.end_block()
        del self.open[place:]

    def handle_starttag(self, tag, attrs):
        if self.silent:
            # The first block ends a head that was left open.
            if self.silent != "head" or tag not in BLOCK_TAGS:
                return
            self.silent = None
        if tag in SILENT_TAGS:
            self.silent = tag
        elif tag == "a":
            self.link = 1
        elif tag == "br":
            self.text.append(" ")
        elif tag in BLOCK_TAGS:
            self.end_block()
            self.link = 0
            if self.open and self.open[-1][0] == "p":
                self.open.pop()
            kinds, parents = CLOSES.get(tag, ("", ""))
            for i in range(len(self.open) - 1, -1, -1) if kinds else ():
                if self.open[i][0] in parents.split():
                    break
                if self.open[i][0] in kinds.split():
                    del self.open[i:]
                    break
            if tag not in VOID_TAGS:
                main, marks = self.open[-1][1:] if self.open else (False, ())
                self.elements += 1
                self.open.append((tag, *enclosed(tag, attrs, main, marks, self.elements)))

    def handle_startendtag(self, tag, attrs):
        # A slash does not close an HTML element, but no text belongs to a silent one.
        if tag not in SILENT_TAGS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.silent:
            if tag == self.silent:
                self.silent = None
        elif tag == "a":
            self.link = 0
        elif tag in BLOCK_TAGS:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    return self.close_from(i)
            self.end_block()

    def handle_data(self, data):
        if not self.silent:
            self.text.append(data)
            if self.link:
                self.link_words += len(data.split())


def other_by_name(name: str, others: set[str]) -> int:
    """How surely a class, id or role is that of text which is not the page's own."""
    words = set(re.split(r"[^a-z]+", name))
    if not words & others:
        return 0
    return BY_NAME if name in others or words & LISTING_NAMES and not words & STATE_NAMES else BY_PART


def enclosed(tag: str, attrs: list[tuple[str, str | None]], main: bool, marks: Marks, element: Hashable) -> tuple[bool, Marks]:
    """Whether text in this element belongs to the main part, and its marks."""
    if tag in ("html", "body"):
        return main, marks
    roles = {v.lower() for k, v in attrs if k == "role" and v}
    if tag in ("main", "article") or roles & {"main", "article"}:
        # Themes name a wrapper after all that it holds, as in content-sidebar-wrap.
        weak = BY_PART if tag == "article" or "article" in roles else BY_NAME
        # Themes name an article after what may follow it, as in comments-open.
        whole = {n for k, v in attrs if k in ("class", "id") and v for n in v.lower().split()}
        own = ((BY_NAME, element, main),) if whole & OTHER_NAMES else ()
        return True, tuple(m for m in marks if m[0] > weak) + own
    names = {n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()}
    others = OTHER_NAMES if main else OTHER_NAMES | EDGE_NAMES
    level = max((other_by_name(n, others) for n in names), default=0)
    if tag == "form":
        level = max(level, BY_PART)
    if tag in OTHER_TAGS or tag == "header" and not main or any(k == "hidden" for k, _ in attrs):
        level = BY_ELEMENT
    holds_main = any(MAIN_NAMES & set(re.split(r"[^a-z]+", n)) for n in names)
    return main or holds_main, marks + ((level, element, main),) if level else marks


def wrappers(blocks: list[tuple[int, float, bool, Marks]]) -> set[Hashable]:
    """Elements marked by a part of their name, or as forms, that hold most of
    the page's words.  Outside the main part they must hold all main text too."""
    open_to_doubt = [b for b in blocks if all(level == BY_PART for level, _, _ in b[3])]
    inside, main_inside = Counter(), Counter()
    for words, _, main, marks in open_to_doubt:
        for _, element, _ in marks:
            inside[element] += words
            main_inside[element] += words * main
    words, main_words = sum(b[0] for b in open_to_doubt), sum(b[0] * b[2] for b in open_to_doubt)
    marks = {m for b in open_to_doubt for m in b[3]}
    return {e for _, e, in_main in marks if 2 * inside[e] > words and (in_main or main_inside[e] == main_words)}


def features(blocks: list[tuple[int, float, bool, Marks]]) -> np.ndarray:
    """A row per block: words and link density of it, of the block before and of
    the block after, their sum of words, whether it lies in the main part, whether
    a mark counts, and the words of the longest block without one."""
    own = np.array([b[:2] for b in blocks], float).reshape(-1, 2)
    around = np.pad(own, ((1, 1), (0, 0)))
    void = wrappers(blocks)
    flags = np.array([(b[2], any(element not in void for _, element, _ in b[3])) for b in blocks], float).reshape(-1, 2)
    longest = np.full((len(own), 1), np.max(own[:, 0] * (1 - flags[:, 1]), initial=0))
    return np.hstack([own, around[:-2], around[2:], around[:-2, :1] + own[:, :1] + around[2:, :1], flags, longest])


def labelled_rows() -> tuple[np.ndarray, np.ndarray]:
    rows, labels = [], []
    for page in LABELLED_BLOCKS.strip().split("\n\n"):
        blocks = []
        for line in page.splitlines():
            label, words, links, *path = line.split()
            main, marks = False, ()
            for depth, element in enumerate(path, 1):
                tag, _, name = element.partition(".")
                main, marks = enclosed(tag, [("class", name)], main, marks, tuple(path[:depth]))
            blocks.append((int(words), float(links), main, marks))
            labels.append(int(label))
        rows.append(features(blocks))
    return np.vstack(rows), np.array(labels)


def train_tree(spark: SparkSession) -> tuple:
    """The tree as nested (feature, threshold, left, right) with 0 or 1 as leaves."""
    rows, labels = labelled_rows()
    table = spark.createDataFrame([(float(y), Vectors.dense(x)) for x, y in zip(rows.tolist(), labels.tolist())], ["label", "features"])
    model = DecisionTreeClassifier(maxDepth=6, maxBins=64, seed=1).fit(table.coalesce(1))

    def read(node):
        if node.subtreeDepth() == 0:
            return int(node.prediction())
        return node.split().featureIndex(), node.split().threshold(), read(node.leftChild()), read(node.rightChild())

    return read(model._java_obj.rootNode())


def decide(tree, row: np.ndarray) -> int:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def main_text(html: str | None, tree: tuple) -> str:
    found = Blocks(html or "").blocks
    rows = features([(words, links / words, main, marks) for _, words, links, main, marks in found])
    return "\n\n".join(block[0] for block, row in zip(found, rows) if decide(tree, row))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page: its main
    blocks in page order, with single spaces inside a block and an empty line
    between blocks.  A null or empty page, or one without main text, gives an
    empty text."""
    tree = train_tree(pages.sparkSession)

    def extract(batches):
        for batch in slices(batches):
            texts = pa.array([main_text(html, tree) for html in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    found = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(read_table(spark, input_dir, "pages"))
