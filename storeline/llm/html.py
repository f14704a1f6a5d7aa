"""Main text of web pages: flat text blocks classified by a small decision tree.

A page is cut into flat blocks of text at every tag that is not inline.  A
block is described by its number of words and its link density, those of the
blocks before and after it, and whether it stands in an article or in a part
that its page names as something else (a menu, an advert, comments).  A decision
tree trained on the labelled blocks of :mod:`storeline.llm.html_examples`
decides which blocks are main text.  Where a page names no parts, a short block
counts by its neighbours: a heading stands before prose, a menu item among links.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.html_examples import EXAMPLE_PAGES
from storeline.llm.tables import read_corpus

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
                      |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)
                       (?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))""", re.S | re.X)
_MARK = re.compile(r"""(?i)(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")

# Text of these elements is never shown as part of a page.
HIDDEN = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "select", "head"}
_RAW = HIDDEN - {"head"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr", "img"}
CONTAINERS = {"article", "aside", "body", "button", "dialog", "div", "fieldset", "footer", "form", "header", "main",
              "menu", "nav", "ol", "section", "table", "ul"}
MAIN = {"article", "main"}
OTHER = {"aside", "button", "dialog", "fieldset", "footer", "form", "menu", "nav"}
# Names of parts beside the main text, in a class, id or role; a header inside an article belongs to it.
OTHER_NAMES = {"ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "contentinfo", "cookie", "cookies", "disclaimer", "disqus", "footer", "login", "menu", "modal", "nav",
               "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "search", "share",
               "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "subscription", "toolbar"}
HEADER_NAMES = {"header", "masthead"}
# What may follow such a name ("comment-list"), and words before it that say a page has no such part, or has it elsewhere.
LAYOUT_WORDS = {"area", "bar", "block", "body", "bottom", "box", "container", "content", "form", "inner", "item", "items", "left",
                "link", "links", "list", "main", "panel", "right", "section", "slot", "text", "thread", "top", "unit", "widget",
                "wrap", "wrapper"}
ABSENT_WORDS = {"after", "before", "has", "hide", "no", "non", "not", "with", "without"}
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")

Block = tuple[str, int, float, int, int]


@lru_cache(maxsize=4096)
def names_other_part(name: str, in_main: bool) -> bool:
    """Whether a class, id or role names a part beside the main text, as "cookie-notice" does but "no-sidebar" doesn't."""
    words = [w for w in re.split(r"[\W_]+", _CAMEL.sub("-", name).lower()) if w]
    other = OTHER_NAMES if in_main else OTHER_NAMES | HEADER_NAMES
    while len(words) > 1 and words[-1] in LAYOUT_WORDS:
        words.pop()
    return bool(words) and words[-1] in other and not ABSENT_WORDS.intersection(words)


def _kind(name: str, attributes: str, in_main: bool) -> int:
    """1 for a container of main text, -1 for one beside it, else 0."""
    if name in MAIN or name == "body":
        return int(name in MAIN)
    if name in OTHER or name == "header" and not in_main:
        return -1
    marks = " ".join(a or b or c for a, b, c in _MARK.findall(attributes)).split()
    return -any(names_other_part(mark, in_main) for mark in marks)


def text_blocks(page: str | None) -> list[Block]:
    """(text, words, link density, in an article, in a part beside it) of each block, in page order.

    Character references are decoded and white space is one space.  Unclosed and
    cut tags end where the page does.
    """
    page = page or ""
    blocks: list[Block] = []
    open_parts: list[tuple[str, int]] = []
    still_open, kinds = Counter(), Counter()
    texts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            blocks.append((text, text.count(" ") + 1, min(1.0, linked / len(text)), int(kinds[1] > 0), int(kinds[-1] > 0)))
        texts.clear()
        linked = 0

    while at < len(page):
        tag = _TAG.search(page, at)
        if tag is None or tag.start() > at:
            text = page[at:tag.start() if tag else len(page)]
            texts.append(text)
            linked += len(" ".join(text.split())) if in_link else 0
        if tag is None:
            break
        at = tag.end()
        if tag["name"] is None:
            continue
        name, closes = tag["name"].lower(), bool(tag["end"])
        if name == "a":
            in_link = not closes
        if name == "br":
            texts.append(" ")
        elif name not in INLINE:
            close_block()
        if name in _RAW and not closes:
            end = re.compile(rf"</{name}(?![\w-])[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in CONTAINERS and closes:
            closed = None
            while still_open[name] and closed != name:
                closed, kind = open_parts.pop()
                still_open[closed] -= 1
                kinds[kind] -= 1
        elif name in CONTAINERS:
            in_link = False
            kind = _kind(name, tag["attributes"], kinds[1] > 0)
            open_parts.append((name, kind))
            still_open[name] += 1
            kinds[kind] += 1
    close_block()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block: words and link density of it and its neighbours, in an article, in a part beside it."""
    own = np.array([b[1:3] for b in blocks], dtype=float).reshape(-1, 2)
    around = np.vstack((np.zeros((1, 2)), own, np.zeros((1, 2))))
    place = np.array([b[3:5] for b in blocks], dtype=float).reshape(-1, 2)
    return np.hstack((own, around[:-2], around[2:], place))


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | float:
    """A decision tree by Gini impurity: (column, threshold, tree up to it, tree above it), or a share of label 1."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for cut in (values[:-1] + values[1:]) / 2:
            low = rows[:, column] <= cut
            p, q = labels[low].mean(), labels[~low].mean()
            impurity = low.sum() * p * (1 - p) + (~low).sum() * q * (1 - q)
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, float(cut)
    if best is None:
        return share
    low = rows[:, best[1]] <= best[2]
    return best[1], best[2], grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


def tree_shares(tree: tuple | float, rows: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree)
    low = rows[:, tree[0]] <= tree[1]
    out = np.empty(len(rows))
    out[low], out[~low] = tree_shares(tree[2], rows[low]), tree_shares(tree[3], rows[~low])
    return out


def labelled_blocks(page: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks of an example page, each of which begins with its label as a word of its own."""
    blocks = text_blocks(page)
    return (block_features([(text[2:], words - 1, *rest) for text, words, *rest in blocks]),
            np.array([text.startswith("+") for text, *_ in blocks], dtype=float))


@lru_cache(maxsize=1)
def trained_tree() -> tuple | float:
    rows, labels = zip(*map(labelled_blocks, EXAMPLE_PAGES))
    return grow_tree(np.vstack(rows), np.concatenate(labels))


def main_text(page: str | None, tree: tuple | float) -> str:
    """The page's blocks of main text, joined by one space; empty if there are none."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    keep = tree_shares(tree, block_features(blocks)) > 0.5
    return " ".join(b[0] for b, k in zip(blocks, keep) if k)


def extracted(page: Column) -> Column:
    """:func:`main_text` of a column."""
    tree = trained_tree()

    @F.arrow_udf("string")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(p.as_py(), tree) for p in pages], pa.string())
    return of(page)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text.  Repeated rows are extracted one by one.
    """
    return (pages.select("page_id", "url", extracted(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def html_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_corpus(spark, sf_dir, "pages"))
