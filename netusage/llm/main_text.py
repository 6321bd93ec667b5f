"""Main text of web pages from flat text blocks.

A page becomes a flat list of text blocks.  A decision tree, trained on a small
labelled table, tells text from page furniture by a block's word count and link
density, those of its neighbours, and the part of the page it stands in.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netusage.llm.common import to_batches

HIDDEN = "script style noscript template textarea svg iframe title".split()
CLOSED = {x: re.compile(rf"</{x}\s*>", re.IGNORECASE) for x in "select button object audio video canvas".split()}
"""Elements whose content is hidden only up to a closing tag; without one, just the tag goes."""
ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>]){ATTRIBUTES}(?<=/)>|<({'|'.join(HIDDEN)})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
FURNITURE = frozenset("nav footer aside form dialog menu head".split())
TEXT = frozenset(("article", "main"))
PAGE = frozenset(("html", "body"))
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer gdpr menu nav navbar navigation newsletter notice popup promo promotion related replies"
    " share sharing sidebar social sponsor sponsored subscribe widget".split()
)
"""Words that name page furniture in class, id and role attributes."""
PLAIN_NAMES = frozenset(
    "area article bar block bottom box container content entry footer global header inner item left links list main"
    " outer page post posts primary right secondary section site top wrap wrapper".split()
)
"""Words that may stand beside these in one name, as in "site-footer"; "has-sidebar" names no sidebar."""

LABELLED = (
    # One page a line; a block is its part of the page, words, linked words and whether it is text.
    "furniture 1 1 0, furniture 2 2 0, furniture 1 1 0, article 9 0 1, article 64 2 1, article 1 0 1, article 38 0 1, furniture 14 0 0",
    "furniture 12 0 0, article 6 0 1, article 17 0 1, article 2 0 1, article 3 3 1, furniture 9 1 0, article 51 4 1, furniture 30 2 0",
    "furniture 40 0 0, article 5 0 1, furniture 60 0 0, furniture 25 0 0, article 1 0 1, furniture 3 0 0",
    "article 44 0 1", "article 3 0 1", "article 8 0 1, article 90 3 1, article 2 0 1", "article 1 1 1, article 30 0 1",
    "other 1 1 0, other 2 2 0, other 1 1 0, other 7 0 1, other 55 1 1, other 80 3 1, other 24 0 1, other 3 3 0, other 4 4 0",
    "other 3 3 0, other 4 2 0, other 33 0 1, other 12 0 1, other 47 5 1, other 9 8 0, other 6 6 0, other 5 0 1",
    "other 2 2 0, other 2 2 0, other 90 2 1, other 6 0 1, other 70 0 1, other 16 14 0, other 3 3 0",
    "other 60 0 1", "other 12 0 1", "other 5 0 1, other 40 1 1, other 2 0 1, other 75 0 1", "other 2 0 1, other 90 0 1, other 6 5 0",
    "other 1 1 0, other 1 1 0, other 4 0 1, other 66 2 1", "other 1 0 0, other 2 2 0, other 1 0 0, other 3 3 0, other 58 0 1, other 2 0 0, other 1 1 0",
)
PARTS = ("other", "article", "furniture")


def features(blocks: list[tuple[int, int, int]]) -> np.ndarray:
    """Part of the page, words and link density of each block, then the words and density of its neighbours; -1 for none."""
    table = np.array([(part, words, linked / max(words, 1)) for part, words, linked in blocks], float).reshape(-1, 3)
    around = np.pad(table, ((1, 1), (0, 0)), constant_values=-1)[:, 1:]
    return np.concatenate([table, around[:-2], around[2:]], axis=1)


def grow(x: np.ndarray, y: np.ndarray, depth: int = 5) -> tuple | int:
    """A tree (column, limit, below, above) that splits by Gini impurity; a leaf is 0 or 1."""
    if depth == 0 or len(set(y.tolist())) < 2:
        return int(y.mean() >= 0.5)
    impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
    values = [np.unique(column) for column in x.T]
    splits = [(c, middle) for c, v in enumerate(values) for middle in ((v[:-1] + v[1:]) / 2).tolist()]
    if not splits:
        return int(y.mean() >= 0.5)
    column, limit = min(splits, key=lambda s: impurity(y[x[:, s[0]] < s[1]]) + impurity(y[x[:, s[0]] >= s[1]]))
    low = x[:, column] < limit
    return column, limit, grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)


@functools.cache
def trained() -> tuple:
    """The tree for ``LABELLED``."""
    x, y = [], []
    for page in LABELLED:
        rows = [b.split() for b in page.split(", ")]
        x.append(features([(PARTS.index(part), int(words), int(linked)) for part, words, linked, _ in rows]))
        y += [int(r[3]) for r in rows]
    return grow(np.concatenate(x), np.array(y))


def is_text(tree: tuple | int, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        column, limit, below, above = tree
        tree = below if row[column] < limit else above
    return bool(tree)


def is_furniture(name: str) -> bool:
    """Whether a class, id or role names page furniture as a whole, not just in one of its words."""
    words = set(re.split(r"[^a-z]+", name)) - {""}
    return bool(words & FURNITURE_NAMES) and words <= FURNITURE_NAMES | PLAIN_NAMES


def part_of(tag: str, attributes: str, outer: int) -> int:
    """The part of the page (index in ``PARTS``) that an element opens inside ``outer``.

    The page itself and its outermost article are never furniture, whatever their names.
    """
    if outer == 2 or tag in FURNITURE:
        return 2
    if tag in PAGE or (tag in TEXT and outer == 0):
        return 1 if tag in TEXT else outer
    names = {name for m in NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split()}
    if any(map(is_furniture, names)) or (tag == "header" and outer != 1):
        return 2
    return 1 if tag in TEXT or "main" in names else outer


def text_blocks(page: str) -> Iterator[tuple[int, str, int]]:
    """Part of the page, text and linked words of each block, in page order."""
    open_tags: list[tuple[str, int]] = []
    held, linked, part, links, end = [], 0, 0, 0, 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            held.append(text := html.unescape(text))
            linked += len(text.split()) if links else 0

    never_closed = set()
    while m := TAG.search(page, end):
        add(page[end : m.start()])
        end = m.end()
        closing, tag = m[2], (m[3] or "").lower()
        if tag in CLOSED and not closing and tag not in never_closed:
            if close := CLOSED[tag].search(page, end):
                end = close.end()
            else:
                never_closed.add(tag)
        if tag == "a":
            links = not closing
        if not tag or tag in INLINE or tag in CLOSED:
            continue
        if text := " ".join("".join(held).split()):
            yield part, text, linked
        held, linked, links = [], 0, links and tag == "br"
        if closing:
            if any(t == tag for t, _ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if open_tags and open_tags[-1][0] == "p":
                open_tags.pop()
            if tag == "body":
                open_tags.clear()
            open_tags.append((tag, part_of(tag, m[4], open_tags[-1][1] if open_tags else 0)))
        part = open_tags[-1][1] if open_tags else 0
    add(page[end:])
    if text := " ".join("".join(held).split()):
        yield part, text, linked


def extract(page: str) -> str:
    """The page's main text, its blocks joined by a space."""
    blocks = list(text_blocks(page))
    rows = features([(part, text.count(" ") + 1, linked) for part, text, linked in blocks])
    return " ".join(text for (_, text, _), row in zip(blocks, rows, strict=True) if is_text(trained(), row))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages`` (page_id, url, html).

    Character references are decoded and white space in a block is one space.
    Null or empty html, and pages without text, give an empty text; broken markup
    is read as far as it goes.  Rows are independent, so repeated ones agree.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ((b[c] for c in ("page_id", "url", "html")) for b in batches)
        rows = ((i.as_py(), u.as_py(), extract(h.as_py() or "")) for c in columns for i, u, h in zip(*c, strict=True))
        yield from to_batches(rows, schema)

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(read, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
