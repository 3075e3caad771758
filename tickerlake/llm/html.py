"""Main text of web pages: flat text blocks judged by a small decision tree.

A page is cut into blocks at block-level tags.  Each block is described by its own
word count and link density, those of the blocks before and after it, and the kind
of container it stands in; a decision tree, grown from the labelled table below,
tells article text from everything around it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.markup import tag_pattern

#: Elements whose content is never text.
_RAW = "script|style|noscript|template|textarea|select|svg|iframe|title"
_TAG = tag_pattern(_RAW)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Containers that hold no article text by their tag, and those that may hold none by words in their class, id or role.
_ASIDE_TAGS = frozenset("nav footer aside form button dialog menu".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s\"'=_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookie\w*|consent|notice|alert|popup|modal|newsletter|"
    r"subscribe|signup|sidebar|side|menu|nav\w*|breadcrumbs?|footer|masthead|related|recommend\w*|share|sharing|social|"
    r"comments?|replies|disqus|widget|toolbar|search|login|contentinfo|complementary|navigation)(?=$|[\s\"'_-])",
    re.I,
)
_NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)

PLAIN, ARTICLE, ASIDE, NAMED = 0, 1, 2, 3


class Block(NamedTuple):
    """A run of text between block-level tags; ``linked`` counts its words inside links."""

    text: str
    words: int
    linked: int
    place: int


def blocks(page: str) -> list[Block]:
    """The text blocks of a page, in order, white space squeezed and references decoded."""
    found: list[Block] = []
    text: list[str] = []
    linked = links = 0
    open_tags: list[tuple[str, int]] = []
    place = PLAIN

    def close() -> None:
        nonlocal linked
        words = html.unescape("".join(text)).split()
        if words:
            found.append(Block(" ".join(words), len(words), min(linked, len(words)), place))
        text.clear()
        linked = 0

    at = 0
    for m in _TAG.finditer(page):
        if m.start() > at:
            piece = page[at : m.start()]
            text.append(piece)
            if links:
                linked += len(piece.split())
        at = m.end()
        if not m[3]:
            if m[1]:
                text.append(" ")
            continue
        name = m[3].lower()
        if name == "a":
            links = 0 if m[2] else 1
        if name in _INLINE and not (name == "span" and m[4]):
            continue
        if name != "span":
            close()
        if name in _VOID:
            continue
        if m[2]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if depth is not None:
                if open_tags[depth][1] != place:
                    close()
                place = open_tags[depth][1]
                del open_tags[depth:]
            continue
        open_tags.append((name, place))
        inner = _place(name, m[4], place)
        if inner != place:
            close()
            place = inner
    text.append(page[at:])
    close()
    return found


def _place(name: str, attributes: str, outer: int) -> int:
    if outer == ASIDE or name in _ASIDE_TAGS or name == "header" and outer != ARTICLE:
        return ASIDE
    named = bool(attributes) and name not in ("html", "body", "p") and any(map(_ASIDE_NAMES.search, _NAMED.findall(attributes)))
    # A name is only a hint: a whole page may stand in "has-sidebar".  Each comment under "comments" may be an <article>.
    if name == "main" or name == "article" and not (named and outer == NAMED):
        return ARTICLE
    return NAMED if named else outer


#: Labelled blocks: words and link density of the block, of the one before and of the one after,
#: its place (0 plain, 1 in an article, 2 in a menu, form or the like, 3 under a name that hints at
#: an advert, sidebar or the like); 1 for article text.
LABELLED = [
    ((9, 0.0, 3, 1.0, 60, 0.0, 1), 1), ((60, 0.0, 9, 0.0, 45, 0.1, 1), 1), ((1, 0.0, 80, 0.0, 30, 0.0, 1), 1),
    ((2, 0.0, 14, 0.0, 6, 0.3, 1), 1), ((25, 0.4, 40, 0.0, 70, 0.0, 1), 1), ((3, 1.0, 50, 0.0, 44, 0.0, 1), 1),
    ((140, 0.0, 0, 0.0, 0, 0.0, 1), 1), ((4, 0.0, 0, 0.0, 7, 1.0, 1), 1), ((12, 0.9, 33, 0.0, 2, 0.0, 1), 1),
    ((1, 1.0, 0, 0.0, 1, 1.0, 2), 0), ((1, 1.0, 1, 1.0, 1, 1.0, 2), 0), ((12, 0.0, 1, 1.0, 10, 0.0, 2), 0),
    ((45, 0.0, 60, 0.0, 0, 0.0, 2), 0), ((80, 0.0, 30, 0.0, 25, 0.0, 2), 0), ((9, 0.0, 120, 0.0, 0, 0.0, 2), 0),
    ((3, 0.0, 2, 0.0, 2, 0.0, 2), 0), ((30, 0.5, 3, 1.0, 55, 0.0, 2), 0), ((150, 0.1, 90, 0.0, 70, 0.0, 2), 0),
    ((1, 1.0, 0, 0.0, 1, 1.0, 0), 0), ((2, 1.0, 2, 1.0, 3, 1.0, 0), 0), ((5, 0.8, 4, 1.0, 9, 0.0, 0), 0),
    ((14, 0.7, 60, 0.0, 3, 1.0, 0), 0), ((22, 0.6, 2, 1.0, 2, 1.0, 0), 0), ((4, 0.0, 2, 1.0, 3, 1.0, 0), 0),
    ((6, 0.0, 5, 0.0, 2, 1.0, 0), 0), ((3, 0.0, 1, 1.0, 0, 0.0, 0), 0), ((8, 0.0, 4, 0.0, 0, 0.0, 0), 0),
    ((8, 0.0, 2, 1.0, 70, 0.0, 0), 1), ((5, 0.0, 50, 0.0, 60, 0.0, 0), 1), ((3, 0.0, 35, 0.0, 28, 0.0, 0), 1),
    ((20, 0.0, 8, 0.0, 33, 0.0, 0), 1), ((45, 0.1, 20, 0.0, 5, 0.0, 0), 1), ((90, 0.0, 1, 1.0, 1, 1.0, 0), 1),
    ((30, 0.0, 90, 0.0, 4, 1.0, 0), 1), ((60, 0.2, 3, 0.0, 2, 0.0, 0), 1), ((18, 0.0, 0, 0.0, 0, 0.0, 0), 1),
    ((7, 0.0, 0, 0.0, 25, 0.0, 0), 1), ((24, 0.3, 26, 0.0, 40, 0.0, 0), 1),
    ((1, 1.0, 1, 1.0, 1, 1.0, 3), 0), ((4, 0.0, 90, 0.0, 70, 0.0, 3), 0), ((13, 0.0, 120, 0.0, 80, 0.0, 3), 0),
    ((9, 0.0, 2, 1.0, 60, 0.0, 3), 0), ((20, 0.0, 0, 0.0, 2, 1.0, 3), 0), ((20, 0.0, 45, 0.0, 30, 0.0, 3), 0),
    ((35, 0.8, 5, 0.0, 60, 0.0, 3), 0), ((70, 0.7, 80, 0.0, 3, 1.0, 3), 0), ((140, 0.9, 2, 1.0, 2, 1.0, 3), 0),
    ((32, 0.0, 3, 0.0, 50, 0.0, 3), 1), ((32, 0.1, 70, 0.0, 2, 1.0, 3), 1), ((45, 0.0, 2, 1.0, 2, 1.0, 3), 1),
    ((60, 0.2, 90, 0.0, 40, 0.0, 3), 1), ((90, 0.0, 0, 0.0, 0, 0.0, 3), 1), ((150, 0.1, 12, 0.0, 80, 0.0, 3), 1),
]
#: Blocks of any shape are article text once they stand in an article, but for links beside links: lists of other pages.
LABELLED += [
    ((*shape, ARTICLE), int(shape[1] < 0.8 or max(shape[3], shape[5]) < 0.8)) for (*shape, place), _ in LABELLED if place == PLAIN
]
LABELLED += [
    ((6, 1.0, 7, 1.0, 5, 1.0, ARTICLE), 0), ((9, 1.0, 2, 0.0, 8, 1.0, ARTICLE), 0), ((8, 1.0, 9, 1.0, 60, 0.0, ARTICLE), 0),
    ((5, 1.0, 40, 0.0, 6, 1.0, ARTICLE), 0), ((12, 1.0, 11, 1.0, 0, 0.0, ARTICLE), 0), ((15, 1.0, 14, 1.0, 16, 1.0, ARTICLE), 0),
    ((8, 1.0, 30, 0.0, 45, 0.2, ARTICLE), 1), ((2, 1.0, 1, 0.0, 4, 0.0, ARTICLE), 1), ((40, 0.5, 7, 1.0, 6, 1.0, ARTICLE), 1),
    ((1, 1.0, 1, 0.0, 1, 0.0, ARTICLE), 1), ((1, 1.0, 3, 0.0, 0, 0.0, ARTICLE), 1), ((5, 1.0, 0, 0.0, 90, 0.0, ARTICLE), 1),
    ((60, 1.0, 1, 1.0, 4, 0.0, NAMED), 0), ((45, 1.0, 3, 0.0, 0, 0.0, NAMED), 0), ((50, 1.0, 50, 0.0, 60, 0.0, NAMED), 0),
]


def grow_tree(rows: list[tuple[tuple, int]]):
    """A binary decision tree: the fraction of positive rows, or (feature, bound, at most, above).

    Splits lower the Gini impurity the most; of equal ones the first feature and bound win.
    """
    share = sum(label for _, label in rows) / len(rows)
    best = (share * (1 - share) * len(rows) - 1e-9, None)
    for feature in range(len(rows[0][0])):
        values = sorted({x[feature] for x, _ in rows})
        for low, high in zip(values, values[1:]):
            bound, impurity = (low + high) / 2, 0.0
            for side in ([y for x, y in rows if x[feature] <= bound], [y for x, y in rows if x[feature] > bound]):
                impurity += sum(side) * (1 - sum(side) / len(side))
            if impurity < best[0]:
                best = (impurity, (feature, bound))
    if best[1] is None:
        return share
    feature, bound = best[1]
    return (feature, bound, grow_tree([r for r in rows if r[0][feature] <= bound]), grow_tree([r for r in rows if r[0][feature] > bound]))


@cache
def _tree():
    return grow_tree(LABELLED)


def main_text(page: str | None) -> str:
    """The article text of a page: its blocks in order, joined by one space."""
    around = [Block("", 0, 0, PLAIN), *blocks(page or ""), Block("", 0, 0, PLAIN)]
    kept = []
    for before, block, after in zip(around, around[1:], around[2:]):
        features = [x for b in (block, before, after) for x in (b.words, b.linked / max(b.words, 1))] + [block.place]
        node = _tree()
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node >= 0.5:
            kept.append(block.text)
    return " ".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    Null or empty pages and pages without an article give an empty text.  Rows are
    judged one by one, so repeated rows give repeated results; other columns of the
    input are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [main_text(x) for x in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    found = pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
