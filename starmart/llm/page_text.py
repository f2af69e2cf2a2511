"""The main text of web pages: flat text blocks, kept or dropped by a small decision tree.

A page is cut into the blocks of text between its block-level tags.  Each block is described
by its number of words and its share of linked text, by those of the blocks before and after
it, and by what it stands in.  A decision tree that is trained on ``LABELLED_BLOCKS`` tells
the article from menus, adverts, notices, comments and the like.
"""

from __future__ import annotations

import functools
import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The inside of a tag.  Quotes delimit a value only after "=", where a ">" inside them doesn't end the tag; an
#: unclosed quote is an ordinary character.  Nothing is given back once matched, so time grows in line with the page.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|svg|math|iframe|object|textarea|select|title)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s=>/\"']++)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+))")
_NAMING = frozenset(["class", "id", "role"])

CONTAINERS = frozenset("article aside blockquote body center dd details dialog div dl dt fieldset figure footer form"
                       " header main menu nav ol section table tbody td tfoot th thead tr ul".split())
BREAKS = CONTAINERS | frozenset("address figcaption h1 h2 h3 h4 h5 h6 head hr html label legend li option p pre summary".split())
#: Containers beside the article, by tag and by the words of their class, id or role.
SIDE_TAGS = frozenset("aside dialog footer form header menu nav".split())
SIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus"
    " footer form header login masthead menu modal nav navbar navigation newsletter notice popup promo promotion recommended"
    " related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags"
    " toolbar widget".split())
MAIN_TAGS = frozenset(["article", "main"])
MAIN_NAMES = frozenset("article content entry main post story".split())

FEATURES = ("main", "side", "words", "links", "words_before", "links_before", "words_after", "links_after")

#: Pages labelled by hand.  A block is (where it stands, words, linked words, 1 if it is main text):
#: M in a main container, S in one beside it, B in one beside the article inside a main one, - in neither.
LABELLED_BLOCKS = (
    # a news page with marked-up parts
    (("S", 1, 1, 0), ("S", 1, 1, 0), ("S", 2, 2, 0), ("S", 9, 0, 0), ("M", 8, 0, 1), ("M", 64, 2, 1), ("M", 3, 0, 1),
     ("M", 41, 0, 1), ("M", 1, 0, 1), ("M", 120, 9, 1), ("B", 14, 0, 0), ("B", 33, 1, 0), ("S", 30, 0, 0), ("S", 5, 4, 0)),
    # a short note with a long notice and long reader comments
    (("S", 60, 2, 0), ("M", 5, 0, 1), ("M", 7, 0, 1), ("B", 80, 0, 0), ("B", 4, 1, 0), ("S", 45, 0, 0), ("S", 3, 3, 0)),
    # a list of links inside an article
    (("S", 2, 2, 0), ("M", 6, 0, 1), ("M", 25, 0, 1), ("M", 4, 4, 1), ("M", 5, 5, 1), ("M", 30, 3, 1), ("B", 3, 3, 0), ("S", 12, 1, 0)),
    # old pages without any marked-up parts; short unlinked lines stand between their links
    (("-", 1, 1, 0), ("-", 2, 2, 0), ("-", 3, 0, 0), ("-", 1, 1, 0), ("-", 7, 0, 1), ("-", 55, 1, 1), ("-", 90, 0, 1),
     ("-", 12, 0, 1), ("-", 38, 2, 1), ("-", 3, 3, 0), ("-", 2, 0, 0), ("-", 4, 4, 0)),
    (("-", 3, 3, 0), ("-", 4, 3, 0), ("-", 29, 0, 1), ("-", 8, 0, 1), ("-", 47, 3, 1), ("-", 6, 0, 1), ("-", 71, 0, 1),
     ("-", 5, 5, 0), ("-", 4, 0, 0), ("-", 6, 6, 0), ("-", 5, 3, 0)),
    (("-", 2, 2, 0), ("-", 2, 0, 0), ("-", 2, 2, 0), ("-", 33, 0, 1), ("-", 18, 0, 1), ("-", 2, 2, 0), ("-", 4, 0, 0), ("-", 1, 1, 0)),
    # short lines of the text stand between its paragraphs, teasers as long as they are stand between links
    (("-", 2, 2, 0), ("-", 9, 0, 0), ("-", 3, 3, 0), ("-", 11, 0, 0), ("-", 2, 2, 0), ("-", 44, 0, 1), ("-", 3, 0, 1), ("-", 52, 1, 1),
     ("-", 9, 0, 1), ("-", 61, 0, 1), ("-", 2, 0, 1), ("-", 37, 0, 1), ("-", 3, 3, 0), ("-", 10, 0, 0), ("-", 4, 4, 0)),
    (("-", 1, 1, 0), ("-", 12, 0, 0), ("-", 2, 2, 0), ("-", 8, 0, 0), ("-", 1, 1, 0), ("-", 35, 0, 1), ("-", 4, 0, 1), ("-", 48, 2, 1),
     ("-", 1, 0, 1), ("-", 66, 0, 1), ("-", 2, 2, 0), ("-", 7, 0, 0), ("-", 2, 2, 0), ("-", 12, 0, 0), ("-", 3, 3, 0)),
)


def neighbour_features(blocks: list[tuple[bool, bool, int, float]]) -> np.ndarray:
    """``FEATURES`` of each block from its (main, side, words, share of linked text)."""
    own = np.array(blocks, dtype=float).reshape(-1, 4)
    around = np.pad(own[:, 2:], ((1, 1), (0, 0)))
    return np.hstack([own, around[:-2], around[2:]])


def _grow(features: np.ndarray, labels: np.ndarray, depth: int) -> tuple | int:
    """A tree of (feature, threshold, tree up to it, tree above it) by Gini impurity, with labels as leaves."""
    if depth == 0 or labels.min() == labels.max():
        return int(labels.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for column in range(features.shape[1]):
        values = np.unique(features[:, column])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = features[:, column] <= threshold
            impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            best = min(best, (impurity, column, float(threshold)))
    _, column, threshold = best
    low = features[:, column] <= threshold
    if low.all() or not low.any():
        return int(labels.mean() >= 0.5)
    return column, threshold, _grow(features[low], labels[low], depth - 1), _grow(features[~low], labels[~low], depth - 1)


@functools.cache
def block_tree(depth: int = 5) -> tuple | int:
    """The decision tree of ``LABELLED_BLOCKS``."""
    pages = [neighbour_features([(place in "MB", place in "SB", words, linked / words) for place, words, linked, _ in page])
             for page in LABELLED_BLOCKS]
    return _grow(np.vstack(pages), np.array([kept for page in LABELLED_BLOCKS for *_, kept in page]), depth)


def _place(tag: str, attributes: str, main: bool, side: bool) -> tuple[bool, bool]:
    """Whether the inside of a container is main text and beside the main text."""
    names: set[str] = set()
    leading: set[str] = set()
    if "=" in attributes and tag != "body":
        for found in _ATTRIBUTE.finditer(attributes):
            if re.split(r"\W", found[1].lower())[-1] in _NAMING:
                value = (found[2] or found[3] or found[4] or "").lower()
                names.update(re.split(r"[^a-z]+", value))
                leading.update(re.split(r"[^a-z]+", name)[0] for name in value.split())
    if tag in MAIN_TAGS and not side:
        # readers' comments and teasers are articles, too; "has-comments" doesn't make a text one of them
        return True, tag == "article" and bool(leading & SIDE_NAMES)
    beside = bool(names & SIDE_NAMES) or tag in SIDE_TAGS and not (tag == "header" and main)
    return main or bool(names & MAIN_NAMES) and not beside, side or beside


def text_blocks(page: str) -> list[tuple[str, bool, bool, int, float]]:
    """The page's blocks in order: text, in a main container, in one beside it, words, share of linked text."""
    blocks = []
    open_tags: list[tuple[str, bool, bool]] = [("", False, False)]
    parts: list[str] = []
    linked = 0
    in_link = False

    def close() -> None:
        nonlocal parts, linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                _, main, side = open_tags[-1]
                blocks.append((text, main, side, text.count(" ") + 1, min(1.0, linked / len(text))))
        parts, linked = [], 0

    def add(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw) if "&" in raw else raw
        parts.append(text)
        if in_link:
            linked += len(text.strip())

    position = 0
    for found in _MARKUP.finditer(page):
        if found.start() > position:
            add(page[position:found.start()])
        position = found.end()
        if not found[3]:
            continue
        tag = found[3].lower()
        if tag == "a":
            in_link = not found[2]
        elif tag == "br":
            parts.append(" ")
        elif tag in BREAKS:
            close()
            if tag in CONTAINERS:
                if not found[2]:
                    open_tags.append((tag, *_place(tag, found[4], *open_tags[-1][1:])))
                else:
                    for depth in range(len(open_tags) - 1, 0, -1):
                        if open_tags[depth][0] == tag:
                            del open_tags[depth:]
                            break
    if position < len(page):
        add(page[position:])
    close()
    return blocks


def main_text(page: str, tree: tuple | int) -> str:
    """The kept blocks of a page, one on each line."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    kept = []
    for block, features in zip(blocks, neighbour_features([block[1:] for block in blocks]).tolist(), strict=True):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block[0])
    return "\n".join(kept)


def extract_text(page: Column) -> Column:
    """The main text of a column of web pages; empty if a page is null or has none."""
    tree = block_tree()

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: main_text(page, tree))

    return texts(F.coalesce(page, F.lit("")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per page (page_id, url, html): its main text and the text's length in characters.

    Repeated rows give repeated rows and an empty table gives none.
    """
    return (pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))
