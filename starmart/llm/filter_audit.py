"""How document filters overlap: what each removes at every place in every order of the filters.

Four filters look at one text: A finds texts under 50 words, B texts that repeat their words,
C texts in capitals and D texts with symbols.  The fifth, E, finds copies with the help of
compressed tries, which hold whole texts and at each text's end the smallest id that has it:

1. Every task inserts its own texts into a trie, so a text leaves a task once, however often it
   occurs there.
2. The texts are dealt out by ranges of their beginnings.  Spark samples the boundaries, and
   where many texts begin alike a boundary uses a longer prefix, up to the text's hash.
3. Each range's trie gives the document that holds a text first.  All others are copies.

A document's failures are a mask of five bits.  The masks are counted per part of the corpus, and
all orders are read off these counts, at most 32 for each part.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
MIN_WORDS = 50
TRIE_BYTES = 64 << 20
_SPACE = r"[ \t-\r]+"
_SYMBOLS = "[#$%&*|]"
_TERMINALS = "text binary, text_hash bigint, doc_id bigint"


class RadixTrie:
    """Whole texts in a compressed trie; ``least`` maps each text's last node to its smallest id."""

    def __init__(self):
        self.root = [b"", {}, None]  # label, children by first byte, the terminal's value
        self.bytes = 0

    def insert(self, text: bytes, value: tuple) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
                self.bytes += len(text) - at + 200
            elif not text.startswith(child[0], at):
                child = node[1][text[at]] = self._split(child, text, at)
            node, at = child, at + len(child[0])
        node[2] = value if node[2] is None else min(node[2], value)

    @staticmethod
    def _split(node: list, text: bytes, at: int) -> list:
        """Cut ``node`` where its label and the text part, and return the upper half."""
        label, same, other = node[0], 1, len(node[0])
        while other - same > 1:
            middle = (same + other) // 2
            same, other = (middle, other) if text.startswith(label[:middle], at) else (same, middle)
        node[0] = label[same:]
        return [label[:same], {label[same]: node}, None]

    def terminals(self) -> Iterator[tuple[bytes, tuple]]:
        """Every text with its smallest value."""
        todo = [(b"", self.root)]
        while todo:
            before, (label, children, value) = todo.pop()
            text = before + label
            if value is not None:
                yield text, value
            todo += [(text, child) for child in children.values()]


def _least_ids(texts: DataFrame) -> DataFrame:
    """One row of each text in a task, that of the smallest id; equal texts must be neighbours or few.

    A trie that has grown large is emptied before the next new text, so memory stays bounded.
    """

    def rows(trie: RadixTrie) -> Iterator[pa.RecordBatch]:
        batch, size = [], 0
        for text, (doc_id, text_hash) in trie.terminals():
            batch.append((text, text_hash, doc_id))
            size += len(text)
            if size > 1 << 22:
                yield _batch(batch)
                batch, size = [], 0
        if batch:
            yield _batch(batch)

    def _batch(found: list) -> pa.RecordBatch:
        text, text_hash, doc_id = zip(*found, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(text, pa.binary()), pa.array(text_hash, pa.int64()), pa.array(doc_id, pa.int64())],
            ["text", "text_hash", "doc_id"])

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last = RadixTrie(), None
        for batch in batches:
            for text, text_hash, doc_id in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if trie.bytes > TRIE_BYTES and text != last:
                    yield from rows(trie)
                    trie = RadixTrie()
                trie.insert(text, (doc_id, text_hash))
                last = text
        yield from rows(trie)

    return texts.mapInArrow(insert, _TERMINALS)


def first_holders(docs: DataFrame) -> DataFrame:
    """For each distinct text the smallest doc_id that has it: (doc_id, text_hash).

    ``docs`` has doc_id, text (neither null) and text_hash.
    """
    part = lambda start, length: F.substring("text", start, length)
    texts = _least_ids(docs.select(F.col("text").cast("binary").alias("text"), "text_hash", "doc_id"))
    ranged = texts.repartitionByRange(part(1, 8), part(9, 56), part(65, 448), "text_hash").sortWithinPartitions("text")
    return _least_ids(ranged).select("doc_id", "text_hash")


def failure_mask(text: Column) -> Column:
    """The filters A to D that a text fails, as bits 1, 2, 4 and 8."""
    words = F.array_remove(F.split(text, _SPACE), "")
    count, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [count < MIN_WORDS, 100 * distinct < 65 * count, 100 * capitals.cast("bigint") > 5 * F.length(text), text.rlike(_SYMBOLS)]
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def _steps() -> Column:
    """All orders of the filters, as an array with an element for each step of each order."""
    steps = [{"filter_order": "".join(order), "step": i + 1, "bit": 1 << FILTERS.index(letter),
              "before": sum(1 << FILTERS.index(x) for x in order[:i])}
             for order in permutations(FILTERS) for i, letter in enumerate(order)]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, bit: int, before: int>>")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each source of the documents (``part``), order of the filters and step, what the filter does there.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic.  A null text is
    empty, a null source is the part ''.  A document without an id is no copy and makes none.
    Of rows with equal ids and texts none is a copy of the other.  If an id has several labels,
    it is good or toxic when one of them says so.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.coalesce("source", F.lit("")).alias("part"), F.xxhash64(text).alias("text_hash"))
    firsts = first_holders(docs.where("doc_id IS NOT NULL")).withColumn("_first", F.lit(True))
    labels = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    masks = docs.select("doc_id", "text_hash", "part", failure_mask(F.col("text")).alias("mask"))
    copy = F.col("doc_id").isNotNull() & F.col("_first").isNull()
    counts = (masks.join(firsts, ["doc_id", "text_hash"], "left").join(labels, "doc_id", "left")
              .groupBy("part", (F.col("mask") + F.when(copy, 16).otherwise(0)).alias("mask"))
              .agg(F.count(F.lit(1)).alias("docs"), F.sum(F.coalesce("good", F.lit(0))).alias("good"),
                   F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic")))
    mask, bit, before = F.col("mask"), F.col("bit"), F.col("before")
    fails, gone = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(before) != 0
    total = lambda which, what="docs": F.sum(F.when(which, F.col(what)).otherwise(0)).cast("bigint")
    steps = counts.select("*", F.inline(_steps())).groupBy("part", "filter_order", "step", "bit").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(mask == bit).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"))
    # a window holds the 120 orders of one filter and part
    by_filter = F.sum("removed").over(Window.partitionBy("part", "bit"))
    return steps.withColumn("shapley", by_filter).drop("bit")
