"""Passages that occur more than once in a collection of texts, cut out to the byte.

A string of ``length`` bytes (here: string) is repeated if it also starts elsewhere.  The longest
previous factor of a place is the longest match of its text with text that starts earlier; it
follows from the nearest smaller places before and after it in suffix order.  A suffix order of
all bytes of a large collection is out of reach, so only places that can match are ordered:

1. In every string, the gram with the smallest hash is its anchor.  Equal strings have their
   anchors at the same place.  Neighbouring strings with one anchor form a context.
2. Contexts whose anchor's gram occurs once are unique and leave.  If a whole context occurs
   more than once, all its strings are repeated.
3. Different contexts of one anchor meet with their bytes.  Their strings are brought into suffix
   order, and the longest previous factors tell which of them are repeated.  Where thousands
   of contexts share an anchor, they meet in small groups that share nearly a whole string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.word_hashes import mix
from starmart.operators.materialize import materialize

LENGTH, GRAM = 400, 100
PIECE = 1 << 20
_PLACE_BITS = 22
#: An anchor that occurs more often has its contexts cut into ``NARROW`` strings each.
COMMON, NARROW = 2000, 16
_DOC = ["id", "text_key"]
_CONTEXTS = "id bigint, text_key bigint, anchor bigint, content bigint, start bigint, strings bigint, anchor_at bigint"
_SPANS = "id bigint, text_key bigint, start bigint, end bigint"
_STRINGS = "part bigint, id bigint, text_key bigint, start bigint, bytes binary"


class Sampler:
    """Finds anchors: in every string of ``length`` bytes, the gram with the smallest hash.

    Equal strings have their anchors at the same place, so strings need comparing only with
    strings around equal anchors.
    """

    def __init__(self, length: int, gram: int):
        self.length, self.gram = length, gram
        size, base = 2 * PIECE + length, 0x9E3779B97F4A7C15
        self.up = self._powers(base, size)
        self.down = self._powers(pow(base, -1, 1 << 64), size)

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        return np.multiply.accumulate(powers)

    def __call__(self, flat: np.ndarray, valid: np.ndarray) -> np.ndarray:
        """Contexts in ``flat``: rows of anchor hash, content hash, first string, number of strings, anchor.

        ``valid`` tells at which bytes a string may start.  A context is a row of neighbouring
        strings with one anchor.
        """
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((flat + np.uint64(1)) * self.up[:len(flat)])])
        grams = mix((sums[self.gram:] - sums[:-self.gram]) * self.down[:len(flat) - self.gram + 1])
        places = np.arange(len(grams), dtype=np.uint64)
        low = (np.uint64(1) << np.uint64(_PLACE_BITS)) - np.uint64(1)
        least = self._sliding_minimum(grams & ~low | places, self.length - self.gram + 1)
        anchor = (least & low).astype(np.int64)
        at = np.flatnonzero(valid[:len(anchor)])
        new = np.append(True, (np.diff(at) > 1) | (np.diff(anchor[at]) != 0))[:len(at)]
        first = at[new]
        count = np.diff(np.append(np.flatnonzero(new), len(at)))
        anchor = anchor[first]
        end = first + count - 1 + self.length
        content = mix(mix((sums[end] - sums[first]) * self.down[first]) + ((anchor - first) * 1024 + count).astype(np.uint64))
        return np.stack([grams[anchor].view(np.int64), content.view(np.int64), first, count, anchor], axis=1)

    @staticmethod
    def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
        """The smallest of every ``width`` neighbours, from minima that run through blocks in both directions."""
        whole = -(-len(values) // width) * width
        blocks = np.append(values, np.full(whole - len(values), np.iinfo(np.uint64).max, dtype=np.uint64)).reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        return np.minimum(back[:len(values) - width + 1], ahead[width - 1:len(values)])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batch(columns: Iterable, schema: str) -> pa.RecordBatch:
    names, types = zip(*(column.split(" ") for column in schema.split(", ")), strict=True)
    columns = list(columns) or [[]] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if t == "binary" else pa.int64()) for c, t in zip(columns, types, strict=True)], list(names))


def _contexts(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """The contexts of all texts.  Very long texts are read in pieces that overlap by a string."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, bytes]]:
        for doc, key, text in _rows(batches):
            for start in range(0, len(text) - length + 1, PIECE):
                yield doc, key, start, text[start:start + PIECE + length - 1]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, held, size = Sampler(length, gram), [], 0

        def contexts() -> pa.RecordBatch:
            doc, key, offset, parts = zip(*held, strict=True)
            starts = np.cumsum([0, *map(len, parts)])
            valid = np.ones(starts[-1], dtype=bool)
            for end in starts[1:].tolist():
                valid[end - length + 1:end] = False
            anchor, content, first, strings, at = sampler(np.frombuffer(b"".join(parts), dtype=np.uint8), valid).T
            part = np.searchsorted(starts, first, side="right") - 1
            shift = np.array(offset)[part] - starts[part]
            return _batch([np.array(doc)[part], np.array(key)[part], anchor, content, first + shift, strings, at + shift], _CONTEXTS)

        for piece in pieces(batches):
            if size + len(piece[3]) > 2 * PIECE and held:
                yield contexts()
                held, size = [], 0
            held.append(piece)
            size += len(piece[3])
        if held:
            yield contexts()

    return texts.mapInArrow(sample, _CONTEXTS)


def longest_previous(order: list[int], common: list[int]) -> dict[int, int]:
    """For each place in a suffix array, the longest match with a smaller place.

    ``common[i]`` is the length that the suffixes ``order[i - 1]`` and ``order[i]`` share.  The
    stack holds places whose next smaller one is still to come, with their match with the
    previous smaller one.
    """
    longest, waiting = {}, []
    for place, match in zip([*order, -1], [*common, 0], strict=True):
        while waiting and waiting[-1][0] > place:
            top, before = waiting.pop()
            longest[top] = max(before, match)
            match = min(before, match)
        waiting.append((place, match))
    return longest


def repeated_places(text: bytes, places: list[int], length: int, keep_first: bool) -> list[int]:
    """The places whose string of ``length`` bytes starts at another one too (``keep_first``: at an earlier one)."""
    string = lambda place: text[place:place + length]
    order = sorted(places, key=string)
    strings = [string(place) for place in order]
    common = [0, *(length if a == b else 0 for a, b in zip(strings, strings[1:]))]  # shorter matches don't count
    found = {place for place, match in longest_previous(order, common).items() if match}
    if not keep_first:  # matches with later places are those with earlier ones in the mirrored numbering
        last = max(places)
        found |= {last - place for place, match in longest_previous([last - place for place in order], common).items() if match}
    return sorted(found)


def _cut_out(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted contexts; ``part`` says which of them may share a string."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for doc, key, text, contexts in _rows(batches):
            for context in contexts:
                anchor, start, strings, at = (context[name] for name in ("anchor", "start", "strings", "anchor_at"))
                if not context["common"]:
                    rows.append((anchor, doc, key, start, text[start:start + strings - 1 + length]))
                    size += strings + length
                    continue
                for block in range((at - start - strings + 1) // NARROW, (at - start) // NARROW + 1):
                    last = at - block * NARROW  # all strings of the block hold the bytes between its last start and first end
                    core = hashlib.blake2b(text[last:last - NARROW + 1 + length], digest_size=8).digest()
                    low, high = max(start, last - NARROW + 1), min(start + strings - 1, last)
                    rows.append((int.from_bytes(core, "little", signed=True), doc, key, low, text[low:high + length]))
                    size += NARROW + length
            if size > 1 << 22:
                yield _batch(zip(*rows, strict=True), _STRINGS)
                rows, size = [], 0
        yield _batch(zip(*rows, strict=True), _STRINGS)

    contexts = wanted.groupBy(*_DOC).agg(F.collect_list(F.struct("anchor", "start", "strings", "anchor_at", "common")).alias("contexts"))
    return texts.join(contexts, _DOC).select(*_DOC, "text", "contexts").mapInArrow(cut, _STRINGS)


def _match(strings: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans of repeated strings among those of the same part."""

    def spans(group: Iterable[tuple]) -> Iterator[tuple]:
        holders: dict[bytes, tuple] = {}  # of equal bytes only the first are kept, so memory is bounded by their variety
        shared = set()
        for _, doc, key, start, content in group:
            first = holders.setdefault(content, (doc, key, start))
            if first != (doc, key, start):
                shared.add(content)
                yield doc, key, start, start + len(content)
        if not keep_first:
            for content in shared:
                doc, key, start = holders[content]
                yield doc, key, start, start + len(content)
        if len(holders) > 1:
            starts = np.cumsum([0, *map(len, holders)]).tolist()
            places = [place for a, b in zip(starts, starts[1:]) for place in range(a, b - length + 1)]
            found = np.array(repeated_places(b"".join(holders), places, length, keep_first), dtype=np.int64)
            for low, high, (doc, key, start) in zip(np.searchsorted(found, starts[:-1]), np.searchsorted(found, starts[1:]), holders.values()):
                for run in np.split(found[low:high], np.flatnonzero(np.diff(found[low:high]) > 1) + 1) if high > low else ():
                    shift = start - starts[np.searchsorted(starts, run[0], side="right") - 1]
                    yield doc, key, int(run[0]) + shift, int(run[-1]) + shift + length

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for _, group in groupby(_rows(batches), key=lambda row: row[0]):
            found += spans(group)
            if len(found) > 100_000:
                yield _batch(zip(*found, strict=True), _SPANS)
                found = []
        yield _batch(zip(*found, strict=True), _SPANS)

    return strings.repartition("part").sortWithinPartitions("part", *_DOC, "start").mapInArrow(match, _SPANS)


def _remove(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Cut the spans out of their texts."""
    schema = "id bigint, text_key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, key, text, found in _rows([batch]):
                kept, end, count = [], 0, 0
                for a, b in sorted((span["start"], span["end"]) for span in found or ()):
                    if a > end or not count:
                        count += 1
                        kept.append(text[end:a])
                    end = max(end, b)
                kept = b"".join([*kept, text[end:]])
                rows.append((doc, key, len(text), len(text) - len(kept), count, kept))
            yield _batch(zip(*rows, strict=True), schema)

    grouped = spans.groupBy(*_DOC).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(grouped, _DOC, "left").select(*_DOC, "text", "spans").mapInArrow(remove, schema)


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, keep_first: bool = True) -> DataFrame:
    """Remove the bytes of every string of ``length`` bytes that also starts elsewhere in ``docs``.

    With ``keep_first`` the occurrence in the smallest doc_id, and there the earliest, stays.
    Strings overlap, never cross documents, and are judged on the whole input.  Returns for each
    row of ``docs`` (doc_id, text) its doc_id, n_bytes, n_removed, n_spans (unbroken stretches
    that were removed) and the bytes ``kept``.  A null text is empty.  Rows without an id come
    first.  Of rows with equal ids and texts each is a copy of the other, but ``keep_first`` treats
    them as one.  Contexts are told apart by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    lowest = F.lit(-(1 << 63)).cast("bigint")
    texts = docs.select(F.coalesce("doc_id", lowest).alias("id"), F.xxhash64(text, F.col("doc_id").isNull()).alias("text_key"),
                        text.alias("text"))
    contexts = _contexts(texts, length, gram)
    anchors = materialize(contexts.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("times"), F.min("content").alias("low"), F.max("content").alias("high"),
    ).where("times > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed"), (F.col("times") > COMMON).alias("common")))
    found = materialize(contexts.join(anchors, "anchor"))
    place = F.struct(*_DOC, "start")
    kinds = materialize(found.groupBy("anchor", "content", "mixed", "common").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct(*_DOC, "start", "strings", "anchor_at")).alias("first"))
        .where("mixed OR times > 1"))
    copies = found.drop("mixed", "common").join(kinds.where("times > 1").select(
        "anchor", "content", F.struct(*[F.col("first")[c].alias(c) for c in (*_DOC, "start")]).alias("first")), ["anchor", "content"])
    if keep_first:
        copies = copies.where(place != F.col("first"))
    whole = copies.select(*_DOC, "start", (F.col("start") + F.col("strings") - 1 + length).alias("end"))
    strings = _cut_out(texts, kinds.where("mixed").select("anchor", "common", "first.*"), length)
    result = _remove(texts, whole.unionByName(_match(strings, length, keep_first)))
    return result.select(F.when(F.col("id") != lowest, F.col("id")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
