"""Near-duplicate texts by consistent weighted sampling of word shingles.

1. Words' document frequencies are counted over all texts, in a table of ``SLOTS`` hashed slots.
2. A text is the bag of its shingles (runs of five words).  A shingle weighs as often as it
   occurs times the mean inverse document frequency of its words.  Improved consistent
   weighted sampling draws samples of that bag; two texts agree in a sample with a chance
   that equals their weighted Jaccard similarity.
3. Texts with the same words are one text from here on.  The samples are banded, and texts
   that agree in a whole band meet in a bucket.
4. Every bucket compares its texts by their exact weighted Jaccard similarity, as a product of
   sparse weight matrices.  Buckets of more than ``BLOCK_TEXTS`` texts are dealt over pairs of
   blocks, so a bucket of any size is compared in full by many small tasks.
5. Connected texts form a class.  Only a spanning forest of each bucket's links leaves a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common_keys import join_common
from starmart.llm.components import smallest_reachable
from starmart.llm.word_hashes import WordHasher, chunks, mix
from starmart.operators.materialize import materialize

SHINGLE_WORDS = 5
SLOTS = 1 << 16
BANDS, BAND_SAMPLES = 10, 4
BLOCK_TEXTS = 256
#: How much more a shingle of unique words weighs than one of words that are in every text.
RARE_WEIGHT = 0.25
_LEVELS = 64
_LEVEL_MASK = np.uint64(_LEVELS - 1)


def _texts(column: pa.Array) -> list[str]:
    return [text or "" for text in column.to_pylist()]


def _word_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts a word of each slot occurs; the last number counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WordHasher(), np.zeros(SLOTS + 1, dtype=np.int64)
        for batch in batches:
            texts = _texts(batch.column(0))
            total[SLOTS] += len(texts)
            for low, high in chunks(texts):
                words, starts = hasher(texts[low:high])
                text = np.repeat(np.arange(high - low, dtype=np.uint64), np.diff(starts))
                slots = np.sort((text << np.uint64(16)) | (words >> np.uint64(48)))
                new = np.append(True, slots[1:] != slots[:-1])[: len(slots)]
                total[:SLOTS] += np.bincount((slots[new] & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "texts"])

    rows = docs.select("text").mapInArrow(count, "slot bigint, texts bigint").groupBy("slot").agg(F.sum("texts")).collect()
    table = np.zeros(SLOTS + 1, dtype=np.int64)
    for slot, texts in rows:
        table[slot] = texts
    return table


def rarity(frequencies: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each slot: 0 for words of every text to 1 for unseen ones."""
    total = max(int(frequencies[-1]), 1)
    return (np.log((1 + total) / (1 + np.minimum(frequencies[:-1], total))) / np.log(1 + total)).astype(np.float32)


class Shingler:
    """Weighted shingles of texts, given how rare the words of each slot are."""

    def __init__(self, rare: np.ndarray):
        self.rare = rare
        self.hasher = WordHasher()
        self.weights = (1 + RARE_WEIGHT * np.arange(_LEVELS) / (_LEVELS - 1)).astype(np.float32)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Shingles of all texts, where each text's begin, and a digest of each text's words.

        The lowest bits of a shingle are its level of weight.  A shingle's repeats get numbers
        of their own, so that sets of them compare like bags.  A text of fewer words than a
        shingle is one shingle; one without words has none.
        """
        words, starts = self.hasher(texts)
        counts = np.diff(starts)
        padded = np.concatenate([words, np.zeros(SHINGLE_WORDS - 1, dtype=np.uint64)])
        rare = np.concatenate([self.rare[(words >> np.uint64(48)).astype(np.int64)], np.zeros(SHINGLE_WORDS - 1, dtype=np.float32)])
        n = len(words)
        text = np.repeat(np.arange(len(texts)), counts)
        ends = starts[1:][text]
        left = ends - np.arange(n)  # words from here to the end of the text
        kept = (left >= SHINGLE_WORDS) | (np.arange(n) == starts[:-1][text])
        position, text, left = np.flatnonzero(kept), text[kept], np.minimum(left[kept], SHINGLE_WORDS)
        shingle, weight = np.zeros(len(position), dtype=np.uint64), np.zeros(len(position), dtype=np.float32)
        for i in range(SHINGLE_WORDS):
            there = left > i
            shingle = mix(shingle + np.where(there, padded[position + i], np.uint64(0)) + np.uint64(i))
            weight += np.where(there, rare[position + i], 0)
        level = np.rint(weight / np.maximum(left, 1) * (_LEVELS - 1)).astype(np.uint64)
        # by text and then by shingle: the text's number above 42 bits of hash and 6 of weight
        keys = np.sort((text.astype(np.uint64) << np.uint64(48)) | (shingle >> np.uint64(22) << np.uint64(6)) | level)
        fresh = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        order = np.arange(len(keys))
        repeat = (order - np.maximum.accumulate(np.where(fresh, order, 0))).astype(np.uint64)
        level = keys & _LEVEL_MASK
        bag = mix((keys << np.uint64(16)) + repeat) & ~_LEVEL_MASK | level
        sizes = np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(texts))
        digests = [hashlib.blake2b(words[a:b].tobytes() if b > a else texts[i].encode("utf-8", "replace"), digest_size=16).digest()
                   for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True))]
        return bag, np.concatenate([[0], np.cumsum(sizes)]), digests


class Sampler:
    """Improved consistent weighted sampling: bands of samples for sets of weighted shingles.

    For a shingle of weight w, with r and c from Gamma(2, 1) and b uniform, the sampler takes
    t = floor(ln w / r + b) and keeps the shingle with the smallest c / exp(r (t - b + 1)).
    The numbers r, c and b come from the shingle's hash, in logarithms of 12 bits each.
    """

    BLOCK = 1 << 14

    def __init__(self, weights: np.ndarray):
        self.log_weight = np.log(weights).astype(np.float32)
        self.minus_log = -np.log((np.arange(4096) + 0.5) / 4096).astype(np.float32)
        rng = np.random.default_rng(20240229)
        self.seeds = rng.integers(1, 1 << 63, BANDS * BAND_SAMPLES, dtype=np.uint64) | np.uint64(1)

    def _draw(self, bag: np.ndarray, log_weight: np.ndarray, seed: np.uint64) -> np.ndarray:
        """The rank of each shingle in one sample above the lower half of its identity."""
        x = mix(bag * seed)
        part = lambda shift: (x >> np.uint64(shift)).astype(np.int64) & 4095
        r = self.minus_log[part(52)] + self.minus_log[part(40)]
        c = self.minus_log[part(28)] + self.minus_log[part(16)]
        b = part(4).astype(np.float32) * np.float32(1 / 4096)
        t = np.floor(log_weight / r + b)
        rank = (np.log(c) - r * (t - b + 1) + 64).astype(np.float32)
        identity = (x ^ t.astype(np.int64).view(np.uint64)) & np.uint64(0xFFFFFFFF)
        return (rank.view(np.uint32).astype(np.uint64) << np.uint64(32)) | identity

    def bands(self, bag: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A row of band hashes for each set that isn't empty."""
        starts = starts[:-1][np.diff(starts) > 0]
        if not len(starts):
            return np.empty((0, BANDS), dtype=np.int64)
        log_weight = self.log_weight[(bag & _LEVEL_MASK).astype(np.int64)]
        bands = np.zeros((len(starts), BANDS), dtype=np.uint64)
        drawn = np.empty(len(bag), dtype=np.uint64)
        for k, seed in enumerate(self.seeds):
            for i in range(0, len(bag), self.BLOCK):
                part = slice(i, i + self.BLOCK)
                drawn[part] = self._draw(bag[part], log_weight[part], seed)
            sample = np.minimum.reduceat(drawn, starts) & np.uint64(0xFFFFFFFF)
            bands[:, k // BAND_SAMPLES] = mix(bands[:, k // BAND_SAMPLES] + sample + np.uint64(k + 1))
        return bands.view(np.int64)


def _sign(docs: DataFrame, rare: np.ndarray) -> DataFrame:
    """For each text: doc_id, digest of its words, and its bands (null without words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(rare)
        sampler = Sampler(shingler.weights)
        for batch in batches:
            texts = _texts(batch.column(1))
            for low, high in chunks(texts):
                bag, starts, digests = shingler(texts[low:high])
                bands = iter(sampler.bands(bag, starts))
                rows = [next(bands) if full else None for full in np.diff(starts) > 0]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(digests, pa.binary()), pa.array(rows, pa.list_(pa.int64()))],
                    ["doc_id", "digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id bigint, digest binary, bands array<bigint>")


def similarities(bag: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of every two sets of shingles."""
    n = len(starts) - 1
    shingles, column = np.unique(bag, return_inverse=True)
    row = np.repeat(np.arange(n), np.diff(starts))
    root = np.sqrt(weights[(shingles & _LEVEL_MASK).astype(np.int64)]).astype(np.float64)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((n, n))
    width = 1 << 13
    for low in range(0, len(shingles), width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((n, min(width, len(shingles) - low)))
        part[row[a:b], column[a:b] - low] = root[column[a:b]]
        shared += part @ part.T
    whole = shared.diagonal()
    return shared / np.maximum(whole[:, None] + whole - shared, 1e-12)


def _forest(ids: list[int], linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """One edge less than texts for each connected group of a link matrix."""
    left = np.ones(len(ids), dtype=bool)
    for i in range(len(ids)):
        if left[i]:
            todo, left[i] = [i], False
            while todo:
                near = np.flatnonzero(linked[todo.pop()] & left)
                left[near] = False
                todo += near.tolist()
                for j in near.tolist():
                    yield ids[i], ids[j]


def _compare(rows: DataFrame, rare: np.ndarray, similarity: float) -> DataFrame:
    """Edges between similar texts of each group; rows are (pair, doc_id, text) sorted by pair."""

    def stream(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, edges = Shingler(rare), []
        for _, group in groupby(stream(batches), key=lambda row: row[0]):
            _, ids, texts = zip(*group, strict=True)
            if len(ids) > 1:
                bag, starts, _ = shingler(list(texts))
                edges += _forest(ids, similarities(bag, starts, shingler.weights) >= similarity)
        a, b = zip(*edges, strict=True) if edges else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return rows.mapInArrow(compare, "a bigint, b bigint")


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row for each document (doc_id, text): its class_id, and kept for one document of each class.

    A class holds the documents that chains of similar texts connect, and its id is the
    smallest doc_id in it.  Null texts count as empty.  Texts without words are alike only if
    they are equal.  Repeated rows share their class.  An empty table gives no rows.
    """
    rare = rarity(_word_frequencies(docs))
    signed = materialize(_sign(docs, rare))
    total = signed.count()
    same = materialize(signed.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.count(F.lit(1)).alias("often")))
    members = same.select("first_id", F.posexplode("bands").alias("band", "value"))
    # the same texts often meet in several bands; one of those buckets is enough
    buckets = (members.groupBy("band", "value")
               .agg(F.count(F.lit(1)).alias("texts"), F.bit_xor(F.xxhash64("first_id")).alias("who"))
               .where("texts > 1").dropDuplicates(["texts", "who"])
               .withColumn("blocks", F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int")))
    block = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    counts = buckets.withColumnRenamed("texts", "often")
    meetings = (join_common(members, buckets, counts, ["band", "value"], BANDS * total, ["first_id"])
                .withColumn("block", block)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select(F.col("first_id").alias("doc_id"), F.xxhash64(
                    "band", "value", F.least("block", "other"), F.greatest("block", "other")).alias("pair")))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    grouped = texts.join(meetings, "doc_id").select("pair", "doc_id", "text").repartition("pair").sortWithinPartitions("pair")
    classes = smallest_reachable(_compare(grouped, rare, similarity))
    ids = same.select("digest", "first_id").join(classes.withColumnRenamed("id", "first_id"), "first_id", "left")
    ids = ids.select("digest", F.coalesce("component", "first_id").alias("class_id"))
    return (join_common(signed.select("doc_id", "digest"), ids, same, ["digest"], total, ["doc_id"])
            .select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept")))
