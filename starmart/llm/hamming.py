"""Exact nearest neighbours of binary codes by multi-index hashing with growing radii.

A code of one or more words of 64 bits is cut into segments of 16.  Two codes within distance d agree in some segment up
to d // segments bits, so the codes whose segments differ from the query's by at most r bits
hold every code within ``segments * (r + 1) - 1``.  A search raises r until the kth verified
distance lies within that bound; then no closer code can be missing.

The indexed rows are dealt over shards of bounded size and the queries over blocks of bounded
size.  Each shard answers each block with k rows for each query, and the best k of those are
the answer.
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_BITS, BITS = 64, 16
SHARD_ROWS, BLOCK_QUERIES = 16384, 4096


def sign_code(vector: Column, components: int) -> Column:
    """A bit for each of the first ``components`` components that is above 0, as an array of 64-bit words.

    Null vectors give null; null, missing and NaN components give 0.
    """
    def bit(i: int) -> Column:
        value, place = F.get(vector, F.lit(i)), i % WORD_BITS
        return F.when((value > 0) & ~F.isnan(value), F.lit(1 << place if place < 63 else -(1 << 63))).otherwise(F.lit(0))

    words = [functools.reduce(Column.bitwiseOR, map(bit, range(low, min(low + WORD_BITS, components))))
             for low in range(0, components, WORD_BITS)]
    return F.when(vector.isNotNull(), F.array(*words) if words else F.array(F.lit(0).cast("bigint")))


@functools.cache
def _masks(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in chosen) for chosen in combinations(range(BITS), radius)], dtype=np.int64)


class SegmentIndex:
    """Codes, one in a row of 64-bit words, sorted by each of their segments."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.codes, self.ids = codes[order].view(np.uint64), ids[order]
        self.order, self.starts = [], []
        self.segments = self.codes.shape[1] * WORD_BITS // BITS
        for s in range(self.segments):
            segment = self._segment(self.codes, s)
            self.order.append(np.argsort(segment, kind="stable"))
            self.starts.append(np.concatenate([[0], np.cumsum(np.bincount(segment, minlength=1 << BITS))]))

    @staticmethod
    def _segment(codes: np.ndarray, s: int) -> np.ndarray:
        word, place = divmod(s * BITS, WORD_BITS)
        return ((codes[..., word] >> np.uint64(place)) & np.uint64((1 << BITS) - 1)).astype(np.int64)

    def count(self, row_id: int) -> int:
        """How many rows have an id."""
        return int(np.searchsorted(self.ids, row_id, "right") - np.searchsorted(self.ids, row_id))

    def search(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes, ties by the smaller id."""
        k = min(k, len(self.ids))
        seen = np.zeros(len(self.ids), dtype=bool)
        own = [int(self._segment(code, s)) for s in range(self.segments)]
        for radius in range(BITS + 1):
            for s in range(self.segments):
                values = own[s] ^ _masks(radius)
                low, high = self.starts[s][values], self.starts[s][values + 1]
                hit = high > low
                for a, b in zip(low[hit].tolist(), high[hit].tolist(), strict=True):
                    seen[self.order[s][a:b]] = True
            found = np.flatnonzero(seen)
            if len(found) >= k:
                distances = np.bitwise_count(self.codes[found] ^ code).sum(axis=1, dtype=np.int64)
                best = np.argsort(distances, kind="stable")[:k]
                if distances[best[-1]] < self.segments * (radius + 1):
                    return self.ids[found[best]], distances[best]
        raise AssertionError("every code lies within the last radius")


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k rows nearest to each query by Hamming distance, ties by the smaller id.

    Both tables have (id bigint, code array<bigint>), with codes of one length.  Rows or queries with a null code are left out.
    A query's own id is no neighbour of it; repeated rows count each.  Fewer rows than k give
    them all.  Returns query_id, rank (from 1), id and distance.
    """
    rows, queries = rows.where("code IS NOT NULL AND id IS NOT NULL"), queries.where("code IS NOT NULL AND id IS NOT NULL")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    indexed = rows.select("id", "code", dealt(shards).alias("shard"), each(blocks).alias("block"))
    asked = queries.select("id", "code", dealt(blocks).alias("block"), each(shards).alias("shard"))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(block):
            index = SegmentIndex(np.stack(shard["code"]), shard["id"].to_numpy())
            for query, code in zip(block["id"], np.stack(block["code"]).view(np.uint64), strict=True):
                ids, distances = index.search(code, k + index.count(query))
                other = ids != query
                out.append(pd.DataFrame({"query_id": query, "id": ids[other], "distance": distances[other]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "distance": []}, dtype="int64")

    found = (indexed.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInPandas(search, "query_id bigint, id bigint, distance bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
