"""Stretches of text that repeat with a period, found through a run-length grammar of the words.

Recompression turns the words of many texts into a grammar.  Its rounds alternate: one replaces
every block of equal symbols by a symbol for the block, the next deals all symbols to a left and
a right side and replaces every left symbol followed by a right one by a symbol for the pair.
Equal stretches thus get equal symbols, up to a symbol or two at their ends, so climbing the
grammar and descending again tells how far two places agree (``Grammar.common``).

A run of period q with length n holds n - q places that equal the place q words later.  Comparing
places on a grid that is as wide as the shortest such stretch hits every run, and for all periods
together the grids have n log n places.  The grammar then gives the exact ends of each run.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.word_hashes import chunks, mix

MIN_WORDS, MIN_PERIODS = 24, 3
_SMALL_GRAMMAR = 16
_RESULT = ("doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
           "runs_sha256 string, collapsed_sha256 string")


class Grammar:
    """A run-length grammar of a sequence of numbers whose first and last ones occur nowhere else.

    ``levels[k]`` are the symbols after k rounds.  ``first[k]`` says where each symbol of level
    k + 1 begins in level k, and ``parent[k]`` which symbol of level k + 1 holds one of level k.
    Odd rounds make blocks, even ones pairs.
    """

    def __init__(self, words: np.ndarray):
        self.levels, self.first, self.parent = [words], [], []
        idle = 0
        while len(self.levels[-1]) > _SMALL_GRAMMAR and idle < 8:
            symbols = self.levels[-1]
            starts, names = self._pairs(symbols) if len(self.first) % 2 else self._blocks(symbols)
            idle = idle + 1 if len(starts) == len(symbols) else 0
            begins = np.zeros(len(symbols), dtype=np.int64)
            begins[starts] = 1
            self.levels.append(np.unique(names, return_inverse=True)[1])
            self.first.append(np.append(starts, len(symbols)))
            self.parent.append(np.cumsum(begins) - 1)

    @staticmethod
    def _blocks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        return starts, symbols[starts] * (len(symbols) + 1) + np.diff(np.append(starts, len(symbols)))

    def _pairs(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left = mix(symbols.astype(np.uint64) + np.uint64(len(self.first) << 40)) >> np.uint64(63) == 0
        second = np.append(False, left[:-1] & ~left[1:])
        starts = np.flatnonzero(~second)
        follower = np.append(np.where(second, symbols + 1, 0)[1:], 0)
        return starts, symbols[starts] * (int(symbols.max()) + 2) + follower[starts]

    def common(self, a: np.ndarray, b: np.ndarray, ahead: bool) -> np.ndarray:
        """How many words are equal from each place in ``a`` and ``b`` on, ``ahead`` or backwards."""
        way, begin = (1 if ahead else -1), a
        a, b = a.copy(), b.copy()
        height = np.zeros(len(a), dtype=np.int64)

        def edge(level: int, symbol: np.ndarray) -> np.ndarray:
            """The child of each symbol that is read first."""
            return self.first[level][symbol] if ahead else self.first[level][symbol + 1] - 1

        def skip_equal(level: int, which: np.ndarray) -> None:
            """Pass the symbols that both places have in common before the end of a parent."""
            x, y = a[which], b[which]
            same = self.levels[level][x] == self.levels[level][y]
            if level % 2 == 0:  # a block: pass as many as are left in both
                left = [self.first[level][self.parent[level][z] + 1] - z if ahead else z - self.first[level][self.parent[level][z]] + 1
                        for z in (x, y)]
                same = np.where(same, np.minimum(*left), 0)
            a[which], b[which] = x + way * same, y + way * same

        climbing = np.arange(len(a))
        for level in range(len(self.first)):
            inside = lambda: ((edge(level, self.parent[level][a[climbing]]) != a[climbing])
                              | (edge(level, self.parent[level][b[climbing]]) != b[climbing]))
            skip_equal(level, climbing[inside()])
            equal = self.levels[level][a[climbing]] == self.levels[level][b[climbing]]
            climbing = climbing[equal & ~inside()]
            a[climbing], b[climbing] = self.parent[level][a[climbing]], self.parent[level][b[climbing]]
            height[climbing] = level + 1
        while len(climbing):  # above the last round only a few symbols are left to pass
            climbing = climbing[self.levels[-1][a[climbing]] == self.levels[-1][b[climbing]]]
            a[climbing] += way
            b[climbing] += way
        for level in range(len(self.first) - 1, -1, -1):
            falling = np.flatnonzero(height > level)
            a[falling], b[falling] = edge(level, a[falling]), edge(level, b[falling])
            skip_equal(level, falling)
        return np.abs(a - begin)


def _candidates(words: np.ndarray, period: int) -> np.ndarray:
    """Places on the grid of a period that may lie in one of its runs."""
    width = max(MIN_WORDS, MIN_PERIODS * period) - period
    at = np.flatnonzero(words[:-period:width] == words[period::width]) * width
    half, last = (width + 1) // 2, len(words) - 1
    ahead = back = np.ones(len(at), dtype=bool)
    for distance in (1, 3, half // 2, half - 1) if len(at) else ():  # half the stretch lies on one side
        ahead = ahead & (words[np.minimum(at + distance, last)] == words[np.minimum(at + distance + period, last)])
        back = back & (words[np.maximum(at - distance, 0)] == words[np.maximum(at - distance + period, 0)])
    return at[ahead | back]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs in a sequence of numbered texts, as rows (start, end, smallest period) in order.

    Before, between and behind the texts, of at most ``longest`` words, stand numbers that
    occur only once.
    """
    grammar, found = None, [np.empty((0, 3), dtype=np.int64)]
    known_end, known_period = np.zeros(len(words), dtype=np.int64), np.ones(len(words), dtype=np.int64)
    low = 1
    while MIN_PERIODS * low <= longest:
        periods = range(low, min(2 * low, longest // MIN_PERIODS + 1))
        places = [_candidates(words, q) for q in periods]
        at, q = np.concatenate(places), np.repeat(np.array(periods), [len(p) for p in places])
        # a multiple of a known run's period gives that run again
        new = (known_end[at] <= at + q) | (q % known_period[at] != 0)
        at, q = at[new], q[new]
        if len(at):
            grammar = grammar or Grammar(words)
            start = at - grammar.common(at - 1, at - 1 + q, ahead=False)
            end = at + q + grammar.common(at, at + q, ahead=True)
            long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * q)
            runs = np.unique(np.stack([start[long], end[long], q[long]], axis=1), axis=0)
            for a, b, period in runs.tolist():
                known_end[a:b], known_period[a:b] = b, period
            found.append(runs)
        low *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]


def _describe(words: list[bytes], runs: list[list[int]]) -> tuple:
    """Count, greatest run and digests of the runs and of the text without its repeats."""
    listing = "".join(f"{start},{end - start},{period}\n" for start, end, period in sorted(runs, key=lambda r: (r[0], r[2])))
    best = (None,) * 4
    if runs:
        start, end, period = min(runs, key=lambda r: (-Fraction(r[1] - r[0], r[2]), r[0], r[2]))
        best = (start, end - start, period, 1000 * (end - start) // period)
        dropped = np.zeros(len(words), dtype=bool)
        for a, b, q in runs:
            dropped[a + q:b] = True
        words = [words[i] for i in np.flatnonzero(~dropped).tolist()]
    return len(runs), *best, hashlib.sha256(listing.encode()).hexdigest(), hashlib.sha256(b" ".join(words)).hexdigest()


def _runs_of(texts: list[bytes]) -> Iterator[tuple]:
    """The description of each text."""
    split = [text.split() for text in texts]  # at blanks and the characters 9 to 13
    number = defaultdict(count().__next__)
    starts = np.cumsum([1] + [len(words) + 1 for words in split])
    flat = np.concatenate([np.array([-1, *map(number.__getitem__, words)], dtype=np.int64) for words in split] + [np.array([-1])])
    between = flat < 0
    flat[between] = len(number) + np.arange(between.sum())
    runs = find_runs(flat, max(map(len, split)))
    cuts = np.searchsorted(runs[:, 0], starts)
    for i, words in enumerate(split):
        mine = runs[cuts[i]:cuts[i + 1]] - np.array([starts[i], starts[i], 0])
        yield _describe(words, mine.tolist())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document (doc_id, text), its greatest one, and digests.

    Words are parted by blanks and the characters 9 to 13.  A run is a stretch of at least 24
    words and 3 periods that can't be extended; its words but for the first period are repeats.
    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of a period) describe
    the run that holds its period most often.  ``runs_sha256`` digests the list of runs, and
    ``collapsed_sha256`` the text without repeats.  A null text has no words.  Every row gives
    a row, also where ids are repeated or null.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 5 + [pa.string()] * 2
        names = [column.split(" ")[0] for column in _RESULT.split(", ")]
        for batch in batches:
            texts = [text or b"" for text in batch.column(1).to_pylist()]
            for low, high in chunks(texts):
                columns = zip(*_runs_of(texts[low:high]), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), *map(pa.array, columns, types)], names)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(describe, _RESULT)
