"""Hashes of the words of many texts at once, without a Python loop over words.

A word is a run of letters, digits and other characters outside ASCII, in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 21
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class WordHasher:
    """Hashes words by a polynomial over their bytes; keeps the powers from call to call."""

    def __init__(self):
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all texts in order, and where each text's words start (with the end)."""
        encoded = [text.lower().encode("utf-8", "replace") for text in texts]
        flat = np.frombuffer(b" ".join([b"", *encoded, b""]), dtype=np.uint8)
        if len(flat) > len(self.up):
            size = max(len(flat), CHUNK_BYTES + CHUNK_BYTES // 2)
            self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        inside = _WORD_BYTE[flat]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.cumsum((flat + np.uint64(1)) * self.up[: len(flat)])
        words = mix((sums[ends - 1] - sums[starts - 1]) * self.down[starts])
        texts_start = np.cumsum([1, *(len(e) + 1 for e in encoded)])
        return words, np.searchsorted(starts, texts_start)


def chunks(texts: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``CHUNK_BYTES`` characters, or one longer text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > CHUNK_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
