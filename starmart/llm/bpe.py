"""Byte-level BPE by tree reduction: ids of whole texts, and the bytes back from the ids.

Encoding is treated as a monoid.  A text is cut in halves until a half is at most
``LEAF`` characters long; leaves are encoded on their own and neighbours are then joined.
Only tokens near the cut can differ from those of the joined text, so a join encodes a
window around the cut again.  The window grows until it starts and ends where a
non-blank character is followed by a blank or a line feed.  No match of the split pattern
spans such a place and none looks behind it, so every token outside the window is the
token of the joined text.  Decoding concatenates the bytes of the halves.

Ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 2048
_WINDOW = 48
_STABLE = re.compile(r"\S[ \n]")
#: The tokenizer's own splitter overflows its stack on blank runs of about a million characters.
_LONG_BLANKS = re.compile(r"\s{50000}")


def _read_ranks(ranks_path: str) -> dict[bytes, int]:
    with open(ranks_path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes with the vocabulary of one rank file, with ids as the tiktoken library gives them."""

    def __init__(self, ranks_path: str):
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_read_ranks(ranks_path), special_tokens={})

    def encode_flat(self, text: str) -> list[int]:
        """Ids of ``text``, encoded in one go."""
        if len(text) < 50000 or not _LONG_BLANKS.search(text):
            return self.encoding.encode_ordinary(text)
        ids: list[int] = []
        for match in regex.finditer(SPLIT_PATTERN, text):
            ids += self.encoding._encode_single_piece(match[0])
        return ids

    def encode(self, text: str, start: int = 0, end: int | None = None) -> list[int]:
        """Ids of ``text[start:end]``, by halves."""
        end = len(text) if end is None else end
        if end - start <= LEAF:
            return self.encode_flat(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self.encode(text, start, middle), self.encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        width = _WINDOW
        while True:
            low, high = max(start, middle - width), min(end, middle + width)
            before, after = _STABLE.search(text, low, middle), _STABLE.search(text, middle, high)
            if (before or low == start) and (after or high == end):
                break
            width *= 2
        low = before.start() + 1 if before else start
        high = after.start() + 1 if after else end
        kept_left = len(left) - len(self.encode_flat(text[low:middle]))
        dropped_right = len(self.encode_flat(text[middle:high]))
        return left[:kept_left] + self.encode_flat(text[low:high]) + right[dropped_right:]


class Decoder:
    """Gives back the bytes of ids of one rank file."""

    def __init__(self, ranks_path: str):
        ranks = _read_ranks(ranks_path)
        self.token_bytes = sorted(ranks, key=ranks.__getitem__)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ``ids``, by halves."""
        if len(ids) <= LEAF:
            return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@functools.lru_cache(maxsize=2)
def encoder(ranks_path: str) -> Encoder:
    """One encoder for each rank file and Python process."""
    return Encoder(ranks_path)


@functools.lru_cache(maxsize=2)
def decoder(ranks_path: str) -> Decoder:
    """One decoder for each rank file and Python process."""
    return Decoder(ranks_path)


def encode_text(text: Column, ranks_path: str) -> Column:
    """Token ids of a text column as binary; a null text counts as empty and gives empty binary.

    ``ranks_path`` must be readable on every executor.
    """

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        encode = encoder(ranks_path).encode
        return texts.map(lambda t: np.array(encode(t), dtype="<u4").tobytes())

    return ids(F.coalesce(text, F.lit("")))


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """Bytes that the ids of ``encode_text`` stand for; null ids give empty binary."""

    @F.pandas_udf("binary")
    def decoded(packed: pd.Series) -> pd.Series:
        decode = decoder(ranks_path).decode
        return packed.map(lambda b: decode(np.frombuffer(b, dtype="<u4")))

    return decoded(F.coalesce(ids, F.lit(b"")))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of ids, SHA-256 of the packed ids and of the bytes they decode to.

    Null texts count as empty; repeated rows give repeated rows; an empty table gives none.
    """
    @F.pandas_udf("ids binary, decoded binary")
    def round_trip(texts: pd.Series) -> pd.DataFrame:  # in one worker, which halves the memory of two steps
        ids = [np.array(encoder(ranks_path).encode(text), dtype="<u4") for text in texts]
        return pd.DataFrame({"ids": [part.tobytes() for part in ids], "decoded": map(decoder(ranks_path).decode, ids)})

    coded = docs.select("doc_id", round_trip(F.coalesce("text", F.lit(""))).alias("coded"))
    decoded = coded.select("doc_id", "coded.ids", "coded.decoded")
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
