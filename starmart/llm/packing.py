"""Packing token ids of documents into sequences of a fixed size, by the sum-of-squares rule.

Each task packs the documents of its partition online.  A level array counts the open
windows by how many ids they hold.  What is left of a document after its whole windows goes
to the level that minimises the sum of the squared counts, which keeps many different levels
open, so that some window is nearly always left that the next document fills exactly.
Windows that are still open at the end of the partition are laid end to end and cut anew, so
at most one sequence of each partition is padded.  Nothing is shuffled, and a task holds no
more than its open windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starmart.llm.bpe import encoder

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint,"
          " sequence_id bigint, offset bigint")
_ARROW = pa.schema([(name, pa.binary() if name == "ids" else pa.int64())
                    for name in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")])
_TASK_SHIFT = 36


class Windows:
    """Open windows of ``size`` ids, found by their level."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.open: list[list[list]] = [[] for _ in range(size + 1)]

    def level_for(self, length: int) -> int:
        """The level that an item of ``length`` < ``size`` ids goes to; level 0 opens a window."""
        levels = self.counts[: self.size - length + 1]
        growth = 2 * (self.counts[length:] - levels) + 2
        growth[0] = 2 * self.counts[length] + 1
        growth[-1] = 1 - 2 * levels[-1]
        growth[1:][levels[1:] == 0] = np.iinfo(np.int64).max
        return int(growth.argmin())

    def place(self, item: tuple, length: int) -> list | None:
        """Put an item into a window; the window's items if that fills it."""
        level = self.level_for(length)
        window = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(item)
        level += length
        if level == self.size:
            return window
        self.open[level].append(window)
        self.counts[level] += 1
        return None

    def rest(self) -> Iterator[tuple]:
        """The items of all open windows."""
        for level in self.open:
            for window in level:
                yield from window


def pack(documents: Iterable[tuple[int, np.ndarray]], size: int) -> Iterator[list[tuple]]:
    """Sequences of at most ``size`` ids, each a list of (doc_id, start, ids, ids of the document)."""
    windows = Windows(size)
    for doc_id, ids in documents:
        whole = len(ids) - len(ids) % size
        for start in range(0, whole, size):
            yield [(doc_id, start, ids[start:start + size], len(ids))]
        if whole < len(ids):
            full = windows.place((doc_id, whole, ids[whole:].copy(), len(ids)), len(ids) - whole)
            if full:
                yield full
    sequence, room = [], size
    for doc_id, start, ids, total in windows.rest():
        while len(ids):
            part, ids = ids[:room], ids[room:]
            sequence.append((doc_id, start, part, total))
            start, room = start + len(part), room - len(part)
            if not room:
                yield sequence
                sequence, room = [], size
    if sequence:
        yield sequence


def pack_documents(docs: DataFrame, ranks_path: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack the ids of every document, each followed by ``end_id``, into sequences of ``size`` ids.

    Returns a row for each piece (see ``PIECES``): ``start`` counts the ids of the document
    before it, ``offset`` those of the sequence before it.  Null texts count as empty and
    still give their end id; repeated rows are packed each; an empty table gives no rows.
    Ties between levels go to the lowest one.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path).encode_flat
        first = TaskContext.get().partitionId() << _TASK_SHIFT

        def documents():
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    ids = encode(text.as_py() or "")
                    ids.append(end_id)
                    yield doc_id, np.array(ids, dtype="<u4")

        out: list[tuple] = []
        for number, sequence in enumerate(pack(documents(), size), first):
            offset = 0
            for doc_id, start, ids, total in sequence:
                out.append((doc_id, start, len(ids), ids.tobytes(), total, number, offset))
                offset += len(ids)
            if len(out) >= 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _ARROW)], schema=_ARROW)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _ARROW)], schema=_ARROW)

    return docs.select("doc_id", "text").mapInArrow(rows, PIECES)
