import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.packing import Windows, pack, pack_documents


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def texts():
    """Made-up texts: ordinary ones, null, empty, blanks, a marker that is text here, and a long one."""
    rows = [(i, "word " * (i * 37 % 900) + f"end {i}") for i in range(60)]
    return rows + [(100, None), (101, ""), (102, " \n\t "), (103, "a<|endoftext|>b"), (104, "é漢字🙂 don't" * 3000), (105, "same"), (105, "same")]


def test_pieces_rebuild_every_document(spark, ranks):
    docs = spark.createDataFrame(texts(), "doc_id bigint, text string").selectExpr("*", "1 AS start", "2 AS ids")
    pieces = pack_documents(docs.repartition(3), ranks).toPandas()
    tokenizer = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    tokenizer.encode_special_tokens = True
    ids = {}
    for piece in pieces[pieces.doc_id != 105].sort_values(["doc_id", "start"]).itertuples():
        part = np.frombuffer(piece.ids, dtype="<u4").tolist()
        assert len(part) == piece.length and piece.start == len(ids.setdefault(piece.doc_id, []))
        ids[piece.doc_id] += part
    for doc_id, text in texts()[:-2]:
        assert ids[doc_id] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert (pieces.doc_id == 105).sum() == 2
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 1024
    full = pieces.groupby("sequence_id").length.sum()
    assert (full < 1024).sum() <= 3


def test_level_minimises_the_sum_of_squares():
    rng = np.random.default_rng(1)
    windows = Windows(12)
    for _ in range(400):
        length = int(rng.integers(1, 12))
        costs = {}
        for level in range(12 - length + 1):
            if level == 0 or windows.counts[level]:
                after = windows.counts.copy()
                after[level] -= level > 0
                after[level + length] += level + length < 12
                costs[level] = int((after**2).sum())
        assert costs[windows.level_for(length)] == min(costs.values())
        windows.place((0,), length)


def test_empty_input(spark, ranks):
    assert list(pack([], 8)) == []
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), ranks).count() == 0
