import hashlib
import os
import random

import numpy as np
import pytest

from starmart.llm.bpe import LEAF, decoder, encoder, token_digests


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_joined_halves_equal_one_pass(ranks):
    bpe = encoder(ranks)
    rng = random.Random(5)
    parts = ["the ", "don't", "'s", " ", "  ", "\n", "\n\n", "été ", "漢字", "🙂", "123 4", "!!", " ", " x", "\x1f", "aaaa", "I'll "]
    for _ in range(60):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 6 * LEAF)))
        assert bpe.encode(text) == bpe.encoding.encode_ordinary(text)
    for text in ("x" * 20_000, " " * 20_000 + "y", "漢" * 9_000, "a " * 9_000):
        assert bpe.encode(text) == bpe.encoding.encode_ordinary(text)


def test_very_long_run_of_blanks(ranks):
    bpe = encoder(ranks)
    text = " " * 1_200_000 + "end"
    assert decoder(ranks).decode(np.array(bpe.encode(text), dtype="<u4")) == text.encode()


def test_digests_of_round_trip(spark, ranks):
    rows = [(1, "Hello, world"), (2, None), (3, ""), (4, "ñandú 漢字\n" * 5000), (4, "again")]
    got = token_digests(spark.createDataFrame(rows, "doc_id bigint, text string"), ranks).collect()
    bpe = encoder(ranks)
    want = []
    for doc_id, text in rows:
        ids = bpe.encoding.encode_ordinary(text or "")
        want.append((doc_id, len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, got)) == sorted(want)
    assert token_digests(spark.createDataFrame([], "doc_id bigint, text string"), ranks).count() == 0
