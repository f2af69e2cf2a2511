"""All texts here are made up for the tests."""

import random
from collections import defaultdict

import pytest

from starmart.llm import repeated_passages
from starmart.llm.repeated_passages import longest_previous, remove_repeats


def brute_force(rows, length, keep_first):
    """Compare every string with every other."""
    texts = [(i, (text or "").encode()) for i, text in rows]
    starts = defaultdict(list)
    for row, (i, text) in enumerate(texts):
        for at in range(len(text) - length + 1):
            place = (i is not None, i or 0, at) if keep_first else (row, at)
            starts[text[at:at + length]].append(place)
    result = []
    for row, (i, text) in enumerate(texts):
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            places = starts[text[at:at + length]]
            if (min(places) != (i is not None, i or 0, at)) if keep_first else len(places) > 1:
                gone[at:at + length] = [True] * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        result.append((i, len(text), sum(gone), spans, kept))
    return sorted(result, key=repr)


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("common", [2000, 3])
def test_equals_brute_force(spark, monkeypatch, keep_first, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    monkeypatch.setattr(repeated_passages, "PIECE", 700)
    rng = random.Random(6)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(20, 120))) for _ in range(12)]
    rows = []
    for i in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.6 else "".join(rng.choice("xyz ") for _ in range(rng.randint(1, 50)))
                 for _ in range(rng.randint(0, 5))]
        text = list("".join(parts))
        for _ in range(rng.choice([0, 0, 1, 3]) if text else 0):
            text[rng.randrange(len(text))] = "#"
        rows.append((i, "".join(text)))
    rows += [(200, None), (201, "a" * 300), (202, "ab" * 900), (203, "x" * 39), (204, rows[7][1])]
    if not keep_first:
        rows += [(None, rows[8][1]), (9, rows[9][1]), (9, rows[10][1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS id", "'x' AS part").repartition(4)
    got = remove_repeats(docs, length=40, gram=12, keep_first=keep_first).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=repr) == brute_force(rows, 40, keep_first)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_longest_previous_factors():
    rng = random.Random(7)
    shared = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    for _ in range(50):
        text = "".join(rng.choice("ab") for _ in range(30))
        order = sorted(range(30), key=lambda i: text[i:])
        common = [0, *(shared(text[a:], text[b:]) for a, b in zip(order, order[1:]))]
        want = {i: max((shared(text[i:], text[j:]) for j in range(i)), default=0) for i in range(30)}
        assert longest_previous(order, common) == want
