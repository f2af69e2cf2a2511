import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm import near_texts
from starmart.llm.near_texts import near_duplicate_classes

SCHEMA = "doc_id bigint, text string"


def words(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def jaccard(a, b):
    bags = [Counter(tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))) for t in (a, b)]
    return sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())


def classes(rows, similar):
    found = {}
    for i in sorted(rows):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in found:
                found[j] = i
                todo += [k for k in rows if k not in found and similar(rows[j], rows[k])]
    return found


@pytest.mark.parametrize("block_texts", [64, 8])
def test_groups_of_edited_copies(spark, monkeypatch, block_texts):
    """Made-up texts: copies with few edits belong together, others that share half a text don't."""
    monkeypatch.setattr(near_texts, "BLOCK_TEXTS", block_texts)
    rng = random.Random(2)
    texts, n = {}, 0
    shared = words(rng, 60)
    for group in range(12):
        base = words(rng, 200)
        for _ in range(1 + group * 3):
            copy = base[:]
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(200)] = "edit" + str(n)
            texts[n] = copy
            n += 1
    for _ in range(40):
        texts[n] = shared + words(rng, 70)
        n += 1
    rows = [(i, (" " if i % 2 else ", ").join(text)) for i, text in texts.items()]
    got = {row.doc_id: row for row in near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: row.class_id for i, row in got.items()} == classes(texts, lambda a, b: jaccard(a, b) >= 0.8)
    assert all(row.kept == (i == row.class_id) for i, row in got.items())


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "!!"), (4, "!!"), (5, "two words"), (6, "Two  words."), (7, "other words"),
            (8, "word " * 30_000), (8, "word " * 30_000), (9, "word " * 29_000)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS band", "2 AS pair", "'x' AS digest")
    got = sorted((row.doc_id, row.class_id) for row in near_duplicate_classes(docs).collect())
    assert got == [(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 5), (7, 7), (8, 8), (8, 8), (9, 8)]
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bands_meet_for_nearly_all_similar_texts():
    """Made-up pairs with one to four edits; their weighted similarity is also worked out shingle by shingle."""
    rng, seen = random.Random(7), np.random.default_rng(7)
    rare = near_texts.rarity(np.append(seen.integers(0, 1000, near_texts.SLOTS), 1000))
    shingler = near_texts.Shingler(rare)
    sampler = near_texts.Sampler(shingler.weights)

    def weight(shingle):
        slots = (shingler.hasher([" ".join(shingle)])[0] >> np.uint64(48)).astype(int)
        return 1 + near_texts.RARE_WEIGHT * float(rare[slots].mean())

    near = met = 0
    for pair in range(600):
        text = words(rng, 150)
        copy = text[:]
        for i in range(1 + pair % 4):
            copy[rng.randrange(150)] = f"edit{pair}x{i}"
        bag, starts, _ = shingler([" ".join(text), " ".join(copy)])
        similarity = near_texts.similarities(bag, starts, shingler.weights)[0, 1]
        if pair % 50 < 4:
            a, b = (Counter(tuple(t[i:i + 5]) for i in range(146)) for t in (text, copy))
            plain = sum(n * weight(s) for s, n in (a & b).items()) / sum(n * weight(s) for s, n in (a | b).items())
            assert abs(plain - similarity) < 0.005
        if similarity >= 0.8:
            bands = sampler.bands(bag, starts)
            near, met = near + 1, met + bool((bands[0] == bands[1]).any())
    assert near > 350 and met >= 0.99 * near
