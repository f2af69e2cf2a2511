"""All texts here are made up for the tests."""

import hashlib
import random
import re
from fractions import Fraction

import numpy as np

from starmart.llm.periodic_runs import Grammar, periodic_runs


def brute_force(text):
    """Try every period at every place."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, runs = len(words), {}
    for q in range(1, n // 3 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(24, 3 * q):
                runs.setdefault((start, end + q), q)
            start = end + 1
    runs = sorted((a, b - a, q) for (a, b), q in runs.items())
    repeats = {i for a, length, q in runs for i in range(a + q, a + length)}
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return (len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            digest("".join(f"{a},{length},{q}\n" for a, length, q in runs)),
            digest(" ".join(w for i, w in enumerate(words) if i not in repeats)))


def test_equals_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "one", "a " * 23, "a " * 24, "\x85a\xa0b c\x0b" * 30, "x\x1cy " * 40]
    for _ in range(400):
        alphabet = rng.choice(["ab", "abc", "abcdefghijklmnopq"])
        words = []
        while len(words) < rng.choice([20, 60, 200, 700]):
            unit = [rng.choice(alphabet) for _ in range(rng.choice([1, 2, 3, 7, 20, 40]))]
            repeated = unit * rng.choice([1, 1, 3, 4, 12])
            words += repeated[:len(repeated) - rng.randrange(len(unit))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    rows = [(i, text, 5) for i, text in enumerate(texts)] + [(3, "b " * 50, None), (None, "b " * 50, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int")
    got = sorted((tuple(row) for row in periodic_runs(docs).collect()), key=repr)
    assert got == sorted(((i, *brute_force(text)) for i, text, _ in rows), key=repr)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_common_stretches():
    """Long equal stretches are found from any two places, in both directions."""
    rng = np.random.default_rng(5)
    part = rng.integers(0, 3, 3000)
    part[1000:1400] = 1
    words = np.concatenate([[10], part, [11], part, [12], part[500:], [13]])
    grammar, places = Grammar(words), rng.integers(1, len(words) - 1, (2, 400))
    a, b = np.concatenate([places[0], np.arange(1, 900)]), np.concatenate([places[1], np.arange(1, 900) + 3001])
    a, b = a[a != b], b[a != b]

    def common(i, j, way):
        n = 0
        while words[i + n * way] == words[j + n * way]:
            n += 1
        return n

    for ahead in (True, False):
        want = [common(i, j, 1 if ahead else -1) for i, j in zip(a.tolist(), b.tolist())]
        assert grammar.common(a, b, ahead).tolist() == want
