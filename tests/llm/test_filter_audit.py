"""All texts here are made up for the tests."""

import random
import re
from itertools import permutations

from starmart.llm import filter_audit
from starmart.llm.filter_audit import RadixTrie, audit_filters

DOCS, LABELS = "doc_id bigint, text string, source string, n_chars int", "doc_id bigint, quality int, toxic int"


def brute_force(docs, labels):
    """Apply every order of the filters to every document."""
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    failed = []
    for i, text, source, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _, _ in docs)}
        failed.append((i, source or "", {f for f in fails if fails[f]}))
    rows = {}
    for part in {s for _, s, _ in failed}:
        mine = [(i, f) for i, s, f in failed if s == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                lost = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                removed_by[letter] += len(lost)
                rows[part, "".join(order), step] = [
                    len(left), len(lost), sum(letter in f for _, f in mine) - len(lost), sum(f == {letter} for _, f in mine),
                    sum(i in good for i in lost), sum(i in toxic for i in lost)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def audited(spark, docs, labels):
    rows = audit_filters(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(labels, LABELS)).collect()
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", 2000)
    rng = random.Random(1)
    beginnings = ["", "The same long beginning of many texts. " * 20, "Über ", "\x0b\x85\xa0 "]
    texts = [rng.choice(beginnings) + " ".join(rng.choice(["word", "WORD", "x%", "é", "a", "b", f"w{i}", f"{j}"]) for j in range(rng.choice([0, 3, 49, 50, 80])))
             for i in range(80)]
    docs = [(i, rng.choice(texts), rng.choice(["web", "books", None, ""]), 1) for i in range(300)]
    docs += [(300, None, "web", 1), (301, "", "web", 1), (None, texts[0], "web", 1), (None, texts[0], "web", None),
             (5, docs[5][1], "web", 1), (302, "A" * 200_000, "books", 1), (303, "A" * 200_000, "books", 1)]
    labels = [(i, rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 300, 2)]
    assert audited(spark, docs, labels) == brute_force(docs, labels)
    assert audited(spark, [], labels) == {}


def test_trie_keeps_the_smallest_value_of_each_text():
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 9))).encode() for _ in range(500)]
    trie, least = RadixTrie(), {}
    for text in texts:
        value = (rng.randint(0, 99),)
        trie.insert(text, value)
        least[text] = min(value, least.get(text, value))
    assert dict(trie.terminals()) == least
