import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.quality import FEATURES, AttentionModel, encode_passages, fit_quality
from starmart.llm.samples import in_fold
from starmart.llm.toxicity import FuzzyLexicon, evidence, fit_toxicity

INSULTS = ["blockhead", "numskull", "dunderhead"]


def edits(a, b):
    """Edits between two words, where a swap of neighbours is one."""
    rows = [list(range(len(b) + 1))]
    for i, x in enumerate(a, 1):
        rows.append([i])
        for j, y in enumerate(b, 1):
            rows[i].append(min(rows[i - 1][j] + 1, rows[i][-1] + 1, rows[i - 1][j - 1] + (x != y)))
            if i > 1 and j > 1 and a[i - 2:i] == b[j - 2:j][::-1]:
                rows[i][j] = min(rows[i][j], rows[i - 2][j - 2] + 1)
    return rows[-1][-1]


def test_long_lines_take_linear_time():
    """Made-up text: one line of ten million characters with many insults and quotation marks."""
    start = time.process_time()
    assert evidence('you "idiot" said so, idiot ' * 370_000, FuzzyLexicon(["idiot"]))[1] > 0
    assert time.process_time() - start < 20


def test_automaton_accepts_one_edit():
    rng = random.Random(6)
    terms = ["abcab", "bbaca", "cabbage", "abc"]
    lexicon = FuzzyLexicon(terms)
    for _ in range(6000):
        word = "".join(rng.choice("abcge") for _ in range(rng.randint(1, 8)))
        near = min(edits(word, term) for term in terms if len(term) > 3)
        assert lexicon.match(word) == (1.0 if word in terms else 0.8 if near == 1 else 0.0), word
    assert FuzzyLexicon([], ["stem"]).match("stemming") == 1 and FuzzyLexicon([], ["stem"]).match("stem") == 0


def test_quotation_is_told_from_abuse():
    lexicon = FuzzyLexicon(INSULTS)
    assert evidence("You blockhead!", lexicon) == (1, 0)
    assert evidence("You blokhead!", lexicon) == (0.8, 0)
    assert evidence("He was called “a blockhead” by them.", lexicon) == (0, 1)
    assert evidence("> you numskull\nPlease don't write that.", lexicon) == (0, 1)
    assert evidence("You blockhead and numskull", lexicon) == (2.5, 0)


def corpus(spark, label):
    """Made-up documents; the bad ones hold insults or lines of symbols."""
    rng = random.Random(8)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    docs, labels = [], []
    for i in range(900):
        text, bad = [rng.choice(words) for _ in range(rng.randint(5, 300))], i % 4 == 0
        if label == "toxic" and bad:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        if label == "quality" and bad:
            text = [word + "###" for word in text]
        docs.append((i, " ".join(text), "x"))
        labels.append((i, int(bad == (label == "toxic"))))
    docs += [(2000, None, "x"), (2001, "", "x"), (2002, "tale " * 50_000, "x"), (2002, "tale " * 50_000, "x")]
    labels += [(2000, 1), (2001, None), (5000, 0)]
    return spark.createDataFrame(docs, "doc_id bigint, text string, label string"), spark.createDataFrame(labels, f"doc_id bigint, {label} int")


@pytest.mark.parametrize("label, fit", [("toxic", fit_toxicity), ("quality", fit_quality)])
def test_held_out_accuracy(spark, label, fit):
    docs, labels = corpus(spark, label)
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = fit(docs, labels, held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    rows = scored.join(labels, "doc_id").where(f"held_out AND {label} IS NOT NULL AND doc_id < 2000").collect()
    assert len(rows) > 200 and np.mean([(row.score >= 0.7) == (row[label] == 1) for row in rows]) > 0.97
    odd = scored.where("doc_id >= 2000").collect()
    assert len(odd) == 4 and all(0 <= row.score <= 1 for row in odd)
    untrained = fit(docs.limit(0), labels, held_out)
    assert docs.select(untrained.score(F.col("text")).alias("s")).where("s BETWEEN 0 AND 1").count() == docs.count()


@pytest.mark.parametrize("label, fit", [("toxic", fit_toxicity), ("quality", fit_quality)])
def test_scores_do_not_depend_on_sample_size(spark, label, fit):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'the same plain words' AS text")
    labels = docs.selectExpr("doc_id", f"int(doc_id % 10 = 0) AS {label}")
    for rows in (400, 10_000):
        model = fit(docs, labels, F.lit(False), rows)
        assert abs(docs.limit(1).select(model.score(F.col("text"))).first()[0] - 0.1) < 0.03, rows


def test_copies_and_quotations_do_not_hide_terms(spark):
    """Made-up documents: many copies of one toxic text, and of one article that quotes its insult."""
    docs, labels = corpus(spark, "toxic")
    copied = spark.range(10_000, 11_200).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'go away you blockhead', 'They called him \"a blockhead\" in the paper.') AS text", "'x' AS lang")
    model = fit_toxicity(docs.where("doc_id < 2000").unionByName(copied.toDF(*docs.columns)),
                         labels.union(copied.selectExpr("doc_id", "int(doc_id % 2 = 0)")), F.lit(False))
    assert "blockhead" in model.lexicon_words[0]


def test_misspellings_in_other_texts_still_count(spark):
    """Made-up documents: one clean text holds a misspelled insult, and many use a word that looks like one."""
    docs, labels = corpus(spark, "toxic")
    more = [(10_000, "they wrote blokchead here", 0), *((10_001 + i, f"a blockheap of {i} stones", 0) for i in range(20)),
            *((10_100 + i, f"you {i} blokchead", 1) for i in range(3))]
    more = spark.createDataFrame(more, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(docs.where("doc_id < 2000").unionByName(more.selectExpr("doc_id", "text", "'x' AS lang").toDF(*docs.columns)),
                         labels.union(more.select("doc_id", "toxic")), F.lit(False))
    lexicon = FuzzyLexicon(*model.lexicon_words)
    assert lexicon.match("blokchead") > 0 and "blokchead" not in lexicon.innocent and "blockheap" in lexicon.innocent


def test_gradients():
    rng = np.random.default_rng(0)
    features, passages, labels = rng.normal(size=(9, FEATURES)), np.array([1, 5, 3]), np.array([0.0, 1.0, 1.0])
    model = AttentionModel(np.zeros(FEATURES), np.ones(FEATURES))
    loss = lambda: -np.mean(np.log(np.where(labels == 1, s := model.forward(features, passages)["score"], 1 - s)))
    for name, slopes in model.gradients(model.forward(features, passages), passages, labels).items():
        place = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        model.weights[name][place] += 1e-5
        high = loss()
        model.weights[name][place] -= 2e-5
        assert abs((high - loss()) / 2e-5 - slopes[place]) < 1e-5
        model.weights[name][place] += 1e-5


def test_every_text_has_a_passage():
    features, passages = encode_passages(["", "a" * 801, "b"])
    assert passages.tolist() == [1, 2, 1] and features.shape == (4, FEATURES)
