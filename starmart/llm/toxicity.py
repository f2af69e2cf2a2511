"""Toxicity of texts: a mined lexicon, misspellings found by automaton, and the context of each hit.

The lexicon holds words and word beginnings that labelled toxic documents use in many
different contexts and other documents hardly ever.  Its trie is intersected with a
Levenshtein automaton, which accepts every word within one edit of a term (a swap of two
neighbours is one edit, too).  The product is
made deterministic step by step as words are read, so a word costs one table lookup for each
letter.  Each hit is then judged by a window of text around it: a term that stands between
quotation marks or on a quoted line is reported speech, and hits that stand close together
weigh more.  Logistic regression on the evidence of both kinds gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.samples import labelled_sample

WORD = re.compile(r"\w+")
STEM = 5
#: Terms shorter than this have too many innocent neighbours to allow an edit.
FUZZY_LENGTH = 5
WINDOW = 80
_OPENING = "\"“„«‹‘"
_CLOSING = "\"”“»›’"
_QUOTATION = re.compile(f"[{_OPENING}]|^>", re.MULTILINE)


class FuzzyLexicon:
    """Words within one edit of a term, or that begin with a stem."""

    def __init__(self, terms: Iterable[str], stems: Iterable[str] = (), innocent: Iterable[str] = ()):
        self.innocent = frozenset(innocent)
        self.children: list[dict[str, int]] = [{}]
        self.term_length: list[int] = [0]
        self.stem: list[bool] = [False]
        for words, is_stem in ((terms, False), (stems, True)):
            for word in words:
                node = 0
                for letter in word:
                    node = self.children[node].setdefault(letter, len(self.children))
                    if node == len(self.children):
                        self.children.append({})
                        self.term_length.append(0)
                        self.stem.append(False)
                if is_stem:
                    self.stem[node] = True
                else:
                    self.term_length[node] = len(word)
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.found: list[float] = []
        self.steps: list[dict[str, int]] = []
        self.known: dict[str, float] = {}
        self.start = self._state({(0, 0, "")})

    def _state(self, positions: set[tuple[int, int, str]]) -> int:
        """The number of a set of (trie node, edits so far, letter due), closed under skipped letters of a term.

        A letter is due where the second of two swapped letters has been read and the first must follow.
        """
        positions |= {(child, 1, "") for node, edits, _ in positions if not edits for child in self.children[node].values()}
        key = frozenset(positions)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
            self.found.append(max((
                1.0 if not edits else 0.8 for node, edits, due in key
                if not due and self.term_length[node] and (not edits or self.term_length[node] >= FUZZY_LENGTH)), default=0.0))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits, due in self.members[state]:
            children = self.children[node]
            if due:
                if letter == due:
                    after.add((node, 1, ""))
                continue
            if letter in children:
                after.add((children[letter], edits, ""))
            if not edits:
                after.add((node, 1, ""))
                after |= {(child, 1, "") for child in children.values()}
                after |= {(self.children[child][letter], 1, first) for first, child in children.items()
                          if letter in self.children[child]}
        return self._state(after)

    def match(self, word: str) -> float:
        """1 for a term or a word with a stem, 0.8 for a misspelled term, 0 for other words."""
        hit = self.known.get(word)
        if hit is None:
            if len(self.known) > 500_000:
                self.known.clear()
            hit = self.known[word] = self._match(word)
        return hit

    def _match(self, word: str) -> float:
        node = 0
        for letter in word:
            if self.stem[node]:
                return 1.0
            node = self.children[node].get(letter, -1)
            if node < 0:
                break
        state = self.start
        for letter in word:
            following = self.steps[state].get(letter)
            if following is None:
                following = self.steps[state][letter] = self._step(state, letter)
            state = following
            if not self.members[state]:
                return 0.0
        hit = self.found[state]
        return 0.0 if hit < 1 and word in self.innocent else hit


def _quotations(text: str) -> Callable[[int, int], bool]:
    """A test whether a hit from ``start`` to ``end`` is quoted; hits must be asked for in order.

    A hit is quoted on a quoted line, or if the window around it opens a quotation before it
    and closes it after it.
    """
    line = seen = 0

    def quoted(start: int, end: int) -> bool:
        nonlocal line, seen
        line, seen = max(line, text.rfind("\n", seen, start) + 1), start  # text before the last hit isn't read again
        if text.startswith(">", line):
            return True
        before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
        for opening, closing in zip(_OPENING, _CLOSING, strict=True):
            opened = before.count('"') % 2 if opening == '"' else before.rfind(opening) > before.rfind(closing)
            if opened and closing in after:
                return True
        return False

    return quoted


def evidence(text: str, lexicon: FuzzyLexicon) -> tuple[float, float]:
    """How much of a text's toxic wording is direct and how much is quoted."""
    lower = text.lower()
    hits = {word for word in set(WORD.findall(lower)) if lexicon.match(word)}
    direct = quoted = 0.0
    if hits:
        last, is_quoted = -WINDOW, _quotations(lower)
        for found in WORD.finditer(lower):
            if found[0] in hits:
                weight = lexicon.match(found[0]) * (1.5 if found.start() - last < WINDOW else 1.0)
                last = found.end()
                if is_quoted(found.start(), found.end()):
                    quoted += weight
                else:
                    direct += weight
    return direct, quoted


def _features(found: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(found)), np.minimum(found, 1), np.log1p(found)])


def _logistic(features: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression with a small ridge, by Newton's method; a row counts ``counts`` times."""
    weights, ridge = np.zeros(features.shape[1]), np.diag([1e-3] + [0.05] * (features.shape[1] - 1))
    for _ in range(50):
        chance = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (counts * (chance - labels)) + ridge @ weights
        curve = (features * (counts * chance * (1 - chance))[:, None]).T @ features + ridge
        step = np.linalg.solve(curve, slope)
        weights -= np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return weights


class ToxicityModel:
    """A lexicon and the weights of the evidence it finds."""

    def __init__(self, lexicon_words: tuple[list[str], list[str], list[str]], weights: np.ndarray):
        self.lexicon_words, self.weights = lexicon_words, weights

    def score(self, text: Column) -> Column:
        """The chance that a text is toxic, from 0 to 1; null counts as empty."""
        words, weights = self.lexicon_words, self.weights

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            lexicon = FuzzyLexicon(*words)
            for texts in batches:
                found = np.array([evidence(text, lexicon) for text in texts]).reshape(-1, 2)
                yield pd.Series(1 / (1 + np.exp(-_features(found) @ weights)))

        return scores(F.coalesce(text, F.lit("")))


def _unquoted(text: str) -> str:
    """A text without the words that it quotes."""
    if not _QUOTATION.search(text):
        return text
    quoted = _quotations(text)
    return WORD.sub(lambda word: "" if quoted(word.start(), word.end()) else word[0], text)


def _distinct_texts(sample: DataFrame) -> DataFrame:
    """(text_id, label, text) of each different text of a sample, so that copies of a text count once."""
    return sample.select(F.xxhash64("text").alias("text_id"), "label", "text").dropDuplicates(["text_id", "label"])


def _mine_terms(texts: DataFrame) -> list[str]:
    """Words and beginnings (marked by a final ``*``) that set toxic texts apart.

    Other texts may quote a term: only their own wording counts against it.
    """

    @F.pandas_udf("string")
    def unquoted(column: pd.Series) -> pd.Series:
        return column.map(_unquoted)

    words = lambda text: F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}_]+"), lambda w: w != "")
    both = lambda word: F.array(word, F.when(F.length(word) > STEM, F.concat(F.substring(word, 1, STEM), F.lit("*"))))
    placed = F.transform("words", lambda word, i: F.struct(word.alias("word"), F.xxhash64(
        F.get("words", i - 1), F.get("words", i + 1)).alias("context")))
    toxic = (texts.where("label = 1").select("text_id", words("text").alias("words")).select("text_id", F.explode(placed).alias("w"))
             .select("text_id", "w.context", F.explode(both(F.col("w.word"))).alias("term")).where("term IS NOT NULL")
             .groupBy("term").agg(F.approx_count_distinct("context").alias("contexts"),
                                  F.approx_count_distinct("text_id").alias("toxic")))
    other = (texts.where("label = 0").select(F.array_distinct(words(unquoted("text"))).alias("words"))
             .select(F.explode(F.array_distinct(F.flatten(F.transform("words", both)))).alias("term")).where("term IS NOT NULL")
             .groupBy("term").agg(F.count(F.lit(1)).alias("other")))
    sizes = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    ratio = (F.col("toxic") / max(sizes.get(1, 0), 1)) / ((F.coalesce("other", F.lit(0)) + 0.5) / (sizes.get(0, 0) + 1))
    terms = (toxic.where("contexts >= 3 AND toxic >= 3 AND contexts >= 0.5 * toxic").join(other, "term", "left")
             .where(ratio > 30).orderBy("term"))
    return [row["term"] for row in terms.select("term").collect()]


def _innocent_words(texts: DataFrame, terms: list[str], stems: list[str]) -> list[str]:
    """Ordinary words that only look like misspelled terms.

    Such a word is used, not only quoted, in at least two different texts that aren't toxic, and
    toxic texts don't use it more than twice as often.  A misspelling that slips into other
    texts now and then stays one.
    """

    @F.pandas_udf("array<string>")
    def lookalikes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = FuzzyLexicon(terms, stems)
        for column in batches:
            yield column.map(lambda text: [w for w in set(WORD.findall(_unquoted(text.lower()))) if 0 < lexicon.match(w) < 1])

    sizes = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    found = (texts.select("label", F.explode(lookalikes("text")).alias("word"))
             .groupBy("word").agg(F.count_if(F.col("label") == 0).alias("other"), F.count_if(F.col("label") == 1).alias("toxic"))
             .where((F.col("other") >= 2) & (F.col("toxic") * sizes.get(0, 0) <= 2 * F.col("other") * sizes.get(1, 0))))
    return [row["word"] for row in found.select("word").collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, rows: int = 20_000) -> ToxicityModel:
    """Learn a model from about ``rows`` labelled documents (labels.toxic), which also bound the number of terms.

    Without toxic labels the lexicon is empty and every text gets the same low score.
    """
    sample = labelled_sample(docs, labels, "toxic", held_out, rows)
    texts = _distinct_texts(sample)
    mined = _mine_terms(texts)
    stems = [term[:-1] for term in mined if term.endswith("*")]
    terms = [term for term in mined if not term.endswith("*")]
    lexicon_words = (terms, stems, _innocent_words(texts, terms, stems) if mined else [])

    @F.pandas_udf("array<double>")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = FuzzyLexicon(*lexicon_words)
        for texts in batches:
            yield texts.map(lambda text: list(evidence(text, lexicon)))

    seen = sample.select("label", "weight", both("text").alias("found")).collect()
    # one imagined text of each kind keeps the weights finite and in order where labels are few
    found = np.array([row["found"] for row in seen] + [[0, 0], [2, 0]], dtype=float)
    answers = np.array([row["label"] for row in seen] + [0, 1], dtype=float)
    counts = np.array([row["weight"] for row in seen])
    counts = np.append(counts / counts.mean() if seen else counts, [1, 1])
    return ToxicityModel(lexicon_words, _logistic(_features(found), answers, counts))
