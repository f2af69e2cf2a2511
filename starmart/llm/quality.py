"""Text quality by attention over passages, learned from labels of whole documents.

A document is a bag of passages.  Every passage is encoded from its character patterns and
its repeated words, gated attention decides how much each passage counts, and the weighted
mean of the encodings gives the score.  Encoder, attention and classifier are trained
together, so a document's label alone teaches which passages matter.
"""

from __future__ import annotations



import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.samples import labelled_sample
from starmart.llm.word_hashes import chunks

PASSAGE = 800
_KINDS = 8
FEATURES = _KINDS * _KINDS + 3
_SPACE, _BREAK, _LOWER, _UPPER, _DIGIT, _STOP, _SYMBOL, _OTHER = range(_KINDS)


def _kind(code: int) -> int:
    char = chr(code)
    if char == "\n":
        return _BREAK
    if char.isspace():
        return _SPACE
    if char.isdigit():
        return _DIGIT
    if char.isalpha():
        return _UPPER if char.isupper() else _LOWER
    return _STOP if char in ".,;:?'\"-()" else _SYMBOL if code < 128 else _OTHER


_KIND = np.array([_kind(code) for code in range(0x3000)], dtype=np.uint8)


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of all texts, and how many passages each text has (1 at least)."""
    lengths = np.array([len(text) for text in texts])
    passages = np.maximum(1, -(-lengths // PASSAGE))
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), dtype=np.uint32)
    total = int(passages.sum())
    features = np.zeros((total, FEATURES), dtype=np.float32)
    if len(codes):
        kinds = np.where(codes < len(_KIND), _KIND[np.minimum(codes, len(_KIND) - 1)], _LOWER).astype(np.int64)
        text = np.repeat(np.arange(len(texts)), lengths)
        inside = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        passage = (np.cumsum(passages) - passages)[text] + inside // PASSAGE
        pairs = passage[:-1] * _KINDS**2 + kinds[:-1] * _KINDS + kinds[1:]
        size = np.maximum(np.bincount(passage, minlength=total), 1)
        counts = np.bincount(pairs, minlength=total * _KINDS**2).reshape(total, -1)
        features[:, : _KINDS**2] = np.sqrt(counts / size[:, None])
        blank = kinds <= _BREAK
        starts = np.flatnonzero(~blank & np.append(True, blank[:-1]))
        padded = np.append(codes, np.zeros(6, dtype=np.uint32)).astype(np.int64)
        word = sum(padded[starts + i] * (31**i * 7 + 1) for i in range(6)) & 0xFFFFFFFF
        keys = (passage[starts] << 32) | word
        words = np.maximum(np.bincount(passage[starts], minlength=total), 1)
        distinct = np.bincount(np.unique(keys) >> 32, minlength=total)
        again = np.bincount(passage[starts][1:][keys[1:] == keys[:-1]], minlength=total)
        features[:, -3] = distinct / words
        features[:, -2] = again / words
        features[:, -1] = np.log1p(size / words) / 4
    return features, passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention over encoded passages (all weights as numpy arrays)."""

    HIDDEN, GATE = 16, 8

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.mean, self.scale, self.trained = mean, scale, False
        self.weights = {"encode": draw(FEATURES, self.HIDDEN), "encode_bias": np.zeros(self.HIDDEN),
                        "value": draw(self.HIDDEN, self.GATE), "gate": draw(self.HIDDEN, self.GATE),
                        "attend": draw(self.GATE, 1), "answer": draw(self.HIDDEN, 1), "answer_bias": np.zeros(1)}

    def forward(self, features: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        """The score of each document, with what ``gradients`` needs."""
        w, first = self.weights, np.cumsum(passages) - passages
        x = (features - self.mean) / self.scale
        encoded = np.tanh(x @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(encoded @ w["value"]), _sigmoid(encoded @ w["gate"])
        power = np.exp(np.clip(((value * gate) @ w["attend"])[:, 0], -30, 30))
        attention = power / np.repeat(np.add.reduceat(power, first), passages)
        pooled = np.add.reduceat(encoded * attention[:, None], first)
        score = _sigmoid((pooled @ w["answer"] + w["answer_bias"])[:, 0])
        return {"x": x, "encoded": encoded, "value": value, "gate": gate, "attention": attention,
                "pooled": pooled, "score": score, "first": first}

    def gradients(self, f: dict[str, np.ndarray], passages: np.ndarray, labels: np.ndarray,
                  counts: np.ndarray | float = 1.0) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss, in which a document counts ``counts`` times (1 on average)."""
        w = self.weights
        error = (counts * (f["score"] - labels) / len(labels))[:, None]
        pooled = np.repeat(error @ w["answer"].T, passages, axis=0)
        attention = (pooled * f["encoded"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(attention * f["attention"], f["first"]), passages)
        power = (f["attention"] * (attention - mean))[:, None]
        gated = power @ w["attend"].T
        value = gated * f["gate"] * (1 - f["value"] ** 2)
        gate = gated * f["value"] * f["gate"] * (1 - f["gate"])
        encoded = pooled * f["attention"][:, None] + value @ w["value"].T + gate @ w["gate"].T
        encoded *= 1 - f["encoded"] ** 2
        return {"encode": f["x"].T @ encoded, "encode_bias": encoded.sum(axis=0),
                "value": f["encoded"].T @ value, "gate": f["encoded"].T @ gate,
                "attend": (f["value"] * f["gate"]).T @ power,
                "answer": f["pooled"].T @ error, "answer_bias": error.sum(axis=0)}

    def train(self, features: np.ndarray, passages: np.ndarray, labels: np.ndarray, counts: np.ndarray | float = 1.0,
              steps: int = 300) -> None:
        """Adam over all documents at once, with a little weight decay."""
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            slopes = self.gradients(self.forward(features, passages), passages, labels, counts)
            for k, slope in slopes.items():
                slope = slope + 1e-4 * self.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                self.weights[k] -= 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        self.trained = True

    def score(self, text: Column) -> Column:
        """The chance that a text is of good quality, from 0 to 1; null counts as empty."""

        @F.pandas_udf("double")
        def scores(column: pd.Series) -> pd.Series:
            texts = column.tolist()
            found = [self.forward(*encode_passages(texts[low:high]))["score"] for low, high in chunks(texts)]
            return pd.Series(np.concatenate(found) if found else [], dtype="float64")

        return scores(F.coalesce(text, F.lit("")))


def fit_quality(docs: DataFrame, labels: DataFrame, held_out: Column, rows: int = 6_000) -> AttentionModel:
    """Train on about ``rows`` labelled documents (labels.quality); their encoded passages go to the driver.

    Classes are weighted as they occur among all labels.  Without labels of
    both classes the model stays untrained, and its scores say nothing.
    """

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: encode_passages([text])[0].astype(np.float16).tobytes())

    sample = labelled_sample(docs, labels, "quality", held_out, rows)
    seen = sample.select("label", "weight", encoded("text").alias("passages")).collect()
    if len({row["label"] for row in seen}) < 2:
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES))
    bags = [np.frombuffer(row["passages"], dtype=np.float16).reshape(-1, FEATURES) for row in seen]
    features = np.concatenate(bags).astype(np.float32)
    model = AttentionModel(features.mean(axis=0), features.std(axis=0) + 0.02)
    counts = np.array([row["weight"] for row in seen])
    model.train(features, np.array([len(bag) for bag in bags]), np.array([row["label"] for row in seen], dtype=float),
                counts / counts.mean())
    return model
