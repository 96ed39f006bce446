"""Toxicity by non-negative positive-unlabelled learning.

Known toxic documents are few, and documents without that mark may be toxic too. The classifier
learns from the marked ones and from plain text of the corpus. With the share of toxic documents
in the corpus (the class prior), the risk of taking plain text for clean is corrected for the toxic
documents hidden in it; where the corrected risk would fall below zero, the model has begun to
learn single documents by heart, and the step goes the other way. Documents known to be clean take no
part in that; they show how often the model raises a false alarm, and its scores are lowered until it
rarely does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsync.llm.samples import sample_ids, texts_of

REMEMBERED_WORDS = 200_000
CLEAR = 4.5  # standard errors; few of a hundred thousand marks reach that by chance


def marks(word: str) -> set[str]:
    """What is looked at in a word: itself, and its runs of four letters, ends included."""
    word = "<" + word.strip(".,;:!?\"'()[]*$%&#|") + ">"
    return {word, *(word[i : i + 4] for i in range(len(word) - 3))}


@dataclass
class ToxicityModel:
    """Weights of marks; a document's score comes from the marks it has anywhere in its text."""

    weights: dict[str, float]
    bias: float
    seen: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)
    plain: set[str] = field(default_factory=set, repr=False)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "seen": {}, "plain": set()}

    def found(self, text: str) -> set[str]:
        """The marks with a weight that a text has."""
        found: set[str] = set()
        if len(self.plain) > REMEMBERED_WORDS:
            self.plain.clear()
        for word in set(text.lower().split()) - self.plain:
            has = self.seen.get(word)
            if has is None:
                has = tuple(m for m in marks(word) if m in self.weights)
                if not has:
                    self.plain.add(word)
                    continue
                if len(self.seen) < REMEMBERED_WORDS:
                    self.seen[word] = has
            found.update(has)
        return found

    def score_texts(self, texts: list[str]) -> np.ndarray:
        logits = np.array([self.bias + sum(sorted(self.weights[m] for m in self.found(t))) for t in texts], float)
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))

    def score(self, text: Column) -> Column:
        """The score of a whole text, 0 to 1; a missing text counts as empty."""

        @F.pandas_udf("double")
        def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series(self.score_texts(batch.tolist()), dtype="float64")

        return of(F.coalesce(text, F.lit("")))


def marks_of_texts(texts: list[str]) -> tuple[list[str], list[np.ndarray]]:
    """All marks in ``texts``, and the numbers of those that each text has."""
    names: dict[str, int] = {}
    of_word: dict[str, np.ndarray] = {}
    found = []
    for text in texts:
        words = set(text.lower().split())
        for word in words.difference(of_word):
            of_word[word] = np.array([names.setdefault(m, len(names)) for m in sorted(marks(word))], np.int32)
        found.append(np.unique(np.concatenate([np.zeros(0, np.int32), *map(of_word.__getitem__, words)])))
    return list(names), found


def telling_marks(found: list[np.ndarray], toxic: np.ndarray, size: int, most: int) -> np.ndarray:
    """The marks whose share of documents differs most between toxic and other texts, by at least CLEAR standard errors."""
    a, b = (np.bincount(np.concatenate([f for f, k in zip(found, toxic, strict=True) if k == side]), minlength=size) for side in (True, False))
    x, y = a / toxic.sum(), b / (~toxic).sum()
    pooled = (a + b) / len(toxic)
    error = np.sqrt(np.maximum(pooled * (1 - pooled), 1e-9) * (1 / toxic.sum() + 1 / (~toxic).sum()))
    strength = np.where(a + b >= 5, np.abs(x - y) / error, 0)
    best = np.argsort(-strength, kind="stable")[:most]
    return best[strength[best] >= CLEAR]


def fit_non_negative(x: np.ndarray, toxic: np.ndarray, prior: float, rounds: int = 300, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier under the non-negative corrected risk.

    ``toxic`` marks the rows known to be toxic; the others are unlabelled.
    """
    w, m, v = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    w[-1] = np.log(prior / (1 - prior))
    n_toxic, n_plain = toxic.sum(), (~toxic).sum()
    for step in range(1, rounds + 1):
        g = x @ w[:-1].astype(np.float32) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(g, -50, 50)))
        as_clean = np.logaddexp(0, g)  # the loss of taking a row for clean
        corrected = as_clean[~toxic].mean() - prior * as_clean[toxic].mean()
        pull = np.where(toxic, -prior * p / n_toxic, p / n_plain)
        pull = pull + np.where(toxic, prior * (p - 1) / n_toxic, 0) if corrected >= 0 else -pull
        slope = np.append(pull.astype(np.float32) @ x, pull.sum()) + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    most_toxic: int = 1500,
    most_plain: int = 4500,
    most_marks: int = 1500,
    threshold: float = 0.3,
    false_alarms: float = 0.02,
    most_clean: int = 3000,
) -> ToxicityModel:
    """Fit on at most ``most_toxic`` documents that ``labels`` (doc_id, toxic) marks 1 and ``most_plain`` others of ``docs``.

    ``prior`` is the share of toxic documents; by default that among the labels. Of ``most_clean``
    documents marked 0 at most the share ``false_alarms`` scores ``threshold`` or more. Labels that are
    null or of unknown documents are ignored. Without a toxic document the model scores all 0.
    """
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    prior = min(max(prior, 1e-3), 0.9)
    toxic = sample_ids(known.filter("toxic = 1").select("doc_id"), most_toxic).withColumn("toxic", F.lit(True))
    plain = sample_ids(docs.select("doc_id"), most_plain).withColumn("toxic", F.lit(False))
    sample = texts_of(docs, toxic.unionByName(plain)).drop_duplicates(["text", "toxic"])
    marked = sample["toxic"].to_numpy(bool)
    if not marked.any() or marked.all():
        return ToxicityModel({}, -50.0)
    names, found = marks_of_texts(sample["text"].tolist())
    best = telling_marks(found, marked, len(names), most_marks)
    x = np.stack([np.isin(best, own, assume_unique=True) for own in found]).astype(np.float32)
    weights, bias = fit_non_negative(x, marked, prior)
    model = ToxicityModel({names[i]: float(w) for i, w in zip(best, weights, strict=True) if abs(w) > 1e-3}, bias)
    clean = sample_ids(known.filter("toxic = 0").select("doc_id"), most_clean)
    scores = docs.join(F.broadcast(clean), "doc_id").select(model.score(F.col("text")).alias("score")).toPandas()["score"]
    model.bias -= alarm_excess(scores.to_numpy(), threshold, false_alarms)
    return model


def alarm_excess(clean_scores: np.ndarray, threshold: float, false_alarms: float) -> float:
    """By how much logits must fall until at most ``false_alarms`` of clean documents reach the threshold."""
    if not len(clean_scores):
        return 0.0
    spare = int(false_alarms * len(clean_scores))  # so many may reach it
    highest = np.clip(np.sort(clean_scores)[-1 - spare], 1e-15, 1 - 1e-15)
    excess = np.log(highest / (1 - highest)) - np.log(threshold / (1 - threshold))
    return float(excess) + 1e-6 if excess >= 0 else 0.0


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; all columns kept."""
    return docs.filter(fit_toxicity(docs, labels, threshold=threshold).score(F.col("text")) < threshold)
