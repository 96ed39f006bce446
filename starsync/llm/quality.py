"""Text quality from random-indexing word vectors and a small neural network.

Every word has an index vector, a few signed ones at places its hash gives. What a word means is
learned by adding up the index vectors of its neighbours in a sample of texts. The vectors of a
document's words are averaged, a network with two layers tells good from bad, and a temperature
fitted on texts set apart makes its outputs probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsync.llm.pieces import small_batches
from starsync.llm.samples import sample_ids, texts_of

WIDTH = 128  # of a word vector; one byte of a hash gives a place and a sign
PART = re.compile(r"\w+|[^\w\s]+")
AGAIN = "\0again"  # stands for a word that repeats the one before it
REMEMBERED_WORDS = 300_000


def word_hashes(parts: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(p.encode()) for p in parts], "<u8").view(np.uint8).reshape(-1, 8)


def index_vectors(parts: list[str]) -> np.ndarray:
    hashes = word_hashes(parts)
    out = np.zeros((len(parts), WIDTH), np.float32)
    np.add.at(out, (np.arange(len(parts))[:, None], hashes & (WIDTH - 1)), np.where(hashes >> 7, -1, 1))
    return out


def learn_contexts(texts: list[str], window: int = 2, least: int = 20) -> tuple[dict[str, int], np.ndarray]:
    """Words that occur ``least`` times in ``texts``, and the sum of their neighbours' index vectors at length 2."""
    place: dict[str, int] = {}
    split = [t.lower().split() for t in texts]
    words = np.array([place.setdefault(w, len(place)) for own in split for w in own], np.int64)
    text = np.repeat(np.arange(len(split)), [len(own) for own in split])
    kept = np.flatnonzero(np.bincount(words, minlength=len(place)) >= least)
    row = np.full(len(place), -1)
    row[kept] = np.arange(len(kept))
    names, words = list(place), row[words]
    hashes = word_hashes([names[i] for i in kept])
    sums = np.zeros(len(kept) * WIDTH)
    for shift in range(1, window + 1):
        near = np.flatnonzero((text[shift:] == text[:-shift]) & (words[shift:] >= 0) & (words[:-shift] >= 0))
        for own, other in ((words[near], words[near + shift]), (words[near + shift], words[near])):
            at = own[:, None] * WIDTH + (hashes[other] & (WIDTH - 1))
            sums += np.bincount(at.ravel(), np.where(hashes[other] >> 7, -1.0, 1.0).ravel(), len(sums))
    vectors = sums.reshape(-1, WIDTH).astype(np.float32)
    return {names[i]: k for k, i in enumerate(kept)}, 2 * vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    """The network, with the learned part of each known word's vector taken through its first layer."""

    contexts: dict[str, int]
    context_rows: np.ndarray
    first: np.ndarray = field(default_factory=lambda: np.eye(WIDTH, dtype=np.float32))
    first_bias: np.ndarray = field(default_factory=lambda: np.zeros(WIDTH, np.float32))
    second: np.ndarray = field(default_factory=lambda: np.zeros(WIDTH, np.float32))
    second_bias: float = 0.0
    temperature: float = 1.0

    def __post_init__(self) -> None:
        self.place: dict[str, int] = {}
        self.rows = np.zeros((0, self.first.shape[1]), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("place", "rows")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def _learn(self, words: list[str]) -> None:
        """Add words to the table, with their vectors taken through the first layer."""
        parts = [PART.findall(w) or [w] for w in words]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        rows = np.add.reduceat(index_vectors([p for own in parts for p in own]), np.cumsum(lengths) - lengths) @ self.first
        known = [(i, self.contexts[w]) for i, w in enumerate(words) if w in self.contexts]
        if known:
            at, row = np.array(known).T
            rows[at] += self.context_rows[row]
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words)), strict=True))
        self.rows = np.concatenate([self.rows, rows])

    def pooled(self, texts: list[str]) -> np.ndarray:
        """The mean of each text's word vectors, after the first layer's weights."""
        out = np.zeros((len(texts), self.first.shape[1]), np.float32)
        for s in small_batches(texts):
            split = [t.lower().split() for t in texts[s]]
            flat = [w for words in split for w in words]
            if not flat:
                continue
            if len(self.place) > REMEMBERED_WORDS:
                self.__post_init__()
            new = list({AGAIN, *flat}.difference(self.place))
            if new:
                self._learn(new)
            at = np.fromiter(map(self.place.__getitem__, flat), np.int64, len(flat))
            lengths = np.fromiter(map(len, split), np.int64, len(split))
            starts, full = np.cumsum(lengths) - lengths, lengths > 0
            again = np.append(False, at[1:] == at[:-1])
            again[starts[full]] = False
            sums = np.add.reduceat(self.rows[at], starts[full]) + np.add.reduceat(again, starts[full], dtype=np.float32)[:, None] * self.rows[self.place[AGAIN]] * 4
            out[np.arange(s.start, s.stop)[full]] = sums / lengths[full, None]
        return out

    def score_texts(self, texts: list[str]) -> np.ndarray:
        hidden = np.maximum(self.pooled(texts) + self.first_bias, 0)
        return 1 / (1 + np.exp(-(hidden @ self.second + self.second_bias).astype(float) / self.temperature))

    def score(self, text: Column) -> Column:
        """The probability that a whole text is good; a missing text counts as empty."""

        @F.pandas_udf("double")
        def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series(self.score_texts(batch.tolist()), dtype="float64")

        return of(F.coalesce(text, F.lit("")))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 40, rate: float = 3e-3, seed: int = 1) -> list[np.ndarray]:
    """Weights and biases of both layers, by Adam on small batches; both classes weigh alike to half."""
    rng = np.random.default_rng(seed)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-4
    x = (x - mean) / scale
    p = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    m, v, step = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in np.array_split(order, max(1, len(x) // 256)):
            h = np.maximum(x[at] @ p[0] + p[1], 0)
            error = (1 / (1 + np.exp(-np.clip(h @ p[2] + p[3], -50, 50))) - y[at]) / len(at)
            back = np.outer(error, p[2]) * (h > 0)
            slopes = [x[at].T @ back + 1e-3 * p[0], back.sum(axis=0), h.T @ error + 1e-3 * p[2], error.sum(keepdims=True)]
            step += 1
            for i, g in enumerate(slopes):
                m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
                p[i] = p[i] - rate * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8)
    first = p[0] / scale[:, None]
    return [first, p[1] - mean @ first, p[2], p[3]]


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 5_000) -> QualityModel:
    """Fit on at most ``most`` documents of ``docs`` that ``labels`` (doc_id, quality 0 or 1) covers.

    A fifth of them is set apart for the temperature. Without labels of both kinds the model gives
    every text the share of good ones, or one half.
    """
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = texts_of(docs, sample_ids(known, most))
    y = sample["quality"].to_numpy(float)
    texts = sample["text"].tolist()
    model = QualityModel(*learn_contexts(texts))
    if len(set(y)) < 2:
        model.second_bias = 0.0 if not len(y) else 20.0 * (y[0] - 0.5)
        return model
    x = model.pooled(texts).astype(float)
    apart = np.arange(len(y)) % 5 == 0 if len(y) >= 50 else np.ones(len(y), bool)
    used = ~apart if len(y) >= 50 else apart
    first, first_bias, second, second_bias = fit_network(x[used], y[used])
    logits = np.maximum(x[apart] @ first + first_bias, 0) @ second + second_bias
    temperatures = np.geomspace(0.25, 8, 40)
    losses = [np.logaddexp(0, np.where(y[apart] > 0, -logits, logits) / t).mean() for t in temperatures]
    weights = [a.astype(np.float32) for a in (first, first_bias, second)]
    return QualityModel(model.contexts, model.context_rows @ weights[0], *weights, float(second_bias[0]), float(temperatures[int(np.argmin(losses))]))
