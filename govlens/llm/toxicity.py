"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams.

Features are the distinct words, word pairs and pairs with one word skipped of a
text, hashed to 24 bits. Per-coordinate learning rates and an L1 penalty leave a few
hundred non-zero weights, which are small enough to send to every task. The penalty grows
with the square root of the labelled texts, as chance does in their summed gradients.

An empty or null text gets the score of the bias alone. Without labelled rows of both
classes the model has no weights and scores every text with the share of toxic labels
(0 if there are none), so nothing is rejected by mistake. Repeated rows get equal scores,
and a label that is repeated for an id counts once, as toxic if any of its rows says so.
Input columns with the name of a new one are replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from govlens.llm.texts import (WordHashes, bounded_sample, folded, held_out, keep_rows,
                               with_text_columns)

HASH_BITS = 24
TRAINING_ROWS = 10_000
_PAIR, _SKIP, _SECOND = (np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature number, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def features_of(texts: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in a row (with repeats) and the text of each one."""
    words, doc = hashes.of([folded(t).split() for t in texts])
    shift = np.uint64(64 - HASH_BITS)
    found, owner = [(words * _PAIR) >> shift], [doc]
    for gap, salt in ((1, _PAIR), (2, _SKIP)):
        same = doc[:-gap] == doc[gap:]
        found.append((((words[:-gap] * salt) ^ (words[gap:] * _SECOND))[same] * _PAIR) >> shift)
        owner.append(doc[:-gap][same])
    return np.concatenate(found).astype(np.int64), np.concatenate(owner)


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, *, alpha: float = 2.0, beta: float = 1.0,
             l1: float = 0.24, l2: float = 1.0, positive: float = 3.0,
             epochs: int = 6, seed: int = 7, size: int = 1 << HASH_BITS) -> ToxicityModel:
    """Train on one array of distinct feature numbers below ``size`` for each labelled text.

    Toxic texts are rare, so each counts ``positive`` times. ``l1`` is the penalty for one
    text; that for n texts is the square root of n times as high.
    """
    rate = float(labels.mean()) if len(labels) else 0.0
    if rate in (0.0, 1.0):
        bias = float(np.log((rate + 1e-6) / (1 - rate + 1e-6)))
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), bias)
    penalty = l1 * len(rows) ** 0.5
    z, n = np.zeros(size + 1, np.float32), np.zeros(size + 1, np.float32)  # the last is the bias

    def weights(i: np.ndarray) -> np.ndarray:
        w = np.sign(z[i]) * penalty - z[i]
        w[(np.abs(z[i]) <= penalty) & (i < size)] = 0.0
        return w / ((beta + np.sqrt(n[i])) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            i = np.append(rows[k], size)
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            g *= positive if labels[k] else 1.0
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    used = np.flatnonzero(np.abs(z[:-1]) > penalty)
    return ToxicityModel(used, weights(used).astype(np.float32), float(weights(np.array([size]))[0]))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn ``labels.toxic`` from at most ``rows`` labelled texts outside the held-out fifth.

    Only distinct feature numbers of the sampled texts reach the driver.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("label")))
    sample = bounded_sample(known, "doc_id", rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")

    def start() -> Callable:
        hashes = WordHashes()

        def compute(values: list[bytes]) -> list:
            found, doc = features_of(values, hashes)
            return [[np.unique(part).astype(np.int32) for part in
                     np.split(found[order], np.cumsum(np.bincount(doc, minlength=len(values)))[:-1])]
                    for order in [np.argsort(doc, kind="stable")]]

        return compute

    fields = T.StructType([T.StructField("features", T.ArrayType(T.IntegerType()))])
    table = with_text_columns(texts, start, fields).select("label", "features").toArrow()
    lists = [np.asarray(x.values, np.int32) for x in table["features"]]
    order = sorted(range(len(lists)), key=lambda i: (len(lists[i]), lists[i][:8].tolist()))
    truth = table["label"].to_numpy().astype(float)
    return fit_ftrl([lists[i] for i in order], truth[order])


def scorer(model: ToxicityModel) -> Callable[[], Callable[[list[bytes]], np.ndarray]]:
    """What a task runs: a function from texts to scores between 0 and 1."""

    def start() -> Callable[[list[bytes]], np.ndarray]:
        hashes, dense = WordHashes(), np.zeros(1 << HASH_BITS, np.float32)
        dense[model.features] = model.weights

        def score(texts: list[bytes]) -> np.ndarray:
            found, doc = features_of(texts, hashes)
            hit = np.flatnonzero(dense[found])
            once = np.unique((doc[hit] << HASH_BITS) | found[hit])
            total = np.bincount(once >> HASH_BITS, dense[once & ((1 << HASH_BITS) - 1)], len(texts))
            return 1 / (1 + np.exp(-np.clip(total + model.bias, -35, 35)))

        return score

    return start


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from 0.5 on)."""
    begin = scorer(model)

    def start() -> Callable:
        score = begin()

        def compute(texts: list[bytes]) -> tuple:
            p = score(texts)
            return p, (p >= 0.5).astype(np.int32)

        return compute

    return with_text_columns(docs, start, T.StructType([
        T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    begin = scorer(model)

    def start() -> Callable:
        score = begin()
        return lambda texts: score(texts) < threshold

    return keep_rows(docs, start)
