"""Language identification with a byte convolutional network.

Texts are lower-cased and cut into windows of 128 UTF-8 bytes. Filters of two, three
and four bytes run over each window, the largest response of each filter is kept, and
a softmax layer turns the responses into language probabilities. A text's language is
the one with the highest mean log probability over all its windows, weighted by their
bytes; ties go to the first in alphabetical order.

Texts that are null or hold no letter get the language ``und`` and score 0, as do all
texts when there is nothing to learn from. Repeated rows get equal results. An empty table
gives an empty result. Input columns with the name of a new one are replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from govlens.llm.texts import bounded_sample, held_out, with_text_columns

UNDETERMINED = "und"
WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
TRAINING_ROWS = 3_000
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Byte embedding, one kernel (width, embedding, filters) per width, and the softmax layer."""

    languages: list[str]
    embedding: np.ndarray
    kernels: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts (the last one of a text zero-padded), their text and size."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist(), strict=True))
    sizes = np.full(int(counts.sum()), WINDOW)
    ends = np.cumsum(counts)
    used = counts > 0
    sizes[ends[used] - 1] -= (counts * WINDOW - [len(t) for t in texts])[used]
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts), sizes


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], *, epochs: int = 1,
                  batch: int = 64, rate: float = 0.01, seed: int = 5) -> LanguageModel:
    """Fit the network with Adam on windows and language numbers; rare languages weigh more."""
    random = np.random.default_rng(seed)
    params = [random.normal(0, 0.5, (256, EMBEDDING)),
              *(random.normal(0, (w * EMBEDDING) ** -0.5, (w, EMBEDDING, FILTERS)) for w in WIDTHS),
              random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))), np.zeros(len(languages))]
    params = [p.astype(np.float32) for p in params]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    share = np.bincount(labels, minlength=len(languages)) / len(labels)
    weight = (1 / np.maximum(share, 1e-9) / len(languages)).astype(np.float32)
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(labels)), max(1, len(labels) // batch)):
            x, y = windows[rows].copy(), labels[rows]
            short = random.random(len(x)) < 0.3  # short texts must be known too
            x[short[:, None] & (np.arange(WINDOW) >= random.integers(8, WINDOW, len(x))[:, None])] = 0
            table, kernels, dense, bias = params[0], params[1:-2], params[-2], params[-1]
            near, pooled, places = table[x], [], []
            for k in kernels:
                found = sum(near[:, o:WINDOW - len(k) + 1 + o] @ k[o] for o in range(len(k)))
                places.append(found.argmax(1))
                pooled.append(found.max(1))
            hidden = np.concatenate(pooled, 1)
            logits = hidden @ dense + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(y)), y] -= 1
            p *= weight[y][:, None] / len(y)
            back = np.split(p @ dense.T, len(WIDTHS), 1)
            grads = [np.zeros_like(table)]
            for k, place, g in zip(kernels, places, back, strict=True):
                of_kernel = np.zeros_like(k)
                for o in range(len(k)):
                    byte = x[np.arange(len(x))[:, None], place + o]
                    of_kernel[o] = np.einsum("bf,bfe->ef", g, table[byte])
                    np.add.at(grads[0], byte, g[:, :, None] * k[o].T)
                grads.append(of_kernel)
            grads += [hidden.T @ p, p.sum(0)]
            step += 1
            for value, grad, (mean, square) in zip(params, grads, moments, strict=True):
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
        rate *= 0.5
    return LanguageModel(languages, params[0], params[1:-2], params[-2], params[-1])


def network(model: LanguageModel) -> Callable[[np.ndarray], np.ndarray]:
    """A function from windows to log probabilities.

    A filter's response is a sum over its bytes, so responses to each byte pair are
    tabulated once, and a window needs only look-ups.
    """
    tables = []
    for kernel in model.kernels:
        single = [model.embedding @ k for k in kernel]
        pairs = [(o, (single[o][:, None] + single[o + 1][None]).reshape(1 << 16, -1))
                 for o in range(0, len(kernel) - 1, 2)]
        tables.append((len(kernel), pairs, single[-1] if len(kernel) % 2 else None))

    def run(windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(model.languages)), np.float32)
        for start in range(0, len(windows), 64):  # a block stays in the processor's cache
            x = windows[start:start + 64].astype(np.intp)
            both = (x[:, :-1] << 8) | x[:, 1:]
            pooled = []
            for width, pairs, last in tables:
                length = WINDOW - width + 1
                found = pairs[0][1].take(both[:, :length], 0)
                for o, table in pairs[1:]:
                    found += table.take(both[:, o:o + length], 0)
                if last is not None:
                    found += last.take(x[:, width - 1:], 0)
                pooled.append(found.max(1))
            logits = np.concatenate(pooled, 1) @ model.dense + model.bias
            logits -= logits.max(1, keepdims=True)
            out[start:start + 64] = logits - np.log(np.exp(logits).sum(1, keepdims=True))
        return out

    return run


def train_language_model(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Learn the languages named in ``lang`` from at most ``rows`` texts outside the held-out fifth.

    All windows of the sampled texts are used. The sampled ids are few enough to
    broadcast. Returns None if fewer than two languages are known.
    """
    known = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id")
    sample = bounded_sample(known, "doc_id", rows).distinct()
    texts = docs.select("doc_id", "text", "lang").where("lang is not null").join(
        F.broadcast(sample), "doc_id")

    def cut(batches):
        for batch in batches:
            for text, lang in zip(batch["text"].fillna(""), batch["lang"], strict=True):
                if _LETTER.search(text):
                    windows, _, _ = windows_of([text.lower().encode()])
                    yield pd.DataFrame({"lang": [lang], "windows": [windows.tobytes()]})

    found = texts.mapInPandas(cut, "lang string, windows binary").toPandas().sort_values(["lang", "windows"])
    languages = sorted(found["lang"].unique())
    if len(languages) < 2:
        return None
    counts = [len(w) // WINDOW for w in found["windows"]]
    windows = np.frombuffer(b"".join(found["windows"]), np.uint8).reshape(-1, WINDOW)
    return train_network(windows, np.repeat(np.searchsorted(languages, found["lang"]), counts), languages)


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the windows."""

    def start() -> Callable:
        run = network(model) if model else None

        def compute(texts: list[bytes]) -> tuple[list[str], np.ndarray]:
            plain = [t.decode() for t in texts]
            lettered = [bool(run and _LETTER.search(t)) for t in plain]
            windows, owner, sizes = windows_of(
                [t.lower().encode() if ok else b"" for t, ok in zip(plain, lettered, strict=True)])
            if not len(windows):
                return [UNDETERMINED] * len(texts), np.zeros(len(texts))
            logs = run(windows)
            size = np.maximum(1, np.bincount(owner, sizes, len(texts)))
            sums = np.stack([np.bincount(owner, logs[:, k] * sizes, len(texts)) for k in range(logs.shape[1])], 1)
            best = sums.argmax(1)
            chance = np.bincount(owner, np.exp(logs[np.arange(len(logs)), best[owner]]) * sizes, len(texts)) / size
            return ([model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)],
                    np.clip(chance, 0, 1))

        return compute

    return with_text_columns(docs, start, T.StructType([
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
