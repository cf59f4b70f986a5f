"""Quality rules: plain counts, then a hashed n-gram log-likelihood ratio.

Words and word pairs are hashed into 65,536 buckets. One multinomial counts them in
texts that people marked as good (the trusted target), the other in the whole corpus.
A text's score is the mean log ratio of the two over its n-grams, so length does not
matter; a fixed threshold decides every document alike.

Empty and null texts have no words and fail the base rule. Without trusted texts every
ratio is 0, and only the base rule decides. Ties do not arise: equal texts get equal
results. An empty table gives an empty result. Input columns with the name of a new one are
replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from govlens.llm.texts import (WordHashes, bounded_sample, held_out, keep_rows, text_slices,
                               with_text_columns)

BUCKET_BITS = 16
TRUSTED_ROWS = 20_000
MIN_RATIO = -0.12
#: N-grams that each bucket is taken to have, beyond those counted, in its share of the corpus.
PRIOR_NGRAMS = 10
WINDOW = 8
_SPACES, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
_MIX, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

FIELDS = T.StructType([T.StructField(n, T.LongType()) for n in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [
    T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType()),
    T.StructField("ratio", T.DoubleType())])


def buckets_of(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and of all neighbouring pairs, and the document of each."""
    shift = np.uint64(64 - BUCKET_BITS)
    same = doc[:-1] == doc[1:]
    pairs = ((words[:-1] * _SECOND) ^ words[1:])[same] * _MIX
    return (np.concatenate([(words * _MIX) >> shift, pairs >> shift]).astype(np.int64),
            np.concatenate([doc, doc[:-1][same]]))


def corpus_ratio(docs: DataFrame, labels: DataFrame, trusted_rows: int = TRUSTED_ROWS) -> np.ndarray:
    """The log ratio of each bucket: trusted texts against every text of the corpus.

    The corpus side counts every document. The trusted side takes at most
    ``trusted_rows`` texts that ``labels.quality`` marks 1, outside the held-out fifth.
    """
    good = (labels.where((F.col("quality") == 1) & ~held_out(F.col("doc_id")))
            .select("doc_id").distinct())
    marked = bounded_sample(good, "doc_id", trusted_rows).withColumn("trusted", F.lit(True))
    texts = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id", "left").select(
        "text", F.coalesce("trusted", F.lit(False)).alias("trusted"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, totals = WordHashes(), np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for rows, values in text_slices(batch):
                found, doc = buckets_of(*hashes.of([t.split() for t in values]))
                chosen = rows.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
                totals[0] += np.bincount(found, minlength=totals.shape[1])
                totals[1] += np.bincount(found[chosen[doc]], minlength=totals.shape[1])
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *map(pa.array, totals[:, used])],
                                         names=["bucket", "corpus", "target"])

    table = (texts.mapInArrow(count, "bucket int, corpus long, target long").groupBy("bucket")
             .agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toArrow())
    counts = np.zeros((2, 1 << BUCKET_BITS))
    for side, name in enumerate(("corpus", "target")):
        counts[side, table["bucket"].to_numpy()] = table[name].to_numpy()
    if not counts[1].any():
        return np.zeros(1 << BUCKET_BITS, np.float32)
    # What is expected of a bucket if trusted texts were like the corpus. Few n-grams more on
    # both sides leave rare buckets near 1, while frequent ones tell also in few texts.
    expected = counts[0] * (counts[1].sum() / counts[0].sum())
    return np.log((counts[1] + PRIOR_NGRAMS) / (expected + PRIOR_NGRAMS)).astype(np.float32)


def repeated_words(words: np.ndarray, doc: np.ndarray, texts: int) -> np.ndarray:
    """For each text, how many words stand in a window of eight that occurs twice or more."""
    starts = np.flatnonzero(doc[:1 - WINDOW] == doc[WINDOW - 1:]) if len(words) >= WINDOW else np.zeros(0, int)
    if not len(starts):
        return np.zeros(texts, np.int64)
    key = doc[starts].astype(np.uint64) * _SECOND
    for k in range(WINDOW):
        key = (key ^ words[starts + k]) * _MIX
        key ^= key >> np.uint64(29)
    order = np.argsort(key, kind="stable")
    first, second = order[:-1], order[1:]
    near = np.flatnonzero(key[first] == key[second])
    first, second = starts[first[near]], starts[second[near]]
    equal = doc[first] == doc[second]
    for k in range(WINDOW):  # the words decide, not the key
        equal &= words[first + k] == words[second + k]
    twice = np.unique(np.concatenate([first[equal], second[equal]]))
    edges = np.bincount(twice, minlength=len(words) + 1) - np.bincount(twice + WINDOW, minlength=len(words) + 1)
    return np.bincount(doc[np.cumsum(edges)[:-1] > 0], minlength=texts)


def judge(ratio: np.ndarray, min_ratio: float) -> Callable[[], Callable[[list[bytes]], tuple]]:
    """What a task runs: a function from texts to the values of ``FIELDS``."""

    def start() -> Callable[[list[bytes]], tuple]:
        hashes = WordHashes()

        def measure(texts: list[bytes]) -> tuple:
            split = [t.split() for t in texts]
            words, doc = hashes.of(split)
            n_words = np.fromiter(map(len, split), np.int64, len(texts))
            chars = [len(t.translate(None, _SPACES).decode()) for t in texts]
            symbols = [len(t) - len(t.translate(None, _SYMBOLS)) for t in texts]
            lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
            copies = [len(x) - len(set(x)) for x in lines]
            repeats = repeated_words(words, doc, len(texts))
            failed = (n_words < 20) | (100 * repeats > 30 * n_words)
            found, owner = buckets_of(words, doc)
            total = np.bincount(owner, ratio[found], len(texts))
            mean = total / np.maximum(1, np.bincount(owner, minlength=len(texts)))
            return n_words, chars, symbols, copies, repeats, failed, ~failed & (mean >= min_ratio), mean

        return measure

    return start


def apply_quality_rules(docs: DataFrame, ratio: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Add the counts, ``base_failed``, the verdict ``kept`` and the mean log ratio ``ratio``."""
    return with_text_columns(docs, judge(ratio, min_ratio), FIELDS)


def keep_good(docs: DataFrame, ratio: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """The rows that the quality rules keep, with all their columns."""
    begin = judge(ratio, min_ratio)

    def start() -> Callable:
        measure = begin()
        return lambda texts: measure(texts)[6]

    return keep_rows(docs, start)
