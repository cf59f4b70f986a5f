"""Passages that documents have in common, word for word.

The mark of a run of twenty words is the least hash among its runs of eight words. Neighbouring
runs mostly have the same mark, so a text has about one for seven words, and equal runs have
equal marks. Only runs whose mark occurs on both sides are compared: their hashes on one side are
reduced to one row each before the other side's places meet them, so a passage that very many
documents share never multiplies. Two independent 64-bit hashes stand for a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from govlens.functions import rank_tier, tier_rank
from govlens.session import staged, unstage

PASSAGE_WORDS = 20
MARK_WORDS = 8
TEXTS_AT_ONCE = 64
_MIXERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def run_hashes(words: np.ndarray, size: int, mixer: np.uint64) -> np.ndarray:
    """The hash of each run of ``size`` words, from word hashes.

    Runs double in length until their lengths add up to ``size``.
    """
    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        both = (left * mixer) ^ (right + mixer)
        return (both ^ (both >> np.uint64(31))) * mixer

    found, covered, power, length = None, 0, words, 1
    while True:
        if size & length:
            found = power if found is None else joined(found[:max(0, len(power) - covered)], power[covered:])
            covered += length
        if covered == size:
            return found
        power, length = joined(power[:-length], power[length:]), 2 * length


def run_marks(words: np.ndarray, size: int) -> np.ndarray:
    """The mark of each run of ``size`` words, from word hashes."""
    length = min(MARK_WORDS, size)
    parts, runs = run_hashes(words, length, _MIXERS[0]), len(words) - size + 1
    return reduce(np.minimum, (parts[k:k + runs] for k in range(size - length + 1))).view(np.int64)


class Runs(NamedTuple):
    """Some documents and the runs of their texts: for each its document's row, its place there and its mark."""

    rows: pa.RecordBatch
    word_hashes: np.ndarray
    start: np.ndarray
    row: np.ndarray
    place: np.ndarray
    total_words: np.ndarray
    mark: np.ndarray


def _read_runs(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[Runs]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            rows = batch.slice(start, TEXTS_AT_ONCE)
            split = [(text or "").lower().split() for text in rows.column("text").to_pylist()]
            counts = np.array([len(w) for w in split])
            if counts.max() < words:
                continue
            hashed = pd.util.hash_array(np.array([w for part in split for w in part], object))
            owner = np.repeat(np.arange(len(split)), counts)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            whole = np.flatnonzero(place + words <= counts[owner])
            yield Runs(rows, hashed, whole, owner[whole], place[whole], counts[owner[whole]], run_marks(hashed, words)[whole])


def passage_marks(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """The marks (doc_id, mark) of all runs of ``words`` words in each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _read_runs(batches, words):
            found = pd.DataFrame({"row": runs.row, "mark": runs.mark}).drop_duplicates()
            yield pa.RecordBatch.from_arrays(
                [runs.rows.column("doc_id").take(pa.array(found["row"])), pa.array(found["mark"])], names=["doc_id", "mark"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, T.StructType([docs.schema["doc_id"], T.StructField("mark", T.LongType())]))


def passage_runs(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Replace ``text`` and ``marks`` by one row for each run of ``words`` words that has one of the marks.

    ``place`` counts from 0, ``h1`` and ``h2`` are the run's hashes. Words are the parts of the
    lower-cased text between white space. ``total_words`` is their number in the document.
    """
    kept = docs.drop("text", "marks").schema
    names, made = kept.names, ["total_words", "place", "h1", "h2"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _read_runs(batches, words):
            wanted = np.flatnonzero(np.isin(runs.mark, runs.rows.column("marks").flatten().to_numpy(zero_copy_only=False)))
            hashes = [run_hashes(runs.word_hashes, words, m)[runs.start[wanted]].view(np.int64) for m in _MIXERS]
            columns = [runs.rows.column(c).take(pa.array(runs.row[wanted])) for c in names]
            values = [runs.total_words[wanted], runs.place[wanted], *hashes]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, values)], names=[*names, *made])

    return docs.mapInArrow(run, T.StructType([*kept, *(T.StructField(n, T.LongType()) for n in made)]))


def _with_shared_marks(open_docs: DataFrame, protected: DataFrame, words: int) -> list[DataFrame]:
    """The documents of each side that have marks in common with the other side, with these ``marks``."""
    sides = [open_docs, protected]
    marks = [staged(passage_marks(docs, words), "passage_marks") for docs in sides]
    one, other = (m.select("mark").distinct() for m in marks)
    shared = staged(one.join(other.hint("merge"), "mark"), "shared_marks")
    found = [staged(m.join(shared, "mark").groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("mark").alias("marks")),
                    "document_marks") for m in marks]
    for table in (*marks, shared):
        unstage(table)
    return [docs.join(f, F.col("doc_id").eqNullSafe(F.col("_doc"))).drop("_doc") for docs, f in zip(sides, found, strict=True)]


def copied_passages(open_docs: DataFrame, protected: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Open documents that repeat passages of protected ones.

    Both have doc_id, site_id, text and ``effective_label``. ``copied_words`` counts each
    place of a shared passage once; ``source_label`` is the highest label among the
    protected documents that share one.
    """
    open_docs, protected = _with_shared_marks(
        open_docs.select("doc_id", "site_id", "text"),
        protected.select("doc_id", "text", tier_rank("effective_label").alias("rank")), words)
    sources = passage_runs(protected.drop("doc_id"), words).groupBy("h1", "h2").agg(F.max("rank").alias("rank"))
    # texts yield far more runs than their size lets Spark expect, so neither side may be broadcast
    shared = passage_runs(open_docs, words).join(sources.hint("merge"), ["h1", "h2"])
    following = F.lead("place").over(Window.partitionBy("doc_id").orderBy("place"))
    added = F.least(F.lit(words), F.coalesce(following - F.col("place"), F.lit(words)))
    return shared.withColumn("_added", added).groupBy("doc_id", "site_id").agg(
        F.sum("_added").alias("copied_words"), F.max("total_words").alias("total_words"),
        rank_tier(F.max("rank")).alias("source_label"))
