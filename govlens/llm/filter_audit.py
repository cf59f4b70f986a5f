"""How document filters interact: what each removes, alone, in any order and on average.

A document that fails some of the filters survives exactly those subsets of filters that
hold none of them. So each document becomes one word with a bit for every subset, 32 bits
for five filters. Carry-save adders count the set bits of each position over many words at
once, which gives the survivors of all subsets for each part of the corpus and each label.
Every figure of every filter order follows from those counts.

Null texts count as empty. Of rows with equal texts, those with the smallest id pass the
copy filter; a null id is larger than any other. A document is good or toxic if any of its
label rows says so. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from govlens.llm.texts import with_text_columns
from govlens.session import staged

#: Filters by letter; the place of a letter is its bit in a set of filters.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
_UPPER, _SYMBOLS = bytes(range(65, 91)), b"#$%&*|"


def text_failures(text: bytes) -> int:
    """The set of filters on the text alone that it fails.

    A: fewer than 100 words. B: fewer than 80 % distinct words. C: more than 10 % capitals
    A-Z. D: one of the symbols ``#$%&*|``.
    """
    words = text.split()
    return ((len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, _UPPER))) > 10 * len(text.decode())) << 2
            | (len(text.translate(None, _SYMBOLS)) < len(text)) << 3)


def survival_words(filters: int = len(FILTERS)) -> np.ndarray:
    """For each set of failed filters the word whose bit S is set if subset S removes nothing."""
    subsets = np.arange(1 << filters)
    return ((subsets[:, None] & subsets == 0) << subsets).sum(1).astype(np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many words have each bit set.

    A carry-save adder turns three words into their sums and carries without a carry from
    bit to bit. Words of one weight are added until two are left, carries go to the next.
    """
    counts, weight = np.zeros(32, np.int64), 0
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        counts += (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, dtype=np.int64) << weight
        words, weight = np.concatenate(carries), weight + 1
    return counts


def document_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, ``part`` (its language), ``word``, ``good`` and ``toxic``.

    Texts are read once; only their digests are shuffled, to find copies.
    """
    def start() -> Callable:
        return lambda texts: (map(text_failures, texts), [hashlib.sha256(t).digest() for t in texts])

    checked = staged(with_text_columns(
        docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part")), start,
        T.StructType([T.StructField("failed", T.IntegerType()), T.StructField("digest", T.BinaryType())])).drop("text"),
        "filter_checks")
    # Rows meet the first row of their text by id, which spreads the copies of one text.
    first = checked.groupBy(F.col("digest").alias("_text")).agg(F.min("doc_id").alias("_first"), F.lit(True).alias("is_first"))
    same = F.col("doc_id").eqNullSafe(F.col("_first")) & (F.col("digest") == F.col("_text"))
    marked = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(source) == 1, F.lit(False))).alias(name)
                                            for source, name in (("quality", "good"), ("toxic", "toxic"))])
    failed = F.col("failed") + F.when(F.col("is_first"), 0).otherwise(COPY)
    word = F.element_at(F.array(*[F.lit(int(w)) for w in survival_words()]), failed + 1)
    return (checked.join(first, same, "left").select("doc_id", "part", word.cast("long").alias("word"))
            .join(marked, "doc_id", "left")
            .select("doc_id", "part", "word", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]))


def subset_survivors(words: DataFrame) -> DataFrame:
    """For each part and subset of filters, how many documents survive: ``kept``, and of them ``good`` and ``toxic``."""
    names = ["part", "subset", "kept", "good", "toxic"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            code = parts.indices.to_numpy()
            word = batch.column("word").to_numpy().astype(np.uint32)
            chosen = [np.ones(len(word), bool), *(batch.column(c).to_numpy(zero_copy_only=False).astype(bool) for c in names[3:])]
            order = np.argsort(code, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(code[order])) + 1):
                if len(rows):
                    counts = [positional_counts(word[rows[mask[rows]]]) for mask in chosen]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([parts.dictionary[code[rows[0]]].as_py()] * 32), pa.array(range(32), pa.int32()), *map(pa.array, counts)],
                        names=names)

    found = words.select("part", "word", "good", "toxic").mapInArrow(
        count, "part string, subset int, kept long, good long, toxic long")
    return found.groupBy("part", "subset").agg(*[F.sum(n).alias(n) for n in names[2:]])


def filter_orders(survivors: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, for each part.

    ``kept`` and ``removed`` by this step, ``redundant`` (failing, but removed earlier),
    ``unique_fails`` (failing this filter only), ``good_lost`` and ``toxic_lost`` here, and
    ``shapley``, what the filter removes summed over all orders.
    """
    steps, everything = [], (1 << len(FILTERS)) - 1
    for order in permutations(range(len(FILTERS))):
        before = 0
        for number, place in enumerate(order, 1):
            steps.append(("".join(FILTERS[k] for k in order), number, 1 << place, before, before | 1 << place))
            before |= 1 << place
    plan = survivors.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, before int, after int")
    table = survivors.groupBy("part").agg(F.map_from_entries(F.collect_list(
        F.struct("subset", F.struct("kept", "good", "toxic")))).alias("n"))  # one entry for each subset

    def of(subset, column: str = "kept"):
        return F.col("n")[subset][column]

    removed = of(F.col("before")) - of(F.col("after"))
    without = F.lit(everything) - F.col("filter")
    every = survivors.select("part", F.col("subset").alias("before")).join(table, "part").join(plan, "before")
    counted = every.select(
        "part", "filter_order", "step", "filter", of(F.col("after")).alias("kept"), removed.alias("removed"),
        (of(F.lit(0)) - of(F.col("filter")) - removed).alias("redundant"),
        (of(without) - of(F.lit(everything))).alias("unique_fails"),
        *[(of(F.col("before"), c) - of(F.col("after"), c)).alias(f"{c}_lost") for c in ("good", "toxic")])
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
