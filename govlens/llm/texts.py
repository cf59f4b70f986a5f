"""Shared helpers: reading text columns in Arrow batches, word splitting and hashing,
and bounded, repeatable samples of labelled rows.

A null text counts as an empty one everywhere. Texts are handled as UTF-8 bytes, cut
into slices of a few megabytes, so memory does not depend on the batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from govlens.session import staged

SLICE_BYTES = 4 << 20
KNOWN_WORDS = 1_000_000

_LETTERS_DIGITS = b"0123456789abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or c in _LETTERS_DIGITS else 32
              for c in range(256))


def folded(text: bytes) -> bytes:
    """Lower-case A-Z and blank out every ASCII character that is no letter or digit."""
    return text.translate(_FOLD)


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into slices of at most ``SLICE_BYTES`` of text (or one row)."""
    texts = batch.column(column)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    binary = texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary())
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield (batch.slice(start, stop - start),
               [t or b"" for t in binary.slice(start, stop - start).to_pylist()])
        start = stop


def with_text_columns(docs: DataFrame, start: Callable[[], Callable[[list[bytes]], Iterable]],
                      fields: T.StructType, text: str = "text") -> DataFrame:
    """Append columns computed from the text of each row.

    ``start()`` runs once in each task and returns the function that turns a list of
    texts into one sequence of values for each field. Input columns with the name of
    a new field, in any case unless the session tells names apart by case, are replaced.
    """
    source = docs.drop(*fields.names)
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for rows, values in text_slices(batch, text):
                made = [pa.array(v, type=t) for v, t in zip(compute(values), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *made],
                                                 names=[*rows.schema.names, *fields.names])

    return source.mapInArrow(run, T.StructType([*source.schema.fields, *fields.fields]))


def keep_rows(docs: DataFrame, start: Callable[[], Callable[[list[bytes]], np.ndarray]],
              text: str = "text") -> DataFrame:
    """Keep the rows whose text passes; ``start()`` returns a function from texts to booleans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = start()
        for batch in batches:
            for rows, values in text_slices(batch, text):
                yield rows.filter(pa.array(passes(values), type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def text_key() -> Column:
    """What tells a row from others with the same id: a hash of its text."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``gone`` does not list by ``doc_id`` and ``text_key``.

    Of the rows left that share both id and text, one stays.
    """
    keys = ["_gone_id", "_gone_key"]
    same = F.col("doc_id").eqNullSafe(F.col(keys[0])) & (text_key() == F.col(keys[1]))
    listed = gone.select(F.col("doc_id").alias(keys[0]), F.col("text_key").alias(keys[1])).distinct()
    repeated = staged(docs.groupBy(F.col("doc_id").alias(keys[0]), text_key().alias(keys[1])).count()
                      .where("count > 1").drop("count"), "repeated_rows")
    if repeated.isEmpty():
        return docs.join(listed, same, "left_anti")
    single = docs.join(listed.unionByName(repeated), same, "left_anti")
    several = docs.join(repeated, same).join(listed.withColumnsRenamed({k: k + "s" for k in keys}), F.col(
        keys[0]).eqNullSafe(F.col(keys[0] + "s")) & (F.col(keys[1]) == F.col(keys[1] + "s")), "left_anti")
    return single.unionByName(several.dropDuplicates(keys).drop(*keys))


class WordHashes(dict):
    """64-bit hashes of words, remembered while the words fit a bounded table."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words in a row, and the document number of each word."""
        counts = np.fromiter(map(len, documents), np.int64, len(documents))
        hashes = np.fromiter(map(self.__getitem__, chain.from_iterable(documents)),
                             np.uint64, int(counts.sum()))
        return hashes, np.repeat(np.arange(len(documents)), counts)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, fixed by id, is never learnt from. Null ids belong to it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, those whose key hashes lowest; the same on every run."""
    return rows.orderBy(F.xxhash64(F.col(key), F.lit("sample")), F.col(key)).limit(limit)
