"""Exact deduplication by Grace hashing, comparing complete texts.

Texts are equal when they are identical after each run of white space becomes one
space. A task partitions its records by hash into spill files, and a file that is too
large again into finer ones, until each bucket fits an open-addressing table. The
table compares whole texts, never digests alone. It runs twice: first inside each
input task, so a text copied a billion times leaves each task once, then on the rest
after a shuffle by digest. Spill files live only while their task runs, so a lost
executor costs a repeated task and nothing else.

The row with the smallest ``doc_id`` of equal texts stays. Null texts count as empty,
and all empty texts are equal. A null ``doc_id`` is larger than any other. Where copies
are dropped, one of several rows with the same ``doc_id`` and text stays.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from govlens.llm.texts import text_key, text_slices, with_text_columns, without_rows

TABLE_BYTES = 64 << 20
FANOUT = 16
BATCH_BYTES = 8 << 20
_BLANKS = bytes(32 if c in b" \t\n\v\f\r" else c for c in range(256))

#: digest, normalised text, smallest doc_id, rows
Record = tuple[bytes, bytes, int | None, int]


def normalised(text: bytes) -> bytes:
    """The text with every run of white space replaced by one space."""
    text = text.translate(_BLANKS)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


class TextTable:
    """An open-addressing hash table with linear probing; its keys are complete texts."""

    def __init__(self) -> None:
        self.slots: list[int] = [-1] * 1024
        self.records: list[list] = []

    def add(self, record: Record) -> None:
        digest, text, doc_id, rows = record
        place = self._place(digest, text)
        if self.slots[place] < 0:
            self.slots[place] = len(self.records)
            self.records.append(list(record))
            if 2 * len(self.records) > len(self.slots):
                self._grow()
            return
        known = self.records[self.slots[place]]
        known[2] = doc_id if known[2] is None else known[2] if doc_id is None else min(known[2], doc_id)
        known[3] += rows

    def _place(self, digest: bytes, text: bytes) -> int:
        mask = len(self.slots) - 1
        place = int.from_bytes(digest[-8:]) & mask
        while (at := self.slots[place]) >= 0 and self.records[at][1] != text:
            place = (place + 1) & mask
        return place

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        for number, record in enumerate(self.records):
            self.slots[self._place(record[0], record[1])] = number


def grace_groups(records: Iterable[Record], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Record]:
    """One record for each distinct text, with its smallest id and the sum of its rows.

    Records go into one table while its distinct texts fit; the rest is dealt into
    spill files by further digits of the digest, each of which is grouped alike.
    """
    table, size, spills = TextTable(), 0, None
    for record in records:
        if spills is None:
            before = len(table.records)
            table.add(record)
            if len(table.records) > before:
                size += len(record[1]) + 200
            if size > table_bytes and len(table.records) > 1 and level < 16:
                spills = [tempfile.TemporaryFile(dir=_spill_folder()) for _ in range(FANOUT)]  # removed when closed
                for known in table.records:
                    _spill(spills, known, level)
                table = TextTable()
        else:
            _spill(spills, record, level)
    if spills is None:
        yield from map(tuple, table.records)
        return
    for file in spills:
        with file:
            file.seek(0)
            yield from grace_groups(_unspill(file), table_bytes, level + 1)


def _spill_folder() -> str | None:
    """A local folder that Spark gives its workers for such files, if it names one that exists."""
    return next((d for d in os.environ.get("SPARK_LOCAL_DIRS", "").split(",") if os.path.isdir(d)), None)


def _spill(files: list, record: Iterable, level: int) -> None:
    record = tuple(record)
    digit = record[0][level // 2] >> (4 if level % 2 == 0 else 0) & 15
    pickle.dump(record, files[digit], protocol=5)


def _unspill(file) -> Iterator[Record]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def text_groups(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row for each distinct text: ``digest`` (SHA-256), ``keep_id`` and ``group_size``."""
    names = ["digest", "content", "doc_id", "n"]
    schema = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("content", T.BinaryType()),
                           T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("n", T.LongType())])

    def batches_of(groups: Iterator[Record], kind: pa.DataType, texts: bool) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        types = [pa.binary(), pa.binary(), kind, pa.int64()]
        for digest, text, doc_id, n in groups:
            rows.append((digest, text if texts else None, doc_id, n))
            size += 100 + len(text) * texts
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    def in_input(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = []

        def records() -> Iterator[Record]:
            for batch in batches:
                kind[:] = [batch.column("doc_id").type]
                for rows, texts in text_slices(batch):
                    for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts, strict=True):
                        text = normalised(text)
                        yield hashlib.sha256(text).digest(), text, doc_id, 1

        groups = grace_groups(records(), table_bytes)
        first = next(groups, None)
        if first:
            yield from batches_of((g for part in ([first], groups) for g in part), kind[0], True)

    def after_shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = []

        def records() -> Iterator[Record]:
            for batch in batches:
                kind[:] = [batch.column("doc_id").type]
                for start in range(0, batch.num_rows, 256):
                    yield from zip(*(c.to_pylist() for c in batch.slice(start, 256).columns), strict=True)

        groups = grace_groups(records(), table_bytes)
        first = next(groups, None)
        if first:
            yield from batches_of((g for part in ([first], groups) for g in part), kind[0], False)

    local = docs.select("doc_id", "text").mapInArrow(in_input, schema)
    return local.repartition("digest").mapInArrow(after_shuffle, schema).select(
        "digest", F.col("doc_id").alias("keep_id"), F.col("n").alias("group_size"))


def with_digest(docs: DataFrame) -> DataFrame:
    """Add ``digest``, the SHA-256 of the normalised text."""

    def start() -> Callable:
        return lambda texts: ([hashlib.sha256(normalised(t)).digest() for t in texts],)

    return with_text_columns(docs, start, T.StructType([T.StructField("digest", T.BinaryType())]))


def mark_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """For every document the one that stays, its group's size, whether it stays, and its digest."""
    return _marked(docs, table_bytes).drop("text_key")


def _marked(docs: DataFrame, table_bytes: int) -> DataFrame:
    """Only groups of two or more meet the documents again, as digests and numbers."""
    groups = text_groups(docs, table_bytes).where("group_size > 1")
    rows = with_digest(docs.select("doc_id", "text", text_key())).drop("text")
    return rows.join(groups, "digest", "left").select(
        "doc_id", "text_key", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(F.col("group_size").isNull(), True).otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The documents that stay, with all their columns.

    Where an id is repeated with different texts, each of them is judged on its own.
    """
    return without_rows(docs, _marked(docs, table_bytes).where("not kept"))
