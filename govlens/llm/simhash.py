"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits; a bit is 1 if it is set in over half the hashes of a text's
word shingles. Fingerprints that differ in at most ``bits`` bits are linked. Cut into
``bits`` + 3 blocks, two such fingerprints agree on at least three whole blocks, so
each combination of three blocks is a key on which close pairs meet. Rows are joined
by key, and the Hamming distance of the rows that meet is verified.

A key shared by very many fingerprints is not compared pair by pair: its free bits are
cut into blocks again, and the same argument applies to the smaller sets, which are
shuffled anew where they would not fit a task. Each set returns links that connect what is connected, never all pairs. Equal fingerprints are
one node, however many documents have them.

Null and empty texts have fingerprint zero and are linked like any other. Rows with a
null ``doc_id`` get a fingerprint but link nothing, and join the component of equal
fingerprints. Where copies are dropped, one of several rows with the same ``doc_id`` and
text stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from govlens.llm.texts import text_key, with_text_columns, without_rows
from govlens.operators.graph import connected_components
from govlens.session import staged

SHARED_BLOCKS = 3
ALL_PAIRS = 1024
GROUP_ROWS = 1_000_000
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of one text, as a signed 64-bit number."""
    words = text.translate(_FOLD).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:len(words) - size] + 1]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[size - 1:].tolist(), strict=True)], "<u8")
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start:start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    majority = np.packbits(2 * set_bits > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add ``fp``, the fingerprint of each text."""

    def start() -> Callable:
        return lambda texts: ([fingerprint(t, shingle) for t in texts],)

    return with_text_columns(docs, start, T.StructType([T.StructField("fp", T.LongType())]))


def _blocks(free: np.ndarray, count: int) -> list[int]:
    """Cut bit positions into masks of about equal size."""
    return [int(sum(1 << int(b) for b in part)) for part in np.array_split(free, count)]


def close_links(prints: np.ndarray, free: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links (positions) that connect all distinct fingerprints within ``bits`` of each other.

    ``free`` lists the bit positions on which the fingerprints may differ. Every pair
    that is close becomes connected, directly or through other close pairs.
    """
    if len(prints) <= ALL_PAIRS or len(free) <= bits + 1:
        joined = np.arange(len(prints))  # label of each fingerprint's set
        for i in range(len(prints) - 1):
            near = i + 1 + np.flatnonzero(np.bitwise_count(prints[i + 1:] ^ prints[i]) <= bits)
            near = near[joined[near] != joined[i]]
            for label, j in dict(zip(joined[near].tolist(), near.tolist(), strict=True)).items():
                yield i, j
                joined[joined == label] = joined[i]
        return
    for mask in _blocks(free, bits + 1):  # close pairs agree on one of these blocks at least
        shared = prints & np.uint64(mask)
        order = np.argsort(shared, kind="stable")
        rest = np.array([b for b in free if not mask >> int(b) & 1])
        for part in np.split(order, np.flatnonzero(np.diff(shared[order])) + 1):
            if len(part) > 1:
                yield from ((int(part[i]), int(part[j])) for i, j in close_links(prints[part], rest, bits))


@cache
def _free(mask: int) -> np.ndarray:
    """The bit positions outside a signed mask."""
    return np.array([b for b in range(64) if not mask >> b & 1])


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_links(prints: DataFrame, bits: int = 3, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links between the ids of close fingerprints; ``prints`` has one ``id`` for each ``fp``.

    A task compares at most ``group_rows`` fingerprints of one key. It hands on larger
    groups row by row; their free bits are cut into blocks, and the finer keys are shuffled
    again, until every group is small enough. No group holds more than 2 to the power of
    its free bits, so this ends if ``group_rows`` exceeds that for ``bits`` + 1 free bits.
    """
    keys = [_signed(sum(c)) for c in combinations(_blocks(np.arange(64), bits + SHARED_BLOCKS), SHARED_BLOCKS)]
    met = prints.select("id", "fp", F.explode(F.array(*map(F.lit, keys))).alias("mask"))
    links = []
    while True:
        found = staged(_compared(met, bits, group_rows), "fingerprint-links")
        links.append(found.where("fp is null").select("a", "b"))
        left = found.where("fp is not null")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, links).distinct()
        met = left.select(F.col("a").alias("id"), "fp", "mask").mapInArrow(partial(_finer, bits), "id long, fp long, mask long")


def _finer(bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row once for every block of its mask's free bits, with the block added to the mask."""
    for batch in batches:
        for mask in batch["mask"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["mask"], mask))
            for block in _blocks(_free(mask), bits + 1):
                finer = pa.array(np.full(len(rows), mask | _signed(block)))
                yield pa.RecordBatch.from_arrays([rows["id"], rows["fp"], finer], names=["id", "fp", "mask"])


def _compared(met: DataFrame, bits: int, group_rows: int) -> DataFrame:
    """Links (``a``, ``b``) inside groups that agree on their mask, and the rows (``a``, ``fp``, ``mask``) of large groups."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last group so far; it may go on in the next batch
        large = None  # the group that is being handed on
        for batch in batches:
            if large:
                same = int(((batch["mask"].to_numpy() == large[0]) & (batch["key"].to_numpy() == large[1])).sum())
                yield handed_on(batch.slice(0, same))
                batch = batch.slice(same)
            if not len(batch):
                continue
            large = None
            change = (np.diff(batch["key"].to_numpy()) != 0) | (np.diff(batch["mask"].to_numpy()) != 0)
            cut = int(np.flatnonzero(change)[-1]) + 1 if change.any() else 0
            if cut or (held and _group(held[0]) != _group(batch)):
                yield from linked([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
            if sum(map(len, held)) > group_rows:
                large = _group(held[0])
                yield from map(handed_on, held)
                held = []
        if held:
            yield from linked(held)

    def handed_on(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows["id"], pa.nulls(len(rows), pa.int64()), rows["fp"], rows["mask"]],
                                          names=["a", "b", "fp", "mask"])

    def linked(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, fps, mask, key = (np.concatenate([p[c].to_numpy() for p in parts]) for c in ("id", "fp", "mask", "key"))
        edges = np.flatnonzero((np.diff(key) != 0) | (np.diff(mask) != 0)) + 1
        starts, ends = np.append(0, edges), np.append(edges, len(key))
        found = []
        for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist(), strict=True):
            found += [(ids[a + i], ids[a + j]) for i, j in close_links(fps[a:b].view(np.uint64), _free(int(mask[a])), bits)]
        if found:
            none = pa.nulls(len(found), pa.int64())
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in zip(*found, strict=True)), none, none],
                                             names=["a", "b", "fp", "mask"])

    keyed = met.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
    return (keyed.repartition("mask", "key").sortWithinPartitions("mask", "key")
            .mapInArrow(link, "a long, b long, fp long, mask long"))


def _group(rows: pa.RecordBatch) -> tuple[int, int]:
    return rows["mask"][0].as_py(), rows["key"][0].as_py()


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """For each document its ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable."""
    return _with_components(docs, shingle, bits).drop("text_key")


def _with_components(docs: DataFrame, shingle: int, bits: int) -> DataFrame:
    rows = staged(with_fingerprint(docs.select("doc_id", "text", text_key()), shingle).drop("text"), "fingerprints")
    nodes = rows.groupBy("fp").agg(F.min("doc_id").alias("id"))
    roots = connected_components(fingerprint_links(nodes.where("id is not null"), bits))
    shared = nodes.join(roots, nodes["id"] == roots["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return rows.join(shared, "fp").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns.

    Where an id is repeated with different texts, each of them is judged on its own.
    """
    return without_rows(docs, _with_components(docs, shingle, bits).where("not doc_id <=> component_id"))
