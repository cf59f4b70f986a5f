"""Best-fit packing of documents into token sequences by a grouping genetic algorithm.

A document is its token ids and an end mark. Documents longer than a sequence are cut
into full pieces, and a shorter first piece if a rest remains. Full pieces fill their
sequences; the rests and the short documents are packed.

Documents are dealt into pools of bounded size. Several islands evolve packings of each
pool, from best fit in random orders and in descending order: a child takes over
well-filled sequences whole from one parent, the other parent's sequences that share
documents with them are dissolved, and so are the emptiest ones. The displaced documents
first take the place of smaller ones where that fills a sequence better, then go where they
fit best. Between epochs each island sends its best packing to the next one. An island
stops as soon as no better packing can exist.

Null and empty texts are the end mark alone. Rows that repeat an id are packed as
documents of their own, and pools stay even however often an id occurs. An empty table
gives an empty result.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, combinations

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from govlens.llm.byte_bpe import PATTERN, ByteEncoder
from govlens.llm.texts import with_text_columns
from govlens.session import staged

SEQUENCE = 1024
END_MARK = 2
POOL = 4096
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 8
POPULATION = 8
#: Documents of a sequence that are also tried in pairs when others could take their place.
PAIRED = 6
#: The tokenizer's pattern is searched in texts without runs of white space as long as this.
LONG_SPACE = 10_000
_LONG_SPACE = regex.compile(r"\p{White_Space}{%d,}+" % LONG_SPACE)


def byte_level_encoder(spec: dict) -> Callable[[str], np.ndarray]:
    """An encoder for a byte-level BPE file of the tokenizers library, with the same ids.

    Such files write bytes without a printable character as characters from 256 on. The
    pattern search fails on very long white space, so all but the last character of such a
    run, which are one part of the text, are encoded apart.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    library = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    merging = lru_cache(maxsize=1)(lambda: ByteEncoder(ranks))

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= LONG_SPACE else ():
            end = run.end() if run.end() == len(text) else run.end() - 1
            parts += [library.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                      np.frombuffer(merging().encode_parts([text[run.start():end].encode()])[0], "<u4")]
            at = end
        return np.concatenate([*parts, library.encode_to_numpy(text[at:], allowed_special="all")])

    return encode


def with_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE, end_mark: int = END_MARK) -> DataFrame:
    """Add ``n_tokens`` and ``checksums``, the CRC-32 of each piece's ids.

    The tokenizer file is read on the driver and sent to the tasks; its size is fixed.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def start() -> Callable:
        encode = byte_level_encoder(json.loads(spec.value))

        def measure(text: bytes) -> tuple[int, list[int]]:
            ids = np.append(encode(text.decode()), end_mark).astype("<u4")
            cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)] if len(ids) > length else [0, len(ids)]
            return len(ids), [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]

        return lambda texts: zip(*map(measure, texts), strict=True)

    return with_text_columns(docs, start, T.StructType([
        T.StructField("n_tokens", T.LongType()), T.StructField("checksums", T.ArrayType(T.LongType()))]))


def best_fit(items: list[int], sizes: list[int], packing: list[int], rooms: list[int], length: int) -> None:
    """Put each item into the fullest sequence that has room for it, or a new one.

    ``packing`` gets the sequence of each item; ``rooms`` is the free room of each sequence.
    """
    having: list[list[int]] = [[] for _ in range(length + 1)]
    open_rooms = 0  # bit r is set if some sequence has room r
    for number, room in enumerate(rooms):
        having[room].append(number)
        open_rooms |= 1 << room
    for item in items:
        size = sizes[item]
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = having[room].pop()
            if not having[room]:
                open_rooms ^= 1 << room
        else:
            number, room = len(rooms), length
            rooms.append(length)
        room -= size
        rooms[number] = room
        having[room].append(number)
        open_rooms |= 1 << room
        packing[item] = number


def take_places(bins: list[list[int]], rooms: list[int], loose: list[int], sizes: list[int]) -> list[int]:
    """Let loose items replace one or two smaller ones where a sequence then holds more.

    Each sequence takes the replacement that fills it best. Returns the items that are
    loose afterwards, the largest first.
    """
    pool = sorted((sizes[i], i) for i in loose)
    for number, (items, room) in enumerate(zip(bins, rooms, strict=True)):
        alone = [(sizes[i], (i,)) for i in items]
        pairs = combinations(items, 2) if len(items) <= PAIRED else ()
        gain, place, gone = 0, 0, ()
        for size, some in chain(alone, ((sizes[i] + sizes[j], (i, j)) for i, j in pairs)) if room else ():
            at = bisect_right(pool, (size + room, len(sizes))) - 1
            if at >= 0 and pool[at][0] - size > gain:
                gain, place, gone = pool[at][0] - size, at, some
        if gain:
            bins[number] = [i for i in items if i not in gone] + [pool.pop(place)[1]]
            rooms[number] = room - gain
            for i in gone:
                insort(pool, (sizes[i], i))
    return [i for _, i in reversed(pool)]


def crossover(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, length: int,
              random: np.random.Generator) -> np.ndarray:
    """A child of two packings that inherits well-filled sequences of ``other`` whole."""
    fill = np.bincount(other, sizes)
    taken = (fill >= np.quantile(fill, 0.5)) & (random.random(len(fill)) < 0.5)
    injected = taken[other]
    rest = np.bincount(one, sizes)
    dissolved = (rest <= np.quantile(rest, 0.05)) & (random.random() < 0.7)
    dissolved[one[injected]] = True
    displaced = dissolved[one] & ~injected
    kept = ~displaced
    _, numbers = np.unique(np.where(injected, other + len(dissolved), one)[kept], return_inverse=True)
    order, plain = np.flatnonzero(kept)[np.argsort(numbers, kind="stable")], sizes.tolist()
    bins = [part.tolist() for part in np.split(order, np.cumsum(np.bincount(numbers))[:-1])] if len(order) else []
    rooms = [length - sum(plain[i] for i in items) for items in bins]
    loose = take_places(bins, rooms, np.flatnonzero(displaced).tolist(), plain)
    child = [0] * len(one)
    for number, items in enumerate(bins):
        for i in items:
            child[i] = number
    best_fit(loose, plain, child, rooms, length)
    return np.array(child)


def evolve(sizes: np.ndarray, known: list[np.ndarray], seed: int, length: int = SEQUENCE,
           generations: int = GENERATIONS) -> np.ndarray:
    """The best packing after some generations; ``sizes`` descend, ``known`` are earlier packings."""
    random = np.random.default_rng(seed)
    fewest = -(-int(sizes.sum()) // length)

    def rated(packing: np.ndarray) -> tuple[int, float, np.ndarray]:
        fill = np.bincount(packing, sizes)
        return len(fill), -float(np.square(fill / length).mean()), packing

    def first(order: np.ndarray) -> tuple[int, float, np.ndarray]:
        packing = [0] * len(sizes)
        best_fit(order.tolist(), sizes.tolist(), packing, [], length)
        return rated(np.array(packing, np.int64))

    def cost(entry: tuple[int, float, np.ndarray]) -> tuple[int, float]:
        return entry[:2]

    group = [*map(rated, known)] or [first(np.arange(len(sizes)))]
    if not len(sizes) or min(group, key=cost)[0] == fewest:
        return min(group, key=cost)[2]
    group += [first(random.permutation(len(sizes))) for _ in range(POPULATION - len(group))]
    for _ in range(generations):
        pairs = [random.choice(len(group), 2, replace=False) for _ in range(POPULATION // 2)]
        group += [rated(crossover(group[a][2], group[b][2], sizes, length, random)) for a, b in pairs]
        distinct = {cost(entry): entry for entry in group}  # equal packings would take over
        group = sorted([*distinct.values(), *(e for e in group if distinct[cost(e)] is not e)],
                       key=lambda e: (distinct[cost(e)] is not e, cost(e)))[:POPULATION]
        if group[0][0] == fewest:
            break
    return group[0][2]


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE) -> DataFrame:
    """One row for each piece: where it starts in its document and where it stands in which sequence."""
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    pieces = staged(with_pieces(numbered, tokenizer, length).drop("text"), "pieces")
    pools = max(1, -(-pieces.count() // POOL))
    item = F.struct((F.col("n_tokens") % length).alias("size"), "doc_id", "n_tokens", "checksums")
    pooled = (pieces.groupBy(F.pmod(F.xxhash64("row"), F.lit(pools)).alias("pool"))
              .agg(F.sort_array(F.collect_list(item), asc=False).alias("items")))
    tasks = max(1, pools * ISLANDS // 8)  # small rows, much work: not for Spark to merge by size
    state = pooled.select("pool", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                          F.col("items.size").alias("sizes"), F.expr("array(cast(array() as array<bigint>))").alias("known"))
    schema = "pool long, island int, sizes array<long>, best array<long>"

    def epoch(number: int) -> Callable:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    sizes = np.asarray(row.sizes, np.int64)
                    partial = sizes[sizes > 0]
                    best = evolve(partial, [np.asarray(k, np.int64) for k in row.known if len(k)],
                                  hash((row.pool, row.island, number)) & 0xFFFFFFFF, length)
                    yield pd.DataFrame({"pool": [row.pool], "island": [row.island], "sizes": [sizes], "best": [best]})
        return run

    for number in range(EPOCHS):
        evolved = state.repartition(tasks, "pool", "island").mapInPandas(epoch(number), schema)
        onward = F.explode(F.array(F.col("island"), (F.col("island") + 1) % ISLANDS)).alias("to")
        state = (evolved.select("pool", onward, "sizes", "best").groupBy("pool", F.col("to").alias("island"))
                 .agg(F.first("sizes").alias("sizes"), F.collect_list("best").alias("known")))
    best = evolved.groupBy("pool").agg(F.min_by("best", F.struct(F.array_max("best"), "island")).alias("best"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield _placed(row, length)

    parts = [F.col(f"items.{name}") for name in ("doc_id", "n_tokens", "checksums")]
    return pooled.join(best, "pool").select("pool", "best", *parts).mapInPandas(
        place, T.StructType([docs.schema["doc_id"], *(T.StructField(n, T.IntegerType() if n == "piece" else T.LongType())
                             for n in ("piece", "start", "length", "ids_crc32", "sequence_id", "offset"))]))


def _placed(row, length: int) -> pd.DataFrame:
    """All pieces of a pool. Packed sequences are numbered first, then the full pieces' own ones."""
    total, best = np.asarray(row.n_tokens, np.int64), np.asarray(row.best, np.int64)
    size = total % length
    counts = -(-total // length)
    owner = np.repeat(np.arange(len(total)), counts)
    piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    partial = (piece == 0) & (size[owner] > 0)
    lengths = np.where(partial, size[owner], length)
    start = np.where(piece == 0, 0, (piece - (size[owner] > 0)) * length + size[owner])
    sequence, offset = np.zeros(len(owner), np.int64), np.zeros(len(owner), np.int64)
    sequence[partial] = best  # pieces and packing follow the same order
    sequence[~partial] = (best.max() + 1 if len(best) else 0) + np.arange((~partial).sum())
    order = np.argsort(best, kind="stable")
    ends = np.cumsum(lengths[partial][order])
    begins = ends - lengths[partial][order]
    first = np.flatnonzero(np.diff(best[order], prepend=-1))
    inside = np.empty(len(best), np.int64)
    inside[order] = begins - np.repeat(begins[first], np.diff(np.append(first, len(best))))
    offset[partial] = inside
    return pd.DataFrame({"doc_id": np.asarray(row.doc_id)[owner], "piece": piece.astype(np.int32), "start": start,
                         "length": lengths, "ids_crc32": np.concatenate([np.asarray(c) for c in row.checksums]),
                         "sequence_id": (row.pool << 36) + sequence, "offset": offset})


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
