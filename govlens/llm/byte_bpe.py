"""Byte-level BPE encoding and decoding with length-bucketed matrices.

A text is split by a pattern, and each part is encoded on its own. Parts not met before
become rows of padded matrices, one matrix for each range of lengths. In each round every
row merges its leftmost pair of lowest rank, found in a hash table of all pairs that form a
token, and the matrix loses a column. Rows without a pair left are done and leave it.

Parts of any length are encoded exactly. Long ones are cut into rows, whose tokens are then
joined: a sequence of tokens is the encoding of its text if and only if each two neighbours
are the encoding of theirs. Neighbours that fail this are encoded anew with more and more
tokens around them.

Null and empty texts have no ids and decode to nothing. Repeated rows get equal results. An
empty table gives an empty result. Input columns with the name of a new one are replaced.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from govlens.llm.texts import with_text_columns

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROW_BYTES = 64
MATRIX_CELLS = 1 << 18
KNOWN_PARTS = 300_000
_NONE = np.int32(0x7FFFFFFF)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """An open-addressing hash table from two neighbouring tokens to the token they form."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = np.array([(ranks[token[:k]] << 32 | ranks[token[k:]], rank) for token, rank in ranks.items()
                          for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks], np.int64).reshape(-1, 2)
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, _NONE)
        place = self._place(pairs[:, 0])
        while len(pairs):
            free = self.keys[place] < 0
            self.keys[place[free]] = pairs[free, 0]  # of several for one place the last one gets it
            stored = self.keys[place] == pairs[:, 0]
            self.values[place[stored]] = pairs[stored, 1]
            pairs, place = pairs[~stored], (place[~stored] + 1) & (len(self.keys) - 1)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * _MIX
        return ((mixed ^ (mixed >> np.uint64(32))) * _MIX >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair forms, or the highest number; tokens below 0 form none."""
        found = np.full(left.shape, _NONE)
        at = np.flatnonzero((left >= 0) & (right >= 0))
        keys = left.ravel()[at].astype(np.int64) << 32 | right.ravel()[at]
        place = self._place(keys)
        while len(at):
            held = self.keys[place]
            hit = held == keys
            found.ravel()[at[hit]] = self.values[place[hit]]
            more = ~hit & (held >= 0)
            at, keys, place = at[more], keys[more], (place[more] + 1) & (len(self.keys) - 1)
        return found


class ByteEncoder:
    """Encodes and decodes with a vocabulary given as the rank of each token's bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, row_bytes: int = ROW_BYTES) -> None:
        self.ranks, self.split, self.row_bytes = ranks, regex.compile(pattern).findall, row_bytes
        self.pairs = PairTable(ranks)
        self.tokens = dict(zip(ranks.values(), ranks, strict=True))
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        parts = [self.split(t) for t in texts]
        fresh = list(set().union(*parts).difference(self.known))
        self.known.update(zip(fresh, self.encode_parts([p.encode() for p in fresh]), strict=True))
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens in a row."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def encode_parts(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each part; one that is a token itself is not merged."""
        whole = [self.ranks.get(p) for p in parts]
        merged = [p for p, rank in zip(parts, whole, strict=True) if rank is None]
        ids = iter(self._merge_parts(merged))
        return [next(ids) if rank is None else rank.to_bytes(4, "little") for rank in whole]

    def _merge_parts(self, parts: list[bytes]) -> list[bytes]:
        """Cut parts into rows, merge all rows, and join those of the same part."""
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        counts = -(-lengths // self.row_bytes)
        sizes = np.full(int(counts.sum()), self.row_bytes)
        sizes[np.cumsum(counts) - 1] -= counts * self.row_bytes - lengths
        ids, sizes = self._merge_rows(self.byte[np.frombuffer(b"".join(parts), np.uint8)], sizes)
        ends = np.cumsum(sizes)[np.cumsum(counts) - 1]
        data = ids.astype("<u4").tobytes()
        found = [data[a:b] for a, b in zip([0, *(4 * ends[:-1]).tolist()], (4 * ends).tolist(), strict=False)]
        rows = np.cumsum(counts)
        for n in np.flatnonzero(counts > 1):
            borders = np.cumsum(sizes[rows[n] - counts[n]:rows[n]])
            found[n] = self._join(ids[ends[n] - borders[-1]:ends[n]], borders[:-1]).astype("<u4").tobytes()
        return found

    def _merge_rows(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row as far as it goes. Rows lie behind each other in ``tokens``, before and after."""
        starts, order = np.cumsum(sizes) - sizes, np.argsort(sizes, kind="stable")
        ascending, blocks, at = sizes[order], [], 0
        while at < len(order):
            width = 1 << int(max(1, ascending[at]) - 1).bit_length()  # a bucket ends at a power of two
            stop = min(int(np.searchsorted(ascending, width, side="right")), at + max(1, MATRIX_CELLS // width))
            chosen = order[at:stop]
            cells = np.arange(ascending[stop - 1])
            filled = cells < sizes[chosen][:, None]
            matrix = np.full(filled.shape, -1, np.int32)
            matrix[filled] = tokens[(starts[chosen][:, None] + cells)[filled]]
            blocks.append((chosen, self._merge(matrix)))
            at = stop
        left = np.zeros(len(sizes), np.int64)
        for chosen, matrix in blocks:
            left[chosen] = (matrix >= 0).sum(1)
        starts, merged = np.cumsum(left) - left, np.empty(int(left.sum()), np.int32)
        for chosen, matrix in blocks:
            row, cell = np.nonzero(matrix >= 0)  # a row's tokens stand at its front
            merged[starts[chosen][row] + cell] = matrix[row, cell]
        return merged, left

    def _merge(self, matrix: np.ndarray) -> np.ndarray:
        """Every round merges one pair of each row and takes a column away; finished rows leave."""
        done, numbers = np.full(matrix.shape, -1, np.int32), np.arange(len(matrix))
        formed = self.pairs.ranks(matrix[:, :-1], matrix[:, 1:])
        while formed.shape[1]:
            at = formed.argmin(1)
            lowest = formed[np.arange(len(formed)), at]
            ready = lowest == _NONE
            if ready.any():
                done[numbers[ready], :matrix.shape[1]] = matrix[ready]
                matrix, formed, numbers, at, lowest = (x[~ready] for x in (matrix, formed, numbers, at, lowest))
            matrix[np.arange(len(matrix)), at] = lowest
            matrix, formed = _without(matrix, at + 1), _without(formed, at)
            inner = np.flatnonzero(at > 0)
            formed[inner, at[inner] - 1] = self.pairs.ranks(matrix[inner, at[inner] - 1], lowest[inner])
            inner = np.flatnonzero(at < formed.shape[1])
            formed[inner, at[inner]] = self.pairs.ranks(lowest[inner], matrix[inner, at[inner] + 1])
        done[numbers, :matrix.shape[1]] = matrix
        return done

    def _join(self, ids: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """The encoding of a long part from those of its rows, which meet at ``borders``."""
        reach = 4
        while len(borders):
            pairs = ids[borders[:, None] + [-1, 0]]
            again, sizes = self._again(pairs.ravel(), np.full(len(pairs), 2))
            same = sizes == 2
            same[same] = (again[np.repeat(same, sizes)].reshape(-1, 2) == pairs[same]).all(1)
            wrong = borders[~same]
            if not len(wrong):
                break
            first = np.append(True, np.diff(wrong) > 2 * reach)  # overlapping windows become one
            begins = np.maximum(0, wrong[first] - reach)
            ends = np.minimum(len(ids), wrong[np.append(first[1:], True)] + reach)
            inside = np.zeros(len(ids) + 1, np.int64)
            np.add.at(inside, begins, 1)
            np.add.at(inside, ends, -1)
            inside = np.cumsum(inside)[:-1] > 0
            made, sizes = self._again(ids[inside], ends - begins)
            kept = np.diff(np.append(begins, len(ids)), prepend=0) - np.append(0, ends - begins)  # tokens before each window
            lengths = np.insert(sizes, np.arange(len(kept)), kept)
            fresh = np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)
            joined = np.empty(len(fresh), np.int32)
            joined[fresh], joined[~fresh] = made, ids[~inside]
            ids, borders = joined, np.unique(np.cumsum(lengths)[:-1])
            borders = borders[(borders > 0) & (borders < len(ids))]
            reach *= 2
        return ids

    def _again(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the bytes of windows of tokens from the start."""
        lengths = np.fromiter((len(self.tokens[i]) for i in ids.tolist()), np.int64, len(ids))
        ends = np.cumsum(lengths)[np.cumsum(sizes) - 1]
        return self._merge_rows(self.byte[np.frombuffer(self.decode(ids), np.uint8)], np.diff(ends, prepend=0))


def _without(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The matrix less one cell of each row."""
    kept = np.ones(matrix.shape, bool)
    kept[np.arange(len(matrix)), columns] = False
    return matrix[kept].reshape(len(matrix), matrix.shape[1] - 1)


def read_ranks(path: str) -> bytes:
    """A rank file: one token on each line, its bytes in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def _encoder(spec: bytes) -> ByteEncoder:
    """The encoder of a rank file; a worker process keeps it, with known parts, for its next tasks."""
    return ByteEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, spec.splitlines()) if token})


def encode_and_decode(docs: DataFrame, ranks: str, keep: bool = True) -> DataFrame:
    """Add ``n_tokens``, ``ids`` and ``decoded`` (bytes), or with ``keep=False`` the SHA-256 of the last two.

    The rank file is read on the driver and sent to the tasks; its size is fixed. Ids are
    hashed as little-endian unsigned 32-bit numbers.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def start() -> Callable:
        encoder = _encoder(spec.value)

        def compute(texts: list[bytes]) -> tuple:
            coded = encoder.encode([t.decode() for t in texts])
            counts = [len(c) // 4 for c in coded]
            ids = (np.frombuffer(c, "<u4") for c in coded)
            if keep:
                ids = list(ids)
                return counts, [i.astype(np.int64) for i in ids], [encoder.decode(i) for i in ids]
            return (counts, [hashlib.sha256(c).hexdigest() for c in coded],
                    [hashlib.sha256(encoder.decode(i)).hexdigest() for i in ids])

        return compute

    made = [("ids", T.ArrayType(T.LongType())), ("decoded", T.BinaryType())] if keep else [
        ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())]
    return with_text_columns(docs, start, T.StructType(
        [T.StructField("n_tokens", T.LongType()), *(T.StructField(n, t) for n, t in made)]))


def default_ranks() -> str:
    """The byte-level rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
