"""BPE encoding and decoding of whole texts by tree concatenation.

A text is cut in half until each leaf is short. All leaves of a slice are encoded
together, and the halves are then joined up the tree. White space is a border for the
vocabularies served here (it is dropped, and no token spans it), so halves cut there
just follow each other. Where the cut went through a run of other characters, a window
around the join is encoded anew and grows until it ends at white space or agrees
exactly, token for token, with both sides. The ids equal those of encoding the text at
once, also for very long texts without any white space.

Null and empty texts have no ids and decode to an empty text. Repeated rows get equal
results. An empty table gives an empty result. Input columns with the name of a new one
are replaced.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from govlens.llm.texts import with_text_columns

LEAF_CHARS = 2048
WINDOW_CHARS = 48
KNOWN_RUNS = 300_000
#: Python counts these control characters as white space, Unicode and the tokenizers library do not.
_NO_SPACE = "\x1c\x1d\x1e\x1f"
_RUN = regex.compile(r"\P{White_Space}+")


@dataclass
class Long:
    """A run of characters too long to encode anew at each join: its text, ids, and their begins and ends."""

    text: str
    ids: np.ndarray
    spans: np.ndarray

    def tokens(self, begin: int, end: int, shift: int = 0) -> list[tuple[int, int, int]]:
        """Some ids with their begins and ends."""
        return list(zip(self.ids[begin:end].tolist(), *(self.spans[begin:end] + shift).T.tolist(), strict=True))


class TreeEncoder:
    """Encodes texts with a vocabulary of the tokenizers library that drops white space."""

    def __init__(self, tokenizer: Tokenizer, leaf: int = LEAF_CHARS, window: int = WINDOW_CHARS) -> None:
        self.tokenizer, self.leaf, self.window = tokenizer, leaf, window
        self.known: dict[str, bytes] = {}  # ids of short runs

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        if len(self.known) > KNOWN_RUNS:
            self.known.clear()
        trees = [self._halve(t) for t in texts]
        glued = [[bool(a and b) and not _is_space(a[-1]) and not _is_space(b[0])
                  for a, b in zip(tree, tree[1:], strict=False)] for tree in trees]
        parts = [[_runs(leaf) for leaf in tree] for tree in trees]
        # Runs that a cut went through are encoded when they are joined.
        self._learn([runs[before:len(runs) - after] for leaves, cuts in zip(parts, glued, strict=True)
                     for runs, before, after in zip(leaves, [False, *cuts], [*cuts, False], strict=True)])
        done = []
        for leaves, cuts in zip(parts, glued, strict=True):
            runs = self._join(leaves, cuts)
            done.append(b"".join([self.known[run] if type(run) is str else run.ids.astype("<u4").tobytes()
                                  for run in runs]))
        return done

    def _halve(self, text: str) -> list[str]:
        """Leaves of equal length, a power of two of them, so that neighbours pair up on each level."""
        count = 1
        while len(text) > count * self.leaf:
            count *= 2
        cuts = [len(text) * k // count for k in range(count + 1)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _learn(self, leaves: list[list[str]]) -> None:
        """Encode all runs of the leaves that are not known yet in one call."""
        fresh = list(set().union(*leaves).difference(self.known))
        for run, made in zip(fresh, self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False), strict=True):
            self.known[run] = np.array(made.ids, "<u4").tobytes()

    def _join(self, parts: list[list], glued: list[bool]) -> list[str | Long]:
        """Join neighbouring halves level by level; parts are lists of runs, glued where a cut went through one."""
        while len(parts) > 1:
            joined = []
            for k in range(0, len(parts), 2):
                left, right = parts[k], parts[k + 1]
                if glued[k] and left and right:
                    left[-1:] = [self._glue(left[-1], right[0])]
                    right = right[1:]
                left.extend(right)
                joined.append(left)
            parts, glued = joined, glued[1::2]
        return parts[0]

    def _glue(self, left: str | Long, right: str | Long) -> str | Long:
        """One run from two halves."""
        text = _text(left) + _text(right)
        if len(text) <= 4 * self.window:  # the window reaches white space on both sides
            if text not in self.known:
                self._learn([[text]])
            return text
        a, b = self._long(left), self._long(right)
        size, seam = self.window, len(a.text)
        while size < max(seam, len(b.text)):
            first, last = _border_before(a.spans, seam - size), _border_after(b.spans, size)
            begin = int(a.spans[first, 0]) if first else 0
            end = int(b.spans[last, 0]) if last < len(b.spans) else len(b.text)
            made = self._encoded(a.text[begin:] + b.text[:end])
            made.spans += begin
            tokens = made.tokens(0, len(made.ids))
            before = {token: first + n for n, token in enumerate(a.tokens(first, len(a.ids)))}
            after = {token: n for n, token in enumerate(b.tokens(0, last, seam))}
            from_left = next((n for n, t in enumerate(tokens) if t in before and t[2] <= seam - size // 2), None)
            to_right = next((n for n in range(len(tokens) - 1, -1, -1)
                             if tokens[n] in after and tokens[n][1] >= seam + size // 2), None)
            if from_left is not None and to_right is not None:
                head, tail = before[tokens[from_left]], after[tokens[to_right]]
                return Long(text, np.concatenate([a.ids[:head], made.ids[from_left:to_right], b.ids[tail:]]),
                            np.concatenate([a.spans[:head], made.spans[from_left:to_right], b.spans[tail:] + seam]))
            size *= 2
        return self._encoded(text)

    def _long(self, run: str | Long) -> Long:
        return run if isinstance(run, Long) else self._encoded(run)

    def _encoded(self, run: str) -> Long:
        made = self.tokenizer.encode(run, add_special_tokens=False)
        return Long(run, np.array(made.ids, np.int64), np.fromiter(chain.from_iterable(made.offsets), np.int64).reshape(-1, 2))


def _is_space(char: str) -> bool:
    return char.isspace() and char not in _NO_SPACE


def _runs(text: str) -> list[str]:
    """The parts of a text between white space."""
    return _RUN.findall(text) if any(c in text for c in _NO_SPACE) else text.split()


def _text(run: str | Long) -> str:
    return run.text if isinstance(run, Long) else run


def _border_before(spans: np.ndarray, place: int) -> int:
    """The last token that starts at ``place`` or earlier, where the one before it has ended."""
    at = max(0, int(np.searchsorted(spans[:, 0], place, side="right")) - 1)
    while at and spans[at, 0] < spans[at - 1, 1]:
        at -= 1
    return at


def _border_after(spans: np.ndarray, place: int) -> int:
    """The first token that starts at ``place`` or later, where the one before it has ended."""
    at = int(np.searchsorted(spans[:, 0], place))
    while 0 < at < len(spans) and spans[at, 0] < spans[at - 1, 1]:
        at += 1
    return at


@lru_cache(maxsize=1)
def _coder(spec: str) -> tuple[TreeEncoder, Callable[[list[int]], str]]:
    """Encoder and decoder of a vocabulary; a worker process keeps them, with known runs, for its next tasks."""
    library = Tokenizer.from_str(spec)
    library.no_truncation()
    library.no_padding()
    if library.decoder is not None:
        return TreeEncoder(library), partial(library.decode, skip_special_tokens=False)
    # Without a decoder the library joins the tokens by spaces.
    tokens = [library.id_to_token(i) for i in range(library.get_vocab_size())]
    return TreeEncoder(library), lambda ids: " ".join(map(tokens.__getitem__, ids))


def encode_and_decode(docs: DataFrame, tokenizer: str, keep: bool = True) -> DataFrame:
    """Add ``n_tokens``, ``ids`` and ``decoded``, or with ``keep=False`` the SHA-256 of the last two.

    The tokenizer file is read on the driver and sent to the tasks; its size is fixed.
    Ids are hashed as little-endian unsigned 32-bit numbers, decoded text as UTF-8.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def start() -> Callable:
        encoder, decode = _coder(spec.value)

        def compute(texts: list[bytes]) -> tuple:
            coded = encoder.encode([t.decode() for t in texts])
            ids = [np.frombuffer(c, "<u4") for c in coded]
            decoded = [decode(i.tolist()) for i in ids]
            counts = [len(i) for i in ids]
            if keep:
                return counts, [i.astype(np.int64) for i in ids], decoded
            return (counts, [hashlib.sha256(c).hexdigest() for c in coded],
                    [hashlib.sha256(d.encode()).hexdigest() for d in decoded])

        return compute

    made = [("ids", T.ArrayType(T.LongType())), ("decoded", T.StringType())] if keep else [
        ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())]
    return with_text_columns(docs, start, T.StructType(
        [T.StructField("n_tokens", T.LongType()), *(T.StructField(n, t) for n, t in made)]))


def default_tokenizer() -> str:
    """The word-end vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
