"""Fuzzy search for short licence notices.

A notice allows one edit for every ten characters, three at most. Cut into one piece
more than its edits, at least one piece must survive unchanged in any match (the
pigeonhole principle), so exact searches for the pieces find every candidate place.
There the ``regex`` library's bounded-error matching verifies the edits and gives the
span. Numbers in a notice (versions) must agree exactly.

Texts are compared as words: A-Z in lower case, ASCII punctuation as a word break.
Null and empty texts have no words and no notices. Overlapping matches of different
notices are all reported; one place gives one match for each notice. Repeated rows get
equal results. An empty table gives an empty result. Input columns with the name of a new
one are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from govlens.llm.texts import folded, with_text_columns

#: Notices with their label: the phrase must follow the word rules above.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
}

MATCHES = T.ArrayType(T.StructType([
    T.StructField("phrase", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("first_word", T.LongType()), T.StructField("words", T.LongType()),
    T.StructField("edits", T.LongType()), T.StructField("found", T.StringType())]))


@dataclass(frozen=True)
class Notice:
    """A phrase with its exact pieces (place, bytes) and its bounded-error pattern."""

    phrase: bytes
    label: str
    edits: int
    pieces: list[tuple[int, bytes]]
    pattern: regex.Pattern

    @classmethod
    def of(cls, phrase: str, label: str) -> Notice:
        text = phrase.encode()
        edits = min(3, len(text) // 10)
        cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
        return cls(text, label, edits, [(a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)],
                   regex.compile(rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(text), edits)))

    def search(self, words: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and edits of every match in space-joined, space-enclosed words."""
        numbers = [w for w in self.phrase.split() if w.isdigit()]
        done = set()
        for offset, piece in self.pieces:
            at = words.find(piece)
            while at >= 0:
                begin = max(0, at - offset - self.edits - 1)
                end = at - offset + len(self.phrase) + self.edits + 1
                match = self.pattern.search(words, begin, end)
                if match and match.span() not in done:
                    done.add(match.span())
                    if [w for w in match[0].split() if w.isdigit()] == numbers:
                        yield *match.span(), sum(match.fuzzy_counts)
                at = words.find(piece, at + 1)


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Add ``n_words`` and ``notices``, all matches of a text in the order of their words."""
    phrases = notices or NOTICES

    def start() -> Callable:
        known = [Notice.of(p, label) for p, label in phrases.items()]

        def scan(text: bytes) -> tuple[int, list[dict]]:
            split = folded(text).split()
            words = b" %s " % b" ".join(split)
            places = sorted(((a, b, edits, n) for n in known for a, b, edits in n.search(words)), key=lambda p: p[:3])
            found, at, before = [], 0, 0  # the words before ``at``
            for a, b, edits, n in places:
                before += words.count(b" ", at, a)
                at = a
                found.append({"phrase": n.phrase.decode(), "label": n.label, "first_word": before - 1,
                              "words": words.count(b" ", a, b) + 1, "edits": edits, "found": words[a:b].decode()})
            return len(split), sorted(found, key=lambda m: (m["first_word"], m["phrase"], m["words"]))

        return lambda texts: zip(*map(scan, texts), strict=True)

    return with_text_columns(docs, start, T.StructType([
        T.StructField("n_words", T.LongType()), T.StructField("notices", MATCHES)]))
