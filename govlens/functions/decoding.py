"""Repair of text whose UTF-8 bytes were once read as Windows-1252.

Such text shows each byte of a character as a character of its own. Two to four characters
are turned back into one only if their bytes are its complete, valid UTF-8 form, so correct
text stays as it is, as do sequences that lost a part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes without a Windows-1252 character stand for the control character of the same number.
UNDEFINED = (0x81, 0x8D, 0x8F, 0x90, 0x9D)
#: The valid UTF-8 forms of characters beyond ASCII, as the range of each byte.
UTF8_FORMS = (
    ((0xC2, 0xDF), (0x80, 0xBF)),
    ((0xE0, 0xE0), (0xA0, 0xBF), (0x80, 0xBF)),
    ((0xE1, 0xEC), (0x80, 0xBF), (0x80, 0xBF)),
    ((0xED, 0xED), (0x80, 0x9F), (0x80, 0xBF)),
    ((0xEE, 0xEF), (0x80, 0xBF), (0x80, 0xBF)),
    ((0xF0, 0xF0), (0x90, 0xBF), (0x80, 0xBF), (0x80, 0xBF)),
    ((0xF1, 0xF3), (0x80, 0xBF), (0x80, 0xBF), (0x80, 0xBF)),
    ((0xF4, 0xF4), (0x80, 0x8F), (0x80, 0xBF), (0x80, 0xBF)),
)
_CHARACTER = {b: chr(b) if b in UNDEFINED else bytes([b]).decode("cp1252") for b in range(0x80, 0x100)}
_BYTE = {ord(c): b for b, c in _CHARACTER.items()}
_MISREAD = re.compile("|".join(
    "".join("[%s]" % "".join(_CHARACTER[b] for b in range(low, high + 1)) for low, high in form) for form in UTF8_FORMS))


def repaired(text: str) -> tuple[str, int]:
    """The text with every misread character restored, from the left in one pass, and their number."""
    return _MISREAD.subn(lambda found: found[0].translate(_BYTE).encode("latin-1").decode(), text)


def with_repaired_text(rows: DataFrame, column: str, repairs: str = "repairs") -> DataFrame:
    """Repair a text column and add how many characters were restored; null texts stay null with 0."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [(None, 0) if text is None else repaired(text) for text in batch[column]]
            batch[column], batch[repairs] = zip(*done, strict=True) if done else ([], [])
            yield batch

    return rows.mapInPandas(run, T.StructType([*rows.schema, T.StructField(repairs, T.LongType())]))
