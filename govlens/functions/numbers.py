"""Numeric cleaning of raw export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from govlens.functions.text import strip
from govlens.taxonomy import MANY_TOKEN, MANY_VALUE

# Plain integers keep full 64-bit precision; decimals and exponents go through double.
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def clean_match_count(c: Column | str, many_token: str = MANY_TOKEN,
                      many_value: int = MANY_VALUE) -> Column:
    """Whole number from raw count text.

    Stripped text equal to ``many_token`` (case-sensitive) gives ``many_value``; an
    optional sign with ASCII digits, optional fraction and exponent gives its value
    truncated toward zero; anything else (words, ``12d``, ``1,204``, non-ASCII digits,
    empty, null, out of range) gives 0. Negative values stay negative.
    """
    s = strip(c)
    value = (
        F.when(s == F.lit(many_token), F.lit(many_value).cast("bigint"))
        .when(s.rlike(_INTEGER), s.try_cast("bigint"))
        .when(s.rlike(_DECIMAL), s.try_cast("double").try_cast("bigint"))
    )
    return F.coalesce(value, F.lit(0).cast("bigint"))
