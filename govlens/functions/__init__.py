"""Column expressions shared by the operators.

Each function takes and returns a Spark ``Column`` built only from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from govlens.functions.dates import iso_date_text, parse_signin
from govlens.functions.labels import (
    accessible,
    assigned_label,
    document_rule,
    legacy_label,
    rank_tier,
    scope_of,
    tier_rank,
)
from govlens.functions.numbers import clean_match_count
from govlens.functions.text import norm_key, repair_mojibake, strip

__all__ = [
    "accessible",
    "assigned_label",
    "clean_match_count",
    "document_rule",
    "iso_date_text",
    "legacy_label",
    "norm_key",
    "parse_signin",
    "rank_tier",
    "repair_mojibake",
    "scope_of",
    "strip",
    "tier_rank",
]
