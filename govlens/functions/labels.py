"""Label expressions: legacy mapping, tier ranks, scopes and document rules."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from govlens.functions.text import _col
from govlens.taxonomy import (
    ASSISTANT_ACCESSIBLE_LABELS,
    ASSISTANT_SCOPE,
    DOCUMENT_RULES,
    LABEL_DESCRIPTOR_SEPARATOR,
    LEGACY_LABEL_MAP,
    TIER_RANK,
    UNLABELED,
)


def literal_map(mapping: dict) -> Column:
    """A ``MapType`` literal from a Python dict (folded to a constant by Catalyst)."""
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def legacy_label(c: Column | str, mapping: dict = LEGACY_LABEL_MAP) -> Column:
    """Exact, case-sensitive lookup of a legacy label; null or unknown is Unlabeled."""
    col = _col(c)
    return F.coalesce(F.when(col.isNotNull(), literal_map(mapping)[col]), F.lit(UNLABELED))


def tier_rank(c: Column | str, ranks: dict = TIER_RANK) -> Column:
    """Rank of a label (Unlabeled 0 ... Restricted 4); null for unknown text."""
    col = _col(c)
    return F.when(col.isNotNull(), literal_map(ranks)[col])


def rank_tier(c: Column | str, ranks: dict = TIER_RANK) -> Column:
    """Label of a rank, the inverse of ``tier_rank``."""
    col = _col(c)
    return F.when(col.isNotNull(), literal_map({v: k for k, v in ranks.items()})[col])


def accessible(c: Column | str, labels=ASSISTANT_ACCESSIBLE_LABELS) -> Column:
    """True when the assistant can reach a site with this label today."""
    return _col(c).isin(*labels)


def scope_of(c: Column | str, scopes: dict = ASSISTANT_SCOPE) -> Column:
    """Target assistant scope of a label: open, conditional or excluded."""
    col = _col(c)
    return F.when(col.isNotNull(), literal_map(scopes)[col])


def _contains_any(text: Column, terms, whole_word: bool) -> Column:
    if whole_word:
        alternation = "|".join(_regex_quote(t) for t in terms)
        return text.rlike(rf"\b(?:{alternation})\b")
    cond = None
    for term in terms:
        hit = text.contains(term)
        cond = hit if cond is None else (cond | hit)
    return cond


def _regex_quote(term: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in term)


def document_rule(text: Column | str, rules=DOCUMENT_RULES, whole_word: bool = False) -> Column:
    """First matching keyword rule over lower-cased text, as a struct.

    Fields: ``rule_id`` (int), ``label``, ``descriptor``. Terms are plain substrings
    (``whole_word=True`` requires word boundaries instead). Null text is treated as empty.
    """
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    out = None
    fallback = None
    for rule in rules:
        value = F.struct(F.lit(rule.rule_id).cast("int").alias("rule_id"),
                         F.lit(rule.label).alias("label"),
                         F.lit(rule.descriptor).cast("string").alias("descriptor"))
        if not rule.all_of:
            fallback = value
            break
        cond = None
        for group in rule.all_of:
            hit = _contains_any(lowered, group, whole_word)
            cond = hit if cond is None else (cond & hit)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(fallback) if fallback is not None else out


def assigned_label(label: Column | str, descriptor: Column | str) -> Column:
    """Label alone, or label, space, em dash, space and descriptor."""
    lab, desc = _col(label), _col(descriptor)
    return F.when(desc.isNull(), lab).otherwise(F.concat(lab, F.lit(LABEL_DESCRIPTOR_SEPARATOR), desc))
