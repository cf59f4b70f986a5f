"""Site inventory operators: quarantine, date cleaning, labelling, repair and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions import accessible, iso_date_text, legacy_label, norm_key, rank_tier, repair_mojibake, tier_rank
from govlens.functions.dates import STRICT_DATE_FORMATS
from govlens.taxonomy import (
    CONFIDENTIAL,
    ESCALATION_KEYWORDS,
    LEGACY_LABEL_MAP,
    MOJIBAKE_REPLACEMENTS,
    UNLABELED,
)

SITE_PREFIX = "S-"

CLEAN_SITE_COLUMNS = ["site_id", "site_name", "owner", "item_count", "current_label", "new_label",
                      "has_anonymous_links", "external_guests", "last_modified",
                      "assistant_accessible"]
# Kept where the export has them.
OPTIONAL_SITE_COLUMNS = ["sharing_exposure"]


def is_site_row(prefix: str = SITE_PREFIX):
    """True for rows whose id starts with ``prefix`` (case-sensitive); null ids are false."""
    return F.coalesce(F.col("site_id").startswith(prefix), F.lit(False))


def drop_summary_rows(sites: DataFrame, prefix: str = SITE_PREFIX) -> DataFrame:
    """Keep real sites only: totals rows and null ids drop out."""
    return sites.filter(is_site_row(prefix))


def quarantine_site_rows(sites: DataFrame, prefix: str = SITE_PREFIX) -> DataFrame:
    """Rows that ``drop_summary_rows`` removes, each with a reason."""
    reason = F.when(F.col("site_id").isNull(), F.lit("missing_id")).otherwise(F.lit("not_a_site"))
    return sites.filter(~is_site_row(prefix)).withColumn("reason", reason)


def standardize_dates(sites: DataFrame, formats=STRICT_DATE_FORMATS,
                      column: str = "last_modified") -> DataFrame:
    """Rewrite ``column`` as ``YYYY-MM-DD`` text; unreadable text becomes null."""
    return sites.withColumn(column, iso_date_text(column, formats))


def map_legacy_labels(sites: DataFrame, mapping: dict = LEGACY_LABEL_MAP,
                      target: str = "new_label") -> DataFrame:
    """Add ``target``: exact lookup of ``current_label``; unknown or null is Unlabeled."""
    return sites.withColumn(target, legacy_label("current_label", mapping))


def name_matches_keywords(keywords=ESCALATION_KEYWORDS, column: str = "site_name",
                          whole_word: bool = False):
    """Case-insensitive keyword test on a name; a null name never matches."""
    alternation = "|".join(keywords)
    pattern = rf"(?i)\b(?:{alternation})\b" if whole_word else f"(?i)(?:{alternation})"
    return F.coalesce(F.col(column).rlike(pattern), F.lit(False))


def escalate_unlabeled(sites: DataFrame, keywords=ESCALATION_KEYWORDS, whole_word: bool = False,
                       column: str = "new_label") -> DataFrame:
    """Raise Unlabeled sites to Confidential when the name suggests personal data.

    Only Unlabeled rows change, and only upward, so a label is never lowered.
    """
    hit = (F.col(column) == UNLABELED) & name_matches_keywords(keywords, whole_word=whole_word)
    return sites.withColumn(column, F.when(hit, F.lit(CONFIDENTIAL)).otherwise(F.col(column)))


def flag_accessible(df: DataFrame, label: str = "new_label",
                    target: str = "assistant_accessible") -> DataFrame:
    """True where the assistant can reach the site today (Public, Internal, Unlabeled)."""
    return df.withColumn(target, accessible(label))


def clean_sites(site_inventory: DataFrame, mapping: dict = LEGACY_LABEL_MAP,
                keywords=ESCALATION_KEYWORDS, date_formats=STRICT_DATE_FORMATS,
                whole_word: bool = False) -> DataFrame:
    """Cleaned, labelled sites: summary rows dropped, dates standardised, ``new_label``
    mapped and escalated, ``assistant_accessible`` flagged. No shuffle.
    """
    sites = drop_summary_rows(site_inventory)
    sites = standardize_dates(sites, date_formats)
    sites = map_legacy_labels(sites, mapping)
    sites = escalate_unlabeled(sites, keywords, whole_word)
    sites = flag_accessible(sites)
    optional = [c for c in OPTIONAL_SITE_COLUMNS if c in site_inventory.columns]
    return sites.select(*CLEAN_SITE_COLUMNS, *optional)


def highest_labels(sites: DataFrame, label: str = "new_label") -> DataFrame:
    """One row per site id: an id that is listed repeatedly has the highest of its labels."""
    return sites.groupBy("site_id").agg(rank_tier(F.max(tier_rank(label))).alias(label))


def repair_site_names(sites: DataFrame, replacements=MOJIBAKE_REPLACEMENTS) -> DataFrame:
    """Add ``site_name_repaired`` and ``changed`` (false for null names)."""
    repaired = repair_mojibake("site_name", replacements)
    return (sites.withColumn("site_name_repaired", repaired)
            .withColumn("changed", F.coalesce(F.col("site_name_repaired") != F.col("site_name"),
                                              F.lit(False))))


def resolve_duplicate_sites(sites: DataFrame) -> DataFrame:
    """Point each site at a canonical id shared by all copies of the same site.

    Copies share stripped, lower-cased name and owner; a null name or owner never
    matches. The canonical id is the smallest site_id of the group, and the group's size is
    its number of different ids, so one site listed twice is no group of two. Groups are
    found by aggregation (map-side partial), then joined back; nothing is deleted.
    """
    keyed = sites.select(
        "site_id",
        norm_key("site_name").alias("_name_key"),
        norm_key("owner").alias("_owner_key"),
    )
    matchable = F.col("_name_key").isNotNull() & F.col("_owner_key").isNotNull()
    groups = (keyed.filter(matchable)
              .groupBy("_name_key", "_owner_key")
              .agg(F.min("site_id").alias("canonical_site_id"), F.countDistinct("site_id").alias("group_size")))
    joined = keyed.join(groups, ["_name_key", "_owner_key"], "left")
    return joined.select(
        "site_id",
        F.coalesce("canonical_site_id", "site_id").alias("canonical_site_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
    )


def duplicate_site_conflicts(sites: DataFrame) -> DataFrame:
    """Groups of more than one site id, and whether their rows disagree on label.

    One aggregation over the same keys as ``resolve_duplicate_sites``; no join back.
    """
    keyed = sites.select("site_id", "new_label", "item_count",
                         norm_key("site_name").alias("_name_key"),
                         norm_key("owner").alias("_owner_key"))
    matchable = F.col("_name_key").isNotNull() & F.col("_owner_key").isNotNull()
    return (keyed.filter(matchable).groupBy("_name_key", "_owner_key")
            .agg(F.min("site_id").alias("canonical_site_id"),
                 F.countDistinct("site_id").alias("member_sites"),
                 F.countDistinct("new_label").alias("distinct_labels"),
                 F.sum("item_count").alias("total_items"))
            .filter(F.col("member_sites") > 1)
            .select("canonical_site_id", "member_sites", "distinct_labels",
                    (F.col("distinct_labels") > 1).alias("conflicting"), "total_items"))
