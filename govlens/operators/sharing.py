"""Sharing-link operators: link findings, revocation, outside sharing and controls.

Per-site link counts are aggregated before they meet the sites, so a site with many
links never fans out a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions import norm_key
from govlens.operators.detections import dedup_findings
from govlens.operators.ordering import with_running_totals
from govlens.operators.sites import highest_labels
from govlens.taxonomy import ANY_DOMAIN, NO_DOMAIN, RESTRICTED

LINK_COLUMNS = ["site_id", "link_type", "created_by", "target_external_domain", "created_at"]


def fill_link_domain(links: DataFrame, placeholder: str = NO_DOMAIN) -> DataFrame:
    """Null domain becomes ``placeholder``; empty text stays as stored."""
    return links.withColumn("target_external_domain",
                            F.coalesce("target_external_domain", F.lit(placeholder)))


def contradictory_links(links: DataFrame) -> DataFrame:
    """Anonymous links whose domain is anything but exactly '(any)', null included."""
    domain = F.col("target_external_domain")
    return links.filter((F.col("link_type") == "anonymous") & ~domain.eqNullSafe(ANY_DOMAIN))


def broken_invites(links: DataFrame) -> DataFrame:
    """Specific-people links with no domain at all (null; empty text is a value)."""
    return links.filter((F.col("link_type") == "specific")
                        & F.col("target_external_domain").isNull())


def link_revocation_list(links: DataFrame, sites: DataFrame) -> DataFrame:
    """Anonymous links to revoke (Internal and above) or review (Unlabeled or unknown
    site); links to Public sites are left alone. One row per link row, also where a site
    id is listed under several labels: the highest counts."""
    anonymous = links.filter(F.col("link_type") == "anonymous")
    labels = highest_labels(sites)
    joined = anonymous.join(labels, "site_id", "left")
    action = (F.when(F.col("new_label").isin("Internal", "Confidential", RESTRICTED), "revoke")
              .when(F.col("new_label").isNull() | (F.col("new_label") == "Unlabeled"), "review"))
    return (joined.withColumn("action", action).filter(F.col("action").isNotNull())
            .select("site_id", "created_by", "target_external_domain", "new_label", "action"))


def link_revocation_plan(links: DataFrame, sites: DataFrame, detections: DataFrame) -> DataFrame:
    """The sites with anonymous links to revoke, in the order that ends the most exposure soonest.

    A site stays exposed until its last anonymous link is gone, so the sites with the most
    sensitive matches for each link come first; ties go by site id. Running sums show how
    many links have to go for how many matches.
    """
    revoked = link_revocation_list(links, sites).where("action = 'revoke'").groupBy("site_id", "new_label").agg(
        F.count("*").alias("links"))
    found = dedup_findings(detections).where("match_count_clean > 0").groupBy("site_id").agg(
        F.sum("match_count_clean").alias("matches"))
    rated = revoked.join(found, "site_id", "left").select("site_id", "new_label", "links", _zero("matches"))
    # The whole and the broken part of the quotient, so that large numbers are told apart.
    order = [F.expr("matches div links").desc(), (F.col("matches") % F.col("links") / F.col("links")).desc(), F.col("site_id").asc()]
    return with_running_totals(rated, order, {"links_so_far": "links", "matches_so_far": "matches"})


def link_counts(links: DataFrame) -> DataFrame:
    """Per site id: link counts by exact type, links naming any domain, and distinct
    outside domains (non-empty and not '(any)', compared as stored)."""
    domain = F.col("target_external_domain")
    ltype = F.col("link_type")
    outside = F.when(domain.isNotNull() & (domain != "") & (domain != ANY_DOMAIN), domain)
    return links.groupBy("site_id").agg(
        F.count_if(ltype == "anonymous").alias("anonymous_links"),
        F.count_if(ltype == "company").alias("company_links"),
        F.count_if(ltype == "specific").alias("specific_links"),
        F.count_if(domain.isNotNull() & (domain != "")).alias("external_links"),
        F.countDistinct(outside).alias("external_domains"))


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def restricted_external_sharing(sites: DataFrame, links: DataFrame) -> DataFrame:
    """Restricted sites shared outside: guests, the anonymous flag, anonymous links or
    links naming a domain."""
    restricted = sites.filter(F.col("new_label") == RESTRICTED)
    counts = link_counts(links).select("site_id", "anonymous_links", "external_links")
    joined = restricted.join(counts, "site_id", "left").select(
        "site_id", "site_name", "external_guests", "has_anonymous_links",
        _zero("anonymous_links"), _zero("external_links"))
    shared = ((F.coalesce("external_guests", F.lit(0)) > 0)
              | F.coalesce(F.col("has_anonymous_links") == "Yes", F.lit(False))
              | (F.col("anonymous_links") > 0) | (F.col("external_links") > 0))
    return joined.filter(shared)


def site_sharing_profile(sites: DataFrame, links: DataFrame) -> DataFrame:
    """Per cleaned site: link counts by type and distinct outside domains."""
    counts = link_counts(links)
    return sites.select("site_id", "new_label", "external_guests", "has_anonymous_links").join(
        counts, "site_id", "left").select(
        "site_id", "new_label", _zero("anonymous_links"), _zero("company_links"),
        _zero("specific_links"), _zero("external_domains"), "external_guests",
        "has_anonymous_links")


def external_domain_exposure(sites: DataFrame, links: DataFrame) -> DataFrame:
    """Outside domains that Confidential or Restricted sites are shared with.

    Links are reduced to (domain, site, count) before the join with sites.
    """
    domain = norm_key("target_external_domain")
    per_site = (links.select("site_id", domain.alias("domain"))
                .filter(F.col("domain").isNotNull() & (F.col("domain") != "")
                        & (F.col("domain") != ANY_DOMAIN))
                .groupBy("domain", "site_id").agg(F.count("*").alias("links")))
    sensitive = highest_labels(sites).filter(F.col("new_label").isin("Confidential", RESTRICTED))
    joined = per_site.join(sensitive, "site_id")
    return joined.groupBy("domain").agg(
        F.sum("links").alias("links"),
        F.countDistinct("site_id").alias("sites"),
        F.countDistinct(F.when(F.col("new_label") == RESTRICTED, F.col("site_id")))
        .alias("restricted_sites"))


def required_protections(sites: DataFrame, controls: DataFrame) -> DataFrame:
    """Controls each site needs for its tier; one row per site and distinct control."""
    per_label = (controls.filter(F.col("control").isNotNull())
                 .select(F.col("label").alias("new_label"), "control").distinct())
    return (sites.select("site_id", "new_label").join(per_label, "new_label")
            .select("site_id", "new_label", "control").distinct())
