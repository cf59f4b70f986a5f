"""Access operators: who the assistant may serve at Confidential, and identity hygiene.

Users and grants meet on a normalised account key. Department matches are counted
per department before they meet the sites, so no user-by-site pairs are listed for a
department.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions import norm_key
from govlens.operators.detections import dedup_findings
from govlens.operators.licensing import UNKNOWN_DEPARTMENT, canonical_department, license_cohorts
from govlens.taxonomy import ACTIVE_STATUS, CONFIDENTIAL, RESTRICTED


def eligible_users(clean_licenses: DataFrame) -> DataFrame:
    return license_cohorts(clean_licenses).filter(F.col("cohort") == "eligible")


def confidential_access_grants(clean_licenses: DataFrame, grants: DataFrame,
                               sites: DataFrame) -> DataFrame:
    """Distinct (licence user_upn, site_id) for eligible users with a direct grant on a
    Confidential site; any permission counts."""
    users = eligible_users(clean_licenses).select("user_upn", norm_key("user_upn").alias("_user"))
    granted = grants.select(norm_key("user_upn").alias("_user"), "site_id").distinct()
    confidential = sites.filter(F.col("new_label") == CONFIDENTIAL).select("site_id")
    return (granted.join(confidential, "site_id").join(users, "_user")
            .select("user_upn", "site_id").distinct())


def site_department_keys(site_departments: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (site_id, canonical department) over non-empty department rows."""
    rows = site_departments.filter(F.col("department").isNotNull() & (F.col("department") != ""))
    return (canonical_department(rows, aliases)
            .select("site_id", F.col("department_canonical").alias("department")).distinct())


def confidential_access_department(clean_licenses: DataFrame, site_departments: DataFrame,
                                   aliases: DataFrame, sites: DataFrame) -> DataFrame:
    """Per Confidential site and canonical department, how many eligible users share
    that department. 'Unknown' never matches; sites with no such user keep a 0."""
    users = (canonical_department(eligible_users(clean_licenses), aliases)
             .filter(F.col("department_canonical") != UNKNOWN_DEPARTMENT)
             .groupBy(F.col("department_canonical").alias("department"))
             .agg(F.countDistinct("user_upn").alias("eligible_users")))
    confidential = sites.filter(F.col("new_label") == CONFIDENTIAL).select("site_id").distinct()
    site_depts = site_department_keys(site_departments, aliases).join(confidential, "site_id")
    return (site_depts.join(users, "department", "left")
            .select("site_id", "department",
                    F.coalesce("eligible_users", F.lit(0)).cast("bigint").alias("eligible_users")))


def department_readiness(clean_licenses: DataFrame, aliases: DataFrame,
                         site_departments: DataFrame, sites: DataFrame) -> DataFrame:
    """Per canonical department: eligible and upgrade users, Confidential and
    Restricted sites. Both sides are aggregated per department, then outer-joined."""
    users = (canonical_department(license_cohorts(clean_licenses), aliases)
             .groupBy(F.col("department_canonical").alias("department"))
             .agg(F.countDistinct(F.when(F.col("cohort") == "eligible", F.col("user_upn")))
                  .alias("eligible_users"),
                  F.countDistinct(F.when(F.col("cohort") == "upgrade", F.col("user_upn")))
                  .alias("upgrade_users")))
    site_depts = site_department_keys(site_departments, aliases).join(
        sites.select("site_id", "new_label"), "site_id")
    site_counts = site_depts.groupBy("department").agg(
        F.countDistinct(F.when(F.col("new_label") == CONFIDENTIAL, F.col("site_id")))
        .alias("confidential_sites"),
        F.countDistinct(F.when(F.col("new_label") == RESTRICTED, F.col("site_id")))
        .alias("restricted_sites"))
    joined = users.join(site_counts, "department", "full_outer")
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("eligible_users", "upgrade_users", "confidential_sites", "restricted_sites")]
    return joined.select("department", *zero)


def user_confidential_exposure(clean_licenses: DataFrame, grants: DataFrame, sites: DataFrame,
                               detections: DataFrame) -> DataFrame:
    """Per eligible user: Confidential sites reachable by direct grant, and the positive
    matches on them. Site matches are summed once per site before the pair join."""
    pairs = confidential_access_grants(clean_licenses, grants, sites)
    site_matches = (dedup_findings(detections).filter(F.col("match_count_clean") > 0)
                    .groupBy("site_id").agg(F.sum("match_count_clean").alias("matches")))
    return (pairs.join(site_matches, "site_id", "left")
            .groupBy("user_upn")
            .agg(F.countDistinct("site_id").alias("sites"),
                 F.coalesce(F.sum("matches"), F.lit(0)).cast("bigint").alias("total_matches")))


def grants_to_inactive_accounts(grants: DataFrame, clean_licenses: DataFrame) -> DataFrame:
    """Grants held by accounts with no licence ('unlicensed') or a licence that is not
    active ('inactive'). Licences are reduced to one row per account key first, so each
    grant row yields at most one output row."""
    accounts = (clean_licenses.groupBy(norm_key("user_upn").alias("_user"))
                .agg(F.max(F.coalesce(F.col("account_status") == ACTIVE_STATUS, F.lit(False)))
                     .alias("_active")))
    joined = grants.withColumn("_user", norm_key("user_upn")).join(accounts, "_user", "left")
    reason = (F.when(F.col("_active").isNull(), "unlicensed")
              .when(~F.col("_active"), "inactive"))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("user_upn", "site_id", "permission", "granted_at", "reason"))


def identity_directory(sites: DataFrame, links: DataFrame, licenses: DataFrame) -> DataFrame:
    """One row per normalised identity seen as site owner, link creator or licence
    holder: sites owned, links created, licensed flag and distinct raw spellings.

    The three sources are unioned as (identity, raw, role) and reduced twice: per
    (identity, raw) with partial aggregation, then per identity.
    """
    def tagged(df: DataFrame, column: str, role: str) -> DataFrame:
        return df.select(norm_key(column).alias("identity"), F.col(column).alias("raw"),
                         F.lit(role).alias("role"))

    union = (tagged(sites, "owner", "owner")
             .unionByName(tagged(links, "created_by", "creator"))
             .unionByName(tagged(licenses, "user_upn", "licence"))
             .filter(F.col("identity").isNotNull() & (F.col("identity") != "")))
    per_raw = union.groupBy("identity", "raw").agg(
        F.count_if(F.col("role") == "owner").alias("owned"),
        F.count_if(F.col("role") == "creator").alias("created"),
        F.max(F.col("role") == "licence").alias("licensed"))
    return per_raw.groupBy("identity").agg(
        F.sum("owned").alias("sites_owned"),
        F.sum("created").alias("links_created"),
        F.max("licensed").alias("licensed"),
        F.count("*").alias("raw_spellings"))
