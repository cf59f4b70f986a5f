"""Cleaning and audit jobs over the four audit exports.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds one ``<table>.parquet`` per
export. Jobs that the governance process files as records write their tables under
the session's output folder and return a reader of what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.functions.dates import STRICT_DATE_FORMATS, iso_date_text
from govlens.operators import access, detections, licensing, names, sharing, sites
from govlens.operators.risk import label_coverage as coverage_of
from govlens.plans.common import cleaned_licenses, cleaned_sites, table, write_report
from govlens.plans.sql_parts import (
    ALIASES,
    CLEAN_LICENSES,
    CLEAN_SITES,
    MAPPED_LABEL,
    RECORDS,
    canonical,
    clean_count,
    iso_date,
    strip,
    with_ctes,
)
from govlens.session import job_output_dir
from govlens.sources import read_written, write_tables
from govlens.taxonomy import DEFAULT_CLAIMED_HEADCOUNT


def audit_datapack_clean(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         claimed_headcount: int = DEFAULT_CLAIMED_HEADCOUNT) -> DataFrame:
    """Clean the whole data pack and write it with its audit reports.

    Writes cleaned sites, cleaned detections (distinct scan records with clean
    counts), cleaned licences, links with the domain placeholder, and the licence
    audit, link findings and label coverage reports. Returns the cleaned sites.
    """
    raw_sites = table(spark, data_dir, "site_inventory")
    raw_detections = table(spark, data_dir, "pii_detections")
    raw_licenses = table(spark, data_dir, "license_assignments")
    raw_links = table(spark, data_dir, "sharing_links")

    clean = sites.clean_sites(raw_sites)
    clean_lic = licensing.clean_licenses(raw_licenses)
    findings = (sharing.contradictory_links(raw_links).withColumn("finding", F.lit("contradictory"))
                .unionByName(sharing.broken_invites(raw_links)
                             .withColumn("finding", F.lit("broken_invite"))))
    root = job_output_dir(spark, "audit_datapack_clean", output_dir)
    paths = write_tables({
        "sites": clean,
        "site_quarantine": sites.quarantine_site_rows(raw_sites),
        "detections": detections.dedup_scan_records(raw_detections),
        "licenses": clean_lic,
        "links": sharing.fill_link_domain(raw_links),
        "license_audit": licensing.license_audit(clean_lic, claimed_headcount),
        "link_findings": findings,
        "label_coverage": coverage_of(clean),
    }, root)
    return read_written(spark, paths["sites"])


def site_export_validation(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Quarantine rows of the site export that are not sites, and write them."""
    bad = sites.quarantine_site_rows(table(spark, data_dir, "site_inventory"))
    return write_report(spark, bad, "site_export_validation", output_dir, "quarantine")


def standardize_site_dates(spark: SparkSession, data_dir: str,
                           formats=STRICT_DATE_FORMATS) -> DataFrame:
    raw = sites.drop_summary_rows(table(spark, data_dir, "site_inventory"))
    return raw.select("site_id", F.col("last_modified").alias("last_modified_raw"),
                      iso_date_text("last_modified", formats).alias("last_modified"))


def legacy_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = sites.drop_summary_rows(table(spark, data_dir, "site_inventory"))
    return sites.map_legacy_labels(raw, target="mapped_label").select(
        "site_id", "current_label", "mapped_label")


def escalate_unlabeled_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabeled sites that the name rule raises to Confidential."""
    raw = sites.drop_summary_rows(table(spark, data_dir, "site_inventory"))
    mapped = sites.map_legacy_labels(raw, target="mapped_label")
    raised = sites.escalate_unlabeled(mapped.withColumn("new_label", F.col("mapped_label")))
    return (raised.filter((F.col("mapped_label") == "Unlabeled") & (F.col("new_label") != "Unlabeled"))
            .select("site_id", "site_name", "current_label", "new_label"))


def assistant_accessible_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_sites(spark, data_dir).select("site_id", "new_label", "assistant_accessible")


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_of(cleaned_sites(spark, data_dir))


def repair_mojibake(spark: SparkSession, data_dir: str) -> DataFrame:
    repaired = sites.repair_site_names(cleaned_sites(spark, data_dir))
    return repaired.select("site_id", "site_name", "site_name_repaired", "changed")


def resolve_duplicate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.resolve_duplicate_sites(cleaned_sites(spark, data_dir))


def near_equal_site_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites of one owner whose names differ by two edits at most, for a person to confirm."""
    return names.near_equal_site_names(cleaned_sites(spark, data_dir))


def duplicate_site_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.duplicate_site_conflicts(cleaned_sites(spark, data_dir))


def clean_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.with_clean_count(table(spark, data_dir, "pii_detections"))


def dedup_scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.dedup_scan_records(table(spark, data_dir, "pii_detections"))


def dedup_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.dedup_findings(table(spark, data_dir, "pii_detections"))


def clean_sharing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.fill_link_domain(table(spark, data_dir, "sharing_links"))


def contradictory_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.contradictory_links(table(spark, data_dir, "sharing_links"))


def broken_invites(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.broken_invites(table(spark, data_dir, "sharing_links"))


def clean_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_licenses(spark, data_dir)


def license_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return licensing.null_profile(table(spark, data_dir, "license_assignments"))


def license_audit(spark: SparkSession, data_dir: str,
                  claimed_headcount: int = DEFAULT_CLAIMED_HEADCOUNT) -> DataFrame:
    return licensing.license_audit(cleaned_licenses(spark, data_dir), claimed_headcount)


def license_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return licensing.license_cohorts(cleaned_licenses(spark, data_dir)).select(
        "user_upn", "display_name", "department", "license_sku", "cohort")


def stale_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return licensing.stale_licenses(cleaned_licenses(spark, data_dir))


def canonicalize_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return licensing.canonicalize_departments(cleaned_licenses(spark, data_dir),
                                              table(spark, data_dir, "dept_aliases"))


def identity_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.identity_directory(cleaned_sites(spark, data_dir),
                                     table(spark, data_dir, "sharing_links"),
                                     table(spark, data_dir, "license_assignments"))


# ---------------------------------------------------------------- reference SQL


AUDIT_DATAPACK_CLEAN_SQL = with_ctes(CLEAN_SITES) + """
SELECT site_id, site_name, owner, item_count, current_label, new_label, has_anonymous_links,
       external_guests, last_modified, assistant_accessible
FROM sites_flagged"""

SITE_EXPORT_VALIDATION_SQL = """
SELECT site_id, site_name, owner, item_count, current_label, has_anonymous_links, external_guests,
       last_modified, CASE WHEN site_id IS NULL THEN 'missing_id' ELSE 'not_a_site' END AS reason
FROM site_inventory WHERE site_id IS NULL OR NOT starts_with(site_id, 'S-')"""

STANDARDIZE_SITE_DATES_SQL = f"""
SELECT site_id, last_modified AS last_modified_raw, {iso_date('last_modified')} AS last_modified
FROM site_inventory WHERE starts_with(site_id, 'S-')"""

LEGACY_LABEL_MAP_SQL = f"""
SELECT site_id, current_label, {MAPPED_LABEL} AS mapped_label
FROM site_inventory WHERE starts_with(site_id, 'S-')"""

ESCALATE_UNLABELED_SITES_SQL = with_ctes(CLEAN_SITES) + f"""
SELECT site_id, site_name, current_label, new_label FROM clean_sites
WHERE ({MAPPED_LABEL}) = 'Unlabeled' AND new_label = 'Confidential'"""

ASSISTANT_ACCESSIBLE_SITES_SQL = with_ctes(CLEAN_SITES) + """
SELECT site_id, new_label, assistant_accessible FROM sites_flagged"""

LABEL_COVERAGE_SQL = with_ctes(CLEAN_SITES) + """
SELECT new_label, count(*) AS sites FROM clean_sites GROUP BY new_label"""

REPAIR_MOJIBAKE_SQL = with_ctes(CLEAN_SITES) + """
SELECT site_id, site_name, repaired AS site_name_repaired,
       coalesce(repaired <> site_name, false) AS changed
FROM (SELECT site_id, site_name,
        replace(replace(replace(replace(replace(site_name,
          'â€”', '—'), 'â€“', '–'), 'â€™', '’'), 'â€"', '—'), 'Ã©', 'é') AS repaired
      FROM clean_sites)"""

RESOLVE_DUPLICATE_SITES_SQL = with_ctes(CLEAN_SITES) + f"""
SELECT site_id,
  CASE WHEN nk IS NULL OR ok IS NULL THEN site_id
       ELSE min(site_id) OVER (PARTITION BY nk, ok) END AS canonical_site_id,
  CASE WHEN nk IS NULL OR ok IS NULL THEN 1
       ELSE count(DISTINCT site_id) OVER (PARTITION BY nk, ok) END AS group_size
FROM (SELECT site_id, lower({strip('site_name')}) AS nk, lower({strip('owner')}) AS ok
      FROM clean_sites)"""

DUPLICATE_SITE_CONFLICTS_SQL = with_ctes(CLEAN_SITES) + f"""
SELECT min(site_id) AS canonical_site_id, count(DISTINCT site_id) AS member_sites,
       count(DISTINCT new_label) AS distinct_labels, count(DISTINCT new_label) > 1 AS conflicting,
       CAST(sum(item_count) AS BIGINT) AS total_items
FROM (SELECT site_id, new_label, item_count, lower({strip('site_name')}) AS nk,
             lower({strip('owner')}) AS ok FROM clean_sites)
WHERE nk IS NOT NULL AND ok IS NOT NULL
GROUP BY nk, ok HAVING count(DISTINCT site_id) > 1"""

CLEAN_MATCH_COUNTS_SQL = f"""
SELECT site_id, detection_type, match_count, sample_context, scanned_at, scan_run,
       {clean_count('match_count')} AS match_count_clean
FROM pii_detections"""

DEDUP_SCAN_RECORDS_SQL = with_ctes(RECORDS) + """
SELECT site_id, detection_type, match_count, sample_context, match_count_clean FROM records"""

DEDUP_FINDINGS_SQL = f"""
SELECT site_id, detection_type, match_count, {clean_count('match_count')} AS match_count_clean,
       (array_agg(sample_context ORDER BY scanned_at, sample_context NULLS LAST))[1]
         AS sample_context
FROM pii_detections GROUP BY site_id, detection_type, match_count"""

CLEAN_SHARING_LINKS_SQL = """
SELECT site_id, link_type, created_by, coalesce(target_external_domain, 'NOT_APPLICABLE')
       AS target_external_domain, created_at
FROM sharing_links"""

CONTRADICTORY_LINKS_SQL = """
SELECT site_id, link_type, created_by, target_external_domain, created_at FROM sharing_links
WHERE link_type = 'anonymous' AND target_external_domain IS DISTINCT FROM '(any)'"""

BROKEN_INVITES_SQL = """
SELECT site_id, link_type, created_by, target_external_domain, created_at FROM sharing_links
WHERE link_type = 'specific' AND target_external_domain IS NULL"""

CLEAN_LICENSES_SQL = with_ctes(CLEAN_LICENSES) + """
SELECT user_upn, display_name, department, license_sku, account_status, last_signin_clean
FROM clean_lic"""

LICENSE_NULL_PROFILE_SQL = with_ctes(CLEAN_LICENSES) + """
SELECT count(*) AS rows,
       (SELECT count(*) FROM license_assignments WHERE department IS NULL OR department = '')
         AS missing_departments,
       count_if(last_signin_clean IS NULL) AS null_signins
FROM clean_lic"""

LICENSE_AUDIT_SQL = with_ctes(CLEAN_LICENSES) + """
SELECT count_if(account_status = 'active' AND license_sku = 'E7') AS active_e7,
       count_if(account_status = 'active' AND license_sku = 'E5') AS active_e5,
       count_if(account_status = 'active' AND license_sku = 'E3') AS active_e3,
       count_if(account_status = 'active') AS active_accounts,
       CAST(900 AS BIGINT) AS claimed_headcount
FROM clean_lic"""

LICENSE_COHORTS_SQL = with_ctes(CLEAN_LICENSES) + """
SELECT user_upn, display_name, department, license_sku, cohort FROM cohorts"""

STALE_LICENSES_SQL = with_ctes(CLEAN_LICENSES) + """
SELECT user_upn, display_name, last_signin_clean,
       CAST(floor(epoch_us(TIMESTAMP '2026-01-01 00:00:00' - last_signin_clean) / 86400000000.0)
            AS INTEGER) AS days_since
FROM cohorts
WHERE cohort = 'eligible'
  AND (last_signin_clean IS NULL
       OR last_signin_clean < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 90 DAY)"""

CANONICALIZE_DEPARTMENTS_SQL = with_ctes(CLEAN_LICENSES, ALIASES) + f"""
SELECT user_upn, department, {canonical('department')} AS department_canonical FROM clean_lic"""

IDENTITY_DIRECTORY_SQL = with_ctes(CLEAN_SITES) + f"""
, ids AS (
  SELECT lower({strip('owner')}) AS identity, owner AS raw, 'owner' AS role FROM clean_sites
  UNION ALL SELECT lower({strip('created_by')}), created_by, 'creator' FROM sharing_links
  UNION ALL SELECT lower({strip('user_upn')}), user_upn, 'licence' FROM license_assignments
)
SELECT identity, count_if(role = 'owner') AS sites_owned, count_if(role = 'creator') AS links_created,
       bool_or(role = 'licence') AS licensed, count(DISTINCT raw) AS raw_spellings
FROM ids WHERE identity IS NOT NULL AND identity <> ''
GROUP BY identity"""
