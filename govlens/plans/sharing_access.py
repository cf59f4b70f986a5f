"""Sharing and access jobs: link revocation, outside sharing, who the assistant may
serve at Confidential, department readiness and grants held by inactive accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from govlens.operators import access, sharing
from govlens.plans.common import cleaned_licenses, cleaned_sites, table, write_report
from govlens.plans.sql_parts import (
    ALIASES,
    CLEAN_LICENSES,
    CLEAN_SITES,
    HIGHEST_LABELS,
    FINDINGS,
    canonical,
    strip,
    with_ctes,
)


def link_revocation_list(spark: SparkSession, data_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Write and return the anonymous links to revoke or review before go-live."""
    links = sharing.link_revocation_list(table(spark, data_dir, "sharing_links"),
                                         cleaned_sites(spark, data_dir))
    return write_report(spark, links, "link_revocation_list", output_dir, "revocations")


def link_revocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which to revoke anonymous links, with the exposure each step ends."""
    return sharing.link_revocation_plan(table(spark, data_dir, "sharing_links"), cleaned_sites(spark, data_dir),
                                        table(spark, data_dir, "pii_detections"))


def restricted_external_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.restricted_external_sharing(cleaned_sites(spark, data_dir),
                                               table(spark, data_dir, "sharing_links"))


def external_domain_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.external_domain_exposure(cleaned_sites(spark, data_dir),
                                            table(spark, data_dir, "sharing_links"))


def site_sharing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.site_sharing_profile(cleaned_sites(spark, data_dir),
                                        table(spark, data_dir, "sharing_links"))


def confidential_access_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.confidential_access_grants(cleaned_licenses(spark, data_dir),
                                             table(spark, data_dir, "access_grants"),
                                             cleaned_sites(spark, data_dir))


def confidential_access_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.confidential_access_department(cleaned_licenses(spark, data_dir),
                                                 table(spark, data_dir, "site_departments"),
                                                 table(spark, data_dir, "dept_aliases"),
                                                 cleaned_sites(spark, data_dir))


def department_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.department_readiness(cleaned_licenses(spark, data_dir),
                                       table(spark, data_dir, "dept_aliases"),
                                       table(spark, data_dir, "site_departments"),
                                       cleaned_sites(spark, data_dir))


def user_confidential_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.user_confidential_exposure(cleaned_licenses(spark, data_dir),
                                             table(spark, data_dir, "access_grants"),
                                             cleaned_sites(spark, data_dir),
                                             table(spark, data_dir, "pii_detections"))


def grants_to_inactive_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.grants_to_inactive_accounts(table(spark, data_dir, "access_grants"),
                                              cleaned_licenses(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

LINK_REVOCATION_LIST_SQL = with_ctes(CLEAN_SITES, HIGHEST_LABELS) + """
SELECT l.site_id, l.created_by, l.target_external_domain, s.new_label,
       CASE WHEN s.new_label IN ('Internal', 'Confidential', 'Restricted') THEN 'revoke'
            ELSE 'review' END AS action
FROM sharing_links l LEFT JOIN highest_labels s
  ON s.site_id = l.site_id
WHERE l.link_type = 'anonymous' AND (s.new_label IS NULL OR s.new_label <> 'Public')"""

LINK_REVOCATION_PLAN_SQL = with_ctes(CLEAN_SITES, HIGHEST_LABELS, FINDINGS) + """
, rated AS (
  SELECT l.site_id, any_value(s.new_label) AS new_label, count(*) AS links,
         coalesce(any_value(m.matches), 0) AS matches
  FROM sharing_links l JOIN highest_labels s ON s.site_id = l.site_id
  LEFT JOIN (SELECT site_id, CAST(sum(match_count_clean) AS BIGINT) AS matches FROM findings
             WHERE match_count_clean > 0 GROUP BY site_id) m ON m.site_id = l.site_id
  WHERE l.link_type = 'anonymous' AND s.new_label IN ('Internal', 'Confidential', 'Restricted')
  GROUP BY l.site_id
)
SELECT row_number() OVER o AS position, site_id, new_label, links, matches,
       CAST(sum(links) OVER o AS BIGINT) AS links_so_far, CAST(sum(matches) OVER o AS BIGINT) AS matches_so_far
FROM rated WINDOW o AS (ORDER BY matches / links DESC, site_id ROWS UNBOUNDED PRECEDING)"""

_LINK_COUNTS = """link_counts AS (
  SELECT site_id, count_if(link_type = 'anonymous') AS anonymous_links,
         count_if(link_type = 'company') AS company_links,
         count_if(link_type = 'specific') AS specific_links,
         count_if(target_external_domain IS NOT NULL AND target_external_domain <> '')
           AS external_links,
         count(DISTINCT CASE WHEN target_external_domain <> '' AND target_external_domain <> '(any)'
                        THEN target_external_domain END) AS external_domains
  FROM sharing_links GROUP BY site_id
)"""

RESTRICTED_EXTERNAL_SHARING_SQL = with_ctes(CLEAN_SITES, _LINK_COUNTS) + """
SELECT s.site_id, s.site_name, s.external_guests, s.has_anonymous_links,
       coalesce(c.anonymous_links, 0) AS anonymous_links,
       coalesce(c.external_links, 0) AS external_links
FROM clean_sites s LEFT JOIN link_counts c ON c.site_id = s.site_id
WHERE s.new_label = 'Restricted'
  AND (coalesce(s.external_guests, 0) > 0 OR coalesce(s.has_anonymous_links = 'Yes', false)
       OR coalesce(c.anonymous_links, 0) > 0 OR coalesce(c.external_links, 0) > 0)"""

SITE_SHARING_PROFILE_SQL = with_ctes(CLEAN_SITES, _LINK_COUNTS) + """
SELECT s.site_id, s.new_label, coalesce(c.anonymous_links, 0) AS anonymous_links,
       coalesce(c.company_links, 0) AS company_links, coalesce(c.specific_links, 0) AS specific_links,
       coalesce(c.external_domains, 0) AS external_domains, s.external_guests, s.has_anonymous_links
FROM clean_sites s LEFT JOIN link_counts c ON c.site_id = s.site_id"""

EXTERNAL_DOMAIN_EXPOSURE_SQL = with_ctes(CLEAN_SITES, HIGHEST_LABELS) + f"""
SELECT domain, count(*) AS links, count(DISTINCT site_id) AS sites,
       count(DISTINCT CASE WHEN new_label = 'Restricted' THEN site_id END) AS restricted_sites
FROM (SELECT l.site_id, s.new_label, lower({strip('l.target_external_domain')}) AS domain
      FROM sharing_links l JOIN highest_labels s
        ON s.site_id = l.site_id
      WHERE s.new_label IN ('Confidential', 'Restricted'))
WHERE domain IS NOT NULL AND domain <> '' AND domain <> '(any)'
GROUP BY domain"""

_PAIRS = f"""pairs AS (
  SELECT DISTINCT c.user_upn, g.site_id
  FROM cohorts c
  JOIN access_grants g ON lower({strip('g.user_upn')}) = lower({strip('c.user_upn')})
  JOIN clean_sites s ON s.site_id = g.site_id
  WHERE c.cohort = 'eligible' AND s.new_label = 'Confidential'
)"""

CONFIDENTIAL_ACCESS_GRANTS_SQL = with_ctes(CLEAN_SITES, CLEAN_LICENSES, _PAIRS) + """
SELECT user_upn, site_id FROM pairs"""

_SITE_DEPTS = f"""site_depts AS (
  SELECT DISTINCT site_id, {canonical('department')} AS department
  FROM site_departments WHERE department IS NOT NULL AND department <> ''
), user_depts AS (
  SELECT user_upn, cohort, {canonical('department')} AS department FROM cohorts
)"""

CONFIDENTIAL_ACCESS_DEPARTMENT_SQL = with_ctes(CLEAN_SITES, CLEAN_LICENSES, ALIASES, _SITE_DEPTS) + """
SELECT d.site_id, d.department,
  (SELECT count(DISTINCT u.user_upn) FROM user_depts u
   WHERE u.cohort = 'eligible' AND u.department = d.department AND u.department <> 'Unknown')
   AS eligible_users
FROM site_depts d JOIN (SELECT DISTINCT site_id FROM clean_sites WHERE new_label = 'Confidential') s
  ON s.site_id = d.site_id"""

DEPARTMENT_READINESS_SQL = with_ctes(CLEAN_SITES, CLEAN_LICENSES, ALIASES, _SITE_DEPTS) + """
, u AS (
  SELECT department, count(DISTINCT CASE WHEN cohort = 'eligible' THEN user_upn END) AS eligible_users,
         count(DISTINCT CASE WHEN cohort = 'upgrade' THEN user_upn END) AS upgrade_users
  FROM user_depts GROUP BY department
), s AS (
  SELECT d.department,
         count(DISTINCT CASE WHEN c.new_label = 'Confidential' THEN d.site_id END) AS confidential_sites,
         count(DISTINCT CASE WHEN c.new_label = 'Restricted' THEN d.site_id END) AS restricted_sites
  FROM site_depts d JOIN clean_sites c ON c.site_id = d.site_id GROUP BY d.department
)
SELECT coalesce(u.department, s.department) AS department,
       coalesce(u.eligible_users, 0) AS eligible_users, coalesce(u.upgrade_users, 0) AS upgrade_users,
       coalesce(s.confidential_sites, 0) AS confidential_sites,
       coalesce(s.restricted_sites, 0) AS restricted_sites
FROM u FULL OUTER JOIN s ON u.department = s.department"""

USER_CONFIDENTIAL_EXPOSURE_SQL = with_ctes(CLEAN_SITES, CLEAN_LICENSES, _PAIRS, FINDINGS) + """
SELECT p.user_upn, count(*) AS sites, CAST(coalesce(sum(m.matches), 0) AS BIGINT) AS total_matches
FROM pairs p LEFT JOIN (SELECT site_id, sum(match_count_clean) AS matches FROM findings
                        WHERE match_count_clean > 0 GROUP BY site_id) m ON m.site_id = p.site_id
GROUP BY p.user_upn"""

GRANTS_TO_INACTIVE_ACCOUNTS_SQL = with_ctes(CLEAN_LICENSES) + f"""
SELECT g.user_upn, g.site_id, g.permission, g.granted_at,
       CASE WHEN a.active IS NULL THEN 'unlicensed' ELSE 'inactive' END AS reason
FROM access_grants g
LEFT JOIN (SELECT lower({strip('user_upn')}) AS k, bool_or(coalesce(account_status = 'active', false))
             AS active FROM clean_lic GROUP BY 1) a
  ON a.k = lower({strip('g.user_upn')})
WHERE a.active IS NULL OR NOT a.active"""
