"""Shared pieces of the reference SQL that tests use to check the jobs.

The reference SQL states each job's result in plain SQL over the raw tables (views
named after the tables), in the DuckDB dialect. It is written independently of the
DataFrame code, so the two can check each other.
"""

from __future__ import annotations


def strip(x: str) -> str:
    """White space removed at both ends."""
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def clean_count(x: str) -> str:
    """Whole number from raw match-count text."""
    s = strip(x)
    return (f"coalesce(CASE WHEN {s} = 'many' THEN 5000 "
            f"WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) "
            f"WHEN regexp_full_match({s}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT) END, 0)")


def iso_date(x: str) -> str:
    s = strip(x)
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN strftime(try_strptime({s}, '%Y-%m-%d'), '%Y-%m-%d') END")


def signin(x: str) -> str:
    s = strip(x)
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN try_strptime({s}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}[ T][0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
            f"THEN try_strptime(replace({s}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END")


def rank(x: str) -> str:
    return (f"CASE {x} WHEN 'Unlabeled' THEN 0 WHEN 'Public' THEN 1 WHEN 'Internal' THEN 2 "
            f"WHEN 'Confidential' THEN 3 WHEN 'Restricted' THEN 4 END")


def tier(x: str) -> str:
    return (f"CASE {x} WHEN 0 THEN 'Unlabeled' WHEN 1 THEN 'Public' WHEN 2 THEN 'Internal' "
            f"WHEN 3 THEN 'Confidential' WHEN 4 THEN 'Restricted' END")


MAPPED_LABEL = """CASE current_label
      WHEN 'Public' THEN 'Public' WHEN 'General' THEN 'Public'
      WHEN 'Internal' THEN 'Internal' WHEN 'Confidential / All Employees' THEN 'Internal'
      WHEN 'Confidential / Anyone (not protected)' THEN 'Internal'
      WHEN 'Confidential' THEN 'Confidential' WHEN 'Confidential / Trusted People' THEN 'Confidential'
      WHEN 'Restricted' THEN 'Restricted' WHEN 'Highly Confidential / Specific People' THEN 'Restricted'
      ELSE 'Unlabeled' END"""

# Cleaned, labelled sites.
CLEAN_SITES = f"""clean_sites AS (
  SELECT site_id, site_name, owner, item_count, current_label,
    CASE WHEN mapped_label = 'Unlabeled'
          AND coalesce(regexp_matches(site_name, 'payroll|sin|pii_bundle|records|member', 'i'), false)
         THEN 'Confidential' ELSE mapped_label END AS new_label,
    has_anonymous_links, external_guests, iso_last_modified AS last_modified
  FROM (SELECT *, {MAPPED_LABEL} AS mapped_label, {iso_date('last_modified')} AS iso_last_modified
        FROM site_inventory WHERE starts_with(site_id, 'S-'))
), sites_flagged AS (
  SELECT *, new_label IN ('Public', 'Internal', 'Unlabeled') AS assistant_accessible FROM clean_sites
)"""

# Distinct findings per (site, type, raw count text), with clean counts.
FINDINGS = f"""findings AS (
  SELECT site_id, detection_type, match_count, {clean_count('match_count')} AS match_count_clean
  FROM (SELECT DISTINCT site_id, detection_type, match_count FROM pii_detections)
)"""

# Distinct scan records per (site, type, raw count, context), with clean counts.
RECORDS = f"""records AS (
  SELECT site_id, detection_type, match_count, sample_context,
         {clean_count('match_count')} AS match_count_clean
  FROM (SELECT DISTINCT site_id, detection_type, match_count, sample_context FROM pii_detections)
)"""

# Cleaned licences.
CLEAN_LICENSES = f"""clean_lic AS (
  SELECT user_upn, display_name,
    CASE WHEN department IS NULL OR department = '' THEN 'Unknown' ELSE department END AS department,
    upper({strip('license_sku')}) AS license_sku, lower({strip('account_status')}) AS account_status,
    {signin('last_signin')} AS last_signin_clean
  FROM license_assignments
), cohorts AS (
  SELECT *, CASE WHEN license_sku = 'E7' THEN 'eligible' ELSE 'upgrade' END AS cohort
  FROM clean_lic WHERE account_status = 'active' AND license_sku IN ('E7', 'E5', 'E3')
)"""

# Alias table keyed by normalised alias.
ALIASES = f"""aliases AS (
  SELECT lower({strip('alias')}) AS dept_key, min(department) AS canonical
  FROM dept_aliases GROUP BY 1
)"""


def canonical(x: str) -> str:
    """Canonical department of column ``x`` (needs the ``aliases`` CTE)."""
    return (f"coalesce((SELECT canonical FROM aliases a WHERE a.dept_key = lower({strip(x)})), {x})")


def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"

# One row per site id: an id listed repeatedly has the highest of its labels.
HIGHEST_LABELS = f"""highest_labels AS (
  SELECT site_id, arg_max(new_label, {rank('new_label')}) AS new_label FROM clean_sites GROUP BY site_id
)"""
