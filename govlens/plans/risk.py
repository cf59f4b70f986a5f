"""Risk jobs: sites beside findings, and the sensitive content the assistant can reach.

``assistant_exposure_report`` is the flagship: raw exports in, a written report of
the distinct positive findings on sites the assistant can reach today.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from govlens.operators import detections, risk
from govlens.plans.common import cleaned_sites, table, write_report
from govlens.plans.sql_parts import CLEAN_SITES, FINDINGS, RECORDS, clean_count, strip, with_ctes


def _sites_and_detections(spark: SparkSession, data_dir: str):
    return cleaned_sites(spark, data_dir), table(spark, data_dir, "pii_detections")


def assistant_exposure_report(spark: SparkSession, data_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Write and return the exposure report: one row per distinct finding with a
    positive count on a site whose new label is Public, Internal or Unlabeled."""
    report = risk.exposed_findings(*_sites_and_detections(spark, data_dir))
    return write_report(spark, report, "assistant_exposure_report", output_dir)


def risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_grid(*_sites_and_detections(spark, data_dir))


def scan_pass_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.scan_pass_grid(*_sites_and_detections(spark, data_dir))


def exposure_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.exposure_series(*_sites_and_detections(spark, data_dir))


def readiness_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.readiness_kpis(risk.risk_grid(*_sites_and_detections(spark, data_dir)))


def detection_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.detection_rollup(table(spark, data_dir, "pii_detections"))


def site_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.site_risk_summary(*_sites_and_detections(spark, data_dir))


def orphan_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.orphan_detections(*_sites_and_detections(spark, data_dir))


def exposure_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.exposure_by_owner(*_sites_and_detections(spark, data_dir))


def top_exposed_sites(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return risk.top_exposed_sites(risk.exposed_findings(*_sites_and_detections(spark, data_dir)), k)


def label_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.label_type_matrix(risk.risk_grid(*_sites_and_detections(spark, data_dir)))


def monthly_detection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.monthly_detection_trend(table(spark, data_dir, "pii_detections"))


def guest_exposure_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.guest_exposure_sites(*_sites_and_detections(spark, data_dir))


def approx_owner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.approx_owner_counts(cleaned_sites(spark, data_dir))


def match_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.match_count_quantiles(table(spark, data_dir, "pii_detections"))


def approx_sites_per_detection_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.approx_sites_per_detection_type(table(spark, data_dir, "pii_detections"))


def scan_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return detections.scan_run_changes(table(spark, data_dir, "pii_detections"))


# ---------------------------------------------------------------- reference SQL

_GRID = """grid AS (
  SELECT s.site_id, s.site_name, s.new_label, f.detection_type,
         coalesce(f.match_count_clean, 0) AS match_count_clean, s.assistant_accessible,
         s.has_anonymous_links
  FROM sites_flagged s LEFT JOIN findings f ON f.site_id = s.site_id
)"""

_EXPOSURE = """exposure AS (
  SELECT s.site_id, s.site_name, s.new_label, f.detection_type, f.match_count_clean,
         s.has_anonymous_links, s.owner
  FROM findings f JOIN sites_flagged s ON f.site_id = s.site_id
  WHERE s.assistant_accessible AND f.match_count_clean > 0
)"""

_ROLLUP = f"""first_seen AS (
  SELECT site_id, detection_type, min(scanned_at) AS fs FROM pii_detections GROUP BY ALL
), per_site AS (
  SELECT site_id, CAST(sum(match_count_clean) AS BIGINT) AS total_matches FROM records GROUP BY site_id
), types AS (
  SELECT site_id, string_agg(detection_type, ', ' ORDER BY fs, detection_type) AS detection_types
  FROM first_seen WHERE detection_type IS NOT NULL GROUP BY site_id
), rollup AS (
  SELECT p.site_id, p.total_matches, t.detection_types
  FROM per_site p LEFT JOIN types t ON p.site_id IS NOT DISTINCT FROM t.site_id
)"""

ASSISTANT_EXPOSURE_REPORT_SQL = with_ctes(CLEAN_SITES, FINDINGS, _EXPOSURE) + """
SELECT site_id, site_name, new_label, detection_type, match_count_clean, has_anonymous_links
FROM exposure"""

RISK_GRID_SQL = with_ctes(CLEAN_SITES, FINDINGS, _GRID) + "SELECT * FROM grid"

SCAN_PASS_GRID_SQL = with_ctes(CLEAN_SITES, RECORDS) + """
SELECT s.site_id, s.site_name, s.new_label, r.detection_type,
       coalesce(r.match_count_clean, 0) AS match_count_clean, s.assistant_accessible
FROM sites_flagged s LEFT JOIN records r ON r.site_id = s.site_id"""

EXPOSURE_SERIES_SQL = with_ctes(CLEAN_SITES, RECORDS) + """
SELECT r.site_id, r.detection_type, r.match_count_clean
FROM records r JOIN sites_flagged s ON r.site_id = s.site_id
WHERE s.assistant_accessible AND r.match_count_clean > 0"""

READINESS_KPIS_SQL = with_ctes(CLEAN_SITES, FINDINGS, _GRID) + """
SELECT count(*) AS total_rows, count_if(new_label = 'Unlabeled') AS unlabeled_rows,
       count_if(assistant_accessible AND match_count_clean > 0) AS high_risk_rows
FROM grid"""

DETECTION_ROLLUP_SQL = with_ctes(RECORDS, _ROLLUP) + "SELECT * FROM rollup"

SITE_RISK_SUMMARY_SQL = with_ctes(CLEAN_SITES, RECORDS, _ROLLUP) + """
SELECT s.site_id, s.site_name, s.new_label, coalesce(r.total_matches, 0) AS total_matches,
       r.detection_types
FROM clean_sites s LEFT JOIN rollup r ON r.site_id = s.site_id"""

ORPHAN_DETECTIONS_SQL = with_ctes(CLEAN_SITES, FINDINGS) + """
SELECT site_id, detection_type, match_count, match_count_clean FROM findings f
WHERE NOT EXISTS (SELECT 1 FROM clean_sites s WHERE s.site_id = f.site_id)"""

EXPOSURE_BY_OWNER_SQL = with_ctes(CLEAN_SITES, FINDINGS, _EXPOSURE) + f"""
SELECT nullif(lower({strip('owner')}), '') AS owner_key, count(DISTINCT site_id) AS exposed_sites,
       count(*) AS exposed_findings, CAST(sum(match_count_clean) AS BIGINT) AS exposed_matches
FROM exposure GROUP BY 1"""

TOP_EXPOSED_SITES_SQL = with_ctes(CLEAN_SITES, FINDINGS, _EXPOSURE) + """
SELECT CAST(rank AS INTEGER) AS rank, site_id, site_name, new_label, exposed_matches FROM (
  SELECT row_number() OVER (ORDER BY exposed_matches DESC, site_id) AS rank, *
  FROM (SELECT site_id, site_name, new_label, CAST(sum(match_count_clean) AS BIGINT) AS exposed_matches
        FROM exposure GROUP BY ALL))
WHERE rank <= 20"""

LABEL_TYPE_MATRIX_SQL = with_ctes(CLEAN_SITES, FINDINGS, _GRID) + """
SELECT new_label, detection_type, count(*) AS findings,
       CAST(sum(match_count_clean) AS BIGINT) AS matches, count(DISTINCT site_id) AS sites
FROM grid WHERE match_count_clean > 0 GROUP BY ALL"""

MONTHLY_DETECTION_TREND_SQL = f"""
SELECT CAST(date_trunc('month', timezone('UTC', scanned_at)) AS DATE) AS month, detection_type,
       count(*) AS findings, CAST(sum({clean_count('match_count')}) AS BIGINT) AS matches,
       count(DISTINCT site_id) AS sites
FROM (SELECT DISTINCT * FROM pii_detections) GROUP BY ALL"""

GUEST_EXPOSURE_SITES_SQL = with_ctes(CLEAN_SITES, RECORDS, _ROLLUP) + """
SELECT s.site_id, s.new_label, s.external_guests, coalesce(r.total_matches, 0) AS total_matches
FROM clean_sites s LEFT JOIN rollup r ON r.site_id = s.site_id
WHERE s.new_label IN ('Confidential', 'Restricted') AND s.external_guests > 0"""

SCAN_RUN_CHANGES_SQL = f"""
WITH present AS (
  SELECT DISTINCT site_id, detection_type, scan_run FROM pii_detections
  WHERE site_id IS NOT NULL AND detection_type IS NOT NULL AND scan_run IS NOT NULL
    AND {clean_count('match_count')} > 0
), runs AS (
  SELECT scan_run, lag(scan_run) OVER (ORDER BY scan_run) AS prev
  FROM (SELECT DISTINCT scan_run FROM pii_detections WHERE scan_run IS NOT NULL)
)
SELECT p.site_id, p.detection_type, p.scan_run, 'new' AS status
FROM present p JOIN runs r ON p.scan_run = r.scan_run
WHERE r.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM present q WHERE q.site_id = p.site_id AND q.detection_type = p.detection_type
    AND q.scan_run = r.prev)
UNION ALL
SELECT q.site_id, q.detection_type, r.scan_run, 'resolved' AS status
FROM present q JOIN runs r ON q.scan_run = r.prev
WHERE NOT EXISTS (
  SELECT 1 FROM present p WHERE p.site_id = q.site_id AND p.detection_type = q.detection_type
    AND p.scan_run = r.scan_run)"""
