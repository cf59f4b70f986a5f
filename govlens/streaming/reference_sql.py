"""Reference SQL of the streaming jobs' final tables (DuckDB, tables as views)."""

from __future__ import annotations

from govlens.plans.sql_parts import CLEAN_SITES, HIGHEST_LABELS, clean_count, strip, with_ctes

DETECTION_STREAM_INGEST_SQL = f"""
SELECT site_id, detection_type, match_count, sample_context,
       {clean_count('match_count')} AS match_count_clean,
       min(scanned_at) AS first_scanned_at, count(DISTINCT scan_run) AS scan_runs
FROM pii_detections GROUP BY site_id, detection_type, match_count, sample_context"""

HOURLY_DETECTION_COUNTS_STREAM_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, scanned_at) AS window_start, detection_type,
       count(*) AS records, CAST(sum({clean_count('match_count')}) AS BIGINT) AS matches
FROM pii_detections GROUP BY ALL"""

EXPOSURE_ALERT_STREAM_SQL = with_ctes(CLEAN_SITES) + f"""
SELECT d.site_id, d.detection_type, d.match_count, {clean_count('d.match_count')} AS match_count_clean,
       min(s.new_label) AS new_label, min(d.scanned_at) AS first_scanned_at
FROM pii_detections d JOIN (SELECT DISTINCT site_id, new_label FROM sites_flagged
                            WHERE assistant_accessible) s ON s.site_id = d.site_id
WHERE {clean_count('d.match_count')} > 0
GROUP BY d.site_id, d.detection_type, d.match_count"""

ANONYMOUS_LINK_STREAM_SQL = with_ctes(CLEAN_SITES, HIGHEST_LABELS) + """
SELECT CAST(timezone('UTC', l.created_at) AS DATE) AS day, s.new_label, count(*) AS links,
       count(DISTINCT l.site_id) AS sites
FROM sharing_links l LEFT JOIN highest_labels s
  ON s.site_id = l.site_id
WHERE l.link_type = 'anonymous' AND (s.new_label IS NULL OR s.new_label <> 'Public')
GROUP BY ALL"""

LINK_REVIEW_STREAM_SQL = f"""
WITH reviews AS (
  SELECT site_id, CASE lower({strip('target_label')}) WHEN 'public' THEN 'Public' WHEN 'internal' THEN 'Internal'
    WHEN 'confidential' THEN 'Confidential' WHEN 'restricted' THEN 'Restricted' END AS reviewed_label
  FROM site_reviews
)
SELECT l.site_id, l.created_by, l.target_external_domain, l.created_at, r.reviewed_label,
       CASE WHEN r.reviewed_label IS NULL THEN 'review' ELSE 'revoke' END AS action
FROM sharing_links l LEFT JOIN reviews r ON r.site_id = l.site_id
WHERE l.link_type = 'anonymous' AND r.reviewed_label IS DISTINCT FROM 'Public'"""
