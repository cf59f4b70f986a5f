"""Label policy, review and scope jobs.

The label policies raise site labels from scan findings, document keywords and
document directories; reviews attach a reviewed target label; scope says what the
assistant may read once the policy is live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.functions import scope_of
from govlens.operators import labeling, lineage, sharing
from govlens.plans.common import cleaned_sites, table
from govlens.plans.sql_parts import CLEAN_SITES, clean_count, rank, strip, tier, with_ctes
from govlens.session import lasting_output_dir
from govlens.sources import read_written, write_table
from govlens.sources.sinks import numbered_folders
from govlens.taxonomy import STANDARD_POLICY, STRICT_POLICY, TIER_RANK, LabelPolicy


def _policy(spark: SparkSession, data_dir: str, policy: LabelPolicy) -> DataFrame:
    return labeling.apply_label_policy(
        cleaned_sites(spark, data_dir),
        labeling.counted_findings(table(spark, data_dir, "pii_detections")),
        table(spark, data_dir, "doc_texts"), policy)


def label_policy_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _policy(spark, data_dir, STANDARD_POLICY)


def label_policy_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _policy(spark, data_dir, STRICT_POLICY)


def policy_label_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's label under the standard and the strict policy, and whether the
    choice of policy matters for it."""
    return labeling.compare_policies(
        cleaned_sites(spark, data_dir),
        labeling.counted_findings(table(spark, data_dir, "pii_detections")),
        table(spark, data_dir, "doc_texts"), STANDARD_POLICY, STRICT_POLICY)


def policy_assistant_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assistant scope after the standard policy, and whether it changed."""
    raised = _policy(spark, data_dir, STANDARD_POLICY)
    return raised.select("site_id", "policy_label", scope_of("policy_label").alias("scope"),
                         (scope_of("policy_label") != scope_of("new_label")).alias("changed"))


def assistant_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeling.assistant_scope(cleaned_sites(spark, data_dir))


def assign_target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeling.assign_target_labels(cleaned_sites(spark, data_dir),
                                         table(spark, data_dir, "label_targets"))


def upsert_site_labels(spark: SparkSession, table_path: str, sites: DataFrame,
                       reviews: DataFrame) -> DataFrame:
    """Merge ``reviews`` into the versioned site label table at ``table_path``.

    The table is a folder of versions; each merge reads the latest whole one (or starts
    from the sites' own labels), applies the reviews and writes the next. A version that
    was not written to its end lacks its marker and is never read, and if nothing changed
    no version is written. New cleaned sites join with their own label.
    """
    path = table_path.rstrip("/")
    columns = ["site_id", "new_label", "effective_label", "descriptor", "reviewed_at"]
    latest = max(numbered_folders(spark, path), default=0)
    base = sites.select("site_id", "new_label")
    if not latest:
        merged = labeling.merge_reviews(labeling.initial_site_labels(base), reviews)
    else:
        stored = read_written(spark, f"{path}/version={latest}")
        # Only reviews are kept: a site without one follows its own label. A site id that is
        # listed repeatedly has one review, stored with each of its rows.
        kept = stored.where("reviewed_at is not null").select(
            "site_id", "effective_label", "descriptor", "reviewed_at").distinct()
        current = base.join(kept, "site_id", "left").withColumn(
            "effective_label", F.coalesce("effective_label", "new_label"))
        merged = labeling.merge_reviews(current, reviews)
        content = [F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))]
        if stored.agg(*content).first() == merged.agg(*content).first():
            return stored.select(*columns)
    version = max(numbered_folders(spark, path, whole=False), default=0) + 1
    return read_written(spark, write_table(merged.select(*columns), f"{path}/version={version}"))


def reviewed_label_upsert(spark: SparkSession, data_dir: str,
                          table_path: str | None = None) -> DataFrame:
    """Merge the reviewed target labels into the site label table and return it."""
    path = table_path or f"{lasting_output_dir(spark, 'reviewed_label_upsert', data_dir)}/site_labels"
    return upsert_site_labels(spark, path, cleaned_sites(spark, data_dir),
                              table(spark, data_dir, "label_targets"))


def required_protections(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharing.required_protections(cleaned_sites(spark, data_dir),
                                        table(spark, data_dir, "protection_controls"))


def inherit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeling.inherit_labels(table(spark, data_dir, "output_lineage"),
                                   cleaned_sites(spark, data_dir))


def inherit_labels_transitive(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.inherit_labels_transitive(table(spark, data_dir, "output_lineage"),
                                             cleaned_sites(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

def _policy_cte(policy: LabelPolicy, name: str) -> str:
    """CTE ``name`` with (site_id, new_label, policy_label, descriptor, raised)."""
    order = policy.descriptor_order

    def case(key: str, mapping: dict, part: int) -> str:
        whens = " ".join(
            f"WHEN '{k}' THEN " + (str(TIER_RANK[v[0]]) if part == 0 else f"'{v[1]}'")
            for k, v in mapping.items())
        return f"CASE {key} {whens} END"

    types = ", ".join(f"'{t}'" for t in policy.finding_types)
    term_rows = " UNION ALL ".join(
        f"SELECT site_id, {TIER_RANK[t]} AS r, '{d}' AS d FROM doc_texts "
        f"WHERE contains(lower(coalesce(text, '')), '{term}')"
        for term, (t, d) in policy.text_terms.items())
    dirs = ", ".join(f"'{k}'" for k in policy.directories)
    dkey = f"lower({strip('directory')})"
    prio = " ".join(f"WHEN '{d}' THEN {i}" for i, d in enumerate(order))
    return f"""{name}_sig AS (
  SELECT site_id, r, d, CASE d {prio} END AS p FROM (
    SELECT site_id, {case('detection_type', policy.finding_types, 0)} AS r,
           {case('detection_type', policy.finding_types, 1)} AS d
    FROM pii_detections WHERE detection_type IN ({types}) AND {clean_count('match_count')} > 0
    UNION ALL {term_rows}
    UNION ALL SELECT site_id, {case(dkey, policy.directories, 0)}, {case(dkey, policy.directories, 1)}
    FROM doc_texts WHERE {dkey} IN ({dirs})
  )
), {name}_best AS (
  SELECT site_id, max(r) AS r FROM {name}_sig GROUP BY site_id
), {name}_desc AS (
  SELECT s.site_id, arg_min(s.d, s.p) AS d
  FROM {name}_sig s JOIN {name}_best b ON s.site_id = b.site_id AND s.r = b.r GROUP BY s.site_id
), {name} AS (
  SELECT c.site_id, c.new_label,
         {tier(f"greatest({rank('c.new_label')}, coalesce(b.r, -1))")} AS policy_label,
         CASE WHEN b.r >= {rank('c.new_label')} THEN dd.d END AS descriptor,
         coalesce(b.r, -1) > {rank('c.new_label')} AS raised
  FROM clean_sites c LEFT JOIN {name}_best b ON b.site_id = c.site_id
       LEFT JOIN {name}_desc dd ON dd.site_id = c.site_id
)"""


def _scope(x: str) -> str:
    return (f"CASE {x} WHEN 'Public' THEN 'open' WHEN 'Internal' THEN 'open' "
            f"WHEN 'Confidential' THEN 'conditional' ELSE 'excluded' END")


_REVIEWS = f"""reviews AS (
  SELECT site_id, label, descriptor, reviewed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id
               ORDER BY reviewed_at DESC, {rank('label')} DESC, descriptor ASC NULLS LAST) AS n
    FROM (SELECT site_id, descriptor, reviewed_at,
            CASE lower({strip('target_label')}) WHEN 'public' THEN 'Public'
              WHEN 'internal' THEN 'Internal' WHEN 'confidential' THEN 'Confidential'
              WHEN 'restricted' THEN 'Restricted' END AS label
          FROM label_targets) WHERE label IS NOT NULL)
  WHERE n = 1
)"""

LABEL_POLICY_STANDARD_SQL = with_ctes(CLEAN_SITES, _policy_cte(STANDARD_POLICY, "std")) + """
SELECT site_id, new_label, policy_label, descriptor, raised FROM std"""

LABEL_POLICY_STRICT_SQL = with_ctes(CLEAN_SITES, _policy_cte(STRICT_POLICY, "strict")) + """
SELECT site_id, new_label, policy_label, descriptor, raised FROM strict"""

POLICY_LABEL_COMPARISON_SQL = with_ctes(
    CLEAN_SITES, _policy_cte(STANDARD_POLICY, "std"), _policy_cte(STRICT_POLICY, "strict")) + f"""
SELECT c.site_id, c.new_label,
       {tier(f"greatest({rank('c.new_label')}, coalesce(a.r, -1))")} AS standard_label,
       {tier(f"greatest({rank('c.new_label')}, coalesce(b.r, -1))")} AS strict_label,
       greatest({rank('c.new_label')}, coalesce(a.r, -1))
         <> greatest({rank('c.new_label')}, coalesce(b.r, -1)) AS differs
FROM clean_sites c LEFT JOIN std_best a ON a.site_id = c.site_id
     LEFT JOIN strict_best b ON b.site_id = c.site_id"""

POLICY_ASSISTANT_SCOPE_SQL = with_ctes(CLEAN_SITES, _policy_cte(STANDARD_POLICY, "std")) + f"""
SELECT site_id, policy_label, {_scope('policy_label')} AS scope,
       {_scope('policy_label')} <> {_scope('new_label')} AS changed
FROM std"""

ASSISTANT_SCOPE_SQL = with_ctes(CLEAN_SITES) + f"""
SELECT site_id, new_label, {_scope('new_label')} AS scope FROM clean_sites"""

ASSIGN_TARGET_LABELS_SQL = with_ctes(CLEAN_SITES, _REVIEWS) + f"""
SELECT c.site_id, c.new_label, r.label AS target_label, r.descriptor,
  CASE WHEN r.label IS NULL THEN 'unreviewed'
       WHEN {rank('c.new_label')} < {rank('r.label')} THEN 'under'
       WHEN {rank('c.new_label')} > {rank('r.label')} THEN 'over' ELSE 'match' END AS status
FROM clean_sites c LEFT JOIN reviews r ON r.site_id = c.site_id"""

REVIEWED_LABEL_UPSERT_SQL = with_ctes(CLEAN_SITES, _REVIEWS) + """
SELECT c.site_id, c.new_label, coalesce(r.label, c.new_label) AS effective_label, r.descriptor,
       r.reviewed_at
FROM clean_sites c LEFT JOIN reviews r ON r.site_id = c.site_id"""

REQUIRED_PROTECTIONS_SQL = with_ctes(CLEAN_SITES) + """
SELECT DISTINCT s.site_id, s.new_label, c.control
FROM clean_sites s JOIN protection_controls c ON c.label = s.new_label
WHERE c.control IS NOT NULL"""

INHERIT_LABELS_SQL = with_ctes(CLEAN_SITES) + f"""
SELECT l.output_id, {tier(f"max({rank('s.new_label')})")} AS inherited_label,
       count(DISTINCT l.source_id) AS sources,
       bool_or(s.new_label IS NULL OR s.new_label IN ('Restricted', 'Unlabeled')) AS flagged
FROM output_lineage l LEFT JOIN clean_sites s ON s.site_id = l.source_id
GROUP BY l.output_id"""
