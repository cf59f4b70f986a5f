"""Document jobs: auto-labelling, label gaps, copies, clusters and content scanning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.functions import accessible
from govlens.operators import documents, labeling, scanning, similarity
from govlens.plans.common import cleaned_sites, table, write_report
from govlens.plans.sql_parts import CLEAN_SITES, rank, strip, tier, with_ctes
from govlens.session import staged, unstage
from govlens.taxonomy import DOCUMENT_RULES, STANDARD_POLICY


def document_auto_labelling(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Label every document by the ordered keyword rules; write and return the labels."""
    labels = labeling.classify_documents(table(spark, data_dir, "doc_texts")).select(
        "doc_id", "file_name", "label", "descriptor", "rule_id", "assigned_label")
    return write_report(spark, labels, "document_auto_labelling", output_dir, "document_labels")


def document_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.document_label_distribution(table(spark, data_dir, "doc_texts"))


def site_document_label_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.site_document_label_gap(table(spark, data_dir, "doc_texts"),
                                             cleaned_sites(spark, data_dir))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.exact_duplicate_documents(table(spark, data_dir, "doc_texts"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.near_duplicate_documents(table(spark, data_dir, "doc_texts"))


def site_content_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.site_content_clusters(table(spark, data_dir, "doc_texts"),
                                           cleaned_sites(spark, data_dir))


def scan_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection rows found in the document corpus by the content detectors."""
    return scanning.scan_content(table(spark, data_dir, "doc_texts"))


def content_scan_exposure(spark: SparkSession, data_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Corpus -> detections -> policy labels -> assistant exposure, as one job.

    Documents are scanned for sensitive content; the findings, the documents'
    keywords and directories raise site labels under the standard policy; the report
    lists, per site and detection type, what the assistant can reach today and what
    it could still reach once the raised labels are applied.
    """
    sites = cleaned_sites(spark, data_dir)
    # The corpus is read once: what detectors and policy terms find in each document is
    # written to the shared checkpoint folder without the text, and all steps below read that.
    signals = labeling.document_signals(table(spark, data_dir, "doc_texts"), STANDARD_POLICY)
    scanned = staged(scanning.with_hits(signals).select(
        "doc_id", "site_id", "modified_at", "hits", STANDARD_POLICY.name), "scanned_documents")
    per_type = scanning.detection_rows(scanned).groupBy("site_id", "detection_type").agg(
        F.countDistinct("doc_id").alias("documents"), F.sum("match_count_clean").alias("matches"))
    findings = per_type.select("site_id", "detection_type",
                               F.col("matches").alias("match_count_clean"))
    raised = labeling.raise_labels(sites, findings, scanned, STANDARD_POLICY)
    report = per_type.join(raised, "site_id").select(
        "site_id", "new_label", "policy_label", "detection_type", "documents", "matches",
        accessible("new_label").alias("exposed_now"),
        accessible("policy_label").alias("exposed_after_policy"))
    written = write_report(spark, report, "content_scan_exposure", output_dir)
    unstage(scanned)
    return written


# ---------------------------------------------------------------- reference SQL

def _rule_case() -> str:
    text = "lower(coalesce(text, ''))"
    whens = []
    for rule in DOCUMENT_RULES:
        desc = "NULL" if rule.descriptor is None else f"'{rule.descriptor}'"
        value = f"{{'rule_id': {rule.rule_id}, 'label': '{rule.label}', 'descriptor': {desc}}}"
        if not rule.all_of:
            whens.append(f"ELSE {value}")
            continue
        cond = " AND ".join(
            "(" + " OR ".join(f"contains({text}, '{t}')" for t in group) + ")"
            for group in rule.all_of)
        whens.append(f"WHEN {cond} THEN {value}")
    return "CASE " + " ".join(whens) + " END"


_DOC_LABELS = f"""doc_labels AS (
  SELECT doc_id, file_name, site_id, directory, r.label AS label, r.descriptor AS descriptor,
         CAST(r.rule_id AS INTEGER) AS rule_id
  FROM (SELECT *, {_rule_case()} AS r FROM doc_texts)
)"""

DOCUMENT_AUTO_LABELLING_SQL = with_ctes(_DOC_LABELS) + """
SELECT doc_id, file_name, label, descriptor, rule_id,
       CASE WHEN descriptor IS NULL THEN label ELSE label || ' — ' || descriptor END
         AS assigned_label
FROM doc_labels"""

DOCUMENT_LABEL_DISTRIBUTION_SQL = with_ctes(_DOC_LABELS) + f"""
SELECT coalesce(lower({strip('directory')}), 'unknown') AS directory_key, label, descriptor,
       count(*) AS documents
FROM doc_labels GROUP BY ALL"""

SITE_DOCUMENT_LABEL_GAP_SQL = with_ctes(CLEAN_SITES, _DOC_LABELS) + f"""
SELECT s.site_id, s.new_label, {tier(f"max({rank('d.label')})")} AS document_label,
       count(*) AS documents_above
FROM doc_labels d JOIN clean_sites s ON s.site_id = d.site_id
WHERE {rank('d.label')} > {rank('s.new_label')}
GROUP BY s.site_id, s.new_label"""

EXACT_DUPLICATE_DOCUMENTS_SQL = f"""
SELECT doc_id, group_id, copies FROM (
  SELECT doc_id, min(doc_id) OVER (PARTITION BY text) AS group_id,
         count(*) OVER (PARTITION BY text) AS copies
  FROM doc_texts WHERE text IS NOT NULL AND {strip('text')} <> '')
WHERE copies > 1"""
