"""Jobs over the files that offices deliver: exposure from CSV exports, document labels
and what a delivery lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.functions.decoding import with_repaired_text
from govlens.operators.labeling import classify_documents
from govlens.operators.risk import exposed_findings
from govlens.operators.sites import drop_summary_rows, escalate_unlabeled, flag_accessible, map_legacy_labels
from govlens.plans.common import table, write_report
from govlens.sources import deliveries


def rejected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and columns missing from each delivery, so that the office can send them again."""
    return deliveries.missing_items(table(spark, data_dir, "delivered_files"))


def csv_exposure_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Sensitive findings the assistant can reach, from each delivery's own CSV exports.

    Deliveries that lack a file or a required column are left out and written to the
    list ``rejected`` beside the report. ``sharing`` is the export's own
    ``sharing_exposure`` where it has that column.
    """
    files = table(spark, data_dir, "delivered_files")
    rejected = write_report(spark, deliveries.missing_items(files), "csv_exposure_report", output_dir, "rejected")
    whole = files.join(rejected.select("folder").distinct(),
                       F.substring_index("path", "/", 1) == F.col("folder"), "left_anti")
    sites = deliveries.export_table(whole, "site_inventory.csv", (
        "site_id", "site_name", "current_label", "has_anonymous_links", "sharing_exposure"))
    sites = flag_accessible(escalate_unlabeled(map_legacy_labels(drop_summary_rows(sites))))
    found = deliveries.export_table(whole, "pii_detections.csv", ("site_id", "detection_type", "match_count"))
    # A site belongs to its delivery: ids may repeat between offices.
    own_id = F.to_json(F.array("folder", "site_id"))
    report = exposed_findings(
        sites.select(own_id.alias("key"), "*").withColumnRenamed("site_id", "own_site_id")
        .withColumn("sharing", F.when(F.col("has_sharing_exposure"), F.col("sharing_exposure")).otherwise(F.col("has_anonymous_links")))
        .drop("sharing_exposure").withColumnRenamed("key", "site_id"),
        found.withColumn("site_id", F.when(F.col("site_id").isNotNull(), own_id))
        .withColumns({"scanned_at": F.lit(None).cast("timestamp"), "sample_context": F.lit(None).cast("string")}),
        ("folder", "own_site_id", "sharing"))
    report = report.select("folder", F.col("own_site_id").alias("site_id"), "site_name", "new_label",
                           "detection_type", "match_count_clean", "sharing")
    return write_report(spark, report, "csv_exposure_report", output_dir)


def folder_document_labels(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Label every delivered document by the keyword rules, under its exact file name."""
    docs = deliveries.delivered_documents(table(spark, data_dir, "delivered_files"))
    labels = classify_documents(docs).select("folder", "file_name", "label", "descriptor", "assigned_label")
    return write_report(spark, labels, "folder_document_labels", output_dir, "document_labels")


def repair_delivered_text(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every delivered file with its mis-decoded characters repaired, and count the repairs."""
    files = table(spark, data_dir, "delivered_files").select("path", "content")
    return write_report(spark, with_repaired_text(files, "content"), "repair_delivered_text", output_dir, "files")
