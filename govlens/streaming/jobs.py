"""Streaming jobs in the ``(spark, data_dir)`` form: each streams one export of
``data_dir`` into a result table and checkpoint under the session's output folder,
processes everything available, and returns the result table. Another call with the
same data folder goes on from the saved checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from govlens.plans.common import cleaned_sites
from govlens.session import lasting_output_dir
from govlens.sources import table_path
from govlens.streaming import ingest, labels


def _paths(spark: SparkSession, job: str, data_dir: str, output_dir: str | None) -> tuple[str, str]:
    root = lasting_output_dir(spark, job, data_dir, output_dir)
    return f"{root}/table", f"{root}/checkpoint"


def _source(data_dir: str, name: str) -> str:
    # A file pattern lets the file stream read one export file of a folder.
    return table_path(data_dir, name) + "*"


def detection_stream_ingest(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    table, checkpoint = _paths(spark, "detection_stream_ingest", data_dir, output_dir)
    return ingest.ingest_detections(spark, _source(data_dir, "pii_detections"), table, checkpoint)


def hourly_detection_counts_stream(spark: SparkSession, data_dir: str,
                                   output_dir: str | None = None) -> DataFrame:
    table, checkpoint = _paths(spark, "hourly_detection_counts_stream", data_dir, output_dir)
    return ingest.hourly_detection_counts(spark, _source(data_dir, "pii_detections"), table,
                                          checkpoint)


def exposure_alert_stream(spark: SparkSession, data_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    table, checkpoint = _paths(spark, "exposure_alert_stream", data_dir, output_dir)
    return ingest.exposure_alerts(spark, _source(data_dir, "pii_detections"),
                                  cleaned_sites(spark, data_dir), table, checkpoint)


def anonymous_link_stream(spark: SparkSession, data_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    table, checkpoint = _paths(spark, "anonymous_link_stream", data_dir, output_dir)
    return ingest.anonymous_link_counts(spark, _source(data_dir, "sharing_links"),
                                        cleaned_sites(spark, data_dir), table, checkpoint)


def output_label_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    table, checkpoint = _paths(spark, "output_label_stream", data_dir, output_dir)
    return labels.output_labels(spark, _source(data_dir, "output_lineage"), cleaned_sites(spark, data_dir), table, checkpoint)


def link_review_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    table, checkpoint = _paths(spark, "link_review_stream", data_dir, output_dir)
    return labels.link_decisions(spark, _source(data_dir, "sharing_links"), _source(data_dir, "site_reviews"), table, checkpoint)
