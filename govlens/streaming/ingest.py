"""Streaming jobs over detection and link exports.

Each job reads an export as a file stream and processes it in micro-batches with
``foreachBatch``. A batch writes its partial result into its own ``batch_id=N``
folder with overwrite, so a batch that Spark replays after a failure replaces its
earlier attempt instead of adding to it; the checkpoint makes sure no batch is
skipped or run twice on restart. The result table is the merge (a small aggregation)
of all batch partials, so it does not depend on how input was split into batches.
Late rows of any age are counted, so no watermark is needed; the partials are already
reduced by key, so merging them reads far less than the raw input. Once enough batches
have come in, they are merged into one table, and later reads start from that. Only the
alerts keep streaming state: one row for each finding key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.utils import AnalysisException

from govlens import schemas
from govlens.functions import accessible, clean_match_count
from govlens.functions.dates import utc_date
from govlens.operators.sites import highest_labels
from govlens.sources.sinks import numbered_folders

BATCHES, MERGED = "batches", "merged"
MERGE_AFTER = 16


def detection_stream(spark: SparkSession, source: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The detection export as a stream: a folder of Parquet files or a file pattern."""
    return file_stream(spark, source, schemas.PII_DETECTIONS, max_files_per_trigger)


def link_stream(spark: SparkSession, source: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source, schemas.SHARING_LINKS, max_files_per_trigger)


def file_stream(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """One export as a stream."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def _batch_path(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/{BATCHES}/batch_id={batch_id}"


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one batch's partial result; a replay of the batch overwrites it."""
    df.write.mode("overwrite").parquet(_batch_path(table_path, batch_id))


def read_batches(spark: SparkSession, table_path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The partials of all batches written so far: the last merged table and the batches
    after it. ``schema`` is the partials' schema; ``before`` leaves out that batch and later
    ones."""
    root, upto = table_path.rstrip("/"), merged_upto(spark, table_path)
    try:
        later = spark.read.parquet(f"{root}/{BATCHES}").where(
            (F.col("batch_id") > upto) & (F.col("batch_id") < (1 << 62 if before is None else before))).select(*schema.names)
    except AnalysisException:  # no batch yet
        later = spark.createDataFrame([], schema)
    return later if upto < 0 else later.unionByName(spark.read.schema(schema).parquet(f"{root}/{MERGED}/upto={upto}"))


def merged_upto(spark: SparkSession, table_path: str) -> int:
    """The last batch in the latest merged table that was written to its end; -1 if there is none."""
    return max(numbered_folders(spark, f"{table_path.rstrip('/')}/{MERGED}"), default=-1)


def merge_batches(spark: SparkSession, table_path: str, schema: StructType,
                  merge: Callable[[DataFrame], DataFrame], after: int = MERGE_AFTER) -> None:
    """Write the merged partials as one table once ``after`` batches have come since the last one.

    ``merge`` turns partials into fewer ones of the same columns. Call it only between runs
    of the stream. A merge that dies half-way is never read, since its marker is missing.
    """
    root, upto = table_path.rstrip("/"), merged_upto(spark, table_path)
    later = [n for n in numbered_folders(spark, f"{root}/{BATCHES}") if n > upto]
    if len(later) >= after:
        merge(read_batches(spark, table_path, schema)).write.mode("overwrite").parquet(f"{root}/{MERGED}/upto={max(later)}")


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    writer = (stream.writeStream.foreachBatch(handler).outputMode("update")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- detections table

RECORD_KEYS = ["site_id", "detection_type", "match_count", "sample_context"]
_RECORD_PARTIAL = StructType([StructField(k, StringType()) for k in RECORD_KEYS] + [
    StructField("scan_run", LongType()), StructField("first_scanned_at", TimestampType())])


def ingest_detections(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert streamed detection rows into a de-duplicated detections table.

    Each batch is reduced to one row per (record key, scan run) with its least
    ``scanned_at``; the table merges those into one row per record key.
    """
    def reduced(rows: DataFrame, time: str) -> DataFrame:
        return rows.groupBy(*RECORD_KEYS, "scan_run").agg(F.min(time).alias("first_scanned_at"))

    run_until_caught_up(detection_stream(spark, source, max_files_per_trigger),
                        lambda batch, batch_id: write_batch(reduced(batch, "scanned_at"), table_path, batch_id), checkpoint)
    merge_batches(spark, table_path, _RECORD_PARTIAL, lambda partials: reduced(partials, "first_scanned_at"))
    return detections_table(spark, table_path)


def detections_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The de-duplicated detections table: one row per record key."""
    partials = read_batches(spark, table_path, _RECORD_PARTIAL)
    merged = partials.groupBy(*RECORD_KEYS).agg(
        F.min("first_scanned_at").alias("first_scanned_at"),
        F.countDistinct("scan_run").alias("scan_runs"))
    return merged.select(*RECORD_KEYS, clean_match_count("match_count").alias("match_count_clean"),
                         "first_scanned_at", "scan_runs")


# ---------------------------------------------------------------- hourly counts

def hourly_detection_counts(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Records and clean matches per whole UTC hour and detection type."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = (batch.groupBy(F.window("scanned_at", "1 hour").start.alias("window_start"),
                                 "detection_type")
                   .agg(F.count("*").alias("records"),
                        F.sum(clean_match_count("match_count")).alias("matches")))
        write_batch(partial, table_path, batch_id)

    run_until_caught_up(detection_stream(spark, source, max_files_per_trigger), handle, checkpoint)
    merge_batches(spark, table_path, _HOURLY_PARTIAL, _hourly_sums)
    return hourly_counts_table(spark, table_path)


_HOURLY_PARTIAL = StructType([
    StructField("window_start", TimestampType()), StructField("detection_type", StringType()),
    StructField("records", LongType()), StructField("matches", LongType())])


def hourly_counts_table(spark: SparkSession, table_path: str) -> DataFrame:
    return _hourly_sums(read_batches(spark, table_path, _HOURLY_PARTIAL))


def _hourly_sums(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "detection_type").agg(
        F.sum("records").alias("records"), F.sum("matches").alias("matches"))


# ---------------------------------------------------------------- exposure alerts

ALERT_KEYS = ["site_id", "detection_type", "match_count"]
ALERTS = "alerts"


def exposure_alerts(spark: SparkSession, source: str, sites: DataFrame, table_path: str,
                    checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert once per newly seen exposed finding as detection rows stream in.

    ``sites`` are the cleaned sites (a static table). Records on reachable sites with a
    positive clean count are reduced per finding key in streaming state, which remembers
    the batch time at which a key first alerted. A batch gets only the keys it touched:
    those that first alerted at its own time are the new alerts, for the others only the
    first-seen time may have moved. The new alerts go to a table of their own, each once;
    the times seen are kept beside it. No batch reads what earlier ones wrote, and a replayed
    batch has the same time and the same state, so it marks the same keys. State grows with
    the number of alerting keys; for very many, use Spark's RocksDB state store.
    """
    reachable = sites.filter(accessible("new_label")).select("site_id", "new_label").distinct()
    alerting = (detection_stream(spark, source, max_files_per_trigger)
                .withColumn("match_count_clean", clean_match_count("match_count"))
                .filter(F.col("match_count_clean") > 0)
                .join(reachable, "site_id")
                .withColumn("_batch_time", F.current_timestamp())
                .groupBy(*ALERT_KEYS)
                .agg(F.min("match_count_clean").alias("match_count_clean"),
                     F.min("new_label").alias("new_label"),
                     F.min("scanned_at").alias("first_scanned_at"),
                     (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id)
        written = batch.sparkSession.read.parquet(_batch_path(table_path, batch_id))
        write_batch(written.where("is_new").select(*_ALERT.names), f"{table_path.rstrip('/')}/{ALERTS}", batch_id)

    run_until_caught_up(alerting, handle, checkpoint)
    merge_batches(spark, table_path, _ALERT, _first_seen)
    return alerts_table(spark, table_path)


_ALERT = (StructType().add("site_id", StringType()).add("detection_type", StringType())
          .add("match_count", StringType()).add("match_count_clean", LongType())
          .add("new_label", StringType()).add("first_scanned_at", TimestampType()))


def alerts_table(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per alerted finding with the least time any of its records was seen."""
    return _first_seen(read_batches(spark, table_path, _ALERT))


def _first_seen(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*ALERT_KEYS).agg(
        F.first("match_count_clean").alias("match_count_clean"),
        F.min("new_label").alias("new_label"),
        F.min("first_scanned_at").alias("first_scanned_at"))


def emitted_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """The alerts as raised: one per finding key, written by the batch that first saw it."""
    return read_batches(spark, f"{table_path.rstrip('/')}/{ALERTS}", _ALERT)


# ---------------------------------------------------------------- anonymous links

def anonymous_link_counts(spark: SparkSession, source: str, sites: DataFrame, table_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily counts of new anonymous links on sites that are not Public (unknown sites
    included, with a null label)."""
    labels = highest_labels(sites)

    def handle(batch: DataFrame, batch_id: int) -> None:
        anonymous = batch.filter(F.col("link_type") == "anonymous").join(labels, "site_id", "left")
        kept = anonymous.filter(F.col("new_label").isNull() | (F.col("new_label") != "Public"))
        partial = kept.groupBy(utc_date("created_at").alias("day"), "new_label", "site_id").agg(
            F.count("*").alias("links"))
        write_batch(partial, table_path, batch_id)

    run_until_caught_up(link_stream(spark, source, max_files_per_trigger), handle, checkpoint)
    merge_batches(spark, table_path, _LINK_PARTIAL,
                  lambda partials: partials.groupBy("day", "new_label", "site_id").agg(F.sum("links").alias("links")))
    return anonymous_links_table(spark, table_path)


_LINK_PARTIAL = StructType([
    StructField("day", DateType()), StructField("new_label", StringType()),
    StructField("site_id", StringType()), StructField("links", LongType())])


def anonymous_links_table(spark: SparkSession, table_path: str) -> DataFrame:
    partials = read_batches(spark, table_path, _LINK_PARTIAL)
    return partials.groupBy("day", "new_label").agg(
        F.sum("links").alias("links"), F.countDistinct("site_id").alias("sites"))
