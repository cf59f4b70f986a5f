"""Detection (scan finding) operators: count cleaning, de-duplication, rollups, trends.

The detections table is the largest and its site ids are skewed (one site may hold a
large share of all rows). Every operator here aggregates with map-side partial
aggregation on keys that include more than the site id, so a hot site is spread and
shrunk before any join on ``site_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions import clean_match_count
from govlens.functions.dates import utc_month

RECORD_KEYS = ["site_id", "detection_type", "match_count", "sample_context"]
FINDING_KEYS = ["site_id", "detection_type", "match_count"]


def with_clean_count(detections: DataFrame, **kwargs) -> DataFrame:
    """Add ``match_count_clean`` from the raw ``match_count`` text."""
    return detections.withColumn("match_count_clean", clean_match_count("match_count", **kwargs))


def dedup_scan_records(detections: DataFrame, keep_first_seen: bool = False) -> DataFrame:
    """One row per distinct (site, type, raw count, context); nulls compare equal.

    With ``keep_first_seen`` the least ``scanned_at`` of each record is kept as
    ``first_scanned_at``. Idempotent.
    """
    aggs = [F.min("scanned_at").alias("first_scanned_at")] if keep_first_seen else []
    grouped = (detections.groupBy(*RECORD_KEYS).agg(*aggs) if aggs
               else detections.select(*RECORD_KEYS).distinct())
    return with_clean_count(grouped)


def dedup_findings(detections: DataFrame) -> DataFrame:
    """One row per distinct (site, type, raw count text); the context is not a key.

    ``sample_context`` comes from the earliest scanned row of the group; among rows
    scanned at the same time a non-null context wins, then the smallest text, so the
    choice does not depend on row order or partitioning.
    """
    pick = F.struct(F.col("scanned_at"), F.col("sample_context").isNull().alias("_null"),
                    F.col("sample_context"))
    grouped = detections.groupBy(*FINDING_KEYS).agg(
        F.min(pick)["sample_context"].alias("sample_context"))
    return with_clean_count(grouped).select(*FINDING_KEYS, "match_count_clean", "sample_context")


def detection_rollup(detections: DataFrame) -> DataFrame:
    """Per site id as stored: summed clean counts over distinct scan records, and the
    distinct detection types joined by ``', '`` in first-seen order (ties by name).

    Three aggregations, each pre-combined map-side; the per-site type list holds at
    most one entry per detection type, so it stays small however hot the site is.
    """
    records = dedup_scan_records(detections, keep_first_seen=True)
    per_type = records.groupBy("site_id", "detection_type").agg(
        F.sum("match_count_clean").alias("matches"),
        F.min("first_scanned_at").alias("first_seen"))
    typed = F.when(F.col("detection_type").isNotNull(),
                   F.struct(F.col("first_seen"), F.col("detection_type")))
    per_site = per_type.groupBy("site_id").agg(
        F.sum("matches").alias("total_matches"),
        F.array_sort(F.collect_list(typed)).alias("_types"))
    return per_site.select(
        "site_id",
        F.col("total_matches").cast("bigint").alias("total_matches"),
        F.when(F.size("_types") > 0,
               F.array_join(F.transform("_types", lambda t: t["detection_type"]), ", "))
        .alias("detection_types"),
    )


def monthly_detection_trend(detections: DataFrame) -> DataFrame:
    """Findings, matches and distinct sites per UTC calendar month and detection type,
    over distinct raw rows (rows equal in every column count once)."""
    distinct_rows = with_clean_count(detections.distinct())
    return (distinct_rows.groupBy(utc_month("scanned_at").alias("month"), "detection_type")
            .agg(F.count("*").alias("findings"),
                 F.sum("match_count_clean").alias("matches"),
                 F.countDistinct("site_id").alias("sites")))


def scan_run_changes(detections: DataFrame) -> DataFrame:
    """Findings that appear ('new') or disappear ('resolved') between consecutive scans.

    A (site, type) pair is present in pass r when a row of that pass has a positive
    clean count. Each pass is compared with the previous distinct pass of the whole
    table. The pass list has one entry per scan pass (monthly), so it is collected into
    one small array, not the data.

    One pass over the findings: each present row counts for its own pass and, shifted,
    as "present before" for the next pass; one aggregation per (site, type, pass) then
    compares the two, pre-combined map-side so repeated or hot rows cost nothing extra.
    """
    present = (with_clean_count(detections)
               .filter(F.col("site_id").isNotNull() & F.col("detection_type").isNotNull()
                       & F.col("scan_run").isNotNull() & (F.col("match_count_clean") > 0))
               .select("site_id", "detection_type", "scan_run"))
    passes = (detections.filter(F.col("scan_run").isNotNull())
              .agg(F.array_sort(F.collect_set("scan_run")).alias("runs"))
              .select(F.posexplode("runs").alias("pos", "scan_run"), "runs")
              .select("scan_run",
                      F.when(F.col("pos") > 0, F.get("runs", F.col("pos") - 1)).alias("prev_run"),
                      F.get("runs", F.col("pos") + 1).alias("next_run")))
    pair = ["site_id", "detection_type"]
    here = F.struct(F.col("scan_run").alias("run"), F.lit(True).alias("now"),
                    F.lit(False).alias("before"), F.col("prev_run").isNotNull().alias("compared"))
    after = F.struct(F.col("next_run").alias("run"), F.lit(False).alias("now"),
                     F.lit(True).alias("before"), F.lit(True).alias("compared"))
    events = (present.join(passes, "scan_run")
              .select(*pair, F.explode(F.array(here, after)).alias("e"))
              .filter(F.col("e.run").isNotNull())
              .groupBy(*pair, F.col("e.run").alias("scan_run"))
              .agg(F.max("e.now").alias("now"), F.max("e.before").alias("before"),
                   F.max("e.compared").alias("compared")))
    status = (F.when(F.col("now") & ~F.col("before") & F.col("compared"), F.lit("new"))
              .when(~F.col("now") & F.col("before"), F.lit("resolved")))
    return (events.select(*pair, "scan_run", status.alias("status"))
            .filter(F.col("status").isNotNull()))


def match_count_quantiles(detections: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of clean counts per detection type over distinct
    scan records; rank error at most n / ``accuracy``; values come from the data."""
    records = dedup_scan_records(detections).filter(F.col("detection_type").isNotNull())
    q = F.percentile_approx("match_count_clean", [0.5, 0.9, 0.99], accuracy)
    return (records.groupBy("detection_type")
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("detection_type", "n",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_sites_per_detection_type(detections: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sites (HyperLogLog++, ``rsd`` relative error) and exact rows
    per detection type, over rows with site and type."""
    rows = detections.filter(F.col("site_id").isNotNull() & F.col("detection_type").isNotNull())
    return rows.groupBy("detection_type").agg(
        F.approx_count_distinct("site_id", rsd).alias("distinct_sites"),
        F.count("*").alias("rows"))
