"""Risk operators: sites beside their findings, and what the assistant could reach.

Joins of sites to findings are written as an inner join plus the sites without any
finding (anti-join against the distinct finding site ids). Unlike a left outer join,
this lets Spark broadcast the site side when it is small, and lets adaptive execution
split a skewed finding partition when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govlens.functions import norm_key
from govlens.operators.detections import dedup_findings, dedup_scan_records, detection_rollup

GRID_SITE_COLUMNS = ["site_id", "site_name", "new_label"]


def sites_beside(sites: DataFrame, facts: DataFrame, fact_columns: list[str],
                 zero_columns: tuple[str, ...] = ("match_count_clean",)) -> DataFrame:
    """Left join of ``sites`` to ``facts`` on exactly equal ``site_id``.

    Sites without facts get one row with null fact columns, except ``zero_columns``
    which get 0. Facts whose site id matches no site are dropped.
    """
    matched = facts.join(sites, "site_id", "inner")
    fact_ids = facts.select("site_id").filter(F.col("site_id").isNotNull()).distinct()
    unmatched = sites.join(fact_ids, "site_id", "left_anti")
    for c in fact_columns:
        value = F.lit(0).cast("bigint") if c in zero_columns else F.lit(None)
        unmatched = unmatched.withColumn(c, value.cast(facts.schema[c].dataType))
    columns = sites.columns + fact_columns
    return matched.select(*columns).unionByName(unmatched.select(*columns))


def risk_grid(sites: DataFrame, detections: DataFrame, keep_orphans: bool = False) -> DataFrame:
    """Every cleaned site beside each of its distinct findings (``dedup_findings``).

    ``keep_orphans`` adds the findings of unlisted sites, with null site columns.
    """
    findings = dedup_findings(detections).select("site_id", "detection_type", "match_count_clean")
    left = sites.select(*GRID_SITE_COLUMNS, "assistant_accessible", "has_anonymous_links")
    grid = sites_beside(left, findings, ["detection_type", "match_count_clean"])
    if keep_orphans:
        orphans = findings.join(sites.select("site_id"), "site_id", "left_anti")
        grid = grid.unionByName(orphans, allowMissingColumns=True)
    return grid.select(*GRID_SITE_COLUMNS, "detection_type", "match_count_clean",
                       "assistant_accessible", "has_anonymous_links")


def scan_pass_grid(sites: DataFrame, detections: DataFrame) -> DataFrame:
    """Like ``risk_grid`` but beside distinct scan records, so repeat passes remain."""
    records = dedup_scan_records(detections).select("site_id", "detection_type",
                                                    "match_count_clean")
    left = sites.select(*GRID_SITE_COLUMNS, "assistant_accessible")
    grid = sites_beside(left, records, ["detection_type", "match_count_clean"])
    return grid.select(*GRID_SITE_COLUMNS, "detection_type", "match_count_clean",
                       "assistant_accessible")


def high_risk(df: DataFrame) -> DataFrame:
    """Rows the assistant can reach with a positive clean count."""
    return df.filter(F.col("assistant_accessible") & (F.col("match_count_clean") > 0))


def sharing_column(sites: DataFrame) -> str:
    """The sharing column a report shows: ``sharing_exposure`` when the export has it."""
    return "sharing_exposure" if "sharing_exposure" in sites.columns else "has_anonymous_links"


def exposed_findings(sites: DataFrame, detections: DataFrame,
                     site_columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct findings with a positive count on sites the assistant can reach.

    Equal to ``high_risk(risk_grid(...))``, planned as an inner join: the count filter
    runs before the finding aggregation's output is joined, and reachable sites are
    filtered before the join. ``site_columns`` carries more site columns along.
    """
    share = sharing_column(sites)
    findings = (dedup_findings(detections).filter(F.col("match_count_clean") > 0)
                .select("site_id", "detection_type", "match_count_clean"))
    reachable = sites.filter(F.col("assistant_accessible")).select(
        *GRID_SITE_COLUMNS, share, *site_columns)
    return findings.join(reachable, "site_id").select(
        *GRID_SITE_COLUMNS, "detection_type", "match_count_clean", share, *site_columns)


def exposure_series(sites: DataFrame, detections: DataFrame) -> DataFrame:
    """Exposed scan records with repeat passes kept: the data behind a risk chart."""
    return high_risk(scan_pass_grid(sites, detections)).select(
        "site_id", "detection_type", "match_count_clean")


def label_coverage(sites: DataFrame) -> DataFrame:
    """Number of sites per new label; labels without sites have no row."""
    return sites.groupBy("new_label").agg(F.count("*").alias("sites"))


def site_risk_summary(sites: DataFrame, detections: DataFrame) -> DataFrame:
    """Every cleaned site with its rollup; sites without findings get 0 and null types."""
    rollup = detection_rollup(detections)
    joined = sites.select(*GRID_SITE_COLUMNS).join(rollup, "site_id", "left")
    return joined.select(*GRID_SITE_COLUMNS,
                         F.coalesce("total_matches", F.lit(0)).cast("bigint").alias("total_matches"),
                         "detection_types")


def readiness_kpis(grid: DataFrame) -> DataFrame:
    """One row over a risk grid: all rows, Unlabeled rows and high-risk rows."""
    return grid.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("new_label") == "Unlabeled").alias("unlabeled_rows"),
        F.count_if(F.col("assistant_accessible") & (F.col("match_count_clean") > 0))
        .alias("high_risk_rows"))


def orphan_detections(sites: DataFrame, detections: DataFrame) -> DataFrame:
    """Distinct findings whose site id matches no cleaned site (dropped by the grid)."""
    findings = dedup_findings(detections)
    return (findings.join(sites.select("site_id"), "site_id", "left_anti")
            .select("site_id", "detection_type", "match_count", "match_count_clean"))


def exposure_by_owner(sites: DataFrame, detections: DataFrame) -> DataFrame:
    """Exposed sites, findings and matches per normalised owner (null and blank owners
    form one group with a null key). The owner travels with each exposed row."""
    exposure = exposed_findings(sites, detections, site_columns=("owner",))
    owner_key = norm_key("owner")
    return (exposure.withColumn("owner_key", F.when(owner_key != "", owner_key))
            .groupBy("owner_key")
            .agg(F.countDistinct("site_id").alias("exposed_sites"),
                 F.count("*").alias("exposed_findings"),
                 F.sum("match_count_clean").alias("exposed_matches")))


def top_exposed_sites(exposure: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sites with most exposed matches, ranked 1..k (ties by site id).

    Per-site sums are aggregated first; the ordered limit then runs as a top-k
    (each partition keeps its best k) rather than a full sort.
    """
    per_site = exposure.groupBy("site_id", "site_name", "new_label").agg(
        F.sum("match_count_clean").alias("exposed_matches"))
    top = per_site.orderBy(F.desc("exposed_matches"), F.asc("site_id")).limit(k)
    order = Window.orderBy(F.desc("exposed_matches"), F.asc("site_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "site_id", "site_name", "new_label", "exposed_matches")


def label_type_matrix(grid: DataFrame) -> DataFrame:
    """Findings, matches and sites per (new label, detection type) with a positive count."""
    return (grid.filter(F.col("match_count_clean") > 0)
            .groupBy("new_label", "detection_type")
            .agg(F.count("*").alias("findings"),
                 F.sum("match_count_clean").alias("matches"),
                 F.countDistinct("site_id").alias("sites")))


def guest_exposure_sites(sites: DataFrame, detections: DataFrame) -> DataFrame:
    """Confidential or Restricted sites with external guests, with their total matches."""
    guests = sites.filter(F.col("new_label").isin("Confidential", "Restricted")
                          & (F.col("external_guests") > 0))
    rollup = detection_rollup(detections).select("site_id", "total_matches")
    return (guests.select("site_id", "new_label", "external_guests")
            .join(rollup, "site_id", "left")
            .select("site_id", "new_label", "external_guests",
                    F.coalesce("total_matches", F.lit(0)).cast("bigint").alias("total_matches")))


def approx_owner_counts(sites: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct normalised owners per new label (HyperLogLog++)."""
    owner = norm_key("owner")
    return sites.groupBy("new_label").agg(
        F.approx_count_distinct(F.when(owner != "", owner), rsd).alias("distinct_owners"))
