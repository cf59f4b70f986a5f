"""Label inheritance of assistant-generated outputs through chains of other outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions import rank_tier, tier_rank
from govlens.operators.graph import reachability


def inherit_labels_transitive(lineage: DataFrame, sites: DataFrame) -> DataFrame:
    """Each output inherits the highest label of every site it derives from.

    Reachability follows sources that are themselves outputs, any number of hops. Per output: reached sites, unresolved sources (neither output nor
    cleaned site; all null sources together count once), the inherited label and the
    fewest hops to a site carrying it.
    """
    reached = reachability(lineage, "output_id", "source_id")
    outputs = (lineage.select(F.col("output_id").alias("node")).filter(F.col("node").isNotNull())
               .distinct().withColumn("_is_output", F.lit(True)))
    labelled = (reached
                .join(sites.select(F.col("site_id").alias("node"), "new_label"), "node", "left")
                .join(outputs, "node", "left"))
    is_site = F.col("new_label").isNotNull()
    unresolved = ~is_site & F.col("_is_output").isNull()
    best = F.when(is_site, F.struct(tier_rank("new_label").alias("rank"),
                                    (-F.col("depth")).alias("neg_depth")))
    per_output = labelled.groupBy("output_id").agg(
        F.countDistinct(F.when(is_site, F.col("node"))).alias("reached_sites"),
        F.countDistinct(F.when(unresolved, F.col("node"))).alias("unresolved"),
        F.max(best).alias("_best"))
    all_outputs = outputs.select(F.col("node").alias("output_id"))
    return all_outputs.join(per_output, "output_id", "left").select(
        "output_id",
        rank_tier(F.col("_best.rank")).alias("inherited_label"),
        F.coalesce("reached_sites", F.lit(0)).cast("bigint").alias("reached_sites"),
        F.coalesce("unresolved", F.lit(0)).cast("bigint").alias("unresolved"),
        (-F.col("_best.neg_depth")).cast("int").alias("depth"))
