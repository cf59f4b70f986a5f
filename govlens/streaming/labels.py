"""Streams that keep decisions about labels current: those of assistant outputs while new
lineage arrives, and those on anonymous links while links and site reviews arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType, TimestampType

from govlens import schemas
from govlens.functions import rank_tier, tier_rank
from govlens.operators.labeling import review_labels
from govlens.operators.sites import highest_labels
from govlens.session import staged, unstage
from govlens.streaming.ingest import (
    file_stream,
    link_stream,
    merge_batches,
    read_batches,
    run_until_caught_up,
    write_batch,
)

_EDGE = StructType().add("output_id", StringType()).add("source_id", StringType())
_RANK = StructType().add("output_id", StringType()).add("rank", IntegerType())
_LINK = (StructType().add("site_id", StringType()).add("created_by", StringType())
         .add("target_external_domain", StringType()).add("created_at", TimestampType()))
_REVIEW = StructType().add("site_id", StringType()).add("target_label", StringType()).add("reviewed_at", TimestampType())


def _highest(ranks: DataFrame) -> DataFrame:
    return ranks.groupBy("output_id").agg(F.max("rank").alias("rank"))


def output_labels(spark: SparkSession, source: str, sites: DataFrame, table_path: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the highest label that each assistant output inherits, through any chain of outputs.

    A batch looks up the labels of its new sources. Where that raises an output, the rise is
    handed on to the outputs made from it, round by round, until nothing rises any more; all
    others are left alone. Labels only rise, so neither the order of arrival nor cycles nor a
    replayed batch changes the result.
    """
    root = table_path.rstrip("/")
    edges, raised = f"{root}/edges", f"{root}/raised"
    site_ranks = highest_labels(sites).select(F.col("site_id").alias("output_id"), tier_rank("new_label").alias("rank"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = batch.select("output_id", "source_id").where("output_id is not null").distinct()
        write_batch(fresh, edges, batch_id)
        links = read_batches(session, edges, _EDGE)
        known = _highest(read_batches(session, raised, _RANK, before=batch_id))

        def rises(links_: DataFrame, sources: DataFrame, so_far: DataFrame) -> DataFrame:
            """Outputs whose label is below that of one of their sources."""
            found = _highest(links_.join(sources.toDF("source_id", "rank"), "source_id"))
            return staged(found.join(so_far.toDF("output_id", "_known"), "output_id", "left")
                          .where("_known is null or rank > _known").select("output_id", "rank"), "raised_outputs")

        new_links = session.read.parquet(f"{edges}/batches/batch_id={batch_id}")
        rounds = [rises(new_links, known.unionByName(site_ranks), known)]
        while not rounds[-1].isEmpty():
            done = known
            for earlier in rounds:
                done = done.unionByName(earlier)
            rounds.append(rises(links, rounds[-1], _highest(done)))
        total = rounds[0]
        for later in rounds[1:]:
            total = total.unionByName(later)
        write_batch(_highest(total), raised, batch_id)
        for table in rounds:
            unstage(table)

    run_until_caught_up(file_stream(spark, source, schemas.OUTPUT_LINEAGE, max_files_per_trigger), handle, checkpoint)
    merge_batches(spark, edges, _EDGE, DataFrame.distinct)
    merge_batches(spark, raised, _RANK, _highest)
    return output_labels_table(spark, table_path)


def output_labels_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Each output with its inherited label, null if it reaches no site."""
    root = table_path.rstrip("/")
    outputs = read_batches(spark, f"{root}/edges", _EDGE).select("output_id").distinct()
    return outputs.join(_highest(read_batches(spark, f"{root}/raised", _RANK)), "output_id", "left").select(
        "output_id", rank_tier("rank").alias("inherited_label"))


def link_decisions(spark: SparkSession, links: str, reviews: str, table_path: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Decide on every anonymous link by its site's review, whichever of them arrives first.

    A review may come at any time before or after its link, so no state can be let go:
    both streams are kept as tables, and a link meets its review when the decisions are
    read. Each stream has its own progress, and goes on from it after a stop.
    """
    root = table_path.rstrip("/")
    anonymous = link_stream(spark, links, max_files_per_trigger).where("link_type = 'anonymous'").select(*_LINK.names)
    run_until_caught_up(anonymous, lambda batch, n: write_batch(batch, f"{root}/links", n), f"{checkpoint}/links")
    given = file_stream(spark, reviews, schemas.SITE_REVIEWS, max_files_per_trigger).select(*_REVIEW.names)
    run_until_caught_up(given, lambda batch, n: write_batch(batch, f"{root}/reviews", n), f"{checkpoint}/reviews")
    merge_batches(spark, f"{root}/links", _LINK, lambda rows: rows)
    merge_batches(spark, f"{root}/reviews", _REVIEW, lambda rows: rows)
    return link_decisions_table(spark, table_path)


def link_decisions_table(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per link: revoke it, or review its site first; links of Public sites are left alone."""
    root = table_path.rstrip("/")
    labels = review_labels(read_batches(spark, f"{root}/reviews", _REVIEW)).withColumnRenamed("target_label", "reviewed_label")
    joined = read_batches(spark, f"{root}/links", _LINK).join(labels, "site_id", "left")
    action = F.when(F.col("reviewed_label").isNull(), "review").otherwise("revoke")
    return joined.where("reviewed_label is null or reviewed_label != 'Public'").select(
        *_LINK.names, "reviewed_label", action.alias("action"))
