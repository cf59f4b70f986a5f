"""Document operators: label distribution and gaps, exact copies, shared-content clusters.

Document text is the widest column. Operators project it away, or reduce it to a
fixed-size digest, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions import norm_key, rank_tier, tier_rank
from govlens.operators.graph import bipartite_components
from govlens.operators.labeling import classify_documents
from govlens.session import staged


def text_digest(column: str = "text"):
    """Identity of a text for exact comparison: SHA-256 plus length.

    Equal texts always share a digest; unequal texts collide with probability about
    2^-256, so the digest stands in for character-by-character comparison without
    moving the text through a shuffle.
    """
    return F.concat_ws(":", F.sha2(F.col(column), 256), F.length(column).cast("string"))


def comparable_texts(docs: DataFrame) -> DataFrame:
    """Documents whose text is non-null and not blank, as (doc_id, site_id, digest)."""
    usable = F.col("text").isNotNull() & (F.regexp_replace("text", r"^\s+|\s+$", "") != "")
    return docs.filter(usable).select("doc_id", "site_id", text_digest().alias("digest"))


def document_labels(docs: DataFrame) -> DataFrame:
    """Auto-labels of every document, without the text."""
    return classify_documents(docs).select("doc_id", "file_name", "site_id", "directory",
                                           "label", "descriptor", "rule_id", "assigned_label")


def document_label_distribution(docs: DataFrame) -> DataFrame:
    """Documents per (normalised directory, label, descriptor)."""
    labels = document_labels(docs)
    directory = F.coalesce(norm_key("directory"), F.lit("unknown"))
    return labels.groupBy(directory.alias("directory_key"), "label", "descriptor").agg(
        F.count("*").alias("documents"))


def site_document_label_gap(docs: DataFrame, sites: DataFrame) -> DataFrame:
    """Sites holding documents whose auto-label ranks above the site's own label.

    Documents are reduced to (site_id, rank) counts before meeting the sites.
    """
    per_rank = (document_labels(docs).select("site_id", tier_rank("label").alias("_doc_rank"))
                .groupBy("site_id", "_doc_rank").agg(F.count("*").alias("_docs")))
    joined = per_rank.join(sites.select("site_id", "new_label"), "site_id")
    above = joined.filter(F.col("_doc_rank") > tier_rank("new_label"))
    return (above.groupBy("site_id", "new_label")
            .agg(F.max("_doc_rank").alias("_top"), F.sum("_docs").alias("documents_above"))
            .select("site_id", "new_label", rank_tier(F.col("_top")).alias("document_label"),
                    "documents_above"))


def exact_duplicate_documents(docs: DataFrame) -> DataFrame:
    """Documents whose text another document shares exactly: group id = smallest doc
    id with that text, copies = documents with that text."""
    texts = staged(comparable_texts(docs).select("doc_id", "digest"), "digests")
    groups = (texts.groupBy("digest")
              .agg(F.min("doc_id").alias("group_id"), F.count("*").alias("copies"))
              .filter(F.col("copies") > 1))
    return texts.join(groups, "digest").select("doc_id", "group_id", "copies")


def site_content_clusters(docs: DataFrame, sites: DataFrame) -> DataFrame:
    """Sites tied together by holding identical documents, as connected components.

    Sites and text digests form a bipartite graph; components are found by label
    propagation, so sites sharing a popular text are never listed pairwise.
    """
    held = staged(comparable_texts(docs).join(sites.select("site_id"), "site_id")
                  .select("site_id", "digest").distinct(), "site_digests")
    shared = (held.groupBy("digest").agg(F.count("*").alias("_sites"))
              .filter(F.col("_sites") > 1).select("digest"))
    memberships = held.join(shared, "digest")
    components = bipartite_components(memberships, "site_id", "digest")
    sizes = components.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return (components.join(sizes, "component")
            .select("site_id", F.col("component").alias("cluster_id"), "cluster_size"))
