"""The operators with production parameters on the tables of a data folder.

Each function takes (spark, data_dir) and returns one row for each document (or page,
or piece of a document) of the whole table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.llm import (bpe, byte_bpe, centroids, exact_dedup, filter_audit, language_id, license_notices,
                         packing, quality, sharding, simhash, toxicity, warc)
from govlens.llm.texts import held_out
from govlens.session import job_output_dir

SHARDS = 40
#: Notices whose exact places are counted on their own.
COUNTED_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.train_language_model(docs)
    return language_id.predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard once there is one more."""
    docs = _table(spark, data_dir, "documents")
    return sharding.assign_shards(docs, sharding.even_tree(SHARDS)).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the component of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, bits=3)


def document_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: exact places of the counted ones, and labels of all."""
    found = license_notices.find_notices(_table(spark, data_dir, "documents").select("doc_id", "text"))
    exact = F.filter("notices", lambda m: (m["found"] == m["phrase"]) & m["phrase"].isin(*COUNTED_NOTICES))

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    closest = F.array_max(F.transform("notices", lambda m: 1 - m["edits"] / F.length(m["phrase"])))
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["first_word"]).alias("first_word"), F.array_max(exact["first_word"]).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(closest, F.lit(0.0)).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from labels outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the equal one that stays, the size of its group and its text's digest."""
    return exact_dedup.mark_duplicates(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), packing.default_tokenizer())


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, bpe.default_tokenizer(), keep=False).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and describe each record as read back from it."""
    path = job_output_dir(spark, "warc_archive")
    pages = _table(spark, data_dir, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    warc.write_archive(pages, path)
    return warc.record_fields(warc.read_archive(spark, path)).withColumnRenamed("id", "page_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and the verdict whether it is kept."""
    docs = _table(spark, data_dir, "documents")
    ratio = quality.corpus_ratio(docs, _table(spark, data_dir, "labels"))
    return quality.apply_quality_rules(docs.select("doc_id", "text"), ratio).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every usable embedding, with the summed squared distances of its cluster and of all."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    found = centroids.fit_clusters(vectors, "vec_id", "embedding")
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in found.centroids]
    assigned = centroids.assign_clusters(vectors, "embedding", found)

    def of_cluster(values: list):
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))

    return assigned.select("vec_id", "cluster", "distance", of_cluster(found.inertia).cast("long").alias("cluster_inertia"),
                           F.lit(sum(found.inertia)).cast("long").alias("inertia"),
                           of_cluster(digests).cast("string").alias("centroid_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove at each step of all their orders, for each language."""
    words = filter_audit.document_words(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return filter_audit.filter_orders(filter_audit.subset_survivors(words))


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token counts of every document, with digests of its ids and of the bytes decoded from them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode_and_decode(docs, byte_bpe.default_ranks(), keep=False).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
