"""Near-duplicate documents by word-shingle Jaccard similarity.

Plan: exact copies are first collapsed to one representative per text digest. Each
representative's set of five-word shingles is hashed and summarised by a MinHash
signature: shingles are exploded and the seeded minimums aggregated per document in
generated code (no Python). Locality-sensitive banding (``bands`` x ``rows``) turns
signatures into bucket keys; only documents sharing a bucket become candidates, and
every candidate whose set sizes allow it is verified with the exact Jaccard similarity of
the shingle sets. With 24 bands of 4 rows, a pair at similarity 0.9 is missed with
probability below 1e-11.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.operators.documents import text_digest
from govlens.session import staged

SHINGLE_WORDS = 5


def shingle_sets(docs: DataFrame, k: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, digest, shingles): distinct 64-bit hashes of the k-word runs of the
    lower-cased text split on white space; documents with fewer than k words drop."""
    words = F.filter(F.split(F.lower(F.col("text")), r"\s+"), lambda w: w != "")
    with_words = docs.filter(F.col("text").isNotNull()).select(
        "doc_id", text_digest().alias("digest"), words.alias("_words"))
    with_words = with_words.filter(F.size("_words") >= k)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - k + 1, F.lit(1)))
    shingles = F.array_distinct(F.transform(
        starts, lambda i: F.xxhash64(F.array_join(F.slice("_words", i, k), " "))))
    return with_words.select("doc_id", "digest", shingles.alias("shingles"))


def minhash_bands(shingles: DataFrame, bands: int = 24, rows: int = 4) -> DataFrame:
    """(rep_id, n, bucket): set size and one bucket key per band of the MinHash signature.

    Shingles are exploded to one row each so the ``bands * rows`` seeded hashes run
    in generated code; the per-document minimum is a partial (map-side) aggregate, so
    only one signature row per document and partition is shuffled. Spark generates code
    for up to 100 columns, so ``bands * rows`` stays below that.
    """
    seeds = range(bands * rows)
    exploded = shingles.select("rep_id", F.explode("shingles").alias("_h"))
    signature = exploded.groupBy("rep_id").agg(
        F.count("*").alias("n"), *[F.min(F.xxhash64("_h", F.lit(seed))).alias(f"_m{seed}") for seed in seeds])
    keys = [F.xxhash64(F.lit(band), *[F.col(f"_m{band * rows + r}") for r in range(rows)])
            for band in range(bands)]
    return signature.select("rep_id", "n", F.explode(F.array(*keys)).alias("bucket"))


def jaccard(a: str, b: str):
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return (inter / union).cast("double")


def near_duplicate_documents(docs: DataFrame, threshold: float = 0.8, bands: int = 24,
                             rows: int = 4) -> DataFrame:
    """Pairs doc_a < doc_b whose shingle sets have Jaccard similarity >= ``threshold``,
    with the exact similarity (exact copies 1.0)."""
    # The corpus is read and tokenised once: the shingle hashes are written as a
    # columnar table in the shared checkpoint folder, and the copy, member and
    # representative steps below read it (the member joins only its two id columns)
    # instead of re-scanning and re-tokenising the texts.
    sets = staged(shingle_sets(docs), "shingle_sets")
    members = sets.select("doc_id", "digest")
    reps = (sets.groupBy("digest")
            .agg(F.min("doc_id").alias("rep_id"), F.first("shingles").alias("shingles")))
    reps = reps.select("rep_id", "digest", "shingles")
    buckets = minhash_bands(reps.select("rep_id", "shingles"), bands, rows)
    candidates = (buckets.alias("x").join(buckets.alias("y"), "bucket")
                  .filter(F.col("x.rep_id") < F.col("y.rep_id"))
                  # A similarity never exceeds the ratio of the set sizes.
                  .filter(F.least("x.n", "y.n") >= threshold * F.greatest("x.n", "y.n"))
                  .select(F.col("x.rep_id").alias("rep_a"), F.col("y.rep_id").alias("rep_b"))
                  .distinct())
    left = reps.select(F.col("rep_id").alias("rep_a"), F.col("digest").alias("digest_a"),
                       F.col("shingles").alias("sh_a"))
    right = reps.select(F.col("rep_id").alias("rep_b"), F.col("digest").alias("digest_b"),
                        F.col("shingles").alias("sh_b"))
    scored = (candidates.join(left, "rep_a").join(right, "rep_b")
              .select("digest_a", "digest_b", jaccard("sh_a", "sh_b").alias("similarity"))
              .filter(F.col("similarity") >= threshold))
    ma = members.select(F.col("digest").alias("digest_a"), F.col("doc_id").alias("doc_x"))
    mb = members.select(F.col("digest").alias("digest_b"), F.col("doc_id").alias("doc_y"))
    across = scored.join(ma, "digest_a").join(mb, "digest_b").select(
        F.least("doc_x", "doc_y").alias("doc_a"), F.greatest("doc_x", "doc_y").alias("doc_b"),
        "similarity")
    # Exact copies are near copies at similarity 1.0; the output lists every such pair.
    copies = (members.alias("p").join(members.alias("q"), "digest")
              .filter(F.col("p.doc_id") < F.col("q.doc_id"))
              .select(F.col("p.doc_id").alias("doc_a"), F.col("q.doc_id").alias("doc_b"),
                      F.lit(1.0).alias("similarity")))
    return across.unionByName(copies)
