"""Random-looking keys in documents, found without a keyword beside them.

A key is a whole run of ASCII letters and digits that holds both and whose characters vary
as random ones do: their Shannon entropy is high, while long words and repeated digits stay
below. Keys are judged and hashed inside the row, so neither texts nor keys are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 20
MIN_ENTROPY = 3.0


def entropy(text: Column) -> Column:
    """Shannon entropy in bits for each character, from the text's own frequencies."""
    size = F.length(text)
    different = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")

    def weighed(total: Column, char: Column) -> Column:
        times = size - F.length(F.replace(text, char, F.lit("")))
        return total + times * F.log2(times)

    return F.log2(size) - F.aggregate(different, F.lit(0.0), weighed) / size


def key_hashes(text: Column, min_length: int = MIN_LENGTH, min_entropy: float = MIN_ENTROPY) -> Column:
    """SHA-256 of each different key of a text, in hexadecimal. A null text has none."""
    runs = F.array_distinct(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[A-Za-z0-9]{%d,}+" % min_length), 0))
    mixed = F.filter(runs, lambda k: k.rlike("[A-Za-z]") & k.rlike("[0-9]"))
    return F.transform(F.filter(mixed, lambda k: entropy(k) >= min_entropy), lambda k: F.sha2(k, 256))


def secret_rotation_list(docs: DataFrame) -> DataFrame:
    """One row per key with the documents and sites that hold it.

    ``docs`` has doc_id (unique), site_id, modified_at, scope and ``keys``, the key hashes.
    """
    found = docs.select("site_id", "modified_at", "scope", F.explode("keys").alias("key_hash"))
    # Reduced by site first, so a key that is in very many documents is counted in many tasks.
    per_site = found.groupBy("key_hash", "site_id").agg(
        F.count("*").alias("documents"), F.count_if(F.col("scope") == "open").alias("open_documents"),
        F.max("modified_at").alias("last_modified"))
    return per_site.groupBy("key_hash").agg(
        F.sum("documents").alias("documents"), F.count("site_id").alias("sites"),
        F.sum("open_documents").alias("open_documents"), F.max("last_modified").alias("last_modified"))
