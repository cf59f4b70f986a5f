"""Reader of a folder of plain-text documents into a ``(doc_id, file_name, text)`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per file in ``path`` (not recursive), the whole file as one text value.

    ``file_name`` is the exact base name; ``doc_id`` is a stable hash of the full
    path. ``valid_utf8`` flags text that was not valid UTF-8. Spark skips empty files
    and names starting with ``_`` or ``.``.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("text"), F.col("_metadata.file_path").alias("file_path"))
    return raw.select(
        F.xxhash64("file_path").alias("doc_id"),
        # Paths are percent-encoded; a plus sign stands for itself, not for a space.
        F.url_decode(F.replace(F.element_at(F.split("file_path", "/"), -1), F.lit("+"), F.lit("%2B")))
        .alias("file_name"),
        F.col("text"),
        F.is_valid_utf8("text").alias("valid_utf8"),
    )
