"""A content-addressed archive of WARC records.

An archive is a folder with two tables. ``payloads`` stores the bytes of each distinct
payload once, under its SHA-256 digest. ``headers`` keeps the exact WARC/1.1 header of
every record. Joining the two gives back each original record, and reading checks each
payload against its digest, so damage is found and never returned.

Of records with equal payloads of at least 1,000 bytes, the one with the largest id is
the response and the others revisit it; shorter payloads are always responses. A null
payload counts as empty, a null address leaves its header line out, and line breaks in
an address become spaces. Rows that repeat an id are records of their own. An empty table
gives an empty archive.

The date is an argument, the same for all records. Record ids are unique within an archive,
not between archives. A record's body is the payload itself, without the header lines of the
answer it came in, so tools that expect a whole HTTP message need those added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(date: str) -> Column:
    """The header block of a record, from its id, address, digest, length and response's id."""
    def line(name: str, *value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))

    def urn(number: Column) -> Column:
        return F.concat(F.lit("<urn:record:"), number.cast("string"), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(urn(F.col("id")), F.lit("<urn:record:>"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("uri", r"[\r\n]+", " ")), F.lit("")),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn(F.col("refers_to"))),
                                 line("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("bytes").cast("string"))),
        F.lit("\r\n"))


def write_archive(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write records (``id``, ``uri``, ``payload``) as an archive in the new folder ``path``.

    Equal payloads are merged inside each task before they are shuffled, and headers
    travel without payloads, so a payload shared by most records makes no task large.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit("").cast("binary"))
    rows = records.select("id", "uri", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    (rows.groupBy("digest").agg(F.first("payload").alias("payload"), F.max("id").alias("newest"))
     .write.parquet(f"{path}/payloads"))
    newest = records.sparkSession.read.parquet(f"{path}/payloads").select("digest", "newest")
    narrow = rows.select("id", "uri", "digest", F.sha1("payload").alias("sha1"), F.length("payload").alias("bytes"))
    older = (F.col("bytes") >= REVISIT_BYTES) & (F.col("id") < F.col("newest"))
    (narrow.join(newest, "digest").withColumn("refers_to", F.when(older, F.col("newest")))
     .select("id", _header(date).alias("header"), "digest").write.parquet(f"{path}/headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: ``id``, ``header`` (exact), ``payload`` (whole, also of revisits).

    Fails if a stored payload does not match its digest.
    """
    stored = spark.read.parquet(f"{path}/payloads").select("digest", "payload")
    checked = stored.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
                                .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")))
    return spark.read.parquet(f"{path}/headers").join(checked, "digest").select("id", "header", "payload")


def record_fields(records: DataFrame) -> DataFrame:
    """Type, size, SHA-1 and response of each record; size and digest come from its payload."""
    def field(pattern: str) -> Column:
        return F.regexp_extract("header", pattern, 1)

    refers_to = field(r"\r\nWARC-Refers-To: <urn:record:([^>]*)>")
    return records.select(
        "id", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        field(r"\r\nWARC-Type: (\w+)").alias("record_type"),
        F.when(refers_to != "", refers_to).cast("long").alias("refers_to"))


def write_warc_files(records: DataFrame, path: str) -> None:
    """Export records of an archive as plain ``.warc`` text files, for other tools.

    Payloads must be text in UTF-8. A revisit record has no body, as the standard asks.
    """
    body = F.when(F.col("header").contains("\r\nWARC-Type: revisit\r\n"), "").otherwise(F.decode("payload", "UTF-8"))
    # The writer ends each row with a line feed: the last character of the closing blank lines.
    records.select(F.concat("header", body, F.lit("\r\n\r")).alias("value")).write.text(path)
