"""Content scanning: turn document text into detection rows.

Each detector is a regular expression counted inside the row. Parts of any length match,
because the long ones are what a secret scan must find; possessive quantifiers keep the
search from going back over them. Card numbers must also pass the Luhn check.
The scan is a projection plus an explode: the text never crosses a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Detector:
    """A named pattern and the detection type its matches are reported as."""

    name: str
    detection_type: str
    pattern: str
    luhn: bool = False


# Default detectors: identifiers, cards, secrets, connection strings, budget patterns
# and privilege terms. Patterns are written for whole tokens.
DETECTORS = (
    Detector("sin", "SIN", r"\b[0-9]{3}[ -][0-9]{3}[ -][0-9]{3}\b"),
    Detector("card", "CreditCard", r"\b[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}\b", luhn=True),
    Detector("secret", "APIKey_Secret",
             r"(?i)\b(?:api[_-]?key|secret|token|password|pwd)\s{0,3}[:=]\s{0,3}\"?[A-Za-z0-9!#$%&*+/._-]{6,}"),
    Detector("connection_string", "APIKey_Secret",
             r"(?i)\b(?:server|data source|host)=[^;\s]++;\s{0,3}(?:database|initial catalog)=[^;\s]+"
             r"|\b[a-z][a-z0-9+.-]{1,20}://[^\s:@/]++:[^\s@/]++@[^\s/]+"),
    Detector("email", "PII_bundle", r"\b[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+\b"),
    Detector("budget", "BudgetPattern", r"(?i)\bbudget\b"),
    Detector("privilege", "Privileged_keyword",
             r"(?i)\b(?:in camera|privileged|solicitor-client|legal opinion)\b"),
)


def _count_and_first(text, detector: Detector):
    """Number of matches and the first match. Plain detectors count without building
    an array of matches; card numbers need the matches for the Luhn check."""
    if detector.luhn:
        found = F.filter(F.regexp_extract_all(text, F.lit(detector.pattern), 0),
                         lambda m: F.call_function("luhn_check", F.regexp_replace(m, "[^0-9]", "")))
        return F.size(found).cast("bigint"), F.try_element_at(found, F.lit(1))
    count = F.regexp_count(text, F.lit(detector.pattern)).cast("bigint")
    first = F.when(count > 0, F.regexp_extract(text, detector.pattern, 0))
    return count, first


def _mask(value):
    """Keep the first four characters of a match; mask other letters and digits."""
    return F.concat(F.substring(value, 1, 4),
                    F.regexp_replace(F.substring(value, 5, 1 << 20), "[A-Za-z0-9]", "*"))


def with_hits(docs: DataFrame, detectors=DETECTORS) -> DataFrame:
    """Add ``hits``: for each detector its name, detection type, matches and masked first match."""
    text = F.coalesce(F.col("text"), F.lit(""))
    per_detector = []
    for det in detectors:
        count, first = _count_and_first(text, det)
        per_detector.append(F.struct(
            F.lit(det.name).alias("detector"), F.lit(det.detection_type).alias("detection_type"),
            count.alias("n"), _mask(first).alias("first")))
    return docs.withColumn("hits", F.array(*per_detector))


def scan_content(docs: DataFrame, detectors=DETECTORS) -> DataFrame:
    """One detection row per document and detector with at least one match.

    Columns: doc_id, site_id, detection_type, detector, match_count (text, as in scan
    exports), match_count_clean, sample_context (masked first match), scanned_at
    (the document's modification time).
    """
    return detection_rows(with_hits(docs, detectors))


def detection_rows(scanned: DataFrame) -> DataFrame:
    """The detection rows of documents that already carry their ``hits``."""
    found = scanned.select("doc_id", "site_id", F.col("modified_at").alias("scanned_at"), F.explode("hits").alias("hit"))
    return found.filter(F.col("hit.n") > 0).select(
        "doc_id", "site_id", "hit.detection_type", "hit.detector",
        F.col("hit.n").cast("string").alias("match_count"),
        F.col("hit.n").alias("match_count_clean"),
        F.col("hit.first").alias("sample_context"), "scanned_at")
