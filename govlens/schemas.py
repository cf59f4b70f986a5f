"""Fixed schemas of the audit exports and reference tables.

Every column is nullable: exports are dirty, and cleaning decides what a null means.
Readers cast to these types after checking that each column is present by name.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L, TS = StringType(), LongType(), TimestampType()

SITE_INVENTORY = _schema(
    ("site_id", S), ("site_name", S), ("owner", S), ("item_count", L), ("current_label", S),
    ("has_anonymous_links", S), ("external_guests", L), ("last_modified", S),
)
PII_DETECTIONS = _schema(
    ("site_id", S), ("detection_type", S), ("match_count", S), ("sample_context", S),
    ("scanned_at", TS), ("scan_run", L),
)
LICENSE_ASSIGNMENTS = _schema(
    ("user_upn", S), ("display_name", S), ("department", S), ("license_sku", S),
    ("account_status", S), ("last_signin", S),
)
SHARING_LINKS = _schema(
    ("site_id", S), ("link_type", S), ("created_by", S), ("target_external_domain", S),
    ("created_at", TS),
)
DOC_TEXTS = _schema(
    ("doc_id", L), ("file_name", S), ("site_id", S), ("directory", S), ("modified_at", TS),
    ("text", S),
)
LABEL_TARGETS = _schema(
    ("site_id", S), ("target_label", S), ("descriptor", S), ("reviewed_by", S),
    ("reviewed_at", TS),
)
SITE_REVIEWS = _schema(("site_id", S), ("target_label", S), ("reviewed_by", S), ("reviewed_at", TS))
SITE_DEPARTMENTS = _schema(("site_id", S), ("department", S))
ACCESS_GRANTS = _schema(("user_upn", S), ("site_id", S), ("permission", S), ("granted_at", TS))
OUTPUT_LINEAGE = _schema(("output_id", S), ("source_id", S), ("created_at", TS))
DEPT_ALIASES = _schema(("alias", S), ("department", S))
PROTECTION_CONTROLS = _schema(("label", S), ("control", S))
DELIVERED_FILES = _schema(("path", S), ("received_at", TS), ("content", S))

# Columns that some exports have besides those every export must have.
OPTIONAL_COLUMNS = {"site_inventory": _schema(("sharing_exposure", S))}

# Table name -> schema, for readers that load a whole data folder.
TABLES = {
    "site_inventory": SITE_INVENTORY,
    "pii_detections": PII_DETECTIONS,
    "license_assignments": LICENSE_ASSIGNMENTS,
    "sharing_links": SHARING_LINKS,
    "doc_texts": DOC_TEXTS,
    "label_targets": LABEL_TARGETS,
    "site_reviews": SITE_REVIEWS,
    "site_departments": SITE_DEPARTMENTS,
    "access_grants": ACCESS_GRANTS,
    "output_lineage": OUTPUT_LINEAGE,
    "dept_aliases": DEPT_ALIASES,
    "protection_controls": PROTECTION_CONTROLS,
    "delivered_files": DELIVERED_FILES,
}
