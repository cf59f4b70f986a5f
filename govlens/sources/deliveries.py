"""Files that offices deliver as text, one row each: their CSV records and documents.

A delivery is a folder, the part of a path before the first slash. Its two audit exports
lie directly in it, its documents in ``documents/``.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.sources.tables import PANDAS_NULL_TOKENS

#: Columns that each export of a delivery must have.
REQUIRED_COLUMNS = {
    "site_inventory.csv": ("site_id", "site_name", "current_label", "has_anonymous_links"),
    "pii_detections.csv": ("site_id", "detection_type", "match_count"),
}


def csv_records(content: str) -> Iterator[dict[str, str | None]]:
    """The header as names mapped to themselves, then each record by column name.

    Names are stripped; of equal names the first counts. Blank lines are skipped, and
    empty fields and missing-value markers become null.
    """
    csv.field_size_limit(1 << 31)
    rows = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    rows = (r for r in rows if len(r) > 1 or (r and r[0].strip()))
    header = [name.strip() for name in next(rows, [])]
    first = {name: at for at, name in reversed(list(enumerate(header)))}
    yield {name: name for name in first}
    for row in rows:
        yield {name: row[at] if at < len(row) and row[at] not in PANDAS_NULL_TOKENS else None
               for name, at in first.items()}


def export_files(files: DataFrame) -> DataFrame:
    """The audit exports among delivered files: ``folder``, ``file_name``, ``content``."""
    return (files.select(F.substring_index("path", "/", 1).alias("folder"),
                         F.expr("substring(path, instr(path, '/') + 1)").alias("file_name"), "path", "content")
            .where(F.col("path").contains("/") & F.col("file_name").isin(*REQUIRED_COLUMNS)).drop("path"))


def missing_items(files: DataFrame) -> DataFrame:
    """One row per missing file (null column) or missing required column of each delivery."""
    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = [list(next(csv_records(text or ""))) for text in batch.pop("content")]
            yield batch.assign(columns=names)

    found = export_files(files).mapInPandas(headers, "folder string, file_name string, columns array<string>")
    required = F.explode(F.create_map(*[x for name, columns in REQUIRED_COLUMNS.items()
                                        for x in (F.lit(name), F.array(*map(F.lit, columns)))]))
    folders = files.where(F.col("path").contains("/")).select(F.substring_index("path", "/", 1).alias("folder")).distinct()
    expected = folders.select("folder", required.alias("file_name", "required"))
    lacking = F.when(F.col("columns").isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.array_except("required", "columns"))
    return expected.join(found, ["folder", "file_name"], "left").select(
        "folder", "file_name", F.explode(lacking).alias("column_name"))


def export_table(files: DataFrame, file_name: str, columns: tuple[str, ...]) -> DataFrame:
    """The records of one export of all deliveries: ``folder`` and text ``columns``.

    A column that a file does not have is null; ``has_<column>`` tells for each optional one.
    """
    optional = [c for c in columns if c not in REQUIRED_COLUMNS[file_name]]
    names = ["folder", *columns, *(f"has_{c}" for c in optional)]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder, text in zip(batch["folder"], batch["content"], strict=True):
                header, *records = csv_records(text or "")
                flags = [c in header for c in optional]
                yield pd.DataFrame([[folder, *map(r.get, columns), *flags] for r in records], columns=names)

    schema = ", ".join(f"{n} {'boolean' if n.startswith('has_') and n[4:] in optional else 'string'}" for n in names)
    return export_files(files).where(F.col("file_name") == file_name).select("folder", "content").mapInPandas(read, schema)


def delivered_documents(files: DataFrame) -> DataFrame:
    """Documents directly in a delivery's ``documents`` folder: ``folder``, exact ``file_name``, ``text``."""
    parts = F.split("path", "/")
    return files.where((F.size(parts) == 3) & (parts[1] == "documents") & (parts[0] != "") & (parts[2] != "")).select(
        parts[0].alias("folder"), parts[2].alias("file_name"), F.col("content").alias("text"))
