"""Sources and sinks: fixed-schema export readers, a document folder reader, table writers."""

from govlens.sources.documents import read_documents
from govlens.sources.sinks import read_written, write_table, write_tables
from govlens.sources.tables import (
    MissingColumnsError,
    conform,
    load,
    read_table,
    table_path,
    trim_headers,
)

__all__ = [
    "MissingColumnsError",
    "conform",
    "load",
    "read_documents",
    "read_table",
    "read_written",
    "table_path",
    "trim_headers",
    "write_table",
    "write_tables",
]
