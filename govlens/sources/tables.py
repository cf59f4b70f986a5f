"""Readers of audit exports and reference tables with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from govlens import schemas

# Text that a pandas CSV reader treats as missing; the CSV reader turns these into null.
PANDAS_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


class MissingColumnsError(ValueError):
    """An input lacks columns that the fixed schema requires."""


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def conform(df: DataFrame, schema: StructType, source: str = "input",
            optional: StructType | None = None) -> DataFrame:
    """Select the schema's columns by trimmed name and cast them to its types.

    Fails before any job runs when a required column is missing, naming it. Columns of
    ``optional`` are kept where the input has them.
    """
    df = trim_headers(df)
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks required column(s): {', '.join(missing)}")
    extra = [f for f in optional or () if f.name in present]
    return df.select([
        (F.col(f.name) if df.schema[f.name].dataType == f.dataType
         else F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in [*schema.fields, *extra]
    ])


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str | None = None,
               null_tokens=PANDAS_NULL_TOKENS, multi_line: bool = False,
               optional: StructType | None = None) -> DataFrame:
    """Read one export (Parquet by default, or CSV) and conform it to ``schema``.

    CSV is read as text with a header and RFC-4180 quoting; ``null_tokens`` become null
    before types are cast, so dirty numbers and dates stay text until cleaned.
    ``multi_line`` allows line breaks inside quotes, but each file is then one task.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("escape", '"')
               .option("multiLine", multi_line).option("inferSchema", False).option("encoding", "UTF-8").csv(path))
        raw = trim_headers(raw)
        tokens = list(null_tokens)
        raw = raw.select([F.when(F.col(c).isin(tokens), None).otherwise(F.col(c)).alias(c)
                          for c in raw.columns])
    else:
        raw = spark.read.format(fmt).load(path)
    return conform(raw, schema, source=path, optional=optional)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` exports."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name],
                      optional=schemas.OPTIONAL_COLUMNS.get(name))
