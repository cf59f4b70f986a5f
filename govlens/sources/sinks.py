"""Table sinks: write a job's tables once and hand back readers of what was written."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path``. Refuses to overwrite unless ``mode`` says so."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_tables(tables: dict[str, DataFrame], root: str, fmt: str = "parquet",
                 concurrency: int = 8) -> dict[str, str]:
    """Write each named table under ``root/<name>``; returns name -> path.

    The writes are independent Spark jobs, submitted from a few threads at once so
    small report tables run beside the large ones instead of waiting behind them.
    Any failed write raises here.
    """
    base = root.rstrip("/")
    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(tables)))) as pool:
        futures = {name: pool.submit(write_table, df, f"{base}/{name}", fmt)
                   for name, df in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def read_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def numbered_folders(spark: SparkSession, folder: str, whole: bool = True) -> list[int]:
    """The numbers of the tables ``<name>=<number>`` in a folder, without ``whole`` also of
    those that were not written to their end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path(folder)):
        return []
    names = [f.getPath().getName() for f in files.listStatus(path(folder)) if f.isDirectory()]
    return [int(n.partition("=")[2]) for n in names if "=" in n
            and (not whole or files.exists(path(f"{folder}/{n}/_SUCCESS")))]
