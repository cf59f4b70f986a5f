"""Session helpers: a tuned local session, and where jobs keep their written tables.

Jobs write tables under the shared folder the cluster names in ``spark.checkpoint.dir``
(or under ``spark.govlens.outputDir`` when set). Only a local session without either
setting gets a fresh temporary folder; a cluster session without one is an error,
because a machine-local folder would not survive losing an executor.
"""

from __future__ import annotations

import atexit
import contextlib
import hashlib
import tempfile
import time
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.govlens.outputDir"

#: Staged tables of this process: path -> (file system, folder).
_staged: dict[str, tuple] = {}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "govlens") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a temporary one only for local runs."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="govlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_output_dir(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """A new folder for one run of ``job``; an explicit ``output_dir`` wins."""
    if output_dir:
        return output_dir.rstrip("/")
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or checkpoint_root(spark)
    run = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    return f"{base.rstrip('/')}/govlens/{job}/{run}"


def lasting_output_dir(spark: SparkSession, job: str, data_dir: str, output_dir: str | None = None) -> str:
    """The folder where ``job`` keeps its progress and table for one data folder.

    Repeated calls get the same folder, so they go on where the last one stopped;
    different data folders never share one. An explicit ``output_dir`` wins.
    """
    if output_dir:
        return output_dir.rstrip("/")
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/govlens/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, but the written table is columnar, so a
    later step that needs only a few of its columns reads only those. Each call writes
    to a new folder, so concurrent or repeated runs never share files. The folder goes
    with ``unstage``, or else when the Python process ends.
    """
    spark = df.sparkSession
    run = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    path = f"{checkpoint_root(spark).rstrip('/')}/govlens-staged/{name}/{run}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    _staged[path] = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder
    df.write.parquet(path)
    table = spark.read.parquet(path)
    table.staged_path = path
    return table


def unstage(table: DataFrame) -> None:
    """Remove the files of a table that ``staged`` wrote, once nothing reads it any more."""
    files, folder = _staged.pop(table.staged_path)
    files.delete(folder, True)


@atexit.register
def _remove_staged() -> None:
    with contextlib.suppress(Py4JError):  # the session's Java process may have ended first
        for files, folder in _staged.values():
            files.delete(folder, True)
