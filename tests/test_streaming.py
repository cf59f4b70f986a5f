"""Streaming jobs: final tables equal their reference SQL, and stopping, restarting
or replaying a batch neither loses nor doubles rows."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from govlens.operators.sites import clean_sites
from govlens.sources import load
from govlens.streaming import ingest, jobs
from govlens.streaming.reference_sql import (
    ANONYMOUS_LINK_STREAM_SQL,
    DETECTION_STREAM_INGEST_SQL,
    EXPOSURE_ALERT_STREAM_SQL,
    HOURLY_DETECTION_COUNTS_STREAM_SQL,
)
from tests.conftest import assert_matches_sql, data_root, rows_of_spark

CASES = [
    ("detection_stream_ingest", jobs.detection_stream_ingest, DETECTION_STREAM_INGEST_SQL),
    ("hourly_detection_counts_stream", jobs.hourly_detection_counts_stream,
     HOURLY_DETECTION_COUNTS_STREAM_SQL),
    ("exposure_alert_stream", jobs.exposure_alert_stream, EXPOSURE_ALERT_STREAM_SQL),
    ("anonymous_link_stream", jobs.anonymous_link_stream, ANONYMOUS_LINK_STREAM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_reference_sql(spark, folder, name, job, sql):
    data_dir = os.path.join(data_root(), folder)
    out = tempfile.mkdtemp(prefix=f"govlens-{name}-")
    assert_matches_sql(job(spark, data_dir, output_dir=out), sql, data_dir)


def _split_export(src: str, parts: int, folder: str) -> list[str]:
    """Cut one export into ``parts`` files, in row order, to feed a stream."""
    tbl = pq.read_table(src)
    step = (tbl.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(tbl.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(paths: list[str], folder: str) -> None:
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


@pytest.mark.parametrize("runner", ["ingest", "alerts"])
def test_stop_restart_and_replay_give_the_batch_result(spark, runner):
    data_dir = os.path.join(data_root(), "odd")
    work = tempfile.mkdtemp(prefix="govlens-restart-")
    pieces = os.path.join(work, "pieces")
    inbox = os.path.join(work, "inbox")
    os.makedirs(pieces)
    os.makedirs(inbox)
    paths = _split_export(os.path.join(data_dir, "pii_detections.parquet"), 6, pieces)
    sites = clean_sites(load(spark, data_dir, "site_inventory"))

    def run(table, checkpoint):
        if runner == "ingest":
            return ingest.ingest_detections(spark, inbox, table, checkpoint, max_files_per_trigger=1)
        return ingest.exposure_alerts(spark, inbox, sites, table, checkpoint,
                                      max_files_per_trigger=1)

    table, checkpoint = os.path.join(work, "table"), os.path.join(work, "ckpt")
    _stage(paths[:2], inbox)
    run(table, checkpoint)
    _stage(paths[2:4], inbox)
    run(table, checkpoint)
    # Forget that the last batch committed, as if the job died after writing it:
    # the restart replays that batch, which must overwrite rather than add.
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _stage(paths[4:], inbox)
    resumed = run(table, checkpoint)

    once_table, once_ckpt = os.path.join(work, "once"), os.path.join(work, "once_ckpt")
    once = run(once_table, once_ckpt)
    assert rows_of_spark(resumed) == rows_of_spark(once)
    sql = DETECTION_STREAM_INGEST_SQL if runner == "ingest" else EXPOSURE_ALERT_STREAM_SQL
    assert_matches_sql(resumed, sql, data_dir)
    if runner == "alerts":
        emitted = ingest.emitted_alerts(spark, table)
        assert emitted.count() == resumed.count()
