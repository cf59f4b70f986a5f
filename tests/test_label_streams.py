"""Labels kept current by streams: any order, batches, replays and restarts give one result."""

from __future__ import annotations

import os
import random

import pytest

from govlens.operators.lineage import inherit_labels_transitive
from govlens.plans.common import cleaned_sites, table
from govlens.streaming import ingest, jobs, labels
from govlens.streaming.reference_sql import LINK_REVIEW_STREAM_SQL
from tests.conftest import assert_matches_sql, data_root, rows_of_spark


def _deliver(spark, rows, schema, folder, name):
    """Put rows into a stream's folder as one new file."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder / name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_output_labels_of_the_exports(spark, folder, tmp_path):
    data_dir = os.path.join(data_root(), folder)
    found = jobs.output_label_stream(spark, data_dir, str(tmp_path))
    assert found.columns == ["output_id", "inherited_label"]
    whole = inherit_labels_transitive(table(spark, data_dir, "output_lineage"), cleaned_sites(spark, data_dir))
    assert rows_of_spark(found) == rows_of_spark(whole.select("output_id", "inherited_label"))


def test_new_sources_raise_outputs_made_long_before(spark, tmp_path):
    sites = spark.createDataFrame([("S-1", "Public"), ("S-2", "Restricted"), ("S-3", "Internal"), ("S-3", "Unlabeled")],
                                  "site_id string, new_label string")
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "S-1"), ("d", "c"), ("b", "S-3"), ("e", "S-9"), ("e", None), ("b", "S-2"), ("f", "f")]
    schema = "output_id string, source_id string, created_at timestamp"
    expected = {"a": "Restricted", "b": "Restricted", "c": "Restricted", "d": "Restricted", "e": None, "f": None}
    for seed in range(2):
        order = random.Random(seed).sample(edges, len(edges))
        inbox, state = tmp_path / f"in{seed}", tmp_path / f"state{seed}"
        for part in (order[:3], order[3:4], order[4:] + order[:1]):
            _deliver(spark, [(*e, None) for e in part], schema, tmp_path, inbox.name)
            found = labels.output_labels(spark, str(inbox), sites, str(state / "table"), str(state / "progress"), 1)
        assert {r.output_id: r.inherited_label for r in found.collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_link_decisions_of_the_exports(spark, folder, tmp_path):
    data_dir = os.path.join(data_root(), folder)
    for _ in range(2):  # the second call finds nothing new
        assert_matches_sql(jobs.link_review_stream(spark, data_dir, str(tmp_path)), LINK_REVIEW_STREAM_SQL, data_dir)


def test_links_and_reviews_in_any_order(spark, tmp_path):
    link = "site_id string, link_type string, created_by string, target_external_domain string, created_at timestamp"
    review = "site_id string, target_label string, reviewed_by string, reviewed_at timestamp"

    def run():
        return {(r.site_id, r.reviewed_label, r.action) for r in labels.link_decisions(
            spark, str(tmp_path / "links"), str(tmp_path / "reviews"), str(tmp_path / "table"), str(tmp_path / "progress"), 1).collect()}

    _deliver(spark, [("S-1", "anonymous", "x", None, None)] * 2 + [("S-2", "Anonymous", "x", None, None)], link, tmp_path, "links")
    _deliver(spark, [("S-3", " public ", "y", None), ("S-4", "secret", "y", None)], review, tmp_path, "reviews")
    assert run() == {("S-1", None, "review")}
    _deliver(spark, [(s, "anonymous", "x", None, None) for s in ("S-3", "S-4")], link, tmp_path, "links")
    _deliver(spark, [("S-1", "CONFIDENTIAL", "y", None)], review, tmp_path, "reviews")
    assert run() == {("S-1", "Confidential", "revoke"), ("S-4", None, "review")}
    assert labels.link_decisions_table(spark, str(tmp_path / "table")).count() == 3


def test_merged_batches_give_the_same_table(spark, odd_dir, tmp_path):
    path = str(tmp_path / "table")
    before = rows_of_spark(jobs.hourly_detection_counts_stream(spark, odd_dir, str(tmp_path)))
    ingest.merge_batches(spark, path, ingest._HOURLY_PARTIAL, ingest._hourly_sums, after=1)
    assert ingest.merged_upto(spark, path) == 0
    assert rows_of_spark(ingest.hourly_counts_table(spark, path)) == before
    half = tmp_path / "table/merged/upto=7"  # a merge that died before its marker was written
    half.mkdir()
    assert rows_of_spark(ingest.hourly_counts_table(spark, path)) == before
