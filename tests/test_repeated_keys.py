"""Reruns and repeated site ids on the table copy that has them, and rules by literal rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from govlens.operators.labeling import apply_label_policy, classify_documents
from govlens.operators.licensing import stale_licenses
from govlens.operators.scanning import scan_content
from govlens.operators.sites import map_legacy_labels
from govlens.plans import documents, policy, sharing_access
from govlens.plans.common import cleaned_sites, table
from govlens.streaming import jobs
from govlens.taxonomy import STANDARD_POLICY, STRICT_POLICY


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_merging_the_same_reviews_again_changes_nothing(spark, odd_dir, tmp_path):
    path = str(tmp_path / "labels")
    merged = [_rows(policy.reviewed_label_upsert(spark, odd_dir, path)) for _ in range(3)]
    assert merged[0] == merged[1] == merged[2]
    assert [p.name for p in (tmp_path / "labels").iterdir()] == ["version=1"]  # nothing new was written
    half = tmp_path / "labels/version=2"  # a merge that died half-way left some rows without a marker
    half.mkdir()
    spark.range(1).write.parquet(str(half / "rows"))
    assert _rows(policy.reviewed_label_upsert(spark, odd_dir, path)) == merged[0]
    some = table(spark, odd_dir, "label_targets").limit(0)
    assert _rows(policy.upsert_site_labels(spark, path, cleaned_sites(spark, odd_dir).selectExpr(
        "site_id", "'Restricted' new_label"), some)).total() == merged[0].total()
    assert (tmp_path / "labels/version=3/_SUCCESS").exists()
    assert merged[0].total() == cleaned_sites(spark, odd_dir).count()


def test_reviews_in_any_order_and_changed_labels(spark, odd_dir, tmp_path):
    sites, reviews = cleaned_sites(spark, odd_dir), table(spark, odd_dir, "label_targets")
    early, late = reviews.where("reviewed_at < '2025-07-01'"), reviews.where("reviewed_at >= '2025-07-01'")
    results = []
    for name, batches in (("a", (early, late)), ("b", (late, early))):
        for batch in batches:
            merged = policy.upsert_site_labels(spark, str(tmp_path / name), sites, batch)
        results.append(_rows(merged))
    assert results[0] == results[1]
    raised = policy.upsert_site_labels(spark, str(tmp_path / "a"), sites.selectExpr("site_id", "'Restricted' new_label"), late)
    assert raised.where("reviewed_at is null and effective_label != 'Restricted'").count() == 0


def test_no_link_gives_two_rows(spark, odd_dir):
    links = table(spark, odd_dir, "sharing_links").where("link_type = 'anonymous'")
    keys = ["site_id", "created_by", "target_external_domain"]
    assert not _rows(sharing_access.link_revocation_list(spark, odd_dir).select(keys)) - _rows(links.select(keys))


def test_scanned_documents_count_once(spark, sf_small):
    found = documents.scan_content(spark, sf_small).collect()
    expected = Counter((s, d) for s, d, _ in {(r.site_id, r.detection_type, r.doc_id) for r in found})
    for r in documents.content_scan_exposure(spark, sf_small).collect():
        assert r.documents == expected[r.site_id, r.detection_type]


def test_long_secrets_are_found(spark):
    long = "x" * 200  # made-up credentials
    texts = [f"db://{long}:{long}@{long}/db", f"server={long};database={long}", f"password={long}", f"{long}@{long}.example"]
    docs = spark.createDataFrame([(n, "S-1", None, t) for n, t in enumerate(texts)],
                                 "doc_id long, site_id string, modified_at timestamp, text string")
    assert {(r.doc_id, r.detector) for r in scan_content(docs).collect()} >= {
        (0, "connection_string"), (1, "connection_string"), (2, "secret"), (3, "email")}


def test_stale_licenses_ignore_the_machine_time_zone(spark, monkeypatch):
    import time
    row = ("a@b.example", "A", "E7", "active", dt.datetime(2025, 10, 3, 0, 0))  # exactly 90 days before
    clean = spark.createDataFrame([row], "user_upn string, display_name string, license_sku string, "
                                  "account_status string, last_signin_clean timestamp_ntz")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert stale_licenses(clean).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()


@pytest.mark.parametrize("job", [jobs.detection_stream_ingest, jobs.hourly_detection_counts_stream,
                                 jobs.exposure_alert_stream, jobs.anonymous_link_stream])
def test_streams_go_on_where_they_stopped(spark, sf_small, job):
    first, again = _rows(job(spark, sf_small)), _rows(job(spark, sf_small))
    assert first and first == again


def test_document_rules_by_example(spark):
    examples = {
        "In Camera notes of the committee": ("Restricted", "Proceedings", "Restricted — Proceedings"),
        "privileged advice of counsel": ("Restricted", "Legal", "Restricted — Legal"),
        "do not forward": ("Restricted", None, "Restricted"),
        "the audit of an invoice": ("Confidential", "Audit", "Confidential — Audit"),
        "bid evaluation": ("Confidential", "Commercial", "Confidential — Commercial"),
        "an expense claim": ("Confidential", "Financial", "Confidential — Financial"),
        "hiring records": ("Confidential", "People", "Confidential — People"),
        "approved for release": ("Public", None, "Public"),
        "lunch menu": ("Internal", None, "Internal"),
    }
    docs = spark.createDataFrame(list(enumerate(examples)), "doc_id long, text string")
    assert {r.text: (r.label, r.descriptor, r.assigned_label) for r in classify_documents(docs).collect()} == examples


def test_legacy_labels_by_example(spark):
    examples = {"Public": "Public", "internal": "Unlabeled", " Public": "Unlabeled", "Secret": "Unlabeled", None: "Unlabeled"}
    sites = spark.createDataFrame([(k,) for k in examples], "current_label string")
    assert {r.current_label: r.new_label for r in map_legacy_labels(sites).collect()} == examples


def test_policies_by_example(spark):
    kinds = ["SIN", "CreditCard", "APIKey_Secret", "BudgetPattern", "Privileged_keyword", "Audit_finding"]
    terms = ["in camera", "legal opinion", "solicitor-client", "privileged"]
    folders = ["executive", "leadership", " HR", "finance", "audit"]
    sites = spark.createDataFrame([(s, "Public") for s in [*kinds, *terms, *folders, "none"]] + [("top", "Restricted")],
                                  "site_id string, new_label string")
    findings = spark.createDataFrame([(k, k, 1) for k in kinds] + [("none", "SIN", 0), ("top", "SIN", 1)],
                                     "site_id string, detection_type string, match_count_clean long")
    docs = spark.createDataFrame([(t, None, f"A {t.upper()} note") for t in terms] + [(d, d, None) for d in folders],
                                 "site_id string, directory string, text string")
    p, c, r = "Public", "Confidential", "Restricted"
    expected = {  # site: label and descriptor under the standard, then under the strict policy
        "SIN": (c, "People", r, "People"), "CreditCard": (c, "Financial", r, "Financial"),
        "APIKey_Secret": (c, "Security", r, "Security"), "BudgetPattern": (c, "Financial", c, "Financial"),
        "Privileged_keyword": (r, "Legal", r, "Legal"), "Audit_finding": (p, None, p, None),
        "in camera": (r, "Legal", r, "Legal"), "legal opinion": (r, "Legal", p, None),
        "solicitor-client": (r, "Legal", p, None), "privileged": (p, None, r, "Legal"),
        "executive": (r, "Proceedings", p, None), "leadership": (r, "Proceedings", p, None),
        " HR": (p, None, c, "People"), "finance": (p, None, c, "Financial"), "audit": (p, None, c, "Audit"),
        "none": (p, None, p, None), "top": (r, None, r, "People"),
    }
    got = [{row.site_id: (row.policy_label, row.descriptor) for row in apply_label_policy(sites, findings, docs, rules).collect()}
           for rules in (STANDARD_POLICY, STRICT_POLICY)]
    assert {s: got[0][s] + got[1][s] for s in got[0]} == expected
