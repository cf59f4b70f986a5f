"""Duplicate sites against plain Python, optional export columns, and findings without a site."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from govlens.operators.detections import dedup_findings
from govlens.operators.risk import risk_grid
from govlens.plans import audit, risk
from govlens.plans.common import cleaned_sites, table


def _groups(rows):
    def key(text):
        return None if text is None else re.sub(r"^\s+|\s+$", "", text, flags=re.ASCII).lower()

    groups = defaultdict(list)
    for row in rows:
        if row.site_name is not None and row.owner is not None:
            groups[key(row.site_name), key(row.owner)].append(row)
    return groups


def test_a_site_listed_twice_is_no_duplicate_of_itself(spark, odd_dir):
    rows = cleaned_sites(spark, odd_dir).collect()
    groups = _groups(rows)
    expected = Counter((r.site_id, r.site_id, 1) for r in rows if r.site_name is None or r.owner is None)
    conflicts = Counter()
    for members in groups.values():
        ids, labels = {m.site_id for m in members}, {m.new_label for m in members}
        expected.update((m.site_id, min(ids), len(ids)) for m in members)
        if len(ids) > 1:
            conflicts[min(ids), len(ids), len(labels), len(labels) > 1] += 1
    assert Counter(map(tuple, audit.resolve_duplicate_sites(spark, odd_dir).collect())) == expected
    assert Counter(tuple(r)[:4] for r in audit.duplicate_site_conflicts(spark, odd_dir).collect()) == conflicts


def test_exposure_report_shows_the_export_s_sharing_column(spark, sf_small, tmp_path):
    for name in ("site_inventory", "pii_detections"):
        rows = spark.read.parquet(f"{sf_small}/{name}.parquet")
        if name == "site_inventory":
            rows = rows.selectExpr("*", "concat('shared: ', site_id) as sharing_exposure")
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    report = risk.assistant_exposure_report(spark, str(tmp_path))
    assert report.columns[-1] == "sharing_exposure"
    assert report.count() > 0 == report.where("sharing_exposure != concat('shared: ', site_id)").count()


def test_findings_without_a_site_stay_on_request(spark, odd_dir):
    sites, found = cleaned_sites(spark, odd_dir), table(spark, odd_dir, "pii_detections")
    known = {r.site_id for r in sites.collect()}
    orphans = Counter((r.site_id, None, None, r.detection_type, r.match_count_clean, None, None)
                      for r in dedup_findings(found).collect() if r.site_id not in known)
    grid, whole = (Counter(map(tuple, risk_grid(sites, found, keep).collect())) for keep in (False, True))
    assert orphans and whole == grid + orphans
