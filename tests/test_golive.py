"""Go-live jobs against plain Python over the table copy with nulls and repeated keys."""

from __future__ import annotations

import datetime as dt
import math
import time
from collections import Counter, defaultdict

import pytest

from govlens.functions.numbers import clean_match_count
from govlens.operators.labeling import valid_reviews
from govlens.plans import audit, documents, golive, policy
from govlens.plans.common import cleaned_sites, table

TIERS = ["Unlabeled", "Public", "Internal", "Confidential", "Restricted"]
SCOPES = ["excluded", "open", "open", "conditional", "excluded"]
AS_OF = dt.datetime(2026, 1, 1)


@pytest.fixture(autouse=True)
def utc(monkeypatch):
    """Collected timestamps are in the machine's time zone."""
    monkeypatch.setenv("TZ", "UTC")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


@pytest.fixture(scope="module")
def ranks(spark, odd_dir):
    found: dict = {}
    for r in cleaned_sites(spark, odd_dir).collect():
        found[r.site_id] = max(found.get(r.site_id, 0), TIERS.index(r.new_label))
    return found


@pytest.fixture
def in_force(spark, odd_dir, ranks):
    reviews = defaultdict(dict)
    for r in valid_reviews(table(spark, odd_dir, "label_targets")).collect():
        times = reviews[r.site_id]
        times[r.reviewed_at] = max(times.get(r.reviewed_at, 0), TIERS.index(r.target_label))

    def label(site, moment):
        past = [t for t in reviews[site] if t <= moment]
        return reviews[site][max(past)] if past else ranks[site]

    label.times = reviews
    return label


def test_document_index(spark, odd_dir, ranks, tmp_path):
    accounts = defaultdict(set)
    for r in audit.license_cohorts(spark, odd_dir).where("cohort = 'eligible'").collect():
        accounts[r.user_upn.strip().lower()].add(r.user_upn)
    granted = defaultdict(set)
    for r in table(spark, odd_dir, "access_grants").where("user_upn is not null").collect():
        granted[r.site_id] |= accounts.get(r.user_upn.strip().lower(), set())
    labels = {r.doc_id: r.label for r in documents.document_auto_labelling(spark, odd_dir).collect()}
    expected = Counter()
    for r in table(spark, odd_dir, "doc_texts").select("doc_id", "site_id").collect():
        site = ranks.get(r.site_id)
        top = max(TIERS.index(labels[r.doc_id]), -1 if site is None else site)
        users = {"open": None, "excluded": 0, "conditional": len(granted[r.site_id])}[SCOPES[top]]
        expected[r.doc_id, r.site_id, labels[r.doc_id], None if site is None else TIERS[site], TIERS[top], SCOPES[top], users] += 1
    assert Counter(map(tuple, golive.assistant_document_index(spark, odd_dir, str(tmp_path)).collect())) == expected
    assert spark.read.parquet(str(tmp_path / "index")).where("scope = 'excluded'").count() == 0


def test_action_plan(spark, odd_dir, ranks):
    raised: dict = {}
    for r in policy.label_policy_standard(spark, odd_dir).collect():
        raised[r.site_id] = max(raised.get(r.site_id, 0), TIERS.index(r.policy_label))
    links = Counter(r.site_id for r in table(spark, odd_dir, "sharing_links").where("link_type = 'anonymous'").collect())
    controls = defaultdict(set)
    for r in table(spark, odd_dir, "protection_controls").where("control is not null").collect():
        controls[r.label].add(r.control)
    assert {r.site_id: tuple(r)[1:] for r in golive.golive_action_plan(spark, odd_dir).collect()} == {
        site: (TIERS[own], TIERS[top], links[site] if top >= 2 else 0, sorted(controls[TIERS[top]]), SCOPES[top])
        for site, own in ranks.items() for top in [raised[site]]}


def test_pilot_group(spark, odd_dir):
    people = audit.license_cohorts(spark, odd_dir).where("cohort = 'eligible'").select("user_upn").collect()
    department = {r.user_upn: r.department_canonical for r in audit.canonicalize_departments(spark, odd_dir).collect()}
    sizes = Counter(department[r.user_upn] for r in people)
    drawn = golive.pilot_group_selection(spark, odd_dir).collect()
    assert Counter(r.department for r in drawn) == {d: math.ceil(n / 20) for d, n in sizes.items()}
    assert len({r.user_upn for r in drawn}) == len(drawn)
    assert set(drawn) != set(golive.pilot_group_selection(spark, odd_dir, seed=2).collect())


def test_exposure_duration(spark, odd_dir, ranks, in_force):
    first: dict = {}
    found = table(spark, odd_dir, "pii_detections").where(clean_match_count("match_count") > 0)
    for r in found.select("site_id", "detection_type", "scanned_at").collect():
        key = r.site_id, r.detection_type
        first[key] = min(first.get(key, r.scanned_at), r.scanned_at)
    expected = {}
    for (site, kind), start in first.items():
        if site in ranks:
            cuts = [start, *sorted(t for t in in_force.times[site] if start < t < AS_OF), AS_OF]
            days = sum((b - a) / dt.timedelta(days=1) for a, b in zip(cuts, cuts[1:], strict=False) if in_force(site, a) <= 2)
            if days > 0:
                expected[site, kind] = start, pytest.approx(days), in_force(site, AS_OF) <= 2
    got = {(r.site_id, r.detection_type): tuple(r)[2:] for r in golive.exposure_duration(spark, odd_dir).collect()}
    assert got == expected


def test_outputs_to_relabel(spark, odd_dir, ranks, in_force):
    sources, made = defaultdict(set), {}
    for r in table(spark, odd_dir, "output_lineage").collect():
        sources[r.output_id].add(r.source_id)
        made[r.output_id] = min(made.get(r.output_id, r.created_at), r.created_at)
    expected = {}
    for output in made:
        seen, open_ = set(), [output]
        while open_:
            fresh = sources.get(open_.pop(), set()) - seen
            seen |= fresh
            open_ += fresh
        sites = seen & ranks.keys()
        if sites:
            then, now = (max(in_force(s, t) for s in sites) for t in (made[output], AS_OF))
            if now > then:
                expected[output] = TIERS[then], TIERS[now], sum(in_force(s, AS_OF) > then for s in sites)
    assert {r.output_id: tuple(r)[1:] for r in golive.outputs_to_relabel(spark, odd_dir).collect()} == expected
