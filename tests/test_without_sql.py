"""Jobs whose result plain SQL cannot state simply, checked against brute-force Python
over the same tables: graph reachability, connected components, all-pairs Jaccard,
regex scans, and the error bounds of the approximate aggregates."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict, deque

import duckdb
import pytest

from govlens.operators.scanning import DETECTORS
from govlens.plans import documents, policy, risk
from tests.conftest import data_root, rows_of_sql

RANK = {"Unlabeled": 0, "Public": 1, "Internal": 2, "Confidential": 3, "Restricted": 4}
TIER = {v: k for k, v in RANK.items()}


def _cleaned_site_labels(data_dir: str) -> dict[str, set[str]]:
    from govlens.plans.audit import AUDIT_DATAPACK_CLEAN_SQL
    _, rows = rows_of_sql(AUDIT_DATAPACK_CLEAN_SQL, data_dir)
    labels: dict[str, set[str]] = defaultdict(set)
    for row in rows:
        labels[row[0]].add(row[5])
    return labels


def _table(data_dir: str, name: str, cols: str) -> list[tuple]:
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{data_dir}/{name}.parquet')").fetchall()


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_inherit_labels_transitive_matches_breadth_first_search(spark, data_dir):
    labels = _cleaned_site_labels(data_dir)
    edges = defaultdict(set)
    outputs = set()
    for out, src in _table(data_dir, "output_lineage", "output_id, source_id"):
        outputs.add(out)
        edges[out].add(src)
    expected = {}
    for out in outputs:
        dist = {}
        queue = deque([(out, 0)])
        seen = {out}
        while queue:
            node, d = queue.popleft()
            for nxt in edges.get(node, ()):
                key = ("<null>",) if nxt is None else nxt
                if key in dist:
                    continue
                dist[key] = d + 1
                if nxt is not None and nxt in outputs and nxt not in seen:
                    seen.add(nxt)
                    queue.append((nxt, d + 1))
        sites = {n: d for n, d in dist.items() if isinstance(n, str) and n in labels}
        unresolved = sum(1 for n in dist if not (isinstance(n, str) and (n in labels or n in outputs)))
        best = max((max(RANK[x] for x in labels[s]) for s in sites), default=None)
        depth = (min(d for s, d in sites.items() if max(RANK[x] for x in labels[s]) == best)
                 if best is not None else None)
        expected[out] = (None if best is None else TIER[best], len(sites), unresolved, depth)
    got = {r[0]: tuple(r[1:]) for r in policy.inherit_labels_transitive(spark, data_dir).collect()}
    assert got == expected


def test_site_content_clusters_match_union_find(spark, data_dir):
    labels = _cleaned_site_labels(data_dir)
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_text = defaultdict(set)
    for site, text in _table(data_dir, "doc_texts", "site_id, text"):
        if text is not None and text.strip() != "" and site in labels:
            by_text[text].add(site)
    for sites in by_text.values():
        sites = sorted(sites)
        for s in sites[1:]:
            parent[find(s)] = find(sites[0])
    comps = defaultdict(set)
    for s in parent:
        comps[find(s)].add(s)
    expected = {s: (min(c), len(c)) for c in comps.values() if len(c) > 1 for s in c}
    got = {r[0]: (r[1], r[2]) for r in documents.site_content_clusters(spark, data_dir).collect()}
    assert got == expected


def _shingles(text: str) -> set[str]:
    words = [w for w in re.split(r"\s+", text.lower()) if w != ""]
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}


def test_near_duplicates_bounded_by_exact_jaccard(spark, data_dir):
    docs = [(d, _shingles(t)) for d, t in _table(data_dir, "doc_texts", "doc_id, text")
            if t is not None and len([w for w in re.split(r"\s+", t.lower()) if w]) >= 5]
    exact = {}
    for i, (a, sa) in enumerate(docs):
        for b, sb in docs[i + 1:]:
            sim = len(sa & sb) / len(sa | sb)
            if sim >= 0.7:
                exact[(min(a, b), max(a, b))] = sim
    got = {(r[0], r[1]): r[2] for r in documents.near_duplicate_documents(spark, data_dir).collect()}
    must = {p for p, s in exact.items() if s >= 0.9}
    assert must <= set(got)
    for pair, sim in got.items():
        assert pair in exact, f"{pair} is below 0.7"
        assert abs(sim - exact[pair]) <= 0.05


def _python_pattern(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII)


def _luhn(digits: str) -> bool:
    total = 0
    for i, ch in enumerate(reversed(digits)):
        d = int(ch)
        if i % 2 == 1:
            d = d * 2 - 9 if d * 2 > 9 else d * 2
        total += d
    return total % 10 == 0


def test_scan_content_counts_match_python_regex(spark, data_dir):
    expected = {}
    for doc_id, text in _table(data_dir, "doc_texts", "doc_id, text"):
        for det in DETECTORS:
            hits = [m.group(0) for m in _python_pattern(det.pattern).finditer(text or "")]
            if det.luhn:
                hits = [h for h in hits if _luhn(re.sub(r"[^0-9]", "", h))]
            if hits:
                expected[(doc_id, det.name)] = len(hits)
    got = {(r["doc_id"], r["detector"]): r["match_count_clean"]
           for r in documents.scan_content(spark, data_dir).collect()}
    assert got == expected


def test_scan_content_finds_planted_values(spark, tmp_path):
    # Made-up document text for the test: a SIN-shaped number, a Luhn-valid and a
    # Luhn-invalid card number, a fake token, a fake connection string and terms.
    rows = [(1, "f.txt", "S-1", "general", "2025-01-01 00:00:00",
             "SIN 046 454 286 card 4111 1111 1111 1111 and 4111 1111 1111 1112\n"
             'token = "deadbeefcafe" Server=db1.example;Database=pay;Password=Pw1234!\n'
             "in camera budget review, contact jo@example.org")]
    df = spark.createDataFrame(rows, "doc_id long, file_name string, site_id string, "
                                     "directory string, modified_at string, text string")
    df = df.withColumn("modified_at", df.modified_at.cast("timestamp"))
    from govlens.operators.scanning import scan_content
    got = {r["detector"]: r["match_count_clean"] for r in scan_content(df).collect()}
    assert got["sin"] == 1 and got["card"] == 1 and got["connection_string"] == 1
    assert got["privilege"] == 1 and got["budget"] == 1 and got["email"] == 1
    assert got["secret"] == 2


def test_approx_distinct_owners_within_five_percent(spark, data_dir):
    from govlens.plans.audit import AUDIT_DATAPACK_CLEAN_SQL
    _, rows = rows_of_sql(
        "WITH x AS (" + AUDIT_DATAPACK_CLEAN_SQL + ") SELECT new_label, "
        "count(DISTINCT nullif(lower(regexp_replace(owner, '^\\s+|\\s+$', '', 'g')), '')) "
        "FROM x GROUP BY 1", data_dir)
    exact = {label: n for label, n in rows}
    got = {r[0]: r[1] for r in risk.approx_owner_counts(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for label, n in exact.items():
        assert abs(got[label] - n) <= 0.05 * n


def test_approx_sites_per_type_within_five_percent(spark, data_dir):
    rows = duckdb.sql(
        f"SELECT detection_type, count(DISTINCT site_id), count(*) FROM "
        f"read_parquet('{data_dir}/pii_detections.parquet') WHERE site_id IS NOT NULL "
        f"AND detection_type IS NOT NULL GROUP BY 1").fetchall()
    exact = {t: (sites, n) for t, sites, n in rows}
    got = {r[0]: (r[1], r[2]) for r in risk.approx_sites_per_detection_type(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for t, (sites, n) in exact.items():
        assert got[t][1] == n
        assert abs(got[t][0] - sites) <= 0.05 * sites


def test_match_count_quantiles_within_rank_bounds(spark, data_dir):
    from govlens.plans.audit import DEDUP_SCAN_RECORDS_SQL
    _, rows = rows_of_sql(DEDUP_SCAN_RECORDS_SQL, data_dir)
    values = defaultdict(list)
    for row in rows:
        if row[1] is not None:
            values[row[1]].extend([row[4]] * rows[row])
    got = {r[0]: r[1:] for r in risk.match_count_quantiles(spark, data_dir).collect()}
    assert set(got) == set(values)
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[t][0] == n
        for q, v in zip((0.5, 0.9, 0.99), got[t][1:]):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{v} does not occur for {t}"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_components_follow_a_long_chain(spark):
    from govlens.operators.graph import bipartite_components
    # A chain m00 - g0 - m01 - g1 - ... where the smallest id must travel every hop,
    # listed in reverse so no partition sees the answer early, plus a lone member.
    n = 14
    rows = [(f"m{i:02d}", f"g{i}") for i in range(n)] + [(f"m{i + 1:02d}", f"g{i}") for i in range(n)]
    rows = list(reversed(rows)) + [("solo", "gx"), ("solo", "gx")]
    got = dict(bipartite_components(spark.createDataFrame(rows, "member string, grp string"),
                                    "member", "grp").collect())
    assert got == {**{f"m{i:02d}": "m00" for i in range(n + 1)}, "solo": "solo"}


def test_reachability_follows_deep_paths_and_cycles(spark):
    from govlens.operators.graph import NULL_NODE, reachability
    # A path o0 -> o1 -> ... -> o11 -> o3 (a cycle back), and a null source on o11.
    edges = [(f"o{i}", f"o{i + 1}") for i in range(11)] + [("o11", "o3"), ("o11", None)]
    got = {(r[0], r[1]): r[2] for r in reachability(
        spark.createDataFrame(edges, "output_id string, source_id string")).collect()}
    adj = defaultdict(list)
    for a, b in edges:
        adj[a].append(b if b is not None else NULL_NODE)
    want = {}
    for start in adj:
        seen, queue = {}, deque([(start, 0)])
        while queue:
            node, depth = queue.popleft()
            for nxt in adj.get(node, []):
                if nxt not in seen:
                    seen[nxt] = depth + 1
                    queue.append((nxt, depth + 1))
        want.update({(start, node): d for node, d in seen.items()})
    assert got == want
