"""Lists for the weeks before go-live, against plain Python and literal rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from govlens.functions.decoding import repaired
from govlens.operators.names import FEW_NAMES, near_equal_site_names
from govlens.operators.ordering import with_running_totals
from govlens.operators.passages import copied_passages
from govlens.operators.secrets import key_hashes
from govlens.plans import audit, deliveries, golive, sharing_access
from govlens.plans.common import cleaned_sites, table
from tests.conftest import assert_matches_sql, data_root

RANKS = {"Unlabeled": 0, "Public": 1, "Internal": 2, "Confidential": 3, "Restricted": 4}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_revocation_order(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(sharing_access.link_revocation_plan(spark, data_dir), sharing_access.LINK_REVOCATION_PLAN_SQL, data_dir)


def test_running_totals_do_not_depend_on_partitions(spark):
    values = [(n, random.Random(n).randint(0, 5)) for n in range(2000)]
    rows = spark.createDataFrame(values, "id long, v long").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = with_running_totals(rows, [F.col("v").desc(), F.col("id").asc()], {"sum": "v"}).orderBy("position").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    total = 0
    for place, (n, v) in enumerate(sorted(values, key=lambda r: (-r[1], r[0])), 1):
        total += v
        assert tuple(found[place - 1]) == (place, n, v, total)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _name_pairs(rows):
    def key(text):
        return re.sub(r"^\s+|\s+$", "", text or "", flags=re.ASCII).lower()

    groups, pairs = defaultdict(set), {}
    for r in rows:
        if key(r.owner) and key(r.site_name):
            groups[key(r.owner)].add((r.site_id, key(r.site_name)))
    for members in groups.values():
        for i, a in members:
            for j, b in members:
                if i < j and abs(len(a) - len(b)) <= 2 and (a == b or min(len(a), len(b)) >= 10):
                    edits = _edits(a, b) if a != b else 0
                    if edits <= 2:
                        pairs[i, j] = min(edits, pairs.get((i, j), 2))
    return pairs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_near_equal_names_of_the_exports(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    found = {(r.site_a, r.site_b): r.edits for r in audit.near_equal_site_names(spark, data_dir).collect()}
    assert found == _name_pairs(cleaned_sites(spark, data_dir).collect()) and found


def test_near_equal_names_lose_no_pair(spark):
    pick, rows = random.Random(7), []
    for n in range(400):  # made-up names with up to three edits anywhere
        name = list(["minutes 24", "budget drafts é", "ab" * 12, "café – archive of the closed meetings"][n % 4])
        for _ in range(pick.randint(0, 3)):
            at = pick.randrange(len(name))
            name[at:at + 1] = pick.choice([[], [pick.choice("abé ")], [name[at], pick.choice("ab😀")]])
        rows.append((f"S-{n:03}", "".join(name), pick.choice(["A@x ", "a@x", "b@x"])))
    sites = spark.createDataFrame([*rows, ("S-9", None, "a@x"), ("S-8", " ", "a@x"), ("S-7", "ab" * 12, None)],
                                  "site_id string, site_name string, owner string")
    found = {(r.site_a, r.site_b): r.edits for r in near_equal_site_names(sites).collect()}
    assert found == _name_pairs(sites.collect())
    assert set(found.values()) == {0, 1, 2}


def test_near_equal_names_are_never_broadcast(spark):
    sites = spark.createDataFrame([("S-1", "budget drafts", "a@x"), ("S-2", "budget draft", "a@x")], "site_id string, site_name string, owner string")
    found = near_equal_site_names(sites)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("S-1", "S-2", 1)]


def test_near_equal_names_of_one_large_owner(spark):
    pick = random.Random(3)
    rows = [(f"S-{n:03}", "".join(pick.choices("ab", k=pick.randint(9, 13))), pick.choice(["a@x", "a@x", "a@x", f"{n % 9}@x"]))
            for n in range(500)]  # one owner has more names than are compared each with each
    sites = spark.createDataFrame(rows, "site_id string, site_name string, owner string")
    assert len({r[1] for r in rows if r[2] == "a@x"}) > FEW_NAMES
    assert {(r.site_a, r.site_b): r.edits for r in near_equal_site_names(sites).collect()} == _name_pairs(sites.collect())


def _keys(text):
    def entropy(k):
        return -sum(n / len(k) * math.log2(n / len(k)) for n in Counter(k).values())

    runs = set(re.findall(r"[A-Za-z0-9]{20,}", text or ""))
    return {hashlib.sha256(k.encode()).hexdigest() for k in runs
            if re.search("[A-Za-z]", k) and re.search("[0-9]", k) and entropy(k) >= 3}


def test_keys_are_told_from_long_words(spark):
    key = "q7Zp2LxV9sRt4WmK8bYd"  # made up for the test
    texts = [None, "", f"see {key}, {key}", f"x{key}", f"{key}é", "Donaudampfschifffahrtsgesellschaft", "1" * 40, "a1" * 30,
             "internationalisation2024", key[:-1], f"_{key}_", "é" * 30, key * 3000]
    rows = spark.createDataFrame([*enumerate(texts)], "n int, text string").select("n", key_hashes(F.col("text")).alias("keys"))
    assert {r.n: set(r["keys"]) for r in rows.collect()} == {n: _keys(t) for n, t in enumerate(texts)}


def test_secret_rotation_list(spark, sf_small):
    scope = {r.doc_id: r.scope for r in golive.assistant_document_index(spark, sf_small).collect()}
    holders = defaultdict(list)
    for r in table(spark, sf_small, "doc_texts").collect():
        for k in _keys(r.text):
            holders[k].append(r)
    expected = {k: (len(d), len({r.site_id for r in d}), sum(scope[r.doc_id] == "open" for r in d), max(r.modified_at for r in d))
                for k, d in holders.items()}
    assert {r.key_hash: tuple(r)[1:] for r in golive.secret_rotation_list(spark, sf_small).collect()} == expected and expected


def _copied(open_docs, protected, size=20):
    runs = {}
    for text, label in protected:
        words = (text or "").lower().split()
        for k in range(len(words) - size + 1):
            run = tuple(words[k:k + size])
            runs[run] = max(runs.get(run, label), label, key=RANKS.get)
    found = {}
    for i, text in open_docs:
        words = (text or "").lower().split()
        places = [k for k in range(len(words) - size + 1) if tuple(words[k:k + size]) in runs]
        if places:
            labels = [runs[tuple(words[k:k + size])] for k in places]
            found[i] = (len({k + o for k in places for o in range(size)}), len(words), max(labels, key=RANKS.get))
    return found


def test_copied_passages(spark):
    pick = random.Random(2)
    words = [f"w{n}" for n in range(400)]
    passages = [" ".join(pick.sample(words, 30)) for _ in range(4)]
    protected = [(passages[0] + " x " + passages[1], "Confidential"), (passages[1].upper().replace(" ", "\n"), "Restricted"), (None, "Restricted")]
    texts = [passages[0], f"a {passages[1]} b {passages[0]} {passages[0]}", passages[2], " ".join(passages[0].split()[:19]), None, ""]
    schema = "doc_id long, site_id string, text string, effective_label string"
    found = copied_passages(spark.createDataFrame([(n, "S-1", t, "Public") for n, t in enumerate(texts)], schema),
                            spark.createDataFrame([(n, "S-2", t, label) for n, (t, label) in enumerate(protected)], schema))
    assert {r.doc_id: tuple(r)[2:] for r in found.collect()} == _copied(enumerate(texts), protected)


def test_passages_are_never_broadcast(spark):
    text = " ".join(f"w{n}" for n in range(25))
    docs = spark.createDataFrame([(1, "S-1", text, "Restricted")], "doc_id long, site_id string, text string, effective_label string")
    found = copied_passages(docs, docs)
    assert "BroadcastHashJoin [h1" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(1, "S-1", 25, 25, "Restricted")]


def test_copied_passages_of_the_exports(spark, sf_mid):
    index = {r.doc_id: r for r in golive.assistant_document_index(spark, sf_mid).collect()}
    docs = table(spark, sf_mid, "doc_texts").collect()
    expected = _copied([(d.doc_id, d.text) for d in docs if index[d.doc_id].scope == "open"],
                       [(d.text, index[d.doc_id].effective_label) for d in docs if index[d.doc_id].scope != "open"])
    found = golive.copied_protected_passages(spark, sf_mid)
    assert found.columns == ["doc_id", "site_id", "copied_words", "total_words", "source_label"]
    assert {r.doc_id: tuple(r)[2:] for r in found.collect()} == expected and expected


def test_misread_characters():
    def misread(text):  # what a Windows-1252 reader makes of UTF-8, for the test
        return "".join(chr(b) if b in (0x81, 0x8D, 0x8F, 0x90, 0x9D) else bytes([b]).decode("cp1252") for b in text.encode())

    for text in ("é", "–", "naïve café", "“quoted” – 漢字 😀", "Ðá", " "):
        assert repaired(misread(text)) == (text, sum(ord(c) > 127 for c in text))
        assert repaired(text) == (text, 0)
    assert repaired('â€" Drafts, Ã, â€') == ('â€" Drafts, Ã, â€', 0)
    assert repaired(misread(misread("é"))) == (misread("é"), 2)
    assert repaired("Ã" + misread("–")) == ("Ã–", 1)


def test_delivered_files_keep_everything_else(spark, odd_dir):
    stored = {r.path: r.content for r in table(spark, odd_dir, "delivered_files").collect()}
    found = deliveries.repair_delivered_text(spark, odd_dir)
    assert found.columns == ["path", "content", "repairs"]
    rows = {r.path: (r.content, r.repairs) for r in found.collect()}
    assert rows == {path: repaired(text) for path, text in stored.items()} and any(n for _, n in rows.values())
