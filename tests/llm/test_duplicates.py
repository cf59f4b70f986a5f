"""Exact and near copies against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import xxhash

from govlens.llm.exact_dedup import drop_duplicates, grace_groups, mark_duplicates
from govlens.llm.simhash import close_links, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates
from tests.llm.conftest import prose


def _groups(texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    return {i: [j for j in plain if plain[j] == plain[i]] for i in plain}, plain


def test_exact_copies(docs, texts):
    groups, plain = _groups(texts)
    got = {r.doc_id: tuple(r)[1:] for r in mark_duplicates(docs, table_bytes=2000).collect()}
    assert got == {i: (min(g), len(g), i == min(g), hashlib.sha256(plain[i].encode()).hexdigest())
                   for i, g in groups.items()}


def test_dropping_exact_copies_keeps_all_columns(docs, texts, no_docs):
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {min(g) for g in _groups(texts)[0].values()}
    assert drop_duplicates(no_docs).count() == 0


def test_grace_tables_spill_and_compare_whole_texts():
    # Equal digests with different texts, made up to show that digests alone decide nothing.
    records = [(bytes(32), b"a%d" % (n % 50), n, 1) for n in range(1000)]
    for limit in (1, 1 << 20):
        groups = {text: (first, rows) for _, text, first, rows in grace_groups(records, limit)}
        assert groups == {b"a%d" % n: (n, 20) for n in range(50)}


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, bits=3):
    """Smallest reachable key of each key, by comparing all pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= bits and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_near_copies(docs, texts, no_docs):
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    roots = _components(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", roots[i]) for i in texts}
    assert roots[9] == 8 and got[1][0] == "0" * 16
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(roots.values())
    assert near_duplicates(no_docs).count() == 0


def test_links_of_large_sets_lose_no_connection(spark):
    pick = random.Random(4)
    base = pick.getrandbits(64)
    prints = {base}
    while len(prints) < 1500:  # one crowded neighbourhood, more than are compared pair by pair
        one = pick.choice(tuple(prints)) if pick.random() < 0.5 else base
        prints.add(one ^ sum(1 << b for b in pick.sample(range(20), pick.randint(1, 7))))
    ordered = sorted(prints)
    links = list(close_links(np.array(ordered, np.uint64), np.arange(64), 3))

    def roots(pairs):
        root = list(range(len(ordered)))

        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in pairs:
            low, high = sorted((find(a), find(b)))
            root[high] = low
        return [find(x) for x in range(len(ordered))]

    every = [(a, b) for a in range(len(ordered)) for b in range(a) if (ordered[a] ^ ordered[b]).bit_count() <= 3]
    assert all((ordered[a] ^ ordered[b]).bit_count() <= 3 for a, b in links)
    assert roots(links) == roots(every)
    table = spark.createDataFrame([(n, p - (1 << 64) if p >> 63 else p) for n, p in enumerate(ordered)], "id long, fp long")
    shuffled = [tuple(r) for r in fingerprint_links(table, group_rows=200).collect()]
    assert roots(shuffled) == roots(every)


def test_repeated_and_null_ids_lose_no_text(spark):
    other, third = prose(101, 40), prose(102, 40)
    rows = [(1, prose(100, 40)), (5, prose(100, 40)), (5, other), (None, other), (None, third)]
    for given in (rows, rows * 3):  # of repeated rows one stays
        docs = spark.createDataFrame(given, "doc_id long, text string")
        for kept in (drop_duplicates(docs), drop_near_duplicates(docs)):
            assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[4]], key=str)


def test_fingerprint_of_few_words():
    assert fingerprint(b"Two\twords", 3) == fingerprint(b"two words", 3) != 0
    assert fingerprint(b" \n", 3) == 0
