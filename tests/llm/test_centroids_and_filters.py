"""Centroid clusters and filter interactions against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from govlens.llm import centroids, filter_audit, queries


def _clusters(vectors: dict[int, list[float]], count=16, rounds=3):
    """Each id's cluster and distance, and the centroids, by measuring all distances."""
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in vectors.items()}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centers = [whole[i] for i in order[:count]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centers))
                for i, v in whole.items()}

    for _ in range(rounds):
        members = [[whole[i] for i, (_, k) in assign().items() if k == n] for n in range(len(centers))]
        centers = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centers, strict=True)]
    return assign(), centers


@pytest.fixture(scope="module")
def embeddings(spark, tmp_path_factory):
    """Invented vectors: copies, ties on few levels, and rows that cannot be used."""
    pick = np.random.default_rng(3)
    good = {n: (pick.integers(-3, 4, 64) / pick.choice([1, 64, 100])).tolist() for n in range(300)}
    good |= {n: good[n - 300] for n in range(300, 340)}
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [1.0] * 65), (904, [None] + [1.0] * 63),
           (905, [float("nan")] + [1.0] * 63), (906, [float("inf")] + [1.0] * 63)]
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame([*good.items(), *odd], "vec_id long, embedding array<float>").repartition(3).write.parquet(
        f"{folder}/embeddings.parquet")
    return {n: np.float32(v).tolist() for n, v in good.items()}, folder


def test_clusters_equal_plain_search(spark, embeddings):
    vectors, folder = embeddings
    expected, centers = _clusters(vectors)
    rows = {r.vec_id: r for r in queries.embedding_clusters(spark, folder).collect()}
    assert {i: (r.distance, r.cluster) for i, r in rows.items()} == expected
    inertia = Counter()
    for distance, cluster in expected.values():
        inertia[cluster] += distance
    for r in rows.values():
        text = ",".join(map(str, centers[r.cluster]))
        assert (r.cluster_inertia, r.inertia, r.centroid_sha256) == (
            inertia[r.cluster], inertia.total(), hashlib.sha256(text.encode()).hexdigest())


def test_search_gives_ties_to_the_first_centroid():
    pick = np.random.default_rng(5)
    vectors, centers = pick.integers(-1, 2, (500, 16)), pick.integers(-1, 2, (30, 16))
    distances = np.square(vectors[:, None] - centers).sum(2)
    cluster, distance = centroids.nearest(centroids.walsh_hadamard(vectors), centroids.walsh_hadamard(centers))
    assert (cluster == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64, 7), (2, [1.0] * 64, 8), (None, [1.0] * 64, 9)], "vec_id long, v array<double>, Cluster int")
    found = centroids.fit_clusters(table, "vec_id", "v")
    assert len(found.centroids) == 2 and sorted(found.rows) == [1, 2] and found.inertia == [0, 0]
    assert centroids.assign_clusters(table, "v", found).columns == ["vec_id", "v", "cluster", "distance"]
    none = centroids.fit_clusters(table.where("false"), "vec_id", "v")
    assert centroids.assign_clusters(table, "v", none).count() == 0


def test_positional_counts():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1001, np.uint32)
    for n in (0, 1, 2, 3, 10, 1001):
        assert filter_audit.positional_counts(words[:n]).tolist() == [int((words[:n] >> b & 1).sum()) for b in range(32)]


def test_filter_orders_equal_applying_the_filters(spark, docs, texts, tmp_path):
    plain = "w%d " * 150 % tuple(range(150))
    more = {100: plain, 101: plain, 102: plain.upper(), 103: plain + "|", 104: plain + "|", 105: "same " * 120}
    rows = [(i, t, "xx" if i % 3 else None if i % 2 else "") for i, t in (texts | more).items()]
    marks = [(i, int(i % 2 == 0), int(i % 5 == 0)) for i, _, _ in rows if i % 7] + [(1, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    quality, toxic = ({i for i, *m in marks if m[k] == 1} for k in (0, 1))
    failed = {}
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": any((t or "") == text and j < i for j, t, _ in rows)}
        failed[i] = {letter for letter, fail in fails.items() if fail}
    expected = {}
    for part in ("xx", ""):
        members = [i for i, _, lang in rows if (lang or "") == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if letter in failed[i]]
                left = [i for i in left if letter not in failed[i]]
                total[letter] += len(gone)
                failing = [i for i in members if letter in failed[i]]
                expected[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(failed[i] == {letter} for i in members),
                    len(quality & set(gone)), len(toxic & set(gone)), letter]
        for key, values in expected.items():
            if key[0] == part:
                values[-1] = total[values[-1]]
    found = queries.filter_interactions(spark, str(tmp_path))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: list(r)[3:] for r in found.collect()} == expected
    nothing = filter_audit.document_words(docs.where("false"), spark.createDataFrame(marks, "doc_id long, quality int, toxic int"))
    assert filter_audit.filter_orders(filter_audit.subset_survivors(nothing)).count() == 0
