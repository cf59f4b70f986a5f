"""Centroid clustering of integer vectors with a progressive Walsh-Hadamard search.

Vectors and centroids are turned into integers and transformed exactly. The transform
multiplies every squared distance by the number of components and gathers what sets
vectors apart in few coefficients, from coarse to fine. The search adds up squared
coefficient differences in that order. One centroid, the nearest by the coarsest
coefficients, is measured in full; others are given up as soon as their part of the sum
is greater. The rest finish all coefficients, so the result is the exact nearest centroid,
and of equally near ones the first.

Every pass reads the source anew and sends one row of exact sums per task and cluster
over the network. Rows whose vector is null, has another length or holds a null or
non-finite component are left out. Rows that repeat an id count as vectors of their own;
equal vectors share a cluster. With fewer vectors than clusters, each starts a cluster.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Coefficients after which the search gives up centroids.
STEPS = (8, 16, 32)
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Clusters:
    """Final centroids in order, and for each the rows and the squared distances of its cluster."""

    centroids: np.ndarray
    rows: list[int]
    inertia: list[int]


def integer_vectors(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``size`` finite components, and those rows as ``floor(scale * x)``."""
    usable = np.asarray(pc.fill_null(pc.list_value_length(column), -1)) == size
    values = column.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = values.reshape(-1, size)
    finite = np.isfinite(values).all(1)
    usable[np.flatnonzero(usable)[~finite]] = False
    scaled = np.floor(values[finite] * scale)
    if scaled.size and np.abs(scaled).max() * size > 1 << 29:
        raise OverflowError("components are too large for exact squared distances")
    return usable, scaled.astype(np.int64)


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """The exact transform of each row, its coefficients ordered by their number of sign changes."""
    def transform(rows: np.ndarray) -> np.ndarray:
        width = 1
        while width < rows.shape[1]:
            pairs = rows.reshape(len(rows), -1, 2, width)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows.shape)
            width *= 2
        return rows

    waves = transform(np.eye(vectors.shape[1], dtype=np.int64))
    return transform(vectors)[:, np.argsort((np.diff(waves) != 0).sum(1))]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed vector the nearest transformed centroid and its squared distance."""
    size = vectors.shape[1]
    steps = [*(s for s in STEPS if s < size), size]
    coarse = np.square(vectors[:, None, :steps[0]] - centroids[:, :steps[0]]).sum(2)
    bound = np.square(vectors - centroids[coarse.argmin(1)]).sum(1)
    row, candidate = np.nonzero(coarse <= bound[:, None])
    total = coarse[row, candidate]
    for begin, end in zip(steps, steps[1:], strict=False):
        total += np.square(vectors[row, begin:end] - centroids[candidate, begin:end]).sum(1)
        left = total <= bound[row]
        row, candidate, total = row[left], candidate[left], total[left]
    order = np.lexsort((candidate, total, row))
    best = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return candidate[best], total[best] // size


def _searched(vectors: DataFrame, column: str, centroids: np.ndarray, scale: int,
              result: Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch],
              schema: T.StructType | str) -> DataFrame:
    """Search the nearest centroid of all usable rows; ``result`` turns rows, vectors, clusters
    and distances into what a task returns."""
    targets = walsh_hadamard(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)
                usable, values = integer_vectors(rows.column(column), centroids.shape[1], scale)
                if len(values):
                    yield result(rows.filter(pa.array(usable)), values, *nearest(walsh_hadamard(values), targets))

    return vectors.mapInArrow(run, schema)


def _cluster_sums(vectors: DataFrame, column: str, centroids: np.ndarray, scale: int) -> list:
    """For each cluster that has rows: its number, rows, summed distances and summed components."""
    sums = [f"s{k}" for k in range(centroids.shape[1])]
    names = ["cluster", "rows", "inertia", *sums]

    def total(_, values: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
        used, place = np.unique(cluster, return_inverse=True)
        table = np.zeros((len(used), len(names) - 1), np.int64)
        np.add.at(table, place, np.column_stack([np.ones_like(distance), distance, values]))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (used, *table.T)], names=names)

    found = _searched(vectors.select(column), column, centroids, scale, total, ", ".join(f"{n} long" for n in names))
    return found.groupBy("cluster").agg(*[F.sum(n).alias(n) for n in names[1:]]).collect()


def first_centroids(vectors: DataFrame, key: str, column: str, clusters: int, size: int, scale: int, seed: int) -> np.ndarray:
    """The usable vectors whose seeded key has the lowest SHA-256, in its order."""
    component = F.col(column)
    usable = vectors.where((F.size(component) == size) & F.forall(component, lambda x: (
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))) & F.col(key).isNotNull())
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    rows = usable.select(drawn.alias("drawn"), component.alias("vector")).orderBy("drawn", "vector").limit(clusters).collect()
    return np.floor(np.array([r.vector for r in rows], np.float64).reshape(-1, size) * scale).astype(np.int64)


def fit_clusters(vectors: DataFrame, key: str, column: str, *, clusters: int = 16, rounds: int = 3,
                 size: int = 64, scale: int = 64, seed: int = 1) -> Clusters:
    """Move the centroids to the floored mean of their vectors ``rounds`` times; empty ones stay.

    ``size`` is the number of components, a power of two. Only sums of whole clusters
    reach the driver.
    """
    centroids = first_centroids(vectors, key, column, clusters, size, scale, seed)
    if not len(centroids):
        return Clusters(centroids, [], [])
    for _ in range(rounds):
        for found in _cluster_sums(vectors, column, centroids, scale):
            centroids[found.cluster] = [total // found.rows for total in found[3:]]
    last = {found.cluster: found for found in _cluster_sums(vectors, column, centroids, scale)}
    return Clusters(centroids, *([last[k][part] if k in last else 0 for k in range(len(centroids))]
                                 for part in ("rows", "inertia")))


def assign_clusters(vectors: DataFrame, column: str, found: Clusters, scale: int = 64) -> DataFrame:
    """The usable rows with ``cluster`` and ``distance``, the squared distance to its centroid.

    Input columns with these names are replaced.
    """
    source = vectors.drop("cluster", "distance")
    schema = T.StructType([*source.schema, T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    if not len(found.centroids):
        return vectors.sparkSession.createDataFrame([], schema)

    def beside(rows: pa.RecordBatch, _, cluster: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=schema.names)

    return _searched(source, column, found.centroids, scale, beside, schema)
