"""Group vectors around centroids, skipping most distances by Ptolemy's inequality.

For any four points, the product of the diagonals of their quadrilateral is at
most the sum of the products of opposite sides. With two fixed pivots p and s, a
vector v and a centroid c are therefore at least

    |d(v, p) * d(c, s) - d(v, s) * d(c, p)| / d(p, s)

apart. The distances between vectors and pivots never change and are stored with
the vectors, so in every round the bound costs a few multiplications for each
pair. It is rounded down; only centroids whose bound does not exceed the nearest
distance found so far are compared with the vector itself, in whole numbers.

Components are whole numbers (``floor(scale * x)``) and so are all sums,
distances and centroids: results do not depend on how Spark deals out the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pivots, and how many of their pairs give bounds.
PIVOTS, PAIRS = 6, 8
ROWS = 8192  # vectors handled at once
# Components beyond this have squared distances that pass 64 bits.
LARGEST = 1 << 27
ROUNDING = 1e-12  # more than the relative error of a product of two square roots


def whole_vectors(vectors: DataFrame, size: int, scale: int, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: components as whole numbers.

    Vectors of another size, and those with a null, non-finite or unrepresentable component (see ``LARGEST``), are left out.
    """
    value = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    rows = vectors.where((F.size(column) == size) & F.coalesce(usable, F.lit(False)))
    return rows.select("vec_id", value.cast("array<int>").alias("vector"))


def first_centroids(vectors: DataFrame, count: int, order: Column) -> np.ndarray:
    """The ``count`` vectors that come first in ``order``, ties by the vector."""
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(count).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance between the rows of ``a`` and ``b``."""
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def choose_pivots(points: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` distinct points far from each other: each next one is farthest from those chosen."""
    chosen = [0]
    gap = squared(points, points[0])
    while len(chosen) < PIVOTS and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, squared(points, points[chosen[-1]]))
    return points[chosen]


def pivot_pairs(pivots: np.ndarray) -> list[tuple[int, int, float]]:
    """The pairs of pivots that lie farthest apart, with their distance rounded up."""
    pairs = [(i, j, float(np.sqrt(squared(pivots[i], pivots[j]))) * (1 + ROUNDING)) for i, j in combinations(range(len(pivots)), 2)]
    return sorted(pairs, key=lambda p: -p[2])[:PAIRS]


def lower_bounds(to_vectors: np.ndarray, to_centroids: np.ndarray, pairs: list[tuple[int, int, float]]) -> np.ndarray:
    """Squared distances that every vector and centroid have at least, from their distances to the pivots."""
    bound = np.zeros((len(to_vectors), len(to_centroids)))
    for i, j, apart in pairs:
        one = to_vectors[:, i, None] * to_centroids[None, :, j]
        other = to_vectors[:, j, None] * to_centroids[None, :, i]
        np.maximum(bound, (np.abs(one - other) - ROUNDING * (one + other)) / apart, out=bound)
    return (bound * (1 - ROUNDING)) ** 2 * (1 - ROUNDING)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of every vector (of equally near ones the first), its squared distance, and the distances computed."""
    to_centroids = np.sqrt(squared(centroids[:, None], pivots[None]).astype(np.float64))
    bound = lower_bounds(to_pivots, to_centroids, pivot_pairs(pivots))
    rows = np.arange(len(vectors))
    cluster = bound.argmin(axis=1)
    distance = squared(vectors, centroids[cluster])
    open_ = bound <= distance[:, None]
    open_[rows, cluster] = False
    computed = len(vectors)
    for c in range(len(centroids)):
        # Bounds are checked again, as an earlier centroid may have been nearer.
        at = np.flatnonzero(open_[:, c] & (bound[:, c] <= distance))
        found = squared(vectors[at], centroids[c])
        better = (found < distance[at]) | ((found == distance[at]) & (c < cluster[at]))
        cluster[at[better]], distance[at[better]] = c, found[better]
        computed += len(at)
    return cluster, distance, computed


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray | None]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)
            known = part.column("to_pivots").flatten().to_numpy().reshape(len(vectors), -1) if "to_pivots" in part.schema.names else None
            yield part, vectors, known


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, folder: str, rounds: int = 5) -> tuple[DataFrame, np.ndarray]:
    """Move ``centroids`` to the middle of their vectors ``rounds`` times, then assign every vector.

    ``vectors`` has ``vec_id`` and ``vector`` (see ``whole_vectors``), all as long as
    the centroids. A centroid becomes the componentwise floor of its vectors' mean; one
    without vectors stays. ``folder`` is a new shared folder. Repeated rows
    count as often as they come, and rows without an id like any other. Returns
    vec_id, cluster (number of the centroid) and distance (squared), and the
    final centroids. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    if not len(centroids):
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), centroids
    size = centroids.shape[1]
    pivots = choose_pivots(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found, _ in _blocks(batches, size):
            apart = np.sqrt(squared(found[:, None], pivots[None]).astype(np.float64))
            ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(pivots))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, apart.ravel())], ["vec_id", "vector", "to_pivots"])

    schema = "vec_id bigint, vector array<int>, to_pivots array<double>"
    vectors.select("vec_id", "vector").mapInArrow(measure, schema).write.parquet(f"{folder}/vectors")
    stored = spark.read.schema(schema).parquet(f"{folder}/vectors")

    for _ in range(rounds):

        def total(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for _, found, known in _blocks(batches, size):
                cluster = nearest(found, known, centroids, pivots)[0]
                np.add.at(sums, cluster, found)
                counts += np.bincount(cluster, minlength=len(centroids))
            columns = [pa.array(np.arange(len(centroids), dtype=np.int32)), pa.array(counts), *(pa.array(x) for x in sums.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", *(f"s{i}" for i in range(size))])

        columns = ["n", *(f"s{i}" for i in range(size))]
        parts = stored.select("vector", "to_pivots").mapInArrow(total, "cluster int, " + ", ".join(f"{c} bigint" for c in columns))
        moved = centroids.copy()
        # One row per centroid comes back, whatever the number of vectors.
        for row in parts.groupBy("cluster").agg(*(F.sum(c).alias(c) for c in columns)).collect():
            if row.n:
                moved[row.cluster] = np.array(row[2:], np.int64) // row.n
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found, known in _blocks(batches, size):
            cluster, distance, _ = nearest(found, known, centroids, pivots)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    schema = "vec_id bigint, cluster int, distance bigint"
    stored.mapInArrow(assign, schema).write.parquet(f"{folder}/assigned")
    return spark.read.schema(schema).parquet(f"{folder}/assigned"), centroids


def digest(centroid: np.ndarray) -> str:
    """SHA-256 of a centroid's components, written as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
