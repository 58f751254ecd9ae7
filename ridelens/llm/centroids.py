"""Clusters of vectors around centroids, with exact integer distances.

Components become whole numbers, so that distances, means and ties come out the
same on any cluster. Each vector's distances to a few fixed pivots are worked out
and stored once. In every round the distances between centroids and pivots are
known too, and by the triangle inequality a centroid is at least as far from a
vector as their distances to any one pivot differ. Only centroids that this bound
can't rule out get an exact distance.

A round sends one row of sums per task and centroid over the network; the driver
only sees the centroids. Vectors that are null, have another number of components,
or hold a null or non-finite one are left out; other columns play no part. Rows
with the same id are judged each, equal vectors alike. With fewer vectors than
clusters every vector starts one, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.tables import written

#: Steps of a component between 0 and 1.
SCALE = 256
#: Components beyond this are cut to it, so that every squared distance fits in 64 bits.
LARGEST = 1 << 27
#: Fixed points whose distances to each vector are stored.
PIVOTS = 12
#: Vectors compared at once; bounds the memory of a Python worker.
COMPARED_AT_ONCE = 1_024
#: Distances are whole numbers below their root; this covers the rounding of the roots.
SLACK = 1e-3


def whole_vectors(column: pa.Array, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have usable vectors, and these as whole numbers, one row each."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), components), False).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(column.filter(pa.array(fits))).cast(pa.float64())
    values = values.to_numpy(zero_copy_only=False).reshape(-1, components)
    finite = np.isfinite(values).all(axis=1)
    values = np.clip(np.floor(values[finite] * SCALE), -LARGEST, LARGEST)
    return np.flatnonzero(fits)[finite], values.astype(np.int32)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``a`` to the same row of ``b``."""
    apart = a.astype(np.int64) - b
    return np.einsum("ij,ij->i", apart, apart)


def distances_to(points: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Distance of each vector to each of a few points, rounded as a double."""
    return np.sqrt(np.stack([squared_distances(vectors, point[None]) for point in points], axis=1).astype(np.float64))


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smallest on a tie, and the squared distance."""
    from_pivots = distances_to(pivots, centroids)
    least = np.zeros((len(vectors), len(centroids)))
    for pivot in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, pivot, None] - from_pivots[None, :, pivot]), out=least)
    reached = np.sqrt(squared_distances(vectors, centroids[least.argmin(axis=1)]).astype(np.float64))
    vector, centroid = np.nonzero(least <= reached[:, None] + SLACK)
    exact = np.full(least.shape, np.iinfo(np.int64).max)
    exact[vector, centroid] = squared_distances(vectors[vector], centroids[centroid])
    number = exact.argmin(axis=1)
    return number, exact[np.arange(len(vectors)), number]


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the points, each as far as possible from those before it."""
    chosen = points[:1]
    while 0 < len(chosen) < min(count, len(points)):
        gaps = distances_to(chosen, points).min(axis=1)
        chosen = np.concatenate([chosen, points[gaps.argmax()][None]])
    return chosen


def _whole(vectors: DataFrame, key: str, column: str, components: int, pivots: np.ndarray) -> DataFrame:
    """(id, vector, to_pivots) of each usable vector, both packed as bytes."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = whole_vectors(batch.column("vector"), components)
            if not len(rows):
                continue
            distances = distances_to(pivots, values) if len(pivots) else np.zeros((len(rows), 0))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(rows)), pa.array([x.tobytes() for x in values], pa.binary()),
                pa.array([x.tobytes() for x in distances], pa.binary())], ["id", "vector", "to_pivots"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(F.col(key).alias("id"), F.col(column).alias("vector")) \
        .mapInArrow(convert, f"id {kind}, vector binary, to_pivots binary")


def _packed(column: pa.Array, kind: type) -> np.ndarray:
    """The rows of a packed column as one table of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    """(rows, vectors, numbers, distances) for parts of a batch of stored vectors."""
    for start in range(0, batch.num_rows, COMPARED_AT_ONCE):
        part = batch.slice(start, COMPARED_AT_ONCE)
        vectors = _packed(part.column("vector"), np.int32)
        yield part, vectors, *nearest(vectors, _packed(part.column("to_pivots"), np.float64), centroids, pivots)


def moved_centroids(stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of the vectors nearest to it, rounded down; one without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            for _, vectors, number, _ in _assigned(batch, centroids, pivots):
                order = np.argsort(number, kind="stable")
                found, first = np.unique(number[order], return_index=True)
                sums[found, 1:] += np.add.reduceat(vectors[order], first, axis=0, dtype=np.int64)
                sums[:, 0] += np.bincount(number, minlength=len(centroids))
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(sums[used].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "sums"])

    totals = stored.mapInArrow(add_up, "cluster int, sums array<long>") \
        .select("cluster", F.posexplode("sums").alias("place", "part")) \
        .groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    totals = {(row["cluster"], row["place"]): int(row["total"]) for row in totals}
    moved = centroids.copy()
    for cluster, place in totals:
        if place:
            moved[cluster, place - 1] = totals[cluster, place] // totals[cluster, 0]
    return moved


def centroid_clusters(vectors: DataFrame, clusters: int, rounds: int, seed: int = 0, key: str = "vec_id",
                      column: str = "embedding", components: int = 64) -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid) per usable vector.

    The first centroids are the vectors whose SHA-256 of ``<seed>:<key>`` is
    smallest. ``distance`` is the squared one, ``cluster_inertia`` its sum over the
    cluster and ``inertia`` that over all; a sum that 64 bits can't hold is null.
    """
    none = np.zeros((0, components), np.int32)
    first = _whole(vectors, key, column, components, none) \
        .orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "vector") \
        .limit(clusters).collect()
    centroids = np.array([np.frombuffer(row["vector"], np.int32) for row in first], np.int32).reshape(-1, components)
    pivots = spread_out(centroids, PIVOTS)
    stored = written(_whole(vectors, key, column, components, pivots), "pivot-distances")
    for _ in range(rounds):
        centroids = moved_centroids(stored, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, number, distance in _assigned(batch, centroids, pivots):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(number.astype(np.int32)), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    kind = vectors.schema[key].dataType.simpleString()
    assigned = written(stored.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()
    total = sum(int(row["sum"]) for row in sums)
    figures = [(row["cluster"], *(x if x < 1 << 63 else None for x in (int(row["sum"]), total)),
                centroids[row["cluster"]].tolist()) for row in sums]
    figures = vectors.sparkSession.createDataFrame(
        figures, "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    # One row per cluster, so that it fits every task whatever the number of vectors.
    return assigned.join(F.broadcast(figures), "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
