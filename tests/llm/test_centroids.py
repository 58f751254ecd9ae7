"""Centroid clustering against a plain version that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from ridelens.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, id long"


def plain_clusters(rows: list[tuple[int | None, list]], clusters: int, rounds: int, seed: int) -> list[tuple]:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of each usable vector."""
    usable = [(i, tuple(math.floor(256 * x) for x in v)) for i, v in rows
              if v is not None and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    hashed = sorted((i is None, hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in usable)
    points = [list(v) for _, _, v in hashed[:clusters]]

    def assign() -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(points)) for _, v in usable]

    for _ in range(rounds):
        nearest = assign()
        for n in range(len(points)):
            own = [v for (_, v), (_, k) in zip(usable, nearest) if k == n]
            if own:
                points[n] = [sum(part) // len(own) for part in zip(*own)]
    nearest = assign()
    return [(i, n, d, sum(e for e, k in nearest if k == n), sum(e for e, _ in nearest), points[n])
            for (i, _), (d, n) in zip(usable, nearest)]


def found(spark, rows, clusters=5, rounds=3, seed=2):
    table = spark.createDataFrame([(i, v, None, "x", 1) for i, v in rows], SCHEMA).repartition(3)
    result = centroids.centroid_clusters(table, clusters, rounds, seed, components=3)
    return [tuple(row) for row in result.collect()]


def in_order(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row))


def test_equals_plain_clustering_with_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(i % 4, 0.4, 3).astype(np.float32).tolist()) for i in range(300)]
    rows += [(7, rows[7][1]), (8, [0.5, 0.5, 0.5]), (None, [1.0, 2.0, 3.0]), (301, None), (302, []), (303, [1.0, 2.0]),
             (304, [1.0, None, 2.0]), (305, [math.nan, 0.0, 0.0]), (306, [math.inf, 0.0, 0.0]), (307, [0.0, -0.0, 0.0])]
    assert in_order(found(spark, rows)) == in_order(plain_clusters(rows, 5, 3, 2))


def test_ties_take_the_smaller_number(spark):
    rows = [(i, [float(i % 2), 0.0, 0.0]) for i in range(40)]
    assert in_order(found(spark, rows, clusters=12)) == in_order(plain_clusters(rows, 12, 3, 2))


def test_fewer_vectors_than_clusters_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0])]
    assert in_order(found(spark, rows)) == in_order(plain_clusters(rows, 5, 3, 2))
    assert found(spark, []) == []
    assert found(spark, [(1, None)]) == []


def test_huge_components_are_cut(spark):
    ((_, cluster, distance, *_),) = found(spark, [(1, [3e38, -3e38, 0.0])])
    assert (cluster, distance) == (0, 0)
