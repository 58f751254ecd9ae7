"""Connected components of a graph that no single task has to hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.tables import written


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to size - 1 of a block, the smallest node that the links a-b reach."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            return root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it reaches.

    Each round takes the smallest label among a node and its neighbours, then
    the label of that label, so paths shorten by half or more. Rounds are
    written to the shared folder; only a count comes back to the driver.
    """
    links = links.where("a <> b")
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
                     "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        closer = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("via"))
        jumped = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        after = written(closer.join(jumped, "via").select("node", "before", F.least("via", "beyond").alias("component")),
                        "labels")
        labels = after.select("node", "component")
        if after.where("component <> before").isEmpty():
            return labels
