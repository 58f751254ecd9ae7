"""Near-duplicate vectors, searched in an inverted multi-index.

Vectors are cut into halves, and each half has its own codebook. A pair of
codewords is a cell of their product grid, so few codewords make many cells. A
search walks through the cells from the nearest on, along both sorted lists of
codewords at once, and stops where it has met the target share of true
neighbours. Every vector met is then verified by its exact cosine.

The codebooks and the stopping distance are fitted on a bounded sample; all
vectors are indexed and searched. For the distance, sample vectors are moved in
random directions until their cosine is the least that counts.

Only vectors with the same label and length are compared. Vectors that are null,
empty, all zero or hold null or non-finite numbers link with nothing, nor do
those without a label. Equal vectors are searched once but all counted.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.components import connected_components, local_roots
from ridelens.llm.tables import written

#: Vectors on which the codebooks are fitted, at most.
SAMPLE = 20_000
#: Vectors in a cell of the grid, about.
CELL_ROWS = 64
#: Share of the neighbours at the least similarity that a search has to meet.
TARGET_RECALL = 0.99
#: Vectors of one grid row that a task compares at once; larger rows are split.
BLOCK_ROWS = 4_096


def squared_distances(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    return np.maximum(0, (points ** 2).sum(1)[:, None] - 2 * points @ codewords.T + (codewords ** 2).sum(1))


def fit_codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Codewords by k-means; one that loses all its points stays where it is."""
    codewords = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(points, codewords).argmin(1)
        count = np.bincount(nearest, minlength=len(codewords))
        total = np.zeros_like(codewords)
        np.add.at(total, nearest, points)
        codewords = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], codewords)
    return codewords


def unit_vectors(values: list | np.ndarray, size: int) -> np.ndarray:
    """Vectors of length one as the rows of a matrix, filled up with zeros to ``size`` columns."""
    matrix = np.zeros((len(values), size))
    for row, value in zip(matrix, values):
        row[:len(value)] = value
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=1e-300)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class MultiIndex:
    """Two codebooks and the distance at which a search stops."""

    def __init__(self, sample: np.ndarray, codewords: int, least_cosine: float, target_recall: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.half = sample.shape[1] // 2
        self.codebooks = [fit_codebook(x, codewords, rng) for x in self.halves(sample)]
        moved = rng.standard_normal(sample.shape)
        moved -= (moved * sample).sum(1)[:, None] * sample
        moved /= np.maximum(np.linalg.norm(moved, axis=1, keepdims=True), 1e-300)
        moved = least_cosine * sample + np.sqrt(1 - least_cosine ** 2) * moved
        there, extra = self.cells(moved), self.extra(sample)
        rows = np.arange(len(sample))
        self.stop = float(np.quantile(extra[0][rows, there[0]] + extra[1][rows, there[1]], target_recall))

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.half], vectors[:, self.half:]

    def cells(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The nearest codeword of each half."""
        return [squared_distances(x, book).argmin(1) for x, book in zip(self.halves(vectors), self.codebooks)]

    def extra(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Per half, how much farther each codeword is than the nearest one."""
        distances = [squared_distances(x, book) for x, book in zip(self.halves(vectors), self.codebooks)]
        return [x - x.min(1, keepdims=True) for x in distances]

    def visited(self, first: np.ndarray, second: np.ndarray) -> dict[int, list[int]]:
        """The cells of one search by first codeword, met in the order of their distance."""
        order_a, order_b = np.argsort(first), np.argsort(second)
        a, b = first[order_a].tolist(), second[order_b].tolist()
        names_a, names_b = order_a.tolist(), order_b.tolist()
        ahead, found = [(a[0] + b[0], 0, 0)], {}
        while ahead:
            distance, i, j = heapq.heappop(ahead)
            if distance > self.stop:
                break
            found.setdefault(names_a[i], []).append(names_b[j])
            if j + 1 < len(b):
                heapq.heappush(ahead, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(ahead, (a[i + 1] + b[0], i + 1, 0))
        return found


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """(node, copies, kind, vector) for each usable vector of a label; node is its smallest id."""
    values = F.col("vector")
    usable = vectors.where("kind.label is not null and vector is not null").where(
        ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(values, lambda x: x != 0))
    return usable.groupBy("kind", "vector").agg(F.coalesce(F.min("id"), F.xxhash64("vector")).alias("node"),
                                                F.count("*").alias("copies"))


def links_in_block(node: np.ndarray, copies: np.ndarray, vectors: np.ndarray, cell: np.ndarray, member: np.ndarray,
                   visits: list, least_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, links, linked node) of the searches in one block: how many vectors each
    finds among the members, and a link that keeps their groups joined."""
    at, inside = np.flatnonzero(~member), np.flatnonzero(member)
    links, root = np.zeros(len(at), np.int64), np.arange(len(node))
    wanted = np.zeros((len(at), int(cell.max()) + 1), bool)
    for row, cells in zip(wanted, visits):
        cells = np.asarray(cells)
        row[cells[cells < len(row)]] = True
    for start in range(0, len(at), 1024):
        rows = at[start:start + 1024]
        near = (vectors[rows] @ vectors[inside].T >= least_cosine) & wanted[start:start + 1024][:, cell[inside]]
        near &= node[rows][:, None] != node[inside]
        links[start:start + 1024] = near @ copies[inside]
        who, found = np.nonzero(near)
        root = local_roots(len(root), np.concatenate([np.arange(len(root)), rows[who]]),
                           np.concatenate([root, inside[found]]))
    # A member can be the root of others without a search of its own here.
    joined = np.flatnonzero(root != np.arange(len(root)))
    return (np.concatenate([node[at], node[joined]]), np.concatenate([links, np.zeros(len(joined), np.int64)]),
            np.concatenate([node[at], node[root[joined]]]))


def near_vectors(nodes: DataFrame, least_cosine: float, target_recall: float) -> DataFrame:
    """(a, links, b): partial counts of links for a, and links a-b that connect all near vectors."""
    total, width = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(2, width or 0)
    if not total:
        return nodes.selectExpr("node as a", "copies as links", "node as b")
    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toPandas()["vector"]
    index = MultiIndex(unit_vectors(sample.tolist(), width), max(2, round((total / CELL_ROWS) ** 0.5)),
                       least_cosine, target_recall)
    shared = nodes.sparkSession.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each vector as a member of its grid row, and one for each grid row that its search visits."""
        index = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                vectors = unit_vectors(part.column("vector").to_pylist(), width)
                first, second = index.cells(vectors)
                visits = [index.visited(a, b) for a, b in zip(*index.extra(vectors))]
                rows = np.append(np.arange(len(first)), np.repeat(np.arange(len(first)), [len(x) for x in visits]))
                lists = [None] * len(first) + [cells for found in visits for cells in found.values()]
                grid_row = np.append(first, [row for found in visits for row in found]).astype(np.int32)
                taken = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(grid_row), pa.array(second[rows].astype(np.int32)),
                     pa.array(lists, pa.list_(pa.int32()))], [*taken.schema.names, "grid_row", "cell", "visits"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema.fields)
    placed = written(nodes.mapInArrow(place, f"{kinds}, grid_row int, cell int, visits array<int>"), "grid")
    # Rows of the grid with many members are split into squares, so no task holds a large group.
    sizes = placed.where("visits is null").groupBy("kind", "grid_row") \
        .agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("cuts"))
    own, others = F.pmod(F.xxhash64("node"), "cuts").cast("int"), F.sequence(F.lit(0), F.col("cuts") - 1)
    blocks = placed.join(sizes, ["kind", "grid_row"]).withColumn("own", own).withColumn("other", F.explode(others)) \
        .withColumn("block", F.when(F.col("visits").isNull(), F.struct(F.col("own").alias("m"), F.col("other").alias("v")))
                    .otherwise(F.struct(F.col("other").alias("m"), F.col("own").alias("v"))))

    def compare(rows: pa.Table) -> pa.Table:
        member = rows.column("visits").is_null().to_numpy()
        if member.all():
            found = np.zeros((3, 0), np.int64)
        else:
            visits = rows.column("visits").filter(pa.array(~member)).to_pylist()
            found = links_in_block(*(rows.column(c).to_numpy() for c in ("node", "copies")),
                                   unit_vectors(rows.column("vector").to_pylist(), width),
                                   rows.column("cell").to_numpy(), member, visits, least_cosine)
        return pa.table([pa.array(x, pa.int64()) for x in found], ["a", "links", "b"])

    return blocks.select("kind", "grid_row", "block", "node", "copies", "vector", "cell", "visits") \
        .groupBy("kind", "grid_row", "block").applyInArrow(compare, "a long, links long, b long")


def linked_vectors(vectors: DataFrame, least_cosine: float = 0.93, target_recall: float = TARGET_RECALL,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, n_links, component_id, kept) per row.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest key that links reach, and ``kept`` marks the rows that have it.
    """
    rows = vectors.select(vectors[key].cast("long").alias("id"), F.struct(
        vectors[label].cast("string").alias("label"), F.size(vectors[vector]).alias("size")).alias("kind"),
        vectors[vector].cast("array<double>").alias("vector"))
    nodes = written(distinct_vectors(rows), "vectors")
    found = written(near_vectors(nodes, least_cosine, target_recall), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b"))
    by_node = nodes.join(counts, "node", "left").join(components, "node", "left").select(
        F.col("kind").alias("of"), F.col("vector").alias("value"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(by_node, (rows["kind"] == by_node["of"]) & (rows["vector"] == by_node["value"]), "left") \
        .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
