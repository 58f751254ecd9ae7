"""Near duplicates by SimHash, searched in an index ordered by Gray code.

A fingerprint has a bit set where more than half of a text's hashed word
shingles have it. Distinct fingerprints are sorted by their rank in the Gray
code, where neighbours share most bits. Every run of the order becomes a node
that keeps the bits all its members share; a node inside another one keeps only
the bits that are new. A search adds up the differences on its way down and
leaves a whole node as soon as they exceed the distance.

With up to d differing bits, at least one of d + 1 blocks of bits is equal. So each
fingerprint goes to d + 1 groups, one for each block and its value there, and only
members of a group are compared, in the Gray order. Groups that are too large for
one task are cut further, by blocks of the bits that are still open.

Null, empty and blank texts have fingerprint zero, which links like any other.
Copies of a text share one fingerprint and so are searched once. Rows with the
same doc_id are each kept. A component without any doc_id has a null one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.components import connected_components, local_roots
from ridelens.llm.tables import group_starts, spans_of, text_key, whole_groups, written

#: Seed of the shingle hash.
SEED = 42
#: Fingerprints in a group that is searched as one.
GROUP_SIZE = 65_536
#: How often a group is cut further; then so few bits are open that it can't be large.
CUTS = 3
#: Members of the index nodes, from the top level down to single fingerprints.
NODE_SIZES = (1024, 64, 8, 1)
#: Fingerprints searched at once inside a task.
SEARCHED_AT_ONCE = 2_048
SHINGLES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64 bits as an unsigned number; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[start:start + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_key, bits) per row of ``docs``; bits is the fingerprint as a signed number."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column("text")),
                               np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(bits.view(np.int64))],
                ["doc_id", "text_key", "bits"])

    rows = docs.select("doc_id", text_key().alias("text_key"), "text")
    return rows.mapInArrow(compute, "doc_id long, text_key long, bits long")


def gray_rank(bits: str):
    """Position of a fingerprint in the Gray code, as a signed number that sorts like the unsigned one."""
    rank = F.col(bits)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return rank.bitwiseXOR(F.lit(-1 << 63))


def index_levels(members: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Per level the node size, the bits that are new in each node, and their pattern.

    ``members`` are in Gray order inside each group. Bits that all members of a
    node share with its parent stay with the parent.
    """
    levels, above, above_size = [], np.zeros(1, np.uint64), len(members) or 1
    for size in NODE_SIZES:
        starts = np.arange(0, len(members), size)
        pattern = np.bitwise_and.reduceat(members, starts)
        shared = ~(np.bitwise_or.reduceat(members, starts) ^ pattern)
        levels.append((size, shared & ~above[starts // above_size], pattern))
        above, above_size = shared, size
    return levels


def near_members(levels: list[tuple[int, np.ndarray, np.ndarray]], searched: np.ndarray, first: np.ndarray,
                 last: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (position in ``searched``, member) within the distance.

    Each fingerprint only meets the members from its ``first`` up to, not including, its ``last``.
    """
    top = levels[0][0]
    nodes = np.where(first < last, (last - 1) // top - first // top + 1, 0)
    who = np.repeat(np.arange(len(searched)), nodes)
    node, differences, size_above = spans_of(first // top, nodes), np.zeros(len(who), np.int64), 0
    for size, new_bits, ones in levels:
        if size_above:
            fan = size_above // size
            node = (node[:, None] * fan + np.arange(fan)).ravel()
            who, differences = np.repeat(who, fan), np.repeat(differences, fan)
        met = (node * size < last[who]) & ((node + 1) * size > first[who])
        who, node, differences = who[met], node[met], differences[met]
        differences = differences + np.bitwise_count((searched[who] ^ ones[node]) & new_bits[node])
        near = differences <= distance
        who, node, differences, size_above = who[near], node[near], differences[near], size
    return who, node


def links_in_groups(members: np.ndarray, group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all near pairs inside groups do, at most one for each member.

    ``group`` has the number of each member's group, in order.
    """
    levels, root = index_levels(members), np.arange(len(members))
    ends = np.searchsorted(group, group, "right")
    for start in range(0, len(members), SEARCHED_AT_ONCE):
        rows = np.arange(start, min(start + SEARCHED_AT_ONCE, len(members)))
        who, found = near_members(levels, members[rows], rows + 1, ends[rows], distance)
        root = local_roots(len(root), np.concatenate([np.arange(len(root)), who + start]), np.concatenate([root, found]))
    linked = root != np.arange(len(root))
    return members[linked], members[root[linked]]


def blocks(taken: int, count: int) -> list[int]:
    """Masks that each add to the bits ``taken`` one of ``count`` blocks of the other bits."""
    free = [bit for bit in range(64) if not taken >> bit & 1]
    edges = [len(free) * i // count for i in range(count + 1)]
    return [taken | sum(1 << bit for bit in free[a:b]) for a, b in zip(edges, edges[1:])]


def grouped(bits: DataFrame, distance: int) -> DataFrame:
    """(mask, shared, bits): the groups of each fingerprint, which has the bits ``shared`` under ``mask``.

    Two fingerprints within the distance have at least one group in common. Groups of one are left out.
    """
    def placed(rows: DataFrame, cuts: dict[int, list[int]]) -> DataFrame:
        def signed(mask: int) -> Column:
            return F.lit(mask - (mask >> 63 << 64)).cast("long")

        finer = F.create_map(*[x for mask, parts in cuts.items() for x in (signed(mask), F.array(*map(signed, parts)))])
        return rows.select(F.explode(finer[F.col("mask")]).alias("mask"), "bits") \
            .select("mask", F.col("mask").bitwiseAND(F.col("bits")).alias("shared"), "bits")

    masks, rows, done = [0], bits.select(F.lit(0).cast("long").alias("mask"), "bits"), None
    for cut in range(CUTS):
        cuts = {mask: blocks(mask, distance + 1) for mask in masks}
        rows, masks = placed(rows, cuts), [part for parts in cuts.values() for part in parts]
        sizes = rows.groupBy("mask", "shared").count().where("count > 1")
        rows = written(rows.join(sizes, ["mask", "shared"]), "fingerprint-blocks")
        fitting = rows if cut == CUTS - 1 else rows.where(F.col("count") <= GROUP_SIZE)
        done = fitting if done is None else done.union(fitting)
        rows = rows.where(F.col("count") > GROUP_SIZE)
        if rows.isEmpty():
            break
    return done.select("mask", "shared", "bits")


def near_fingerprints(bits: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``bits`` that connect all those within the distance."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["mask", "shared"], GROUP_SIZE):
            group = np.cumsum(group_starts(rows, ["mask", "shared"]))
            a, b = links_in_groups(rows["bits"].to_numpy(np.int64).view(np.uint64), group, distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return grouped(bits, distance).repartition("mask", "shared").sortWithinPartitions("mask", "shared", gray_rank("bits")) \
        .mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, text_key, bits, component, component_id) per row: its group, and the smallest doc_id
    that links of ``distance`` or fewer differing bits reach, the row's own included."""
    rows = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = connected_components(near_fingerprints(distinct, distance))
    groups = distinct.join(links, distinct["bits"] == links["node"], "left") \
        .select("bits", "first_id", F.coalesce("component", "bits").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_bits = written(groups.join(smallest, "component").select("bits", "component", "component_id"), "fingerprint-groups")
    return rows.join(by_bits, "bits").select("doc_id", "text_key", "bits", "component", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays.

    A repeated row stays once. In a group without any doc_id, one text stays.
    """
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = near_duplicates(docs, shingle_words, distance).groupBy("component").agg(F.min(place).alias("first")) \
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key"))
    rows = docs.select("doc_id", text_key().alias("text_key"), F.struct(*docs.columns).alias("row"))
    found = rows.join(first, rows["doc_id"].eqNullSafe(first["kept_id"]) & (rows["text_key"] == first["kept_key"]))
    only = Window.partitionBy("kept_id", "kept_key").orderBy(F.lit(0))
    return found.withColumn("copy", F.row_number().over(only)).where("copy = 1").select("row.*")
