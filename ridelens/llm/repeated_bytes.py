"""Byte strings that repeat anywhere in a corpus, found by merging Burrows-Wheeler transforms.

Every string of ``length`` bytes that also starts earlier (in a document with a
smaller doc_id, or further up in the same one) is removed; what lies under
several such strings goes once. The result is exact up to 64-bit hashes.

1. Each string has an anchor: its 32-byte part with the smallest hash. Equal
   strings have equal anchors, so only strings with a common anchor are compared,
   and one row stands for the run of neighbouring strings that share an anchor.
2. Runs whose whole surroundings are equal repeat as a whole. Most copies end
   here, first inside each task, then over all documents.
3. Runs with equal anchors but different surroundings lie where copies begin, end
   or were edited. Their texts are cut into shards, and each shard is sorted into
   a Burrows-Wheeler transform. The transforms are merged by refining their
   interleave symbol by symbol, which never sorts the suffixes of all shards
   again. Once ``length`` bytes are refined, each interval of the merged order is
   one repeated string, and its first place stays.
4. A passage that stands in very many documents has other text around it in each,
   so its anchors have more runs than one task can hold. Their strings are compared
   one by one, by a hash of each, which Spark can spread over any number of tasks.

Null texts are empty. Documents without a doc_id come last. Documents that share
a doc_id but not their text are ordered by a hash of the text; repeated rows are
one document and are judged alike. Very long texts are searched whole, other columns
play no part, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.tables import same_row, slices, spans_of, text_bytes, text_key, whole_groups, written

#: Bytes of a repeated string.
LENGTH = 100
#: Bytes of an anchor, a power of two.
ANCHOR = 32
#: Neighbouring strings that are compared as one piece, by their common core.
PIECE = 18
#: Runs whose texts are merged at once, about, and bytes of text in each shard. Small merges stay in a CPU's cache.
MERGE_RUNS = 5_000
SHARD_BYTES = 64 << 10
#: Runs with one anchor that are still merged in one task.
MOST_RUNS = 2 * MERGE_RUNS
#: Low bits of a hash that hold its position while anchors are chosen.
PLACE_BITS = 24


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First start, number of strings, bytes before the anchor, and anchor hash of each run.

    ``data`` holds texts in a row, each up to one of ``ends``.
    """
    wide = length - ANCHOR + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = data.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    step = 1
    while step < ANCHOR:
        hashes = hashes[:-step] * np.uint64(0xBF58476D1CE4E5B9) + hashes[step:]
        hashes ^= hashes >> np.uint64(31)
        step *= 2
    places = np.uint64((1 << PLACE_BITS) - 1)
    lowest = (hashes & ~places) | (np.arange(len(hashes), dtype=np.uint64) & places)
    step = 1
    while 2 * step <= wide:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    if wide > step:
        lowest = np.minimum(lowest[:step - wide], lowest[wide - step:])
    anchor = (lowest & places).astype(np.int32)
    # Strings that would reach into the next text have no anchor.
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, np.maximum(np.append(0, ends[:-1]), ends - length + 1), 1)
    np.add.at(edges, ends, -1)
    anchor[np.cumsum(edges)[:len(anchor)] > 0] = -1
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    count = np.diff(np.append(first, len(anchor)))
    real = anchor[first] >= 0
    first, count = first[real], count[real]
    return first, count, anchor[first] - first, hashes[anchor[first]]


def joined_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges, sorted by start, with those that touch or overlap joined."""
    if not len(starts):
        return starts, ends
    reach = np.maximum.accumulate(ends)
    first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return starts[first], reach[np.append(first[1:], len(starts)) - 1]


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """A row for each run of strings. Runs that repeat inside one batch come as covered ranges, without a context."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pd.DataFrame({"doc_id": batch.column("doc_id").to_pandas(types_mapper=pd.ArrowDtype),
                                 "text_key": batch.column("text_key").to_numpy()})
            order = rows.sort_values(["doc_id", "text_key"], na_position="last").drop_duplicates().index
            batch = batch.take(pa.array(order.to_numpy()))
            parts, base = [], 0
            for part in slices(batch, "text", 1 << 21):
                data, offsets = text_bytes(part.column("text"))
                for at in range(0, max(1, len(data)), (1 << PLACE_BITS) - length):
                    piece = data[at:at + (1 << PLACE_BITS) - 1]
                    ends = np.unique(np.clip(offsets[1:] - at, 0, len(piece)))
                    first, count, lead, anchors = anchored_runs(piece, ends, length)
                    raw = piece.tobytes()
                    contexts = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(
                        first.tolist(), (first + count + length - 1).tolist())), np.uint64, len(first))
                    row = np.searchsorted(offsets, first + at, "right") - 1
                    parts.append((row + base, first + at - offsets[row], count, lead, anchors, contexts))
                base += part.num_rows
            if not parts:
                continue
            row, start, count, lead, anchors, contexts = map(np.concatenate, zip(*parts))
            _, first, group = np.unique(contexts, return_index=True, return_inverse=True)
            new = first[group] == np.arange(len(group))
            wide = int(start.max() + count.max() + length) if len(start) else 1
            covered = row[~new] * wide + start[~new]
            a, b = joined_ranges(covered, covered + count[~new] + length - 1)
            rows = np.append(row[new], a // wide)
            keys = batch.column("text_key").take(pa.array(rows[new.sum():]))
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([pa.array(anchors[new].view(np.int64)), keys]),
                pa.concat_arrays([pa.array(contexts[new].view(np.int64)), pa.nulls(len(a), pa.int64())]),
                *(batch.column(c).take(pa.array(rows)) for c in ("doc_id", "text_key")),
                pa.array(np.append(start[new], a % wide).astype(np.int32)),
                pa.array(np.append(count[new], b - a).astype(np.int32)),
                pa.array(np.append(lead[new], np.zeros(len(a))).astype(np.int16)),
            ], ["anchor", "context", "doc_id", "text_key", "start", "size", "lead"])

    return docs.select("doc_id", text_key().alias("text_key"), "text").where(F.octet_length("text") >= length) \
        .mapInArrow(find, "anchor long, context long, doc_id long, text_key long, start int, size int, lead short")


def intervals(shards: list[np.ndarray], length: int) -> np.ndarray:
    """For each position of the shards in a row, a number that equal strings of ``length`` bytes share.

    Shards are cyclic: a string at the end of one runs on at its own start.
    """
    step = next(n for n in (4, 2, 1) if length % n == 0)
    symbols = []
    for shard in shards:
        packed = np.zeros(len(shard), np.uint32)
        for i in range(step):
            packed = packed << np.uint32(8) | np.roll(shard, -i)
        symbols.append(packed)
    known, symbols = np.unique(np.concatenate(symbols), return_inverse=True)
    symbols = symbols.astype(np.uint16 if len(known) <= 1 << 16 else np.uint32)
    # The transform of each shard: the symbol before every suffix, in the order of the suffixes.
    before, places, base = [], [], 0
    for shard in shards:
        own, size = symbols[base:base + len(shard)], len(shard)
        rank, reach = own.astype(np.int64), step
        while reach < length:
            rank = np.unique(rank * max(size, len(known)) + np.roll(rank, -reach), return_inverse=True)[1]
            reach *= 2
        order = np.argsort(rank, kind="stable")
        before.append(own[(order - step) % size])
        places.append(order + base)
        base += size
    before, places = np.concatenate(before), np.concatenate(places)
    # The interleave says from which shard each suffix of the merged order comes. One step sorts
    # the suffixes by one symbol more; the order inside a shard never changes.
    source = np.repeat(np.arange(len(shards), dtype=np.uint8 if len(shards) <= 256 else np.uint32),
                       [len(x) for x in shards])
    interval = np.zeros(base, np.int32)
    for _ in range(length // step):
        merged = np.empty_like(before)
        merged[np.argsort(source, kind="stable")] = before
        order = np.argsort(merged, kind="stable")
        source, merged, interval = source[order], merged[order], interval[order]
        # Suffixes with a common prefix stay neighbours; a new interval begins where the prefixes differ.
        new = (merged[1:] != merged[:-1]) | (interval[1:] != interval[:-1])
        interval = np.append(0, np.cumsum(new, dtype=np.int32))
    found = np.empty(base, np.int32)
    found[places] = interval[np.argsort(source, kind="stable")]
    return found


def repeated_in_contexts(contexts: list[bytes], leads: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(context, start) of each string that an earlier context, or an earlier place in the same one, has too.

    Strings whose anchor begins about as far inside them have a core in common,
    so pieces with a core of their own can't repeat and stay out of the merge.
    """
    pieces = []
    for i, (text, lead) in enumerate(zip(contexts, leads.tolist())):
        count = len(text) - length + 1
        for k in range((lead - count + 1) // PIECE, lead // PIECE + 1):
            first, last = max(0, lead - k * PIECE - PIECE + 1), min(count - 1, lead - k * PIECE)
            core = text[lead - k * PIECE:lead - k * PIECE - PIECE + 1 + length]
            pieces.append((i, first, last, xxhash.xxh3_64_intdigest(core, k)))
    which, first, last, core = (np.array(x) for x in zip(*pieces))
    _, group, size = np.unique(core.astype(np.uint64), return_inverse=True, return_counts=True)
    shared = size[group] > 1
    which, first, last = which[shared], first[shared], last[shared]
    if not len(which):
        return which, first
    texts = [contexts[i][a:b] for i, a, b in zip(which.tolist(), first.tolist(), (last + length).tolist())]
    sizes = np.array([len(x) for x in texts])
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    cuts = starts[np.flatnonzero(np.diff(starts // SHARD_BYTES)) + 1]
    counts = last - first + 1
    piece = np.repeat(np.arange(len(which)), counts)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    interval = intervals(np.split(data, cuts), length)[starts[piece] + inside]
    _, earliest, group = np.unique(interval, return_index=True, return_inverse=True)
    again = earliest[group] != np.arange(len(group))
    return which[piece[again]], (first[piece] + inside)[again]


def _contexts(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """(anchor, crowded, doc_id, text_key, start, lead, text): the bytes of each run."""
    asked = runs.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")) \
        .agg(F.collect_set(F.struct("anchor", "crowded", "start", "size", "lead")).alias("runs"))
    rows = docs.select("doc_id", text_key().alias("text_key"), F.col("text").cast("binary").alias("text"))
    return rows.join(asked, same_row(rows, asked)).select("doc_id", "text_key", "text", F.explode("runs").alias("run")) \
        .select("run.anchor", "run.crowded", "doc_id", "text_key", "run.start", "run.lead",
                F.substring("text", F.col("run.start") + 1, F.col("run.size") + length - 1).alias("text"))


def _merged(contexts: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_key, start, end): what repeats in runs with equal anchors but different surroundings."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["anchor"], MERGE_RUNS):
            rows = rows.sort_values(["doc_id", "text_key", "start"], na_position="last") \
                .drop_duplicates(["doc_id", "text_key", "start"])
            which, start = repeated_in_contexts(rows["text"].tolist(), rows["lead"].to_numpy(np.int64), length)
            new = np.flatnonzero(np.append(True, (np.diff(which) != 0) | (np.diff(start) != 1))) if len(which) else which
            last = np.append(new[1:], len(which)) - 1 if len(which) else which
            found = rows.iloc[which[new]]
            begun = found["start"].to_numpy(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(found["doc_id"], pa.int64()), pa.array(found["text_key"], pa.int64()),
                pa.array((begun + start[new]).astype(np.int32)), pa.array((begun + start[last] + length).astype(np.int32)),
            ], ["doc_id", "text_key", "start", "end"])

    return contexts.repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(compare, "doc_id long, text_key long, start int, end int")


def _compared_singly(contexts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with any number of runs: a row for each string that an earlier one equals."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                texts = part.column("text").to_pylist()
                counts = np.array([len(text) - length + 1 for text in texts])
                hashes = np.fromiter((xxhash.xxh3_64_intdigest(text[i:i + length]) for text, count in zip(
                    texts, counts.tolist()) for i in range(count)), np.uint64, counts.sum())
                rows = pa.array(np.repeat(np.arange(len(texts)), counts))
                starts = spans_of(part.column("start").to_numpy(), counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), *(part.column(c).take(rows) for c in ("doc_id", "text_key")),
                     pa.array(starts.astype(np.int32))], ["string", "doc_id", "text_key", "start"])

    strings = contexts.mapInArrow(each, "string long, doc_id long, text_key long, start int")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "start")
    # Written, so that Spark can split the rows of a very common string when it joins them.
    firsts = written(strings.groupBy("string").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                     .where("first <> last").select(F.col("string").alias("known"), "first"), "repeated-strings")
    return strings.join(firsts, F.col("string") == F.col("known")).where(place != F.col("first")) \
        .select("doc_id", "text_key", "start", (F.col("start") + length).alias("end"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH, most_runs: int = MOST_RUNS) -> DataFrame:
    """(doc_id, text_key, start, end) of byte ranges that repeat earlier ones; they may overlap."""
    alike = Window.partitionBy("anchor", "context").orderBy(F.col("doc_id").asc_nulls_last(), "text_key", "start")
    anchored = Window.partitionBy("anchor")
    runs = _runs(docs, length).repartition("anchor") \
        .withColumn("first", F.rank().over(alike) == 1) \
        .withColumn("mixed", F.min("context").over(anchored) != F.max("context").over(anchored)) \
        .withColumn("crowded", F.count(F.when(F.col("first"), F.col("context"))).over(anchored) > most_runs) \
        .where("context is null or not first or mixed")
    runs = written(runs.drop("mixed"), "repeated-runs")
    known = runs.where("context is null or not first").select(
        "doc_id", "text_key", "start",
        (F.col("start") + F.col("size") + F.when(F.col("context").isNull(), 0).otherwise(length - 1)).alias("end"))
    # Written, as several steps read them, and the texts would be shuffled for each.
    unlike = written(_contexts(docs, runs.where("context is not null and first"), length), "unlike-runs")
    found = known.union(_merged(unlike.where("not crowded"), length))
    crowded = unlike.where("crowded")
    return found if crowded.isEmpty() else found.union(_compared_singly(crowded, length))


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, most_runs: int = MOST_RUNS) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) per row: the bytes that stay, the size of the
    text, the bytes removed and the runs that they form."""
    covered = repeated_ranges(docs, length, most_runs).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")) \
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))
    rows = docs.select("doc_id", text_key().alias("text_key"), "text")
    rows = rows.join(covered, same_row(rows, covered), "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                raw, kept, removed, spans = data.tobytes(), [], [], []
                for i, (at, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    ranges = part.column("starts")[i]
                    if not ranges.is_valid:
                        a = b = np.zeros(0, np.int64)
                    else:
                        a, b = joined_ranges(*(part.column(c)[i].values.to_numpy() for c in ("starts", "ends")))
                    edges = [at, *(np.stack([a, b], 1).ravel() + at).tolist(), end]
                    kept.append(b"".join([raw[x:y] for x, y in zip(edges[::2], edges[1::2])]))
                    removed.append(int((b - a).sum()))
                    spans.append(len(a))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(kept, pa.binary()), pa.array(np.diff(offsets)),
                     pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return rows.select("doc_id", "text", F.col("ranges.start").alias("starts"), F.col("ranges.end").alias("ends")) \
        .mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
