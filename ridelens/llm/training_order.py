"""Token sequences in training order, in binary shards for sequential reads.

Texts become token ids, cut into sequences of a fixed length. A keyed permutation
of all possible (document, sequence) numbers gives each sequence its place: a
Feistel network over the next power of four, walked on while it leads outside
the range. No two sequences share a place, the order depends on the key alone,
and no sort of random numbers or global counter is needed.

Places are dealt in ranges to shards. A shard holds records of one size, so the
record of any slot is found by a multiplication, and a reader that was stopped
goes on from its last slot. Gaps close as each shard is written: the slot of a
record is its rank among all.

A record has the doc_id, the number of the sequence in its document and its
number of tokens (8, 4 and 4 bytes, little endian), then the ids, filled up with
zeros. A missing doc_id is written as the smallest number of 8 bytes.

Null and empty texts have no sequences. Rows that share a doc_id get neighbouring
slots. A shard is written under a name of its own and then renamed, so a task that
is lost and repeated leaves a whole shard.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.byte_bpe import read_file, read_ranks
from ridelens.llm.tables import slices, text_key, written
from ridelens.session import scratch_path

#: Token ids in a sequence.
SEQUENCE_TOKENS = 256
#: Bytes of a shard, about.
SHARD_BYTES = 32 << 20
ROUNDS = 6
NO_ID = -(1 << 63)
HEADER = np.dtype([("doc_id", "<i8"), ("part", "<i4"), ("tokens", "<i4")])
#: Cuts as the pattern of the vocabulary does, with less backtracking.
SPLIT_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def permuted(numbers: np.ndarray, size: int, key: str) -> np.ndarray:
    """The place of each number below ``size`` in an order that the key fixes."""
    half = max(1, -(-(size - 1).bit_length() // 2))
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.frombuffer(hashlib.blake2b(key.encode(), digest_size=8 * ROUNDS).digest(), "<u8")
    places, outside = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(outside):
        now = places[outside]
        left, right = now >> shift, now & low
        for round_key in keys:
            mixed = (right + round_key) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32)) & low
        places[outside] = left << shift | right
        outside = outside[places[outside] >= size]
    return places


@lru_cache(maxsize=1)
def encoder(rank_lines: bytes) -> tiktoken.Encoding:
    """One encoder per Python worker."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_lines), special_tokens={})


def record_type(vocabulary: int, tokens: int) -> np.dtype:
    return np.dtype([*((name, HEADER[name]) for name in HEADER.names),
                     ("ids", "<u2" if vocabulary <= 1 << 16 else "<u4", (tokens,))])


def _sequences(docs: DataFrame, ranks, vocabulary: int, key: str, tokens: int) -> DataFrame:
    """(place, shard, doc_id, text_key, part, ids) for each sequence."""
    stats = docs.agg(F.min("doc_id"), F.max("doc_id"), F.max(F.octet_length("text")), F.sum(F.octet_length("text"))).first()
    first, last, longest, total = (x or 0 for x in stats)
    # A token has at least one byte. The number after the last doc_id is for rows without one.
    parts = max(1, -(-longest // tokens))
    size = (last - first + 2) * parts
    if size >= 1 << 62:
        raise ValueError("doc_id spans too wide a range to number all sequences in 62 bits")
    kind = record_type(vocabulary, tokens)["ids"].base
    shards = max(1, total * kind.itemsize // 2 // SHARD_BYTES)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [bpe.encode_to_numpy(x, disallowed_special=()).astype(kind) for x in part.column("text").to_pylist()]
                counts = np.array([-(-len(x) // tokens) for x in ids])
                row = np.repeat(np.arange(len(ids)), counts)
                number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                doc = part.column("doc_id").fill_null(last + 1).to_numpy()
                place = permuted((doc - first)[row] * parts + number, size, key)
                shard = [p * shards // size for p in place.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place.astype(np.int64)), pa.array(shard, pa.int32()),
                     *(part.column(c).take(pa.array(row)) for c in ("doc_id", "text_key")), pa.array(number.astype(np.int32)),
                     pa.array([x[i:i + tokens].tobytes() for x in ids for i in range(0, len(x), tokens)], pa.binary())],
                    ["place", "shard", "doc_id", "text_key", "part", "ids"])

    return docs.select("doc_id", text_key().alias("text_key"), "text").where("text <> ''").mapInArrow(
        encode, "place long, shard int, doc_id long, text_key long, part int, ids binary") \
        .repartitionById(shards, "shard").sortWithinPartitions("shard", "place", "text_key", "part")


def write_shards(docs: DataFrame, rank_file: str, folder: str, key: str = "training order",
                 tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """(slot, doc_id, part, tokens, shard, offset) for each sequence: its global slot, and the shard in
    ``folder`` and the byte at which its record begins."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_file(rank_file))
    vocabulary = max(read_ranks(ranks.value).values()) + 1
    record = record_type(vocabulary, tokens)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        shard, out, name, at = None, None, "", 0
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            edges = np.append(np.flatnonzero(np.append(True, shards[1:] != shards[:-1])), len(shards))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                part = batch.slice(start, end - start)
                if shards[start] != shard:
                    if out:
                        out.close()
                        store.move(name, f"{root}/{shard:08d}.bin")
                    shard, name, at = int(shards[start]), f"{root}/.{uuid.uuid4().hex}", 0
                    out = store.open_output_stream(name)
                records = np.zeros(part.num_rows, record)
                records["doc_id"], records["part"] = part.column("doc_id").fill_null(NO_ID), part.column("part")
                for row, ids in zip(records, part.column("ids").to_pylist()):
                    ids = np.frombuffer(ids, record["ids"].base)
                    row["tokens"] = len(ids)
                    row["ids"][:len(ids)] = ids
                out.write(records.tobytes())
                rank = np.arange(at, at + len(records))
                at += len(records)
                yield pa.RecordBatch.from_arrays(
                    [part.column("shard"), pa.array(rank), part.column("doc_id"), part.column("part"),
                     pa.array(records["tokens"])], ["shard", "rank", "doc_id", "part", "tokens"])
        if out:
            out.close()
            store.move(name, f"{root}/{shard:08d}.bin")

    sequences = _sequences(docs, ranks, vocabulary, key, tokens)
    placed = written(sequences.mapInArrow(write, "shard int, rank long, doc_id long, part int, tokens int"), "slots")
    # One row for each shard.
    sizes = placed.groupBy(F.col("shard").alias("of")).agg(F.count("*").alias("records"))
    before = F.sum("records").over(Window.orderBy("of")) - F.col("records")
    starts = sizes.select("of", before.alias("first_slot"))
    return placed.join(F.broadcast(starts), F.col("shard") == F.col("of")).select(
        (F.col("first_slot") + F.col("rank")).alias("slot"), "doc_id", "part", "tokens", "shard",
        (F.col("rank") * record.itemsize).alias("offset"))


def new_folder(docs: DataFrame) -> str:
    """An unused folder for shards that all executors share."""
    return scratch_path(docs.sparkSession, "shards")


def read_slots(folder: str, shard: int, offset: int, count: int, vocabulary: int,
               tokens: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The next ``count`` records of a shard from a byte offset on; fewer at its end."""
    store, root = fs.FileSystem.from_uri(folder)
    record = record_type(vocabulary, tokens)
    with store.open_input_file(f"{root}/{shard:08d}.bin") as file:
        file.seek(offset)
        return np.frombuffer(file.read(count * record.itemsize), record)
