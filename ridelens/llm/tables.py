"""Shared steps of the text operators: reading, row keys, written tables, Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.session import scratch_path

#: Text handled at once inside a task; bounds the memory of a Python worker.
SLICE_BYTES = 4 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared folder.

    It cuts the lineage, survives lost executors, and gives later joins the
    real size of the table, so that Spark broadcasts it only if it is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str | Column = "text") -> Column:
    """Tells rows apart that share a doc_id but not their text."""
    return F.xxhash64(text)


def same_row(rows: DataFrame, found: DataFrame) -> Column:
    """Joins (doc_id, text_key) of ``rows`` with (id, key) of ``found``; a missing doc_id matches itself."""
    return rows["doc_id"].eqNullSafe(found["id"]) & rows["text_key"].eqNullSafe(found["key"])


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows with about ``most`` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and the offsets of each; null is empty."""
    column = pc.fill_null(column.cast(pa.binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def spans_of(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of many runs in a row: starts[0], starts[0] + 1, ..., then starts[1], ..."""
    counts = np.asarray(counts, np.int64)
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(np.asarray(starts, np.int64) - (ends - counts), counts)


def group_starts(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Whether each row, sorted by whole-number ``keys``, is the first of its group."""
    new = np.arange(len(rows)) == 0
    for key in keys:
        values = rows[key].to_numpy(np.int64)
        new[1:] |= values[1:] != values[:-1]
    return new


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], about: int) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``keys``, in tables of ``about`` so many rows that never cut a group."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch.to_pandas(types_mapper=lambda kind: pd.Int64Dtype() if kind == pa.int64() else None))
        if (held[0][keys].iloc[0] == held[-1][keys].iloc[-1]).all():
            continue
        rows, start = pd.concat(held, ignore_index=True), 0
        starts = np.flatnonzero(group_starts(rows, keys))
        while start < starts[-1]:
            # The first group that begins out of reach; the last one may go on in the next batch.
            end = int(starts[min(np.searchsorted(starts, start + about), len(starts) - 1)])
            yield rows.iloc[start:end]
            start = end
        held = [rows.iloc[start:]]
    if held:
        yield pd.concat(held, ignore_index=True)
