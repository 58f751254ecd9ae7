"""Restartable streamed upserts of booking records and of changes to them.

Each micro-batch keeps its newest record per key and joins the table as one batch. A
restart replays an unfinished batch under the same number, so no record is lost or
repeated. The newest record per key wins whenever it arrived: an older change that
comes late, even one from before a deletion, has no effect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridelens.operators.changes import apply_booking_changes
from ridelens.operators.dedupe import dedupe_bookings, latest_per_key
from ridelens.schema import BOOKING_UPDATES_SCHEMA, BOOKINGS_SCHEMA
from ridelens.sources.batches import MOST_BATCHES, add_batch, read_batches

BOOKING_KEY = ["booking_id"]
BOOKING_NEWEST_FIRST = ["received_at", "feed_offset"]
CHANGE_NEWEST_FIRST = ["change_seq"]


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int = 1000) -> DataFrame:
    """Rows read as a stream from Parquet files arriving in ``path``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def upsert_latest(
    stream: DataFrame,
    table_path: str,
    checkpoint_path: str,
    keys: Sequence[str] = BOOKING_KEY,
    newest_first: Sequence[str] = BOOKING_NEWEST_FIRST,
    most_batches: int = MOST_BATCHES,
) -> StreamingQuery:
    """Start a query that consumes what has arrived and upserts it into ``table_path``."""
    keys, newest_first = list(keys), list(newest_first)

    def newest(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, keys, newest_first)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(newest(batch), table_path, batch_id, newest, most_batches)

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def current_bookings(spark: SparkSession, table_path: str) -> DataFrame:
    """The upserted bookings table: one current record per booking."""
    return dedupe_bookings(read_batches(spark, table_path, BOOKINGS_SCHEMA))


def upsert_changes(stream: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Start a query that keeps the latest change of each booking, deletions included."""
    return upsert_latest(stream, table_path, checkpoint_path, BOOKING_KEY, CHANGE_NEWEST_FIRST)


def bookings_after_changes(deduped: DataFrame, table_path: str) -> DataFrame:
    """The bookings with all changes applied that have been consumed so far."""
    return apply_booking_changes(deduped, read_batches(deduped.sparkSession, table_path, BOOKING_UPDATES_SCHEMA))
