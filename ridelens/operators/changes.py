"""Merges into the bookings table: the change feed and re-sent feed files.

Both merges join the newest incoming record of each booking to the current table on
booking_id. A table that was just deduplicated is laid out by that key already, so only the
incoming records are shuffled. Running a merge again on its own output gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.dedupe import latest_per_key
from ridelens.schema import RAW_COLUMNS, UPDATE_VALUE_COLUMNS


def latest_changes(booking_updates: DataFrame) -> DataFrame:
    """Per booking, its change with the highest change_seq (copies count once)."""
    return latest_per_key(booking_updates, ["booking_id"], ["change_seq"])


def apply_booking_changes(deduped: DataFrame, booking_updates: DataFrame) -> DataFrame:
    """Apply the latest change per booking: 'delete' removes it, 'update' sets its values.

    change_type compares ignoring case. An update replaces the status, flags,
    reasons, fare, distance, ratings and payment method, NULLs included, and
    leaves other columns. Changes for bookings not in ``deduped`` are ignored.
    """
    latest = latest_changes(booking_updates).select(
        "booking_id",
        F.lower("change_type").alias("_type"),
        F.col("change_seq").alias("last_change_seq"),
        *[F.col(c).alias(f"_new_{c}") for c in UPDATE_VALUE_COLUMNS],
    )
    merged = deduped.select(*RAW_COLUMNS).join(latest, "booking_id", "left")
    updated = F.col("_type") == "update"
    out = merged.where(F.col("_type").isNull() | (F.col("_type") != "delete"))
    return out.select(
        *[
            F.when(updated, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            if c in UPDATE_VALUE_COLUMNS else F.col(c)
            for c in RAW_COLUMNS
        ],
        "last_change_seq",
    )


def unknown_booking_changes(bookings: DataFrame, booking_updates: DataFrame) -> DataFrame:
    """Changes whose booking is not in the bookings table, set aside by the merge."""
    return booking_updates.join(bookings.select("booking_id"), "booking_id", "left_anti")


def latest_feed_records(records: DataFrame) -> DataFrame:
    """Per booking, the feed record in the latest file, then on the highest line."""
    return latest_per_key(records.where(F.col("booking_id").isNotNull()), ["booking_id"],
                          ["file_name", "line_no"])


def ingest_feed_into_bookings(current: DataFrame, records: DataFrame) -> DataFrame:
    """Merge parsed feed records into the bookings table by booking_id.

    A feed record replaces the current record with its booking_id, and a new
    booking_id is added. ``current`` is one row per booking with the raw
    columns (and optionally ``source``); the result adds ``source``, 'feed' or
    'bookings'.
    """
    source = F.col("source") if "source" in current.columns else F.lit("bookings")
    base = current.select("booking_id", F.struct(*RAW_COLUMNS, source.alias("source")).alias("_current"))
    incoming = latest_feed_records(records).select(
        "booking_id", F.struct(*RAW_COLUMNS, F.lit("feed").alias("source")).alias("_incoming"))
    merged = base.join(incoming, "booking_id", "full_outer")
    return merged.select(F.coalesce("_incoming", "_current").alias("_row")).select("_row.*")


# DuckDB reference: bookings after the change feed.
APPLY_BOOKING_CHANGES_SQL = """
WITH kept AS (
  SELECT * FROM bookings QUALIFY row_number() OVER (
    PARTITION BY booking_id ORDER BY received_at DESC, feed_offset DESC) = 1
),
ch AS (
  SELECT * FROM booking_updates QUALIFY row_number() OVER (
    PARTITION BY booking_id ORDER BY change_seq DESC) = 1
)
SELECT k.booking_date, k.booking_time, k.booking_id,
""" + ",\n".join(
    f"  CASE WHEN lower(c.change_type) = 'update' THEN c.{col} ELSE k.{col} END AS {col}"
    if col in UPDATE_VALUE_COLUMNS else f"  k.{col}"
    for col in RAW_COLUMNS[3:]
) + """,
  c.change_seq AS last_change_seq
FROM kept k LEFT JOIN ch c USING (booking_id)
WHERE c.change_type IS NULL OR lower(c.change_type) <> 'delete'
"""
