"""One current record per key from a feed with repeats and re-sent records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.schema import BOOKINGS_SCHEMA


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``newest_first`` descending.

    The first row of a key is the one without a row before it. Unlike a filter on
    ``row_number()``, this makes Spark sort only after the shuffle, where partitions are
    small; few rows are repeats, so sorting whole input splits first would gain nothing.
    """
    order = [F.col(c).desc_nulls_last() for c in newest_first]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_newer", F.lag(F.lit(1)).over(w)).where(F.col("_newer").isNull()).drop("_newer")


def dedupe_bookings(bookings: DataFrame) -> DataFrame:
    """Per booking_id, the record with the latest received_at, then largest feed_offset.

    Values stay exactly as stored (NaN stays NaN).
    """
    kept = latest_per_key(bookings, ["booking_id"], ["received_at", "feed_offset"])
    return kept.select(*BOOKINGS_SCHEMA.fieldNames())


# DuckDB reference: the latest record per booking.
DEDUPE_BOOKINGS_SQL = """
SELECT * FROM bookings
QUALIFY row_number() OVER (
  PARTITION BY booking_id ORDER BY received_at DESC, feed_offset DESC) = 1
"""
