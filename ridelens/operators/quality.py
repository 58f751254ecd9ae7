"""Data-quality rules over raw bookings, their quarantine, and feed health checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.datetime import booking_timestamp, parse_date, parse_time
from ridelens.operators.cleaning import code_dictionaries
from ridelens.schema import (
    CANCELLED_BY_CUSTOMER, CANCELLED_BY_DRIVER, CATEGORICAL_COLUMNS, INCOMPLETE,
    UPDATE_VALUE_COLUMNS,
)

# Rules a record may break, in alphabetical order.
ROW_RULES = ["bad_date", "bad_time", "flag_status_mismatch", "nonpositive_divisor", "unlisted_label"]
# Flag columns and the status each one must come with.
FLAG_OUTCOMES = {
    "cancelled_by_customer": CANCELLED_BY_CUSTOMER,
    "cancelled_by_driver": CANCELLED_BY_DRIVER,
    "incomplete_ride": INCOMPLETE,
}


def rule_checks(category_codes: DataFrame) -> dict[str, Column]:
    """One boolean column per row rule; true when the record breaks it."""
    maps = code_dictionaries(category_codes)
    unlisted = None
    for c in CATEGORICAL_COLUMNS:
        bad = F.col(c).isNotNull() & F.try_element_at(maps[c], F.col(c)).isNull()
        unlisted = bad if unlisted is None else unlisted | bad
    mismatch = None
    for flag, status in FLAG_OUTCOMES.items():
        bad = (F.col(flag) == 1) & ~F.coalesce(F.col("booking_status") == status, F.lit(False))
        mismatch = bad if mismatch is None else mismatch | bad
    return {
        "bad_date": F.col("booking_date").isNotNull() & parse_date("booking_date").isNull(),
        "bad_time": F.col("booking_time").isNotNull() & parse_time("booking_time").isNull(),
        "flag_status_mismatch": F.coalesce(mismatch, F.lit(False)),
        "nonpositive_divisor": F.coalesce((F.col("ride_distance") <= 0) | (F.col("avg_vtat") <= 0),
                                          F.lit(False)),
        "unlisted_label": F.coalesce(unlisted, F.lit(False)),
    }


def validate_bookings(bookings: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Violations per data rule over all raw rows, one row per rule."""
    checks = rule_checks(category_codes)
    row = bookings.agg(
        (F.count(F.lit(1)) - F.count_distinct("booking_id")).alias("duplicate_id"),
        *[F.count_if(checks[r]).alias(r) for r in ROW_RULES],
    )
    rules = ["duplicate_id", *ROW_RULES]
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in rules
    ])))


def with_reasons(deduped: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Add ``reasons``: the broken rule names in alphabetical order, comma-joined, or NULL."""
    checks = rule_checks(category_codes)
    names = F.concat_ws(",", *[F.when(checks[r], F.lit(r)) for r in ROW_RULES])
    return deduped.withColumn("reasons", F.when(names != "", names))


def quarantine_bad_bookings(deduped: DataFrame, category_codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (accepted, quarantined); quarantined rows carry their reasons."""
    tagged = with_reasons(deduped, category_codes)
    accepted = tagged.where(F.col("reasons").isNull()).drop("reasons")
    quarantined = tagged.where(F.col("reasons").isNotNull())
    return accepted, quarantined


def late_arrival_profile(bookings: DataFrame) -> DataFrame:
    """Per booking day: records, those over an hour and over a day late, and the largest delay."""
    once = bookings.dropDuplicates(["feed_offset"])
    ts = booking_timestamp("booking_date", "booking_time")
    timed = once.select(
        F.to_date(ts).alias("booking_date"),
        F.timestamp_diff("MICROSECOND", ts, F.col("received_at")).alias("_delay"),
    ).where(F.col("booking_date").isNotNull())
    hour = 3_600_000_000
    return timed.groupBy("booking_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_delay") > hour).alias("late_1h"),
        F.count_if(F.col("_delay") > 24 * hour).alias("late_1d"),
        (F.max("_delay") / F.lit(float(hour))).alias("max_delay_hours"),
    )


def change_conflicts(booking_updates: DataFrame) -> DataFrame:
    """Bookings with two or more different changes stamped at the same instant."""
    content = F.struct(*[c for c in booking_updates.columns if c != "change_seq"])
    return (
        booking_updates.distinct()
        .groupBy("booking_id", "updated_at")
        .agg(
            F.count_distinct(content).alias("_contents"),
            F.count_distinct("change_seq").alias("changes"),
            F.max("change_seq").alias("winning_seq"),
        )
        .where(F.col("_contents") >= 2)
        .select("booking_id", "updated_at", "changes", "winning_seq")
    )


def orphan_changes(booking_updates: DataFrame, bookings: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Changes for bookings found neither in bookings nor in the dropped files."""
    known_ids = bookings.select("booking_id").unionByName(
        feed_records.select("booking_id").where(F.col("booking_id").isNotNull())
    )
    return (
        booking_updates.join(known_ids, "booking_id", "left_anti")
        .groupBy("booking_id")
        .agg(
            F.count_distinct("change_seq").alias("changes"),
            F.min("updated_at").alias("first_update"),
            F.max("updated_at").alias("last_update"),
        )
    )


_UPDATE_CONTENT = ", ".join(["booking_id", "updated_at", "change_type", *UPDATE_VALUE_COLUMNS])

# DuckDB reference: same-instant conflicting changes.
CHANGE_CONFLICTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM booking_updates)
SELECT booking_id, updated_at, count(DISTINCT change_seq) AS changes, max(change_seq) AS winning_seq
FROM d GROUP BY booking_id, updated_at
HAVING count(DISTINCT ({_UPDATE_CONTENT})) >= 2
"""

# DuckDB reference: records per day and their lateness.
LATE_ARRIVAL_PROFILE_SQL = """
WITH once AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY feed_offset) = 1),
p AS (
  SELECT CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    THEN try_cast(split_part(booking_date, '-', 1) || '-' || lpad(split_part(booking_date, '-', 2), 2, '0')
         || '-' || lpad(split_part(booking_date, '-', 3), 2, '0') AS DATE) END AS d,
    CASE WHEN regexp_full_match(booking_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
      AND TRY_CAST(split_part(booking_time, ':', 1) AS INTEGER) <= 23
      AND TRY_CAST(split_part(booking_time, ':', 2) AS INTEGER) <= 59
      AND TRY_CAST(split_part(booking_time, ':', 3) AS INTEGER) <= 59
      THEN make_time(TRY_CAST(split_part(booking_time, ':', 1) AS BIGINT),
                     TRY_CAST(split_part(booking_time, ':', 2) AS BIGINT),
                     TRY_CAST(split_part(booking_time, ':', 3) AS DOUBLE)) END AS t,
    received_at
  FROM once
),
delays AS (
  SELECT d AS booking_date, epoch_us(received_at) - epoch_us(d + t) AS delay
  FROM p WHERE d IS NOT NULL AND t IS NOT NULL
)
SELECT booking_date, count(*) AS records, count_if(delay > 3600000000) AS late_1h,
  count_if(delay > 86400000000) AS late_1d, max(delay) / 3600000000.0 AS max_delay_hours
FROM delays GROUP BY booking_date
"""

# DuckDB reference: violations per rule.
VALIDATE_BOOKINGS_SQL = """
WITH codes AS (SELECT DISTINCT column_name, label FROM category_codes),
checked AS (
  SELECT b.*,
    booking_date IS NOT NULL AND NOT coalesce(regexp_full_match(booking_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      AND try_cast(split_part(booking_date, '-', 1) || '-' || lpad(split_part(booking_date, '-', 2), 2, '0')
         || '-' || lpad(split_part(booking_date, '-', 3), 2, '0') AS DATE) IS NOT NULL, false) AS bad_date,
    booking_time IS NOT NULL AND NOT coalesce(regexp_full_match(booking_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
      AND TRY_CAST(split_part(booking_time, ':', 1) AS INTEGER) <= 23
      AND TRY_CAST(split_part(booking_time, ':', 2) AS INTEGER) <= 59
      AND TRY_CAST(split_part(booking_time, ':', 3) AS INTEGER) <= 59, false) AS bad_time,
    coalesce((cancelled_by_customer = 1 AND booking_status IS DISTINCT FROM 'Cancelled by Customer')
      OR (cancelled_by_driver = 1 AND booking_status IS DISTINCT FROM 'Cancelled by Driver')
      OR (incomplete_ride = 1 AND booking_status IS DISTINCT FROM 'Incomplete'), false) AS flag_status_mismatch,
    coalesce(ride_distance <= 0 OR avg_vtat <= 0, false) AS nonpositive_divisor,
    (booking_status IS NOT NULL AND booking_status NOT IN (SELECT label FROM codes WHERE column_name = 'booking_status'))
    OR (vehicle_type IS NOT NULL AND vehicle_type NOT IN (SELECT label FROM codes WHERE column_name = 'vehicle_type'))
    OR (customer_cancel_reason IS NOT NULL AND customer_cancel_reason NOT IN
        (SELECT label FROM codes WHERE column_name = 'customer_cancel_reason'))
    OR (driver_cancel_reason IS NOT NULL AND driver_cancel_reason NOT IN
        (SELECT label FROM codes WHERE column_name = 'driver_cancel_reason'))
    OR (incomplete_reason IS NOT NULL AND incomplete_reason NOT IN
        (SELECT label FROM codes WHERE column_name = 'incomplete_reason'))
    OR (payment_method IS NOT NULL AND payment_method NOT IN
        (SELECT label FROM codes WHERE column_name = 'payment_method')) AS unlisted_label
  FROM bookings b
)
SELECT 'duplicate_id' AS rule, count(*) - count(DISTINCT booking_id) AS violations FROM checked
UNION ALL SELECT 'bad_date', count_if(bad_date) FROM checked
UNION ALL SELECT 'bad_time', count_if(bad_time) FROM checked
UNION ALL SELECT 'flag_status_mismatch', count_if(flag_status_mismatch) FROM checked
UNION ALL SELECT 'nonpositive_divisor', count_if(nonpositive_divisor) FROM checked
UNION ALL SELECT 'unlisted_label', count_if(unlisted_label) FROM checked
"""
