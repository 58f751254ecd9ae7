"""What bookings looked like over time, and which published days a change affects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.datetime import parse_date
from ridelens.functions.numeric import count_if, nan_to_null, sum_or_zero
from ridelens.operators.changes import APPLY_BOOKING_CHANGES_SQL
from ridelens.operators.cleaning import SQL_DATE
from ridelens.operators.dedupe import DEDUPE_BOOKINGS_SQL
from ridelens.operators.timeseries import is_completed
from ridelens.schema import RAW_COLUMNS, UPDATE_VALUE_COLUMNS

#: Fares that differ by less are the same once published.
SAME_FARE = 0.005


def booking_history(bookings: DataFrame, booking_updates: DataFrame) -> DataFrame:
    """Every version of each booking with the time span in which it held.

    A booking's records come first, in order of arrival, then its changes by
    ``change_seq``. An event can't take effect before an earlier one, so its time is the
    latest among both. A deletion ends the open version without a new one. Repeated
    deliveries count once; changes for unknown bookings, or of unknown types, not at all.

    One shuffle on booking_id serves every step.
    """
    records = bookings.select(
        "booking_id", F.lit("record").alias("kind"), F.col("received_at").alias("at"), F.col("received_at").alias("place"),
        F.col("feed_offset").alias("number"), F.struct(*RAW_COLUMNS).alias("record"),
        F.lit(None).cast(booking_updates.select(F.struct(*UPDATE_VALUE_COLUMNS)).schema[0].dataType).alias("change"))
    changes = booking_updates.select(
        "booking_id", F.lower("change_type").alias("kind"), F.col("updated_at").alias("at"),
        F.lit(None).cast("timestamp_ntz").alias("place"), F.col("change_seq").alias("number"),
        F.lit(None).cast(records.schema["record"].dataType).alias("record"), F.struct(*UPDATE_VALUE_COLUMNS).alias("change")) \
        .where(F.col("kind").isin("update", "delete"))
    in_order = Window.partitionBy("booking_id").orderBy(F.col("kind") != "record", "place", "number")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    own_kind = F.struct(F.col("kind") == "record", "number")
    events = records.unionByName(changes) \
        .withColumn("copy", F.coalesce(F.lag(own_kind).over(in_order) == own_kind, F.lit(False))).where("not copy") \
        .withColumns({"record": F.last("record", True).over(so_far), "valid_from": F.max("at").over(so_far)}) \
        .where("record is not null") \
        .withColumn("valid_to", F.lead("valid_from").over(in_order)).where("kind <> 'delete'") \
        .withColumn("version", F.row_number().over(in_order))
    changed = F.col("kind") == "update"
    return events.select(
        *[(F.when(changed, F.col("change")[c]).otherwise(F.col("record")[c]) if c in UPDATE_VALUE_COLUMNS
           else F.col("record")[c]).alias(c) for c in RAW_COLUMNS],
        "version", F.when(changed, F.col("number")).alias("change_seq"), "valid_from", "valid_to")


def daily_figures(bookings: DataFrame) -> DataFrame:
    """Per day: bookings, completed ones and their fares. Bookings without a valid date are left out."""
    rows = bookings.select(parse_date("booking_date").alias("booking_date"), "booking_status", "booking_value")
    return rows.where("booking_date is not null").groupBy("booking_date").agg(
        F.count(F.lit(1)).alias("bookings"), count_if(is_completed()).alias("completed"),
        sum_or_zero(F.when(is_completed(), nan_to_null("booking_value"))).alias("completed_fare"))


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """The days whose ``daily_figures`` differ, with both sides; a day that one side lacks has zeros there."""
    figures = ["bookings", "completed", "completed_fare"]
    both = before.withColumnsRenamed({c: f"{c}_before" for c in figures}).join(
        after.withColumnsRenamed({c: f"{c}_after" for c in figures}), "booking_date", "full").fillna(0)
    differ = (F.col("bookings_before") != F.col("bookings_after")) | (F.col("completed_before") != F.col("completed_after")) \
        | (F.abs(F.col("completed_fare_before") - F.col("completed_fare_after")) > SAME_FARE)
    return both.where(differ).select("booking_date", *[f"{c}_{side}" for c in figures for side in ("before", "after")])


# DuckDB reference: all versions, with the events of each booking numbered first.
BOOKING_HISTORY_SQL = f"""
WITH records AS (SELECT DISTINCT ON (booking_id, feed_offset) * FROM bookings),
latest AS ({DEDUPE_BOOKINGS_SQL.replace("FROM bookings", "FROM records")}),
events AS (
  SELECT {", ".join(RAW_COLUMNS)}, 0 AS step, received_at AS moment, received_at AS place, feed_offset AS number, 'record' AS kind FROM records
  UNION ALL
  SELECT {", ".join(("u." if c in UPDATE_VALUE_COLUMNS else "l.") + c for c in RAW_COLUMNS)}, 1, updated_at, NULL, change_seq, lower(change_type)
  FROM (SELECT DISTINCT ON (booking_id, change_seq) * FROM booking_updates) u JOIN latest l USING (booking_id)
  WHERE lower(change_type) IN ('update', 'delete')),
timed AS (SELECT *, max(moment) OVER (PARTITION BY booking_id ORDER BY step, place, number) AS valid_from FROM events),
spans AS (SELECT *, lead(valid_from) OVER (PARTITION BY booking_id ORDER BY step, place, number) AS valid_to FROM timed)
SELECT {", ".join(RAW_COLUMNS)}, CAST(row_number() OVER (PARTITION BY booking_id ORDER BY step, place, number) AS INTEGER) AS version,
  CASE WHEN step = 1 THEN number END AS change_seq, valid_from, valid_to
FROM spans WHERE kind <> 'delete'
"""


def _sql_figures(table: str) -> str:
    fare = "sum(CASE WHEN booking_status = 'Completed' AND NOT isnan(booking_value) THEN booking_value ELSE 0 END)"
    return (f"SELECT day AS booking_date, count(*) AS n, count(*) FILTER (booking_status = 'Completed') AS c, {fare} AS f "
            f"FROM (SELECT *, {SQL_DATE} AS day FROM ({table})) WHERE day IS NOT NULL GROUP BY 1")


# DuckDB reference: days whose figures differ before and after the change feed.
CHANGED_DAYS_SQL = f"""
WITH b AS ({_sql_figures(DEDUPE_BOOKINGS_SQL)}), a AS ({_sql_figures(APPLY_BOOKING_CHANGES_SQL)})
SELECT booking_date, coalesce(b.n, 0) AS bookings_before, coalesce(a.n, 0) AS bookings_after, coalesce(b.c, 0) AS completed_before,
  coalesce(a.c, 0) AS completed_after, coalesce(b.f, 0) AS completed_fare_before, coalesce(a.f, 0) AS completed_fare_after
FROM b FULL JOIN a USING (booking_date)
WHERE coalesce(b.n, 0) <> coalesce(a.n, 0) OR coalesce(b.c, 0) <> coalesce(a.c, 0) OR abs(coalesce(b.f, 0) - coalesce(a.f, 0)) > 0.005
"""
