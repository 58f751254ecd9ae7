"""Demand per pickup location and quarter of an hour, from records in order of arrival.

A record is late if its booking time lies too far before the latest one among all
records that arrived earlier. Each record is judged by itself, so the counts are the
same however the stream is cut into batches. What a batch has to know of those before
it is one row: the latest booking time, and the records of the last instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelens.functions.datetime import booking_timestamp
from ridelens.operators.cleaning import SQL_DATE, SQL_TIME
from ridelens.operators.timelines import running
from ridelens.sources.batches import add_batch, read_batches

WINDOW_MINUTES = 15
LATEST_HOURS = 2
#: Counts, and rows without a location that say how far the stream has come.
WINDOWS_SCHEMA = """pickup_location string, window_start timestamp_ntz, bookings long, received_at timestamp_ntz,
    latest_before timestamp_ntz, latest timestamp_ntz, offsets array<long>"""


def window_start(ts: str, minutes: int = WINDOW_MINUTES) -> Column:
    """The start of the window that holds a time; windows begin at whole multiples of their length in each hour."""
    t = F.col(ts)
    into = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t) % minutes, F.date_part(F.lit("SECOND"), t))
    return (t - into).cast("timestamp_ntz")


def merged(rows: DataFrame) -> DataFrame:
    """The same counts with one row for each window, and the last row of progress."""
    counts = rows.where("window_start is not null").groupBy("pickup_location", "window_start").agg(F.sum("bookings").alias("bookings"))
    last = rows.where("window_start is null").groupBy().agg(F.max(F.struct("received_at", "latest_before", "latest", "offsets")).alias("last"))
    return counts.unionByName(last.select("last.*"), allowMissingColumns=True) \
        .select([F.col(f.name).cast(f.dataType) for f in rows.schema.fields])


def count_batch(records: DataFrame, table: DataFrame, latest_hours: int = LATEST_HOURS) -> DataFrame:
    """The rows that a batch of records adds to the ``table`` of those before it."""
    known = merged(table).where("window_start is null").first()
    received, before, latest, offsets = known[3:] if known else (None, None, None, None)
    times = [F.lit(x).cast("timestamp_ntz") for x in (received, before, latest)]
    rows = records.select("received_at", "feed_offset", "pickup_location", booking_timestamp(
        "booking_date", "booking_time").alias("booking_ts")).dropDuplicates(["feed_offset"])
    if offsets:
        rows = rows.where(~F.col("feed_offset").isin(offsets))
    rows = running(rows, [], "received_at", F.col("booking_ts"), "seen", earlier_only=True, stretch="hour")
    carried = F.when(F.col("received_at") > times[0], times[2]).otherwise(times[1])
    late = F.col("booking_ts") < F.greatest("seen", carried) - F.make_dt_interval(hours=F.lit(latest_hours))
    counts = rows.where("booking_ts is not null and pickup_location is not null").where(~F.coalesce(late, F.lit(False))) \
        .groupBy("pickup_location", window_start("booking_ts").alias("window_start")).agg(F.count(F.lit(1)).alias("bookings"))
    # The last two instants of arrival are enough to know what came before the last one.
    instants = rows.groupBy("received_at").agg(F.max("booking_ts").alias("latest"), F.max("seen").alias("seen"),
                                               F.collect_list("feed_offset").alias("offsets"))
    progress = instants.orderBy(F.desc("received_at")).limit(1).select(
        "received_at", F.greatest("seen", carried).alias("latest_before"), F.greatest("latest", "seen", times[2]).alias("latest"),
        F.when(F.col("received_at") == times[0], F.concat("offsets", F.lit(offsets or []).cast("array<long>")))
        .otherwise(F.col("offsets")).alias("offsets"))
    return counts.unionByName(progress, allowMissingColumns=True).select([F.col(f.name).cast(f.dataType) for f in table.schema.fields])


def count_zone_windows(stream: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Start a query that counts what has arrived; files have to arrive in order of ``received_at``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table = read_batches(batch.sparkSession, table_path, WINDOWS_SCHEMA)
        add_batch(count_batch(batch, table), table_path, batch_id, merged)

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def zone_windows(spark: SparkSession, table_path: str) -> DataFrame:
    """(pickup_location, window_start, bookings), as far as the stream has come."""
    return merged(read_batches(spark, table_path, WINDOWS_SCHEMA)).where("window_start is not null") \
        .select("pickup_location", "window_start", "bookings")


# DuckDB reference: every record judged by the booking times received strictly before it.
ZONE_WINDOWS_SQL = f"""
WITH records AS (
  SELECT feed_offset, any_value(received_at) AS received_at, any_value(pickup_location) AS pickup_location,
    any_value(CAST({SQL_DATE} + CAST({SQL_TIME} AS TIME) AS TIMESTAMP)) AS ts FROM bookings GROUP BY 1),
instants AS (SELECT received_at, max(ts) AS ts FROM records GROUP BY 1),
seen AS (SELECT received_at, max(ts) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM instants)
SELECT pickup_location, CAST(time_bucket(INTERVAL 15 MINUTE, ts) AS TIMESTAMP) AS window_start, count(*) AS bookings
FROM records JOIN seen USING (received_at)
WHERE ts IS NOT NULL AND pickup_location IS NOT NULL AND (latest IS NULL OR ts >= latest - INTERVAL 2 HOUR) GROUP BY ALL
"""
