"""Daily booking counts kept up to date while records arrive, late and re-sent ones included.

The stream's state has the records of each booking. When a new one changes the
booking's day or outcome, the old count is taken back and the new one added. Each
micro-batch writes these differences; their sums are the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelens.functions.datetime import parse_date
from ridelens.operators.cleaning import SQL_DATE
from ridelens.operators.dedupe import DEDUPE_BOOKINGS_SQL
from ridelens.operators.timeseries import is_cancelled, is_completed
from ridelens.sources.batches import add_batch, read_batches

COUNTS = ["bookings", "completed", "cancelled"]
COUNTS_SCHEMA = "booking_date date, bookings long, completed long, cancelled long"


def summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("booking_date").agg(*[F.sum(c).alias(c) for c in COUNTS])


def count_daily(stream: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Start a query that counts the bookings that have arrived."""
    # The time of the micro-batch tells its records from those of earlier ones; a repeated batch has the same time.
    record = F.struct(
        "received_at", "feed_offset", F.current_timestamp().alias("batch_time"), parse_date("booking_date").alias("booking_date"),
        F.lit(1).alias("bookings"), F.coalesce(is_completed().cast("int"), F.lit(0)).alias("completed"),
        F.coalesce(is_cancelled().cast("int"), F.lit(0)).alias("cancelled"))
    versions = stream.select("booking_id", record.alias("record")).groupBy("booking_id").agg(F.collect_set("record").alias("records"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = F.filter("records", lambda r: r["batch_time"] < F.array_max("records.batch_time"))
        changes = batch.select(F.array_max("records").alias("now"), F.array_max(earlier).alias("before"))
        signed = changes.select(F.explode(F.array(
            F.struct(F.lit(1).alias("sign"), F.col("now").alias("r")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("r"))))
            .alias("c")).where("c.r.booking_date is not null")
        counts = signed.select("c.r.booking_date", *[(F.col("c.sign") * F.col(f"c.r.{c}")).cast("long").alias(c) for c in COUNTS])
        add_batch(summed(counts), table_path, batch_id, summed)

    return (
        versions.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def daily_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Bookings, completed and cancelled ones per day, as far as the stream has come."""
    return summed(read_batches(spark, table_path, COUNTS_SCHEMA)).where("bookings > 0")


# DuckDB reference: counts of the latest record of each booking.
DAILY_COUNTS_SQL = f"""
SELECT day AS booking_date, count(*) AS bookings,
  count(*) FILTER (booking_status = 'Completed') AS completed,
  count(*) FILTER (booking_status IN ('Cancelled by Driver', 'Cancelled by Customer')) AS cancelled
FROM (SELECT *, {SQL_DATE} AS day FROM ({DEDUPE_BOOKINGS_SQL})) WHERE day IS NOT NULL GROUP BY 1
"""
