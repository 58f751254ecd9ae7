"""What was known of a booking's customer, driver and pickup location when it was made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.datetime import microseconds
from ridelens.operators.cancellations import is_cancelled
from ridelens.operators.features import over_rides

#: Hours before a booking that its record covers.
RECORD_HOURS = 720
#: A stretch of time is so many times as long as a record.
STRETCH = 4
#: By party: the column that names it, the status that speaks against it, and what such rides are called.
PARTIES = {
    "customer": ("customer_id", "Cancelled by Customer", "cancels"),
    "driver": ("driver_id", "Cancelled by Driver", "cancels"),
    "pickup": ("pickup_location", "No Driver Found", "unserved"),
}


def booking_risk_features(rides: DataFrame, hours: int = RECORD_HOURS) -> DataFrame:
    """Per booking with a time: whether it was cancelled, and per party the rides and failures of the hours before.

    Only earlier bookings count, so no figure gives away how the booking itself ended.
    Both counts of a party that the booking doesn't name are null.

    A figure is the party's running count up to the booking less that up to ``hours`` earlier.
    A party's rides are counted by stretches of time, each together with the rides before
    it that still count, so a busy location is spread over tasks.
    """
    def entry(party: str) -> Column:
        key, failure, _ = PARTIES[party]
        # Without a party the booking stands alone, so that it still gets a row.
        return F.struct(F.when(F.col(key).isNotNull(), party).otherwise("none").alias("party"),
                        F.coalesce(F.col(key), F.col("booking_id")).alias("who"),
                        F.coalesce(F.col("booking_status") == failure, F.lit(False)).cast("int").alias("failed"))

    reach = hours * 3_600_000_000
    at = F.col("at")

    def stretch(time: Column) -> Column:
        return F.floor(time / (STRETCH * reach)).cast("int")

    entries = rides.where("booking_ts is not null").select(
        "booking_id", microseconds("booking_ts").alias("at"), F.coalesce(is_cancelled(), F.lit(False)).cast("int").alias("cancelled"),
        F.inline(F.array(*[entry(party) for party in PARTIES])))
    group = ["party", "who", "stretch"]
    placed = entries.withColumn("stretch", F.explode(F.array_distinct(F.array(stretch(at), stretch(at + reach)))))
    along = Window.partitionBy(*group).orderBy("at")

    def within_reach(value: Column) -> Column:
        # Both counts grow along the same sorted rows; a frame of the hours alone would be added up anew for each ride.
        known, too_old = (F.coalesce(F.sum(value).over(along.rangeBetween(Window.unboundedPreceding, end)), F.lit(0))
                          for end in (-1, -reach - 1))
        return known - too_old

    counted = placed.withColumns({"rides": within_reach(F.lit(1)), "failures": within_reach(F.col("failed"))}) \
        .where(stretch(at) == F.col("stretch"))

    def of(party: str, figure: str) -> Column:
        return F.max(F.when(F.col("party") == party, F.col(figure)))

    # Before the shuffle a booking's parties are in different tasks, where adding them up would only fill memory.
    return counted.repartition("booking_id").groupBy("booking_id").agg(F.max("cancelled").alias("cancelled"), *[
        of(party, figure).alias(f"{party}_{name}")
        for party, (_, _, failures) in PARTIES.items() for figure, name in (("rides", "rides"), ("failures", failures))])


def _sql_record(party: str) -> str:
    key, failure, failures = PARTIES[party]
    return (f"CASE WHEN {key} IS NOT NULL THEN count(*) OVER {party} END AS {party}_rides, "
            f"CASE WHEN {key} IS NOT NULL THEN count(*) FILTER (booking_status = '{failure}') OVER {party} END AS {party}_{failures}")


# DuckDB reference: one window over time for each party.
BOOKING_RISK_FEATURES_SQL = over_rides(f"""
SELECT booking_id, coalesce(booking_status IN ('Cancelled by Driver', 'Cancelled by Customer'), false)::INT AS cancelled,
  {", ".join(map(_sql_record, PARTIES))}
FROM rides WHERE booking_ts IS NOT NULL
WINDOW {", ".join(f'''{party} AS (PARTITION BY {key} ORDER BY booking_ts
  RANGE BETWEEN INTERVAL {RECORD_HOURS} HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)''' for party, (key, *_) in PARTIES.items())}
""")
