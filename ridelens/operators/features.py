"""Calendar fields and ride metrics: the rides table every report reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.datetime import month_name, weekday_name
from ridelens.functions.numeric import safe_div
from ridelens.operators.cleaning import CLEAN_BOOKINGS_SQL
from ridelens.schema import COMMISSION_RATE

#: The cleaned columns that each metric is worked out from.
METRIC_SOURCES = {
    "commission": ["booking_value"],
    "fare_per_km": ["booking_value", "ride_distance"],
    "speed_efficiency": ["ride_distance", "avg_vtat"],
    "wait_ratio": ["avg_ctat", "avg_vtat"],
}


def calendar_features(df: DataFrame, ts: str = "booking_ts") -> DataFrame:
    """Pickup hour 0-23 and full English weekday and month names."""
    return df.withColumns({
        "pickup_hour": F.hour(ts),
        "day_name": weekday_name(ts),
        "month_name": month_name(ts),
    })


def commission(df: DataFrame, rate: float = COMMISSION_RATE) -> DataFrame:
    """The platform's cut of every fare, whatever the ride's status."""
    return df.withColumn("commission", F.col("booking_value") * F.lit(rate))


def ride_metrics(df: DataFrame) -> DataFrame:
    """Fare per km, km per minute of VTAT and wait per minute of VTAT.

    A zero or missing divisor gives NULL, so such rows drop out of means
    instead of making them infinite.
    """
    return df.withColumns({
        "fare_per_km": safe_div("booking_value", "ride_distance"),
        "speed_efficiency": safe_div("ride_distance", "avg_vtat"),
        "wait_ratio": safe_div("avg_ctat", "avg_vtat"),
    })


def ride_features(clean: DataFrame, rate: float = COMMISSION_RATE) -> DataFrame:
    """Cleaned bookings plus calendar fields and the four ride metrics."""
    return ride_metrics(commission(calendar_features(clean), rate))


# DuckDB reference: the rides table.
RIDE_FEATURES_SQL = f"""
WITH clean AS ({CLEAN_BOOKINGS_SQL})
SELECT *,
  CAST(hour(booking_ts) AS INTEGER) AS pickup_hour,
  dayname(booking_ts) AS day_name,
  monthname(booking_ts) AS month_name,
  booking_value * 0.25 AS commission,
  booking_value / nullif(ride_distance, 0) AS fare_per_km,
  ride_distance / nullif(avg_vtat, 0) AS speed_efficiency,
  avg_ctat / nullif(avg_vtat, 0) AS wait_ratio
FROM clean
"""


def over_rides(select_sql: str) -> str:
    """Wrap a DuckDB query over ``rides`` so that it runs on the raw tables."""
    return f"WITH rides AS ({RIDE_FEATURES_SQL})\n{select_sql}"
