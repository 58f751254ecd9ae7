"""Riders that zones have in common, estimated from small summaries that are stored once.

A summary is a theta sketch of a zone's riders in one month. Sketches can be united
and intersected, so those of any span of months tell how many riders two zones
share, without reading the rides again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.scalars import one_value
from ridelens.operators.demand import in_zones

#: Logarithm of the entries of a sketch; with 2^14 the usual error of a union is below one percent.
LOG_ENTRIES = 14


def rider_summaries(rides: DataFrame, zones: DataFrame, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """(zone_name, month, riders): one sketch of the distinct riders per zone and month."""
    known = in_zones(rides.where("customer_id is not null and booking_date is not null"), zones)
    return known.groupBy("zone_name", F.trunc("booking_date", "month").alias("month")) \
        .agg(F.theta_sketch_agg("customer_id", log_entries).alias("riders"))


def shared_riders(summaries: DataFrame, zones: DataFrame, within: Column, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """(zone_a, zone_b, either_riders, shared_riders) for each pair of zones, from the summaries ``within`` a period."""
    united = summaries.where(within).groupBy("zone_name").agg(F.theta_union_agg("riders", log_entries).alias("riders"))
    # One row per zone, a list that doesn't grow with the rides.
    sides = zones.select("zone_name").join(united, "zone_name", "left")
    a, b = (sides.select(F.col("zone_name").alias(f"zone_{x}"), F.col("riders").alias(f"riders_{x}")) for x in "ab")
    size_a, size_b = (F.coalesce(F.theta_sketch_estimate(f"riders_{x}"), F.lit(0)).cast("long") for x in "ab")
    both = F.theta_sketch_estimate(F.theta_intersection("riders_a", "riders_b"))
    either = F.theta_sketch_estimate(F.theta_union("riders_a", "riders_b", log_entries))
    return a.join(b, F.col("zone_a") < F.col("zone_b")).select(
        "zone_a", "zone_b", F.coalesce(either, F.greatest(size_a, size_b)).cast("long").alias("either_riders"),
        F.coalesce(both, F.lit(0)).cast("long").alias("shared_riders"))


def shared_riders_by_period(summaries: DataFrame, zones: DataFrame) -> DataFrame:
    """The same for all months, and for the last month with rides and the two before it."""
    last = one_value(summaries.select(F.max("month")))
    periods = {"all": F.lit(True), "last_3_months": F.col("month") >= F.add_months(last, -2)}
    parts = [shared_riders(summaries, zones, within).select(F.lit(name).alias("period"), "*") for name, within in periods.items()]
    return parts[0].union(parts[1])
