"""Bookings without a driver that drivers idle in the same zone could have served."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.datetime import microseconds
from ridelens.operators.demand import in_zones
from ridelens.operators.timelines import next_within
from ridelens.operators.timeseries import is_completed

#: Hours after its booking at which a ride is over, and at which its driver has left the zone.
IDLE_FROM, IDLE_UNTIL = 1, 3


def _later(ts: str, hours: int) -> Column:
    return F.col(ts) + F.make_dt_interval(hours=F.lit(hours))


def idle_spells(rides: DataFrame) -> DataFrame:
    """(drop_location, idle_from, idle_until): where and when drivers were free after a completed ride.

    A spell ends with the driver's next booking, three hours after the last one, or at midnight.
    """
    # Of bookings at the same time only the last can leave the driver idle.
    last = F.max(F.struct("booking_id", is_completed().alias("completed"), "drop_location")).alias("last")
    stops = rides.where("driver_id is not null and booking_ts is not null").groupBy("driver_id", "booking_ts").agg(last)
    free = next_within(stops, "driver_id", ["booking_ts"], IDLE_UNTIL, F.col("booking_ts"), "next") \
        .where("last.completed").withColumn("idle_from", _later("booking_ts", IDLE_FROM))
    midnight = F.date_add(F.col("idle_from").cast("date"), 1).cast("timestamp_ntz")
    return free.select("last.drop_location", "idle_from", F.least("next", _later("booking_ts", IDLE_UNTIL), midnight).alias("idle_until")) \
        .where("idle_from < idle_until")


def _served(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serves each ride by the spell that ends first, which leaves the most for later rides.

    Events come by zone and day in order of time, and only the ends of current spells are kept.
    """
    names = ["zone_name", "booking_date", "unserved", "servable"]
    day, unserved, servable, ends, free = None, 0, 0, [], {}

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([day[0]], pa.string()), pa.array([day[1]], pa.date32()),
                                           pa.array([unserved], pa.int64()), pa.array([servable], pa.int64())], names)

    for batch in batches:
        for zone, date, at, until, count in zip(*(column.to_pylist() for column in batch.columns)):
            if (zone, date) != day:
                if unserved:
                    yield result()
                day, unserved, servable, ends, free = (zone, date), 0, 0, [], {}
            while ends and ends[0] <= at:
                del free[heapq.heappop(ends)]
            if until is not None:
                if until not in free:
                    heapq.heappush(ends, until)
                free[until] = free.get(until, 0) + count
                continue
            unserved += count
            while count and ends:
                taken = min(count, free[ends[0]])
                free[ends[0]] -= taken
                servable, count = servable + taken, count - taken
                if not free[ends[0]]:
                    del free[heapq.heappop(ends)]
    if unserved:
        yield result()


def idle_driver_what_if(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone and day: bookings that found no driver, and the most of them that idle drivers could have served.

    Spells and bookings of the same second are counted together first, so a zone's day
    stays bounded however many rides it has.
    """
    spells = in_zones(idle_spells(rides).withColumnRenamed("drop_location", "pickup_location"), zones)
    waiting = in_zones(rides.where("booking_ts is not null and booking_status = 'No Driver Found'"), zones)
    events = spells.select("zone_name", F.col("idle_from").alias("at"), microseconds("idle_until").alias("until")) \
        .unionByName(waiting.select("zone_name", F.col("booking_ts").alias("at"), F.lit(None).cast("long").alias("until")))
    counted = events.groupBy("zone_name", F.col("at").cast("date").alias("booking_date"), microseconds("at").alias("at"), "until") \
        .agg(F.count(F.lit(1)).alias("count"))
    # Spells that begin with a booking can serve it.
    return counted.repartition("zone_name", "booking_date") \
        .sortWithinPartitions("zone_name", "booking_date", "at", F.col("until").asc_nulls_last()) \
        .mapInArrow(_served, "zone_name string, booking_date date, unserved long, servable long")
