"""Demand in time and place: sessions, waiting riders, the last completed ride, and forecasts per zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.datetime import microseconds
from ridelens.functions.numeric import count_if
from ridelens.functions.scalars import one_value
from ridelens.operators.features import over_rides
from ridelens.operators.locations import zone_key
from ridelens.operators.timelines import running
from ridelens.operators.timeseries import is_completed

#: Bookings of a customer that are less far apart belong to one session.
SESSION_MINUTES = 30
#: Weeks that a forecast learns from, and how many weeks of a zone's own the habit of all zones counts for.
FORECAST_WEEKS, SHARED_WEEKS = 8, 16
FORECAST_DAYS = 7


def in_zones(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """The rows whose pickup location is a zone, with ``zone_name``; Spark broadcasts the zones as long as they are small."""
    names = zones.select(zone_key("zone_name").alias("_zone"), "zone_name")
    return rows.join(names, zone_key("pickup_location") == F.col("_zone")).drop("_zone")


def booking_sessions(rides: DataFrame, minutes: int = SESSION_MINUTES) -> DataFrame:
    """(customer_id, session_start, session_end, attempts, ends_in_ride) of each session.

    Sessions are found within each day first. A customer then has few of them however
    many rides there are, so joining them across midnight needs no large group.
    """
    ts = F.col("booking_ts")
    single = rides.where("customer_id is not null and booking_ts is not null").select(
        "customer_id", ts.cast("date").alias("day"), ts.alias("session_start"), ts.alias("session_end"),
        F.lit(1).cast("long").alias("attempts"), "booking_id", "booking_status")
    daily = _joined_parts(single, ["customer_id", "day"], ["session_start", "booking_id", "booking_status"], minutes).select(
        "customer_id", "session_start", "session_end", "attempts",
        F.coalesce(F.col("booking_status") == "Completed", F.lit(False)).alias("ends_in_ride"))
    return _joined_parts(daily, ["customer_id"], ["session_start"], minutes)


def _joined_parts(parts: DataFrame, keys: Sequence[str], order: Sequence[str], minutes: int) -> DataFrame:
    """Parts of sessions with the same keys, joined if less than ``minutes`` apart; other columns are those of the last part."""
    def apart(earlier: str, later: str) -> Column:
        return F.coalesce(microseconds(later) - microseconds(earlier) >= minutes * 60_000_000, F.lit(True))

    along = Window.partitionBy(*keys).orderBy(*order)
    rows = parts.withColumns({
        "_previous": F.lag("session_end").over(along), "_next": F.lead("session_start").over(along),
        "_so_far": F.sum("attempts").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    opens = apart("_previous", "session_start")
    rows = running(rows, keys, "session_start", F.when(opens, F.col("session_start")), "_opened", stretch=None)
    rows = running(rows, keys, "session_start", F.when(opens, F.col("_so_far") - F.col("attempts")), "_before", stretch=None)
    return rows.where(apart("session_end", "_next")) \
        .withColumns({"session_start": F.col("_opened"), "attempts": F.col("_so_far") - F.col("_before")}).select(*parts.columns)


def sessions_with_ride(sessions: DataFrame) -> DataFrame:
    """One row: the number of sessions, and the percentage that ends in a ride."""
    return sessions.agg(F.count(F.lit(1)).alias("sessions"), F.try_divide(
        100.0 * count_if(F.col("ends_in_ride")), F.count(F.lit(1))).alias("ends_in_ride_pct"))


def peak_waiting_riders(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone and day on which a wait begins: the most riders waiting at once, and when that was first so.

    A rider waits from the time of booking, included, to the end of the wait, excluded.
    """
    seconds = F.round(F.col("avg_ctat") * 60).cast("int")
    waits = in_zones(rides.where("booking_ts is not null"), zones).select("zone_name", "booking_ts", seconds.alias("seconds")) \
        .where("seconds > 0")

    def event(at: Column, change: int, begun: int) -> Column:
        return F.struct(at.cast("timestamp_ntz").alias("at"), F.lit(change).alias("change"), F.lit(begun).alias("begun"))

    # Midnight is an event too, as riders may be waiting since the day before.
    ts = F.col("booking_ts")
    events = waits.select("zone_name", F.inline(F.array(
        event(ts, 1, 1), event(ts + F.make_dt_interval(secs=F.col("seconds")), -1, 0), event(ts.cast("date"), 0, 0)))) \
        .groupBy("zone_name", "at").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    most = F.max(F.struct("waiting", (-microseconds("at")).alias("first"), "at"))
    return running(events, ["zone_name"], "at", F.col("change"), "waiting", kind="sum", stretch="hour") \
        .groupBy("zone_name", F.col("at").cast("date").alias("booking_date")).agg(most.alias("peak"), F.sum("begun").alias("begun")) \
        .where("begun > 0").select("zone_name", "booking_date", F.col("peak.waiting").alias("peak_riders"), F.col("peak.at").alias("peak_at"))


def minutes_since_zone_completion(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Per booking: the latest earlier booking time of a completed ride from the same zone, and the minutes since."""
    rows = in_zones(rides.where("booking_ts is not null"), zones).select("booking_id", "zone_name", "booking_ts", "booking_status")
    found = running(rows, ["zone_name"], "booking_ts", F.when(is_completed(), F.col("booking_ts")), "last_completed_ts",
                    earlier_only=True, stretch="hour")
    minutes = (microseconds("booking_ts") - microseconds("last_completed_ts")) / 60_000_000.0
    return found.select("booking_id", "zone_name", "last_completed_ts", minutes.alias("minutes_since"))


def zone_demand_forecast(rides: DataFrame, zones: DataFrame, weeks: int = FORECAST_WEEKS,
                         shared_weeks: float = SHARED_WEEKS) -> DataFrame:
    """(zone_name, booking_date, forecast, actual) for each zone and each of the last seven days.

    A zone's forecast is its mean for that weekday over the weeks before, drawn towards
    the zone's daily level times the weekday's usual share in all zones. The fewer rides
    a zone has, the more chance there is in its own weekdays.
    """
    end = one_value(rides.select(F.max("booking_date")))
    first = F.date_sub(end, FORECAST_DAYS - 1)
    daily = in_zones(rides.where(F.col("booking_date") >= F.date_sub(first, 7 * weeks)), zones) \
        .groupBy("zone_name", "booking_date").agg(F.count(F.lit(1)).alias("rides"))
    past = daily.where(F.col("booking_date") < first).groupBy("zone_name", F.weekday("booking_date").alias("weekday")) \
        .agg(F.sum("rides").alias("own"))
    zone, weekday = Window.partitionBy("zone_name"), Window.partitionBy("weekday")
    grid = zones.select("zone_name", F.explode(F.sequence(first, end)).alias("booking_date")) \
        .withColumn("weekday", F.weekday("booking_date"))
    known = grid.join(past, ["zone_name", "weekday"], "left").join(daily, ["zone_name", "booking_date"], "left") \
        .fillna(0, ["own", "rides"])
    # The grid has seven rows for each zone, however many rides there are.
    usual = F.try_divide(F.sum("own").over(weekday), F.sum("own").over(Window.partitionBy()))
    level = F.sum("own").over(zone) * F.coalesce(usual, F.lit(0.0)) / weeks
    forecast = (F.col("own") + shared_weeks * level) / (weeks + shared_weeks)
    return known.select("zone_name", "booking_date", forecast.alias("forecast"), F.col("rides").alias("actual"))


_SQL_ZONED = "rides r JOIN zones z ON lower(trim(r.pickup_location)) = lower(trim(z.zone_name))"

# DuckDB reference: sessions by the gap to the booking before.
BOOKING_SESSIONS_SQL = over_rides("""
, gaps AS (SELECT *, coalesce(booking_ts - lag(booking_ts) OVER w >= INTERVAL 30 MINUTE, true) AS opened FROM rides
  WHERE customer_id IS NOT NULL AND booking_ts IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY booking_ts, booking_id)),
numbered AS (SELECT *, sum(opened::INT) OVER (PARTITION BY customer_id ORDER BY booking_ts, booking_id) AS n FROM gaps)
SELECT customer_id, min(booking_ts) AS session_start, max(booking_ts) AS session_end, count(*) AS attempts,
  coalesce(last(booking_status ORDER BY booking_ts, booking_id) = 'Completed', false) AS ends_in_ride
FROM numbered GROUP BY customer_id, n
""")

# DuckDB reference: every start of a wait and every midnight is tried as the peak.
PEAK_WAITING_RIDERS_SQL = over_rides(f"""
, waits AS (SELECT zone_name, booking_ts AS a, booking_ts + to_seconds(round(avg_ctat * 60)) AS b FROM {_SQL_ZONED}
  WHERE booking_ts IS NOT NULL AND avg_ctat > 0),
tried AS (SELECT DISTINCT zone_name, unnest([a, date_trunc('day', a)]) AS moment FROM waits),
counted AS (SELECT t.zone_name, moment, count(w.a) AS n FROM tried t LEFT JOIN waits w
  ON w.zone_name = t.zone_name AND w.a <= moment AND w.b > moment GROUP BY ALL)
SELECT zone_name, moment::DATE AS booking_date, max(n) AS peak_riders, arg_max(moment, (n, -epoch_us(moment))) AS peak_at FROM counted GROUP BY ALL
""")

# DuckDB reference: an as-of join on strictly earlier completed rides.
MINUTES_SINCE_ZONE_COMPLETION_SQL = over_rides(f"""
, zoned AS (SELECT booking_id, zone_name, booking_ts, booking_status FROM {_SQL_ZONED} WHERE booking_ts IS NOT NULL),
done AS (SELECT DISTINCT zone_name, booking_ts AS ts FROM zoned WHERE booking_status = 'Completed')
SELECT booking_id, q.zone_name, ts AS last_completed_ts, epoch_us(booking_ts - ts) / 6e7 AS minutes_since
FROM zoned q ASOF LEFT JOIN done d ON q.zone_name = d.zone_name AND q.booking_ts > d.ts
""")
