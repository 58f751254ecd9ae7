"""Pickup, drop and route reports, and matching locations to the zone list.

The zone list is a fixed table of about 150 rows that does not grow with the
bookings, so Spark broadcasts it and bookings don't shuffle to meet it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.numeric import (
    exact_mean, exact_sum, percent, round_half_even, safe_div,
)
from ridelens.operators.features import over_rides
from ridelens.operators.timeseries import is_completed
from ridelens.functions.scalars import one_value


def zone_key(c: str | Column) -> Column:
    """Location text as matched against zone names: trimmed and lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def zone_lookup(zones: DataFrame) -> DataFrame:
    """The zone list keyed by matching text; Spark broadcasts it as long as it is small."""
    return zones.select(zone_key("zone_name").alias("_zone_key"), "area", "kind")


def location_summary(rides: DataFrame, location: str, k: int = 10) -> DataFrame:
    """The k busiest values of a location column with customers, mean fare and wait ratio."""
    return (
        rides.where(F.col(location).isNotNull())
        .groupBy(location)
        .agg(
            F.count("booking_id").alias("bookings"),
            F.count("customer_id").alias("customer_rows"),
            F.count_distinct("customer_id").alias("distinct_customers"),
            round_half_even(exact_mean("booking_value")).alias("avg_fare"),
            round_half_even(exact_mean("wait_ratio")).alias("avg_wait_ratio"),
        )
        .orderBy(F.col("bookings").desc(), F.col(location))
        .limit(k)
    )


def top_pickup_locations(rides: DataFrame, k: int = 10) -> DataFrame:
    """The busiest pickup locations (exact text)."""
    return location_summary(rides, "pickup_location", k)


def top_drop_locations(rides: DataFrame, k: int = 10) -> DataFrame:
    """The busiest drop locations (exact text)."""
    return location_summary(rides, "drop_location", k)


def _routes(rides: DataFrame) -> DataFrame:
    return rides.where(F.col("pickup_location").isNotNull() & F.col("drop_location").isNotNull())


def top_routes(rides: DataFrame, k: int = 10) -> DataFrame:
    """Directed routes with the highest rounded mean fare; no minimum ride count."""
    return (
        _routes(rides)
        .groupBy("pickup_location", "drop_location")
        .agg(
            F.count("booking_id").alias("bookings"),
            round_half_even(exact_mean("booking_value")).alias("avg_fare"),
            round_half_even(exact_mean("commission")).alias("avg_commission"),
            round_half_even(exact_mean("ride_distance")).alias("avg_distance"),
        )
        .orderBy(F.col("avg_fare").desc_nulls_last(), "pickup_location", "drop_location")
        .limit(k)
    )


def top_wait_locations(rides: DataFrame, k: int = 10) -> DataFrame:
    """Pickup locations with the longest unrounded mean wait."""
    return (
        rides.where(F.col("pickup_location").isNotNull())
        .groupBy("pickup_location")
        .agg(exact_mean("avg_ctat").alias("avg_wait"), F.count("booking_id").alias("bookings"))
        .orderBy(F.col("avg_wait").desc_nulls_last(), "pickup_location")
        .limit(k)
    )


def zone_wait_gap(rides: DataFrame, threshold: float = 40.0) -> DataFrame:
    """Each pickup's mean wait as percent above the overall mean, flagged at a threshold."""
    overall = one_value(rides.select(F.avg("avg_ctat")))
    per_zone = (
        rides.where(F.col("pickup_location").isNotNull())
        .groupBy("pickup_location")
        .agg(F.avg("avg_ctat").alias("avg_wait"))
    )
    gap = safe_div((F.col("avg_wait") - overall) * 100.0, overall)
    return per_zone.select(
        "pickup_location", "avg_wait", gap.alias("gap_pct"),
        F.coalesce(gap >= F.lit(threshold), F.lit(False)).alias("flagged"),
    )


def route_revenue_share(rides: DataFrame, k: int = 10) -> DataFrame:
    """Share and running share of completed-ride revenue held by the top routes."""
    completed = rides.where(is_completed())
    total = one_value(completed.select(exact_sum("booking_value")))
    top = (
        _routes(completed)
        .groupBy("pickup_location", "drop_location")
        .agg(exact_sum("booking_value").alias("fare_total"))
        .orderBy(F.col("fare_total").desc_nulls_last(), "pickup_location", "drop_location")
        .limit(k)
    )
    # The window runs over the k rows kept by the limit, not over the rides.
    order = Window.orderBy(F.col("fare_total").desc_nulls_last(), "pickup_location", "drop_location")
    ranked = top.withColumn("rank", F.row_number().over(order)).withColumn(
        "share", percent("fare_total", total)
    )
    return ranked.withColumn(
        "cumulative_share",
        F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, 0)),
    ).select("rank", "pickup_location", "drop_location", "fare_total", "share", "cumulative_share")


def airport_route_earnings(rides: DataFrame, pattern: str = "Airport") -> DataFrame:
    """Driver earnings after commission, airport routes against the rest, completed rides."""
    touches = F.coalesce(F.col("pickup_location").contains(pattern), F.lit(False)) | F.coalesce(
        F.col("drop_location").contains(pattern), F.lit(False)
    )
    net = F.col("booking_value") - F.col("commission")
    both = net.isNotNull() & F.col("ride_distance").isNotNull()
    return (
        rides.where(is_completed())
        .withColumn("route_class", F.when(touches, F.lit("airport")).otherwise(F.lit("other")))
        .groupBy("route_class")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.avg(net).alias("avg_net_per_ride"),
            safe_div(F.sum(F.when(both, net)), F.sum(F.when(both, F.col("ride_distance")))).alias(
                "net_per_km"
            ),
        )
    )


def zone_area_revenue(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Completed rides and revenue per district of the pickup zone; unmatched under NULL."""
    completed = rides.where(is_completed())
    total = one_value(completed.select(F.sum("booking_value")))
    matched = completed.join(
        zone_lookup(zones), zone_key("pickup_location") == F.col("_zone_key"), "left"
    )
    return matched.groupBy("area").agg(
        F.count(F.lit(1)).alias("rides"),
        F.coalesce(F.sum("booking_value"), F.lit(0.0)).alias("fare_total"),
    ).withColumn("share", percent("fare_total", total))


def unmatched_locations(deduped: DataFrame, zones: DataFrame) -> DataFrame:
    """Location values matching no zone, with how many pickup and drop fields hold them."""
    values = deduped.select(
        F.explode(F.array("pickup_location", "drop_location")).alias("location")
    ).where(F.col("location").isNotNull())
    return (
        values.join(zone_lookup(zones), zone_key("location") == F.col("_zone_key"), "left_anti")
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


_R2 = "round_even(({x}) * 100, 0) / 100"
_MEAN = "CAST(sum(CAST({c} AS DECIMAL(28,8))) AS DOUBLE) / nullif(count({c}), 0)"


def _location_summary_sql(loc: str) -> str:
    return over_rides(f"""
SELECT {loc}, count(booking_id) AS bookings, count(customer_id) AS customer_rows,
  count(DISTINCT customer_id) AS distinct_customers,
  {_R2.format(x=_MEAN.format(c="booking_value"))} AS avg_fare,
  {_R2.format(x=_MEAN.format(c="wait_ratio"))} AS avg_wait_ratio
FROM rides WHERE {loc} IS NOT NULL GROUP BY {loc}
ORDER BY bookings DESC, {loc} LIMIT 10
""")


#: Edits up to which a location is taken for a misspelt zone.
MOST_EDITS = 2


def suggest_zones(locations: DataFrame, zones: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """The rows of ``locations`` with ``suggested_zone``, the zone_name nearest to ``location``, and ``edits``.

    Both are null if more edits are needed; of zones equally near the first by name is taken. A
    zone's name is cut into one piece more than the edits allowed, so that one piece at
    least is unchanged in the location. Only zones found by such a piece are compared.
    """
    pieces = most_edits + 1
    name = zone_key("zone_name")
    cuts = [F.floor(F.length(name) * i / pieces).cast("int") for i in range(pieces + 1)]
    index = zones.select("zone_name", name.alias("_name"), F.explode(F.array(*[
        F.substring(name, a + 1, b - a) for a, b in zip(cuts, cuts[1:])])).alias("_piece"))
    sizes = [row["size"] for row in index.select(F.length("_piece").alias("size")).distinct().collect()]
    longest = one_value(index.select(F.max(F.length("_name")))) + most_edits
    texts = locations.select("location", zone_key("location").alias("_text")).distinct().where(F.length("_text") <= longest)
    starts, size = F.sequence(F.lit(1), F.length("_text") + 1), F.array(*map(F.lit, sizes))
    parts = F.flatten(F.transform(size, lambda n: F.transform(starts, lambda at: F.substring(F.col("_text"), at, n))))
    found = texts.withColumn("_piece", F.explode(F.array_distinct(parts))).join(index, "_piece") \
        .withColumn("edits", F.levenshtein("_text", "_name", most_edits)).where("edits >= 0") \
        .groupBy("location").agg(F.min(F.struct("edits", "zone_name")).alias("best"))
    return locations.join(found, "location", "left") \
        .select(locations["*"], F.col("best.zone_name").alias("suggested_zone"), F.col("best.edits").alias("edits"))


# DuckDB reference: busiest pickup locations.
TOP_PICKUP_LOCATIONS_SQL = _location_summary_sql("pickup_location")

# DuckDB reference: busiest drop locations.
TOP_DROP_LOCATIONS_SQL = _location_summary_sql("drop_location")

# DuckDB reference: routes with the highest rounded mean fare.
TOP_ROUTES_SQL = over_rides(f"""
SELECT pickup_location, drop_location, count(booking_id) AS bookings,
  {_R2.format(x=_MEAN.format(c="booking_value"))} AS avg_fare,
  {_R2.format(x=_MEAN.format(c="commission"))} AS avg_commission,
  {_R2.format(x=_MEAN.format(c="ride_distance"))} AS avg_distance
FROM rides WHERE pickup_location IS NOT NULL AND drop_location IS NOT NULL
GROUP BY 1, 2 ORDER BY avg_fare DESC NULLS LAST, pickup_location, drop_location LIMIT 10
""")

# DuckDB reference: pickups with the longest mean wait.
TOP_WAIT_LOCATIONS_SQL = over_rides(f"""
SELECT pickup_location, {_MEAN.format(c="avg_ctat")} AS avg_wait, count(booking_id) AS bookings
FROM rides WHERE pickup_location IS NOT NULL GROUP BY 1
ORDER BY avg_wait DESC NULLS LAST, pickup_location LIMIT 10
""")

# DuckDB reference: pickup wait against the overall mean.
ZONE_WAIT_GAP_SQL = over_rides("""
, o AS (SELECT avg(avg_ctat) AS overall FROM rides)
SELECT pickup_location, avg(avg_ctat) AS avg_wait,
  100.0 * (avg(avg_ctat) - any_value(overall)) / nullif(any_value(overall), 0) AS gap_pct,
  coalesce(100.0 * (avg(avg_ctat) - any_value(overall)) / nullif(any_value(overall), 0) >= 40,
           false) AS flagged
FROM rides, o WHERE pickup_location IS NOT NULL GROUP BY pickup_location
""")

# DuckDB reference: revenue share of the top ten routes.
ROUTE_REVENUE_SHARE_SQL = over_rides("""
, t AS (SELECT sum(booking_value) AS total FROM rides WHERE booking_status = 'Completed'),
top AS (
  SELECT pickup_location, drop_location, sum(booking_value) AS fare_total FROM rides
  WHERE booking_status = 'Completed' AND pickup_location IS NOT NULL AND drop_location IS NOT NULL
  GROUP BY 1, 2 ORDER BY fare_total DESC NULLS LAST, pickup_location, drop_location LIMIT 10
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY fare_total DESC NULLS LAST, pickup_location,
                                 drop_location) AS INTEGER) AS rank,
    pickup_location, drop_location, fare_total,
    100.0 * fare_total / nullif(total, 0) AS share
  FROM top, t
)
SELECT *, sum(share) OVER (ORDER BY rank) AS cumulative_share FROM ranked
""")

# DuckDB reference: airport routes against the rest.
AIRPORT_ROUTE_EARNINGS_SQL = over_rides("""
SELECT CASE WHEN coalesce(contains(pickup_location, 'Airport'), false)
              OR coalesce(contains(drop_location, 'Airport'), false)
            THEN 'airport' ELSE 'other' END AS route_class,
  count(*) AS rides, avg(booking_value - commission) AS avg_net_per_ride,
  sum(booking_value - commission) FILTER (WHERE booking_value IS NOT NULL AND ride_distance IS NOT NULL)
    / nullif(sum(ride_distance) FILTER (WHERE booking_value IS NOT NULL AND ride_distance IS NOT NULL), 0)
    AS net_per_km
FROM rides WHERE booking_status = 'Completed' GROUP BY 1
""")

# DuckDB reference: completed revenue per district.
ZONE_AREA_REVENUE_SQL = over_rides("""
, c AS (SELECT * FROM rides WHERE booking_status = 'Completed'),
t AS (SELECT sum(booking_value) AS total FROM c)
SELECT z.area, count(*) AS rides, coalesce(sum(c.booking_value), 0) AS fare_total,
  100.0 * coalesce(sum(c.booking_value), 0) / nullif(any_value(t.total), 0) AS share
FROM c LEFT JOIN zones z ON lower(trim(c.pickup_location)) = lower(trim(z.zone_name))
CROSS JOIN t GROUP BY z.area
""")

# DuckDB reference: locations matching no zone.
UNMATCHED_LOCATIONS_SQL = f"""
WITH kept AS ({"SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY received_at DESC, feed_offset DESC) = 1"}),
vals AS (
  SELECT pickup_location AS location FROM kept WHERE pickup_location IS NOT NULL
  UNION ALL SELECT drop_location FROM kept WHERE drop_location IS NOT NULL
)
SELECT location, count(*) AS occurrences FROM vals
WHERE lower(trim(location)) NOT IN (SELECT lower(trim(zone_name)) FROM zones)
GROUP BY location
"""
