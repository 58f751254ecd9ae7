"""Demand and revenue over days, months, hours and the calendar hierarchy.

Gap filling joins the per-period aggregate onto a generated calendar after
aggregating, so the calendar is as long as the date span, never the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.numeric import count_if, percent, round_half_even, safe_div, sum_or_zero
from ridelens.operators.features import over_rides
from ridelens.schema import CANCELLED_STATUSES, COMPLETED

def is_completed():
    """Status exactly 'Completed'."""
    return F.col("booking_status") == F.lit(COMPLETED)


def is_cancelled():
    """Status exactly 'Cancelled by Driver' or 'Cancelled by Customer'."""
    return F.col("booking_status").isin(*CANCELLED_STATUSES)


def day_calendar(rides: DataFrame, col: str = "booking_date") -> DataFrame:
    """Every day from the earliest to the latest non-null date."""
    span = rides.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias(col)
    )


def daily_volume(rides: DataFrame) -> DataFrame:
    """Total, completed and cancelled bookings per day; days without rides give 0."""
    counts = (
        rides.where(F.col("booking_date").isNotNull())
        .groupBy("booking_date")
        .agg(
            F.count("booking_id").alias("bookings"),
            count_if(F.col("booking_id").isNotNull() & is_completed()).alias("completed"),
            count_if(F.col("booking_id").isNotNull() & is_cancelled()).alias("cancelled"),
        )
    )
    return (
        day_calendar(rides)
        .join(counts, "booking_date", "left")
        .fillna(0, ["bookings", "completed", "cancelled"])
        .orderBy("booking_date")
    )


def monthly_avg_fare(rides: DataFrame) -> DataFrame:
    """Mean fare per calendar month, labelled by month end; empty months give NULL."""
    span = rides.agg(
        F.trunc(F.min("booking_date"), "month").alias("_lo"),
        F.trunc(F.max("booking_date"), "month").alias("_hi"),
    )
    months = span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_m")
    ).select(F.last_day("_m").alias("month_end"))
    fares = (
        rides.where(F.col("booking_date").isNotNull())
        .groupBy(F.last_day("booking_date").alias("month_end"))
        .agg(F.avg("booking_value").alias("avg_fare"))
    )
    return months.join(fares, "month_end", "left").orderBy("month_end")


def hourly_demand(rides: DataFrame) -> DataFrame:
    """Rides per observed pickup hour, in hour order."""
    return (
        rides.where(F.col("pickup_hour").isNotNull())
        .groupBy("pickup_hour")
        .agg(F.count(F.lit(1)).alias("rides"))
        .orderBy("pickup_hour")
    )


def hourly_efficiency(rides: DataFrame) -> DataFrame:
    """Unrounded mean speed efficiency per observed pickup hour."""
    return (
        rides.where(F.col("pickup_hour").isNotNull())
        .groupBy("pickup_hour")
        .agg(F.avg("speed_efficiency").alias("avg_speed_efficiency"))
        .orderBy("pickup_hour")
    )


def daily_kpis(rides: DataFrame) -> DataFrame:
    """Per day with rides: bookings, completions, cancellations, revenue, mean wait and rating."""
    return (
        rides.where(F.col("booking_date").isNotNull())
        .groupBy("booking_date")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            count_if(is_completed()).alias("completed"),
            count_if(is_cancelled()).alias("cancelled"),
            sum_or_zero(F.when(is_completed(), F.col("booking_value"))).alias("completed_fare"),
            F.avg("avg_ctat").alias("avg_wait"),
            F.avg(F.when(is_completed(), F.col("driver_rating"))).alias("avg_driver_rating"),
        )
        .withColumn("completion_rate", percent("completed", "bookings"))
        .select("booking_date", "bookings", "completed", "cancelled", "completion_rate",
                "completed_fare", "avg_wait", "avg_driver_rating")
        .orderBy("booking_date")
    )


def seasonal_revenue(rides: DataFrame) -> DataFrame:
    """Bookings, completion rate and completed fare by year, quarter and month, with subtotals."""
    dated = rides.where(F.col("booking_date").isNotNull()).select(
        F.year("booking_date").alias("year"),
        F.quarter("booking_date").alias("quarter"),
        F.month("booking_date").alias("month"),
        "booking_id", "booking_status", "booking_value",
    )
    rolled = dated.rollup("year", "quarter", "month").agg(
        F.grouping_id().alias("_level"),
        F.count("booking_id").alias("bookings"),
        count_if(F.col("booking_id").isNotNull() & is_completed()).alias("_completed"),
        sum_or_zero(F.when(is_completed(), F.col("booking_value"))).alias("completed_fare"),
    )
    level = (
        F.when(F.col("_level") == 0, F.lit("month"))
        .when(F.col("_level") == 1, F.lit("quarter"))
        .when(F.col("_level") == 3, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(
        level.alias("level"), "year", "quarter", "month", "bookings",
        round_half_even(percent("_completed", "bookings")).alias("completion_rate"),
        "completed_fare",
    )


def peak_demand_lift(rides: DataFrame, peak: tuple[int, int] = (16, 19),
                     base: tuple[int, int] = (7, 10)) -> DataFrame:
    """Bookings per hour in a peak range of hours against a base range; ranges are half-open."""
    hour = F.col("pickup_hour")
    row = rides.agg(
        count_if((hour >= peak[0]) & (hour < peak[1])).alias("_peak"),
        count_if((hour >= base[0]) & (hour < base[1])).alias("_base"),
    )
    peak_rate = F.col("_peak") / F.lit(float(peak[1] - peak[0]))
    base_rate = F.col("_base") / F.lit(float(base[1] - base[0]))
    return row.select(
        peak_rate.alias("peak_per_hour"),
        base_rate.alias("base_per_hour"),
        safe_div(peak_rate, base_rate).alias("lift"),
    )


_CANCELLED_SQL = "booking_status IN ('Cancelled by Driver', 'Cancelled by Customer')"

# DuckDB reference: daily counts over one continuous calendar.
DAILY_VOLUME_SQL = over_rides(f"""
, cal AS (
  SELECT CAST(unnest(generate_series(min(booking_date), max(booking_date), INTERVAL 1 DAY)) AS DATE)
    AS booking_date FROM rides
),
counts AS (
  SELECT booking_date, count(booking_id) AS bookings,
    count_if(booking_id IS NOT NULL AND booking_status = 'Completed') AS completed,
    count_if(booking_id IS NOT NULL AND {_CANCELLED_SQL}) AS cancelled
  FROM rides WHERE booking_date IS NOT NULL GROUP BY booking_date
)
SELECT c.booking_date, coalesce(n.bookings, 0) AS bookings,
  coalesce(n.completed, 0) AS completed, coalesce(n.cancelled, 0) AS cancelled
FROM cal c LEFT JOIN counts n USING (booking_date)
""")

# DuckDB reference: mean fare per month end.
MONTHLY_AVG_FARE_SQL = over_rides("""
, cal AS (
  SELECT CAST(last_day(unnest(generate_series(date_trunc('month', min(booking_date)),
    date_trunc('month', max(booking_date)), INTERVAL 1 MONTH))) AS DATE) AS month_end FROM rides
),
fares AS (
  SELECT last_day(booking_date) AS month_end, avg(booking_value) AS avg_fare
  FROM rides WHERE booking_date IS NOT NULL GROUP BY 1
)
SELECT c.month_end, f.avg_fare FROM cal c LEFT JOIN fares f USING (month_end)
""")

# DuckDB reference: rides per pickup hour.
HOURLY_DEMAND_SQL = over_rides("""
SELECT pickup_hour, count(*) AS rides FROM rides WHERE pickup_hour IS NOT NULL GROUP BY 1
""")

# DuckDB reference: mean speed efficiency per pickup hour.
HOURLY_EFFICIENCY_SQL = over_rides("""
SELECT pickup_hour, avg(speed_efficiency) AS avg_speed_efficiency
FROM rides WHERE pickup_hour IS NOT NULL GROUP BY 1
""")

# DuckDB reference: daily dashboard figures.
DAILY_KPIS_SQL = over_rides(f"""
SELECT booking_date, count(*) AS bookings,
  count_if(booking_status = 'Completed') AS completed,
  count_if({_CANCELLED_SQL}) AS cancelled,
  100.0 * count_if(booking_status = 'Completed') / count(*) AS completion_rate,
  coalesce(sum(booking_value) FILTER (WHERE booking_status = 'Completed'), 0) AS completed_fare,
  avg(avg_ctat) AS avg_wait,
  avg(driver_rating) FILTER (WHERE booking_status = 'Completed') AS avg_driver_rating
FROM rides WHERE booking_date IS NOT NULL GROUP BY booking_date
""")

# DuckDB reference: year, quarter and month roll-up.
SEASONAL_REVENUE_SQL = over_rides("""
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'all' END AS level,
  year, quarter, month, count(booking_id) AS bookings,
  round_even(100.0 * count_if(booking_id IS NOT NULL AND booking_status = 'Completed')
    / nullif(count(booking_id), 0) * 100, 0) / 100 AS completion_rate,
  coalesce(sum(booking_value) FILTER (WHERE booking_status = 'Completed'), 0) AS completed_fare
FROM (SELECT CAST(year(booking_date) AS INTEGER) AS year,
             CAST(quarter(booking_date) AS INTEGER) AS quarter,
             CAST(month(booking_date) AS INTEGER) AS month, *
      FROM rides WHERE booking_date IS NOT NULL)
GROUP BY ROLLUP (year, quarter, month)
""")

# DuckDB reference: evening peak against morning hours.
PEAK_DEMAND_LIFT_SQL = over_rides("""
SELECT count_if(pickup_hour >= 16 AND pickup_hour < 19) / 3.0 AS peak_per_hour,
  count_if(pickup_hour >= 7 AND pickup_hour < 10) / 3.0 AS base_per_hour,
  (count_if(pickup_hour >= 16 AND pickup_hour < 19) / 3.0)
    / nullif(count_if(pickup_hour >= 7 AND pickup_hour < 10) / 3.0, 0) AS lift
FROM rides
""")
