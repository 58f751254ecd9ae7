"""What each driver is owed per week, with later corrections settled in the week they took effect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.numeric import EXACT_SUM_TYPE, nan_to_null
from ridelens.operators.history import BOOKING_HISTORY_SQL
from ridelens.operators.timeseries import is_completed
from ridelens.schema import COMMISSION_RATE

PAYOUTS_SCHEMA = "driver_id string, week_start date, earned double, corrections double, payout double"


def weekly_payouts(history: DataFrame, commission: float = COMMISSION_RATE) -> DataFrame:
    """Per driver and week, from Monday: fares earned after commission, corrections, and both together.

    ``history`` has every version of each booking. A completed version adds its fare in the
    week in which it begins to hold, and takes it back in the week in which it ends. So a
    correction leaves earlier weeks as they are, and a payout can be negative.
    """
    worth = (nan_to_null("booking_value") * (1 - commission)).cast(EXACT_SUM_TYPE)
    versions = history.where(is_completed() & F.col("driver_id").isNotNull()) \
        .select("driver_id", "valid_from", "valid_to", (F.col("version") == 1).alias("first"), worth.alias("worth")).where("worth <> 0")
    entries = versions.select("driver_id", F.inline(F.array(
        F.struct(F.col("valid_from").alias("at"), F.col("first").alias("earned"), F.col("worth").alias("amount")),
        F.struct(F.col("valid_to").alias("at"), F.lit(False).alias("earned"), (-F.col("worth")).alias("amount"))))).where("at is not null")
    none = F.lit(0).cast(EXACT_SUM_TYPE)
    sums = entries.groupBy("driver_id", F.date_trunc("week", "at").cast("date").alias("week_start")).agg(
        F.sum(F.when(F.col("earned"), F.col("amount")).otherwise(none)).alias("earned"),
        F.sum(F.when(F.col("earned"), none).otherwise(F.col("amount"))).alias("corrections"), F.sum("amount").alias("payout"))
    return sums.select("driver_id", "week_start", *[F.round(c, 2).cast("double").alias(c) for c in ("earned", "corrections", "payout")])


# DuckDB reference: each version's fare is added when it begins and taken back when it ends.
DRIVER_WEEKLY_PAYOUTS_SQL = f"""
WITH worth AS (SELECT driver_id, version, valid_from, valid_to, CAST(booking_value * 0.75 AS DECIMAL(28, 8)) AS w FROM ({BOOKING_HISTORY_SQL})
  WHERE booking_status = 'Completed' AND driver_id IS NOT NULL AND NOT isnan(booking_value)),
entries AS (SELECT driver_id, valid_from AS moment, CASE WHEN version = 1 THEN w ELSE 0 END AS e, CASE WHEN version = 1 THEN 0 ELSE w END AS c
  FROM worth WHERE w <> 0 UNION ALL SELECT driver_id, valid_to, 0, -w FROM worth WHERE w <> 0 AND valid_to IS NOT NULL)
SELECT driver_id, date_trunc('week', moment)::DATE AS week_start, round(sum(e), 2)::DOUBLE AS earned,
  round(sum(c), 2)::DOUBLE AS corrections, round(sum(e + c), 2)::DOUBLE AS payout
FROM entries GROUP BY ALL
"""
