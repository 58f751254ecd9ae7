"""Profiles of the raw bookings: schema, summaries, missing values and domains.

Each profile is one aggregate over the table; per-column results are stacked
into rows afterwards, so a wide table costs one scan, not one per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.numeric import count_if, nan_to_null
from ridelens.operators.quantiles import exact_quantiles
from ridelens.schema import CATEGORICAL_COLUMNS, FLAG_COLUMNS, RAW_DOUBLE_COLUMNS


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first n rows in a stated order (a distributed top-n)."""
    return df.orderBy(*order_by).limit(n)


def preview_bookings(bookings: DataFrame, n: int = 5) -> DataFrame:
    """The first raw bookings by arrival: received_at, then feed_offset."""
    return preview_rows(bookings, ["received_at", "feed_offset"], n)


def profile_schema(df: DataFrame) -> DataFrame:
    """Position, name, type and non-null count of each column, with the row count."""
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"), F.col("_rows").alias("rows"))
        for i, f in enumerate(fields)
    ])))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Missing values per column: NULL, or NaN in floating-point columns."""
    fields = df.schema.fields

    def missing(f: T.StructField):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return count_if(c.isNull() | F.isnan(c))
        return count_if(c.isNull())

    row = df.agg(*[missing(f).alias(f"_m{i}") for i, f in enumerate(fields)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing"))
        for i, f in enumerate(fields)
    ])))


def select_numeric(df: DataFrame) -> DataFrame:
    """Only the numeric columns, in table order, every row and value unchanged."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)])


def profile_describe(df: DataFrame, cols: Sequence[str] = RAW_DOUBLE_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column.

    NaN counts as missing; a column with no value gets a row of NULLs.
    """
    cols = list(cols)
    clean = df.select(*[nan_to_null(c).alias(c) for c in cols])
    moments = clean.agg(*[
        F.struct(F.nullif(F.count(c), F.lit(0)).alias("count"), F.avg(c).alias("mean"),
                 F.stddev_samp(c).alias("stddev"), F.min(c).alias("min"),
                 F.max(c).alias("max")).alias(c)
        for c in cols
    ]).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`.count").alias("count"),
                 F.col(f"`{c}`.mean").alias("mean"), F.col(f"`{c}`.stddev").alias("stddev"),
                 F.col(f"`{c}`.min").alias("min"), F.col(f"`{c}`.max").alias("max"))
        for c in cols
    ])))
    long = clean.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
    ])))
    quart = exact_quantiles(long, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, by=["column_name"])
    return moments.join(quart.drop("n"), "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per column and exact value, missing included as a NULL value."""
    cols = list(cols)
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
    ])))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def distinct_values(df: DataFrame, cols: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Domain of each categorical column with its row counts; case and blanks matter."""
    return value_counts(df, cols)


def flag_counts(clean: DataFrame, cols: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Frequency of each value of the filled outcome flags."""
    return value_counts(clean, cols)


# DuckDB reference: first five bookings by arrival.
PREVIEW_BOOKINGS_SQL = "SELECT * FROM bookings ORDER BY received_at, feed_offset LIMIT 5"

# DuckDB reference: numeric columns of the raw bookings.
NUMERIC_COLUMNS_SQL = (
    "SELECT " + ", ".join(RAW_DOUBLE_COLUMNS) + ", feed_offset FROM bookings"
)

# DuckDB reference: missing values per column.
PROFILE_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL"
    + (f" OR isnan({c})" if c in RAW_DOUBLE_COLUMNS else "")
    + ") AS missing FROM bookings"
    for c in [
        "booking_date", "booking_time", "booking_id", "booking_status", "customer_id",
        "vehicle_type", "pickup_location", "drop_location", *RAW_DOUBLE_COLUMNS[:2],
        "cancelled_by_customer", "customer_cancel_reason", "cancelled_by_driver",
        "driver_cancel_reason", "incomplete_ride", "incomplete_reason", "booking_value",
        "ride_distance", "driver_rating", "customer_rating", "payment_method", "driver_id",
        "received_at", "feed_offset",
    ]
)

# DuckDB reference: summary statistics per numeric column.
PROFILE_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
  min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
  quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM bookings)"""
    for c in RAW_DOUBLE_COLUMNS
)

# DuckDB reference: domains of the categorical columns.
DISTINCT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM bookings GROUP BY {c}"
    for c in CATEGORICAL_COLUMNS
)
