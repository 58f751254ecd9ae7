"""The cleaning job: fill, parse and encode deduplicated booking records.

All fill values come from one aggregate over the deduplicated records. Its
single row becomes constants of the plan, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.datetime import combine_datetime, parse_date, parse_time
from ridelens.functions.numeric import exact_mean, nan_to_null
from ridelens.operators.dedupe import DEDUPE_BOOKINGS_SQL, dedupe_bookings
from ridelens.schema import (
    CATEGORICAL_COLUMNS,
    CLEAN_SCHEMA,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    RAW_DOUBLE_COLUMNS,
    REASON_COLUMNS,
    UNKNOWN_REASON,
)
from ridelens.functions.scalars import one_value


#: Columns whose missing values are filled with a figure of the whole table.
FITTED_COLUMNS = [*MEASURE_COLUMNS, "payment_method"]


def null_nans(df: DataFrame, cols: Sequence[str] = RAW_DOUBLE_COLUMNS) -> DataFrame:
    """Treat NaN in the numeric columns as missing."""
    return df.withColumns({c: nan_to_null(c) for c in cols})


def fill_statistics(df: DataFrame, cols: Sequence[str] = FITTED_COLUMNS) -> DataFrame:
    """One row: the mean of each measure and the modal value of each other column.

    Means skip missing values and NaN; the mode skips missing values and takes
    the smallest value on a tie.
    """
    return df.agg(*[
        (exact_mean(nan_to_null(c)) if c in MEASURE_COLUMNS else F.mode(F.col(c), True)).alias(c) for c in cols
    ])


def _as_scalar(stats: DataFrame) -> Column:
    return one_value(stats.select(F.struct(*stats.columns).alias("s")))


def impute_mean(df: DataFrame, cols: Sequence[str] = MEASURE_COLUMNS,
                stats: Column | None = None) -> DataFrame:
    """Missing values become the column's mean over ``df`` (still missing if none)."""
    stats = stats if stats is not None else _as_scalar(fill_statistics(df, cols))
    return df.withColumns({c: F.coalesce(nan_to_null(c), stats[c]) for c in cols})


def fill_flags(df: DataFrame, cols: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Missing flags become 0; present ones become their integer value."""
    return df.withColumns({c: F.coalesce(nan_to_null(c), F.lit(0.0)).cast("int") for c in cols})


def impute_mode(df: DataFrame, col: str = "payment_method",
                stats: Column | None = None) -> DataFrame:
    """Missing values become the most frequent value, the smallest on a tie."""
    if stats is None:
        stats = one_value(df.select(F.struct(F.mode(F.col(col), True).alias(col))))
    return df.withColumn(col, F.coalesce(F.col(col), stats[col]))


def fill_reasons(df: DataFrame, cols: Sequence[str] = REASON_COLUMNS) -> DataFrame:
    """Missing reasons become 'Unknown'."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN_REASON)) for c in cols})


def parse_datetimes(df: DataFrame) -> DataFrame:
    """Parse booking_date and booking_time; build booking_ts from both."""
    out = df.withColumns({
        "booking_date": parse_date("booking_date"),
        "booking_time": parse_time("booking_time"),
    })
    return out.withColumn("booking_ts", combine_datetime("booking_date", "booking_time"))


def code_dictionaries(category_codes: DataFrame,
                      cols: Sequence[str] = CATEGORICAL_COLUMNS) -> Column:
    """A struct of one label -> code map per column, as constants.

    The dictionaries are a fixed table of a few dozen rows, so each map is a
    small constant; copies of a (column, label) pair count once.
    """
    entries = category_codes.groupBy("column_name", "label").agg(F.min("code").alias("code"))
    maps = entries.agg(*[
        F.map_from_entries(
            F.collect_list(F.when(F.col("column_name") == c, F.struct("label", "code")))
        ).alias(c)
        for c in cols
    ])
    return _as_scalar(maps)


def encode_categories(df: DataFrame, category_codes: DataFrame,
                      cols: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Add ``<column>_code``: the label's fixed code, NULL if unlisted or missing.

    Labels compare exactly, so case and blanks matter. Codes never depend on
    the data, unlike a fitted string indexer.
    """
    maps = code_dictionaries(category_codes, cols)
    return df.withColumns({f"{c}_code": F.try_element_at(maps[c], F.col(c)) for c in cols})


def fill_and_parse(deduped: DataFrame, fitted: Sequence[str] = FITTED_COLUMNS) -> DataFrame:
    """Fill the gaps of deduplicated records and parse their dates and times.

    The means and the payment mode are fitted once over ``deduped``, before
    any filtering, so every report sees the same fill values. Columns left out
    of ``fitted`` keep their gaps: a report needs no figures for columns that it
    does not read.
    """
    out = deduped
    if fitted:
        stats = _as_scalar(fill_statistics(deduped, fitted))
        out = impute_mean(out, [c for c in MEASURE_COLUMNS if c in fitted], stats)
        if "payment_method" in fitted:
            out = impute_mode(out, "payment_method", stats)
    return parse_datetimes(fill_reasons(fill_flags(out)))


def clean_rides(deduped: DataFrame, category_codes: DataFrame, *kept: str) -> DataFrame:
    """Fill, parse and encode deduplicated records into the cleaned table, after the columns ``kept``."""
    out = encode_categories(fill_and_parse(deduped), category_codes)
    return out.select(*kept, *CLEAN_SCHEMA.fieldNames())


def clean_bookings(bookings: DataFrame, category_codes: DataFrame) -> DataFrame:
    """Raw booking records to one cleaned row per booking_id."""
    return clean_rides(dedupe_bookings(bookings), category_codes)


def imputation_statistics(deduped: DataFrame) -> DataFrame:
    """The fitted fill values and how many rows each fill applies to.

    One row per filled column: six means (mode_value NULL) and the payment
    mode (mean_value NULL).
    """
    row = deduped.agg(
        *[exact_mean(nan_to_null(c)).alias(f"mean_{c}") for c in MEASURE_COLUMNS],
        *[F.count_if(nan_to_null(c).isNull()).alias(f"missing_{c}") for c in MEASURE_COLUMNS],
        F.mode(F.col("payment_method"), True).alias("mode_payment_method"),
        F.count_if(F.col("payment_method").isNull()).alias("missing_payment_method"),
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"mean_{c}").alias("mean_value"),
                 F.lit(None).cast("string").alias("mode_value"),
                 F.col(f"missing_{c}").alias("missing"))
        for c in MEASURE_COLUMNS
    ] + [
        F.struct(F.lit("payment_method").alias("column_name"),
                 F.lit(None).cast("double").alias("mean_value"),
                 F.col("mode_payment_method").alias("mode_value"),
                 F.col("missing_payment_method").alias("missing"))
    ]
    return row.select(F.inline(F.array(*entries)))


def _sql_nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


def _sql_mean(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(28,8))) AS DOUBLE) / nullif(count({c}), 0) AS {c}"


SQL_DATE = """CASE WHEN regexp_full_match(booking_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
  THEN try_cast(split_part(booking_date, '-', 1) || '-' || lpad(split_part(booking_date, '-', 2), 2, '0')
       || '-' || lpad(split_part(booking_date, '-', 3), 2, '0') AS DATE) END"""

SQL_TIME = """CASE WHEN regexp_full_match(booking_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
  AND CAST(split_part(booking_time, ':', 1) AS INTEGER) <= 23
  AND CAST(split_part(booking_time, ':', 2) AS INTEGER) <= 59
  AND CAST(split_part(booking_time, ':', 3) AS INTEGER) <= 59
  THEN lpad(CAST(CAST(split_part(booking_time, ':', 1) AS INTEGER) AS VARCHAR), 2, '0') || ':'
    || lpad(CAST(CAST(split_part(booking_time, ':', 2) AS INTEGER) AS VARCHAR), 2, '0') || ':'
    || lpad(CAST(CAST(split_part(booking_time, ':', 3) AS INTEGER) AS VARCHAR), 2, '0') END"""


def _sql_code(c: str) -> str:
    return (f"(SELECT min(code) FROM category_codes k WHERE k.column_name = '{c}' "
            f"AND k.label = f.{c}) AS {c}_code")


_NAN_FREE = ",\n    ".join(_sql_nan(c) for c in RAW_DOUBLE_COLUMNS)
_MEANS = ",\n    ".join(_sql_mean(c) for c in MEASURE_COLUMNS)
_FILLED_MEASURES = ",\n    ".join(f"coalesce(r.{c}, s.{c}) AS {c}" for c in MEASURE_COLUMNS)
_FILLED_FLAGS = ",\n    ".join(f"CAST(coalesce(r.{c}, 0) AS INTEGER) AS {c}" for c in FLAG_COLUMNS)
_FILLED_REASONS = ",\n    ".join(f"coalesce(r.{c}, 'Unknown') AS {c}" for c in REASON_COLUMNS)
_CODES = ",\n    ".join(_sql_code(c) for c in CATEGORICAL_COLUMNS)

# DuckDB reference: the cleaned table, one row per booking_id.
CLEAN_BOOKINGS_SQL = f"""
WITH kept AS ({DEDUPE_BOOKINGS_SQL}),
raw AS (
  SELECT * EXCLUDE ({", ".join(RAW_DOUBLE_COLUMNS)}),
    {_NAN_FREE}
  FROM kept
),
stats AS (
  SELECT {_MEANS} FROM raw
),
pay AS (
  SELECT payment_method FROM raw WHERE payment_method IS NOT NULL
  GROUP BY payment_method ORDER BY count(*) DESC, payment_method LIMIT 1
),
filled AS (
  SELECT r.booking_id, r.booking_status, r.customer_id, r.vehicle_type,
    r.pickup_location, r.drop_location, r.driver_id,
    {_FILLED_MEASURES},
    {_FILLED_FLAGS},
    {_FILLED_REASONS},
    coalesce(r.payment_method, (SELECT payment_method FROM pay)) AS payment_method,
    {SQL_DATE.replace("booking_date", "r.booking_date")} AS booking_date,
    {SQL_TIME.replace("booking_time", "r.booking_time")} AS booking_time
  FROM raw r, stats s
),
coded AS (
  SELECT f.*, CAST(f.booking_date + CAST(f.booking_time AS TIME) AS TIMESTAMP) AS booking_ts,
    {_CODES}
  FROM filled f
)
SELECT {", ".join(CLEAN_SCHEMA.fieldNames())} FROM coded
"""

# DuckDB reference: the fitted fill values of the cleaning job.
IMPUTATION_STATISTICS_SQL = f"""
WITH kept AS ({DEDUPE_BOOKINGS_SQL}),
raw AS (SELECT * EXCLUDE ({", ".join(RAW_DOUBLE_COLUMNS)}), {_NAN_FREE} FROM kept),
pay AS (
  SELECT payment_method FROM raw WHERE payment_method IS NOT NULL
  GROUP BY payment_method ORDER BY count(*) DESC, payment_method LIMIT 1
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(sum(CAST({c} AS DECIMAL(28,8))) AS DOUBLE) / "
    f"nullif(count({c}), 0) AS mean_value, CAST(NULL AS VARCHAR) AS mode_value, "
    f"count(*) - count({c}) AS missing FROM raw"
    for c in MEASURE_COLUMNS
) + """
UNION ALL
SELECT 'payment_method', NULL, (SELECT payment_method FROM pay),
  count(*) - count(payment_method) FROM raw
"""
