"""Column names, fixed schemas and business constants of the ride-booking data.

Every reader binds columns by name to these schemas, so a file with columns in
another order, or with extra columns, still yields the same typed table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 columns of a raw booking record, in export order.
RAW_COLUMNS = [
    "booking_date", "booking_time", "booking_id", "booking_status", "customer_id",
    "vehicle_type", "pickup_location", "drop_location", "avg_vtat", "avg_ctat",
    "cancelled_by_customer", "customer_cancel_reason", "cancelled_by_driver",
    "driver_cancel_reason", "incomplete_ride", "incomplete_reason", "booking_value",
    "ride_distance", "driver_rating", "customer_rating", "payment_method", "driver_id",
]

# Raw columns that hold numbers (doubles, as a spreadsheet export infers them).
RAW_DOUBLE_COLUMNS = [
    "avg_vtat", "avg_ctat", "cancelled_by_customer", "cancelled_by_driver",
    "incomplete_ride", "booking_value", "ride_distance", "driver_rating", "customer_rating",
]

# Measures filled with their column mean by the cleaning job.
MEASURE_COLUMNS = [
    "avg_vtat", "avg_ctat", "booking_value", "ride_distance", "driver_rating", "customer_rating",
]

# Outcome flags: 1 when the ride ended that way, missing otherwise.
FLAG_COLUMNS = ["cancelled_by_customer", "cancelled_by_driver", "incomplete_ride"]

# Free-text reasons, filled with UNKNOWN_REASON when missing.
REASON_COLUMNS = ["customer_cancel_reason", "driver_cancel_reason", "incomplete_reason"]

# The six columns encoded from the label dictionaries, in code-column order.
CATEGORICAL_COLUMNS = [
    "booking_status", "vehicle_type", "customer_cancel_reason",
    "driver_cancel_reason", "incomplete_reason", "payment_method",
]

UNKNOWN_REASON = "Unknown"

# Booking statuses used by the reports.
COMPLETED = "Completed"
CANCELLED_BY_DRIVER = "Cancelled by Driver"
CANCELLED_BY_CUSTOMER = "Cancelled by Customer"
INCOMPLETE = "Incomplete"
NO_DRIVER_FOUND = "No Driver Found"
# "Cancelled" in every report means cancelled by either party.
CANCELLED_STATUSES = [CANCELLED_BY_DRIVER, CANCELLED_BY_CUSTOMER]

# Share of each fare kept by the platform.
COMMISSION_RATE = 0.25

# Source CSV header titles and the column each binds to.
HEADER_TITLES = {
    "Date": "booking_date",
    "Time": "booking_time",
    "Booking ID": "booking_id",
    "Booking Status": "booking_status",
    "Customer ID": "customer_id",
    "Vehicle Type": "vehicle_type",
    "Pickup Location": "pickup_location",
    "Drop Location": "drop_location",
    "Avg VTAT": "avg_vtat",
    "Avg CTAT": "avg_ctat",
    "Cancelled Rides by Customer": "cancelled_by_customer",
    "Reason for cancelling by Customer": "customer_cancel_reason",
    "Cancelled Rides by Driver": "cancelled_by_driver",
    "Driver Cancellation Reason": "driver_cancel_reason",
    "Incomplete Rides": "incomplete_ride",
    "Incomplete Rides Reason": "incomplete_reason",
    "Booking Value": "booking_value",
    "Ride Distance": "ride_distance",
    "Driver Ratings": "driver_rating",
    "Customer Rating": "customer_rating",
    "Payment Method": "payment_method",
    "Driver ID": "driver_id",
}

# Text tokens an export writes for a missing value.
MISSING_TOKENS = ["", "NA", "null", "NaN"]


def _raw_field(name: str) -> T.StructField:
    kind = T.DoubleType() if name in RAW_DOUBLE_COLUMNS else T.StringType()
    return T.StructField(name, kind, True)


RAW_SCHEMA = T.StructType([_raw_field(c) for c in RAW_COLUMNS])

BOOKINGS_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("feed_offset", T.LongType(), True),
    ]
)

UPDATE_VALUE_COLUMNS = [
    "booking_status", "cancelled_by_customer", "customer_cancel_reason",
    "cancelled_by_driver", "driver_cancel_reason", "incomplete_ride",
    "incomplete_reason", "booking_value", "ride_distance", "driver_rating",
    "customer_rating", "payment_method",
]

BOOKING_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("booking_id", T.StringType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
        T.StructField("change_type", T.StringType(), True),
    ]
    + [_raw_field(c) for c in UPDATE_VALUE_COLUMNS]
    + [T.StructField("change_seq", T.LongType(), True)]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.LongType(), True),
        T.StructField("zone_name", T.StringType(), True),
        T.StructField("area", T.StringType(), True),
        T.StructField("kind", T.StringType(), True),
    ]
)

CATEGORY_CODES_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), True),
        T.StructField("label", T.StringType(), True),
        T.StructField("code", T.IntegerType(), True),
    ]
)

TABLE_SCHEMAS = {
    "bookings": BOOKINGS_SCHEMA,
    "booking_updates": BOOKING_UPDATES_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "zones": ZONES_SCHEMA,
    "category_codes": CATEGORY_CODES_SCHEMA,
}


def _clean_field(name: str) -> T.StructField:
    if name == "booking_date":
        return T.StructField(name, T.DateType(), True)
    if name in FLAG_COLUMNS:
        return T.StructField(name, T.IntegerType(), True)
    return _raw_field(name)


CODE_COLUMNS = [f"{c}_code" for c in CATEGORICAL_COLUMNS]

CLEAN_SCHEMA = T.StructType(
    [_clean_field(c) for c in RAW_COLUMNS]
    + [T.StructField("booking_ts", T.TimestampNTZType(), True)]
    + [T.StructField(c, T.IntegerType(), True) for c in CODE_COLUMNS]
)

FEATURE_COLUMNS = [
    "pickup_hour", "day_name", "month_name",
    "commission", "fare_per_km", "speed_efficiency", "wait_ratio",
]
