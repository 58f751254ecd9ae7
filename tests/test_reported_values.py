"""Expected values worked out by hand, over more than one partition. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from ridelens.functions.datetime import parse_time
from ridelens.operators import  profiling
from ridelens.sources import feed


def test_time_with_a_line_break_is_no_time(spark):
    df = spark.createDataFrame([("7:05:09",), ("12:30:00\n",)], "t string")
    assert [r[0] for r in df.select(parse_time("t")).collect()] == ["07:05:09", None]


def test_stray_quotes_stay_and_malformed_lines_are_set_aside(spark):
    lines = [("f", 1, "Booking ID,Date"), ("f", 2, 'a"b,x'), ("f", 3, '"c,""d""",'), ("f", 4, "one"), ("f", 5, "")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string").repartition(2)
    records = {r["line_no"]: (r["booking_id"], r["booking_date"]) for r in feed.parse_feed_files(df).collect()}
    assert records == {2: ('a"b', "x"), 3: ('c,"d"', None)}
    assert [tuple(r) for r in feed.malformed_lines(df).collect()] == [("f", 4, "one")]


def rides(spark):
    def ride(i, customer, when, status, fare, wait=None):
        return (f"B{i}", customer, when.date(), when, when.hour, status, "XL", fare, 2.0, wait)

    day = dt.datetime(2024, 1, 31, 8)
    rows = [ride(1, "a", day, "Cancelled by Driver", None, 6.0), ride(2, "a", day + dt.timedelta(hours=24), "Completed", 10.0, 5.0),
            ride(3, "a", day + dt.timedelta(days=40), "Cancelled by Customer", None, 12.0),
            ride(4, "b", day + dt.timedelta(days=1), "Cancelled by Driver", None, 11.0),
            ride(5, "b", day + dt.timedelta(days=3), "Completed", 30.0, 150.0), ride(6, None, day, "Completed", 20.0)]
    return spark.createDataFrame(rows, "booking_id string, customer_id string, booking_date date, booking_ts timestamp_ntz, "
                                 "pickup_hour int, booking_status string, vehicle_type string, booking_value double, "
                                 "ride_distance double, avg_ctat double").repartition(3)


def test_a_column_without_values_is_described_by_nulls(spark):
    rows = spark.createDataFrame([(1.0, None), (3.0, float("nan"))], "x double, y double")
    got = {r["column_name"]: tuple(r)[1:] for r in profiling.profile_describe(rows, ["x", "y"]).collect()}
    assert got["x"][:2] == (2, 2.0) and got["x"][3:] == (1.0, 1.5, 2.0, 2.5, 3.0) and got["y"] == (None,) * 8
