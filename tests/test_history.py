"""Booking versions, restated days and files loaded in batches. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from ridelens.operators import  history
from ridelens.schema import BOOKING_UPDATES_SCHEMA, BOOKINGS_SCHEMA


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1) + dt.timedelta(hours=hour)


def table(spark, schema, rows: list[dict]):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema).repartition(3)


def record(booking: str, hour: int, offset: int, **values) -> dict:
    return {"booking_id": booking, "received_at": at(hour), "feed_offset": offset, "booking_date": "2024-03-01",
            "booking_status": "Completed", "booking_value": 100.0} | values


def change(booking: str, hour: int, seq: int, kind: str = "update", **values) -> dict:
    return {"booking_id": booking, "updated_at": at(hour), "change_seq": seq, "change_type": kind} | values


BOOKINGS = [record("a", 1, 1, booking_value=10.0), record("a", 5, 2, booking_value=12.0), record("a", 5, 2, booking_value=12.0),
            record("b", 2, 3), record("c", 3, 4, booking_date="2024-03-02")]
CHANGES = [change("a", 4, 7, "UPDATE", booking_value=15.0, booking_status="Completed"), change("b", 6, 8, "delete"),
           change("b", 6, 8, "delete"), change("b", 9, 9, booking_status="Incomplete"), change("x", 1, 1), change("c", 1, 2, "note")]


def test_versions_follow_each_other(spark):
    rows = history.booking_history(table(spark, BOOKINGS_SCHEMA, BOOKINGS), table(spark, BOOKING_UPDATES_SCHEMA, CHANGES)).collect()
    got = {(r["booking_id"], r["version"]): (r["booking_value"], r["change_seq"], r["valid_from"], r["valid_to"]) for r in rows}
    assert len(rows) == len(got) and got == {
        ("a", 1): (10.0, None, at(1), at(5)), ("a", 2): (12.0, None, at(5), at(5)), ("a", 3): (15.0, 7, at(5), None),
        ("b", 1): (100.0, None, at(2), at(6)), ("b", 2): (None, 9, at(9), None), ("c", 1): (100.0, None, at(3), None)}


HEADER = "Booking ID,Date,Pickup Location"
FILES = {"f1": [HEADER, "a,2024-1-1,X", "broken"], "f2": ["Date,Booking ID,Pickup Location", "2024-1-2,a,Y", "", "2024-1-2,n,Z"],
         "f3": [HEADER, "n,2024-1-3,W", "a,b,c,d"], "f4": [HEADER]}
