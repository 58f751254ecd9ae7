"""Streams that stop after every delivery end with what one pass over all rows gives. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ridelens.operators import changes, dedupe
from ridelens.schema import BOOKING_UPDATES_SCHEMA, BOOKINGS_SCHEMA
from ridelens.streaming import upsert, volume, windows
from tests.test_history import at, change, record, table


def delivered(spark, root, schema, rows: list[dict], sizes: list[int], start) -> str:
    """Deliver the rows in parts, run the stream on each, and return the path of its table."""
    for size in sizes:
        part, rows = rows[:size], rows[size:]
        table(spark, schema, part).coalesce(1).write.mode("append").parquet(f"{root}/in")
        start(upsert.file_stream(spark, f"{root}/in", schema), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    assert not rows
    return f"{root}/table"


def test_a_late_older_change_does_not_revive_a_booking(spark, tmp_path):
    bookings = dedupe.dedupe_bookings(table(spark, BOOKINGS_SCHEMA, [record(x, 1, i) for i, x in enumerate("abc")]))
    feed = [change("a", 5, 9, "delete"), change("b", 5, 4, booking_value=4.0), change("a", 6, 3, booking_value=1.0),
            change("b", 7, 2, "DELETE"), change("b", 5, 4, booking_value=4.0), change("zz", 8, 1)]
    path = delivered(spark, tmp_path, BOOKING_UPDATES_SCHEMA, feed, [2, 1, 3], upsert.upsert_changes)
    got = upsert.bookings_after_changes(bookings, path)
    assert {(r["booking_id"], r["booking_value"], r["last_change_seq"]) for r in got.collect()} == {("b", 4.0, 4), ("c", 100.0, None)}
    want = changes.apply_booking_changes(bookings, table(spark, BOOKING_UPDATES_SCHEMA, feed))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_daily_counts_take_back_what_a_new_record_replaces(spark, tmp_path):
    rows = [record("a", 1, 1), record("b", 2, 2, booking_status="Cancelled by Driver"), record("b", 2, 2, booking_status="Cancelled by Driver"),
            record("a", 3, 3, booking_date="2024-03-02"), record("c", 4, 4, booking_status=None), record("d", 5, 5, booking_date="noon"),
            record("b", 1, 1, booking_date="2024-02-01"), record("a", 3, 3, booking_date="2024-03-02")]
    path = delivered(spark, tmp_path, BOOKINGS_SCHEMA, rows, [2, 2, 4], volume.count_daily)
    got = {r["booking_date"].day: tuple(r)[1:] for r in volume.daily_counts(spark, path).collect()}
    assert got == {1: (2, 0, 1), 2: (1, 1, 0)}


def plain_windows(rows: list[dict]) -> dict:
    counts, kept = {}, {row["feed_offset"]: row for row in reversed(rows)}.values()
    times = {row["feed_offset"]: dt.datetime.fromisoformat(f"{row['booking_date']} {row['booking_time']}")
             for row in kept if row["booking_time"] != "noon"}
    for row in kept:
        ts = times.get(row["feed_offset"])
        before = [times[x["feed_offset"]] for x in kept if x["received_at"] < row["received_at"] and x["feed_offset"] in times]
        if ts and row["pickup_location"] and not (before and ts < max(before) - dt.timedelta(hours=2)):
            key = row["pickup_location"], ts.replace(minute=ts.minute // 15 * 15, second=0)
            counts[key] = counts.get(key, 0) + 1
    return counts


@pytest.mark.parametrize("sizes", [[120], [1, 59, 1, 59]])
def test_lateness_is_judged_per_record(spark, tmp_path, sizes):
    rng, rows = random.Random(4), []
    for i in range(118):
        received = at(i // 5)
        ts = received - dt.timedelta(minutes=rng.choice([0, 5, 50, 119, 121, 180, 400]), seconds=rng.choice([0, 1]))
        rows.append(record(f"b{i}", 0, i, received_at=received, booking_date=str(ts.date()), pickup_location=rng.choice(["X", "Y", None]),
                           booking_time=rng.choice([str(ts.time())] * 9 + ["noon"])))
    rows = sorted([*rows, rows[59], rows[60]], key=lambda row: row["received_at"])
    path = delivered(spark, tmp_path, BOOKINGS_SCHEMA, rows, sizes, windows.count_zone_windows)
    got = {(r["pickup_location"], r["window_start"]): r["bookings"] for r in windows.zone_windows(spark, path).collect()}
    assert got == plain_windows(rows) and 0 < sum(got.values()) < 110
