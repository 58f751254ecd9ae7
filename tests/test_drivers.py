"""Idle drivers, the record behind a booking, and returning customers against plain loops. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ridelens.operators import idle_drivers, track_record
from tests.test_demand import zone_of, zones

STATUSES = ["Completed", "Completed", "No Driver Found", "Cancelled by Driver", "Cancelled by Customer", None]
SCHEMA = ("booking_id string, customer_id string, driver_id string, booking_ts timestamp_ntz, booking_status string, "
          "pickup_location string, drop_location string, booking_date date")


def made_up_rides(seed: int, minutes: list[int], count: int = 500) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for i in range(count):
        ts = dt.datetime(2024, 5, 1, 18) + dt.timedelta(minutes=rng.choice(minutes) * rng.randint(0, 60))
        rows.append((f"B{i:04}", rng.choice(["hot"] * 6 + ["x", "y", None]), rng.choice([*"abcdefghijklmnop", None]),
                     ts if rng.random() > 0.05 else None, rng.choice(STATUSES), rng.choice([" port", "PORT", "Airport", "nowhere", None]),
                     rng.choice(["Port", "airport ", "Old Mill", "nowhere", None]), ts.date()))
    return rows


def rides(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def most_served(spells: list[tuple], calls: list[dt.datetime]) -> int:
    """The largest matching, found by re-assigning spells along chains."""
    taken: dict[int, int] = {}

    def serve(call: int, tried: set[int]) -> bool:
        for i, (begun, ended) in enumerate(spells):
            if begun <= calls[call] < ended and i not in tried:
                tried.add(i)
                if i not in taken or serve(taken[i], tried):
                    taken[i] = call
                    return True
        return False

    return sum(serve(call, set()) for call in range(len(calls)))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_idle_drivers_serve_as_many_as_any_assignment(spark, seed):
    rows, spells, calls = made_up_rides(seed, [5, 7, 10, 30, 60]), {}, {}
    timed = sorted((r for r in rows if r[3]), key=lambda r: (r[3], r[0]))
    for n, r in enumerate(timed):
        if r[4] == "No Driver Found" and zone_of(r[5]):
            calls.setdefault((zone_of(r[5]), r[3].date()), []).append(r[3])
        if r[4] == "Completed" and r[2] and zone_of(r[6]):
            begun = r[3] + dt.timedelta(hours=1)
            ended = min([x[3] for x in timed[n + 1:] if x[2] == r[2]][:1] + [
                r[3] + dt.timedelta(hours=3), dt.datetime.combine(begun.date() + dt.timedelta(days=1), dt.time())])
            spells.setdefault((zone_of(r[6]), begun.date()), []).append((begun, ended))
    want = {key: (len(found), most_served(spells.get(key, []), found)) for key, found in calls.items()}
    got = idle_drivers.idle_driver_what_if(rides(spark, rows), zones(spark)).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(want)
    assert any(0 < served < asked for asked, served in want.values())


def test_record_counts_only_the_hours_before(spark):
    rows = made_up_rides(4, [60, 720, 1440], 300)
    want = {}
    for r in (r for r in rows if r[3]):
        before = [x for x in rows if x[3] and dt.timedelta(0) < r[3] - x[3] <= dt.timedelta(hours=720)]
        counts = []
        for place, failure in ((1, "Cancelled by Customer"), (2, "Cancelled by Driver"), (5, "No Driver Found")):
            alike = [x[4] == failure for x in before if x[place] == r[place]]
            counts += [len(alike), sum(alike)] if r[place] is not None else [None, None]
        want[r[0]] = (int((r[4] or "").startswith("Cancelled")), *counts)
    got = track_record.booking_risk_features(rides(spark, rows)).collect()
    assert {r["booking_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_record_of_repeated_and_empty_ids(spark):
    start = dt.datetime(2024, 3, 1)
    hours = [0, 0, 1, 720, 721]
    rows = [(booking, "", None, start + dt.timedelta(hours=h), "Cancelled by Customer", "P", None, start.date())
            for booking, h in zip(["", "B", "B", "C", "D"], hours)]
    got = {r["booking_id"]: tuple(r)[1:] for r in track_record.booking_risk_features(rides(spark, rows)).collect()}
    # A booking with two rides gets the larger counts. At 721 hours the rides of the first hour no longer count.
    assert got == {"": (1, 0, 0, None, None, 0, 0), "B": (1, 2, 2, None, None, 2, 0),
                   "C": (1, 3, 3, None, None, 3, 0), "D": (1, 2, 2, None, None, 2, 0)}
    assert track_record.booking_risk_features(rides(spark, rows).limit(0)).isEmpty()
