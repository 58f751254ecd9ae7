"""Sessions, waiting riders, shared riders and zone names against plain loops. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ridelens.operators import demand, locations, shared_riders
from ridelens.schema import ZONES_SCHEMA

NAMES = ["Old Mill", "Café Quarter", "Airport", "Port", "Ab"]
START = dt.datetime(2024, 5, 1, 22)


def zones(spark):
    return spark.createDataFrame([(i, name, "a", "transit") for i, name in enumerate(NAMES)], ZONES_SCHEMA)


def made_up_rides(count: int = 400) -> list[tuple]:
    rng, rows = random.Random(8), []
    for i in range(count):
        ts = START + dt.timedelta(minutes=rng.choice([0, 10, 29, 30, 31]) * rng.randint(0, 60), seconds=rng.choice([0, 0, 59]))
        rows.append((f"B{i:04}", rng.choice(["hot"] * 6 + ["x", "y", None]), ts if rng.random() > 0.05 else None,
                     rng.choice(["Completed", "Incomplete", None]), rng.choice([" old mill", "PORT", "Airport", "nowhere", None]),
                     rng.choice([None, 0.0, -1.0, 5.0, 90.0, 200.5]), ts.date()))
    return rows


def rides(spark, rows):
    return spark.createDataFrame(rows, "booking_id string, customer_id string, booking_ts timestamp_ntz, booking_status string, "
                                 "pickup_location string, avg_ctat double, booking_date date").repartition(4)


def zone_of(text: str | None) -> str | None:
    return next((name for name in NAMES if text and text.strip().lower() == name.lower()), None)


def test_sessions_equal_a_plain_loop(spark):
    rows, want, last = made_up_rides(), [], {}
    for i, customer, ts, status, *_ in sorted((r for r in rows if r[1] and r[2]), key=lambda r: (r[2], r[0])):
        if customer not in last or ts - last[customer][2] >= dt.timedelta(minutes=30):
            last[customer] = [customer, ts, ts, 0, False]
            want.append(last[customer])
        last[customer][2:] = ts, last[customer][3] + 1, status == "Completed"
    sessions = demand.booking_sessions(rides(spark, rows))
    assert sorted(map(tuple, sessions.collect())) == sorted(map(tuple, want))
    share = demand.sessions_with_ride(sessions).first()
    assert share["sessions"] == len(want) and abs(share["ends_in_ride_pct"] - 100 * sum(s[4] for s in want) / len(want)) < 1e-9


def test_session_over_several_midnights_with_repeated_and_empty_ids(spark):
    end = START + dt.timedelta(minutes=29 * 120)
    chain = [(f"B{i:03}", "x", START + dt.timedelta(minutes=29 * i), "Completed") for i in range(120)]
    # Of rides at the same time the largest id decides, and of the same id the largest status.
    last = [(None, "x", end, "Zero"), ("Z", "x", end, "Completed"), ("Z", "x", end, None), ("Z", "x", end, "Cancelled by Driver")]
    later = [("A", "x", end + dt.timedelta(minutes=30), None), ("", "", START, "completed"), ("C", None, START, "Completed")]
    rows = [(*r, None, None, START.date()) for r in chain + last + later]
    assert sorted(map(tuple, demand.booking_sessions(rides(spark, rows)).collect())) == [
        ("", START, START, 1, False), ("x", START, end, 124, True), ("x", later[0][2], later[0][2], 1, False)]
    assert demand.booking_sessions(rides(spark, rows[:0])).isEmpty()


def test_last_completed_ride_equals_a_nested_loop(spark):
    rows = [r for r in made_up_rides() if r[2] and zone_of(r[4])]
    want = {}
    for r in rows:
        done = [x[2] for x in rows if x[3] == "Completed" and zone_of(x[4]) == zone_of(r[4]) and x[2] < r[2]]
        want[r[0]] = (zone_of(r[4]), max(done, default=None), (r[2] - max(done)).total_seconds() / 60 if done else None)
    got = demand.minutes_since_zone_completion(rides(spark, made_up_rides()), zones(spark)).collect()
    assert {r["booking_id"]: tuple(r)[1:] for r in got} == want


def test_peaks_equal_counting_all_overlaps(spark):
    waits = [(zone_of(r[4]), r[2], r[2] + dt.timedelta(minutes=r[5])) for r in made_up_rides() if r[2] and zone_of(r[4]) and (r[5] or 0) > 0]
    want = {}
    for zone, begun, _ in waits:
        for moment in (begun, dt.datetime.combine(begun.date(), dt.time())):
            n = sum(z == zone and a <= moment < b for z, a, b in waits)
            best = want.get((zone, moment.date()), (0, moment))
            want[zone, moment.date()] = min(best, (n, moment), key=lambda x: (-x[0], x[1]))
    got = demand.peak_waiting_riders(rides(spark, made_up_rides()), zones(spark)).collect()
    assert {(r["zone_name"], r["booking_date"]): (r["peak_riders"], r["peak_at"]) for r in got} == want


def test_forecast_uses_no_ride_of_the_last_week(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(70)]
    rows = [(f"B{d}{k}", "c", None, None, "Port", None, d) for d in days for k in range(6 if d.weekday() == 5 else 2)]
    fewer = [r for r in rows if r[6] < days[-7] or r[6] == days[-1]]
    found = [{(r["zone_name"], r["booking_date"]): r for r in demand.zone_demand_forecast(rides(spark, x), zones(spark)).collect()}
             for x in (rows, fewer)]
    assert len(found[0]) == 7 * len(NAMES)
    assert {k: r["forecast"] for k, r in found[0].items()} == {k: r["forecast"] for k, r in found[1].items()}
    assert all(abs(r["forecast"] - r["actual"]) < 1e-9 for r in found[0].values())


def test_shared_riders_of_any_months(spark):
    rows = [(f"B{z}{i}{m}", f"c{i}", None, None, z, None, dt.date(2024, m, 3)) for z, riders in (("Port", range(300)), ("Airport", range(200, 600)))
            for i in riders for m in ((1, 6) if i % 2 else (1,))]
    summaries = shared_riders.rider_summaries(rides(spark, rows), zones(spark))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in shared_riders.shared_riders_by_period(summaries, zones(spark)).collect()}
    assert len(got) == len(NAMES) * (len(NAMES) - 1)
    assert got["all", "Airport", "Port"] == (600, 100) and got["last_3_months", "Airport", "Port"] == (300, 50)
    assert got["all", "Ab", "Port"] == (300, 0) and got["all", "Ab", "Café Quarter"] == (0, 0)


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggested_zones_equal_comparing_all(spark):
    rng, texts = random.Random(2), {"", "  ", "x" * 400, "A", "Caf quarter "}
    for name in NAMES * 40:
        text = list(name)
        for _ in range(rng.randint(0, 3)):
            place = rng.randrange(len(text) + 1)
            text[place:place + rng.randint(0, 1)] = rng.choice(["", "e", "é"])
        texts.add("".join(text))
    want = {}
    for text in texts:
        edits, name = min((edits_between(text.strip().lower(), name.lower()), name) for name in NAMES)
        want[text] = (name, edits) if edits <= 2 else (None, None)
    rows = spark.createDataFrame([(text, 1) for text in texts], "location string, occurrences int")
    got = locations.suggest_zones(rows, zones(spark)).select("location", "suggested_zone", F.col("edits").cast("int"))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == want
