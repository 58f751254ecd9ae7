"""What the jobs sort, shuffle and read again; every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelens.operators import changes, dedupe, demand, track_record
from ridelens.plans import jobs
from ridelens.schema import BOOKINGS_SCHEMA, RAW_COLUMNS, TABLE_SCHEMAS
from ridelens.sources import feed


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bookings(spark, n: int = 60):
    """Rows of which every fifth is a later record of the booking before it."""
    start, statuses = dt.datetime(2024, 1, 1), ["Completed", "Cancelled by Driver", "No Driver Found"]
    rows = []
    for i in range(n):
        when = start + dt.timedelta(days=3 * i)
        row = dict.fromkeys(BOOKINGS_SCHEMA.fieldNames()) | {
            "booking_date": f"{when:%Y-%m-%d}", "booking_time": "08:00:00", "booking_id": f"B{(i - (i % 5 == 4)) * 7 % 100:03}",
            "booking_status": statuses[i % 3], "customer_id": f"C{i % 7}", "vehicle_type": "XL", "pickup_location": "a\n,b",
            "avg_vtat": None if i % 4 else 2.0 + i, "received_at": when, "feed_offset": i}
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, BOOKINGS_SCHEMA).repartition(3)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    bookings(spark).write.parquet(f"{tmp_path}/bookings.parquet")
    for name in ("zones", "category_codes"):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_dedupe_sorts_only_after_the_shuffle(spark):
    plan = plan_of(dedupe.dedupe_bookings(bookings(spark)))
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange"):]


def test_record_sends_each_ride_once_per_party_and_stretch(spark):
    rides = bookings(spark).select(*RAW_COLUMNS, F.col("received_at").alias("booking_ts"))
    plan = plan_of(track_record.booking_risk_features(rides))
    assert plan.count("Exchange") == 3 and "Join" not in plan  # the last one is that of the rows above
    # Rows are multiplied only before the shuffle, by party and by stretch, so a task sorts no more than it is sent.
    assert "Generate" not in plan[:plan.rindex("Exchange hashpartitioning")] and plan.count("Generate") == 2


def test_sessions_send_each_ride_once_and_then_only_the_sessions_of_a_day(spark):
    rides = bookings(spark).select(*RAW_COLUMNS, F.col("received_at").alias("booking_ts"))
    plan = plan_of(demand.booking_sessions(rides))
    assert plan.count("Exchange") == 3 and "Join" not in plan  # the last one is that of the rows above
    assert plan.count("Sort [") == 2


def test_risk_model_reads_the_rides_from_one_table(spark, folder):
    files = jobs.cancellation_risk_model(spark, folder).inputFiles()
    assert any("risk_rides" in f for f in files) and not any("bookings.parquet" in f for f in files)


def test_feed_records_join_the_bookings_without_sorting_them_again(spark):
    current = dedupe.dedupe_bookings(bookings(spark))
    records = bookings(spark, 10).select(*RAW_COLUMNS, F.lit("f").alias("file_name"), F.col("feed_offset").alias("line_no"))
    merged = changes.ingest_feed_into_bookings(current, records)
    assert "Union" not in plan_of(merged)
    assert merged.groupBy("booking_id").count().where("count > 1").isEmpty() and merged.count() == current.count()
    assert merged.where("source = 'feed'").count() == records.select("booking_id").distinct().count()


@pytest.mark.parametrize("job", [jobs.clean_bookings, jobs.quarantine_bad_bookings, jobs.ride_features])
def test_jobs_on_current_records_sort_only_after_the_shuffle(spark, folder, monkeypatch, job):
    plans, load = [], dedupe.latest_per_key
    monkeypatch.setattr(dedupe, "latest_per_key", lambda *args: plans.append(plan_of(load(*args))) or load(*args))
    job(spark, folder)
    assert plans and all("Sort" not in plan[plan.index("Exchange"):] for plan in plans)


def test_lines_without_quotes_are_split_like_others(spark):
    lines = ["", ",", "a", "a,,b", ",a,", " a , b\n,c", "a,b,,,"]
    got = spark.createDataFrame([(line,) for line in lines], "line string").select(
        feed.fields_of(F.col("line")), F.regexp_extract_all("line", F.lit(feed.FIELD_PATTERN), 1)).collect()
    assert [r[0] for r in got] == [line.split(",") for line in lines] == [r[1] for r in got]
