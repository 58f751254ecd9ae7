"""Keeping the newest record per key."""

from __future__ import annotations

from ridelens.operators.dedupe import latest_per_key


def test_latest_per_key_prefers_newest_then_largest_offset(spark):
    rows = [
        ("b1", 1, 10, "old"), ("b1", 2, 5, "new"), ("b1", 2, 4, "lower offset"),
        ("b2", None, 1, "no time"), ("b2", 1, 0, "timed"),
        ("b3", 3, 3, "only"),
    ]
    df = spark.createDataFrame(rows, "k string, t int, o int, label string")
    got = {r["k"]: r["label"] for r in latest_per_key(df, ["k"], ["t", "o"]).collect()}
    assert got == {"b1": "new", "b2": "timed", "b3": "only"}
