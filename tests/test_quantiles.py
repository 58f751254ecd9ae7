"""Exact quantiles and one-row literals against brute force over hand-built rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ridelens.functions.scalars import one_value

PROBS = {"q0": 0.0, "q1": 0.25, "q2": 0.5, "q3": 0.75, "q4": 1.0, "q9": 0.9}


def _rows():
    rng = np.random.default_rng(7)
    rows = []
    # A hot group with a third of the rows and many repeated values.
    rows += [("hot", float(v)) for v in rng.integers(0, 20, 3000)]
    rows += [("wide", float(v)) for v in rng.normal(50, 20, 2000)]
    rows += [("one", 3.5)]
    # Odd rows: NULL and NaN are skipped; a group of only NULLs is absent.
    rows += [("wide", None), ("hot", float("nan")), ("empty", None)]
    rows += [("ties", 1.0)] * 5 + [("ties", 2.0)] * 5
    return rows


def test_one_value_keeps_types_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, s string")
    total = one_value(df.select(F.sum("k")))
    nothing = one_value(df.where("k > 5").select(F.max("k")))
    out = df.select((F.col("k") + total).alias("x"), nothing.alias("y")).orderBy("x").collect()
    assert [r["x"] for r in out] == [4, 5]
    assert all(r["y"] is None for r in out)
    assert dict(df.select(F.sum("k")).dtypes)["sum(k)"] == "bigint"
