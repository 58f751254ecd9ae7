"""Published figures that later runs leave as they are, except for what changed.

Daily figures: a restatement adds new rows for the days that it changes. Readers take the latest row of
each day, so all other days stay as they were, and a restatement without changes
writes nothing. Weekly payouts: every week is settled once and never written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators.dedupe import latest_per_key
from ridelens.operators.history import changed_days
from ridelens.sources.batches import add_batch, live_folders, read_batches

FIGURES_SCHEMA = "booking_date date, bookings long, completed long, completed_fare double, revision long"


def published_figures(spark: SparkSession, table: str) -> DataFrame:
    """The current figures of each day."""
    latest = latest_per_key(read_batches(spark, table, FIGURES_SCHEMA), ["booking_date"], ["revision"])
    return latest.where("bookings > 0").drop("revision")


def restate(figures: DataFrame, table: str) -> DataFrame:
    """Publish the days whose figures changed; returns these with the figures before and after."""
    days = changed_days(published_figures(figures.sparkSession, table), figures)
    revision = max(live_folders(figures.sparkSession, table), default=-1) + 1
    if not days.isEmpty():
        add_batch(days.select("booking_date", *[F.col(f"{c}_after").alias(c) for c in ("bookings", "completed", "completed_fare")],
                              F.lit(revision).cast("long").alias("revision")), table, revision)
    return days


def settle_weeks(payouts: DataFrame, table: str, until: dt.date) -> None:
    """Add the weeks before ``until``, a Monday, that are not settled yet; settling them again changes nothing."""
    # A batch is numbered by the day up to which it settles.
    day = (until - dt.date(1970, 1, 1)).days
    settled = max(live_folders(payouts.sparkSession, table), default=None)
    weeks = F.unix_date("week_start")
    new = weeks < day if settled is None else (weeks < day) & (weeks >= settled)
    add_batch(payouts.where(new), table, day)
