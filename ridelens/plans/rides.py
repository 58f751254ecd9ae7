"""Load the raw tables and build the cleaned and featured rides tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators.cleaning import FITTED_COLUMNS, clean_rides, fill_and_parse
from ridelens.operators.dedupe import dedupe_bookings
from ridelens.operators.features import METRIC_SOURCES, ride_features
from ridelens.sources import tables


def load_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current raw record per booking."""
    return dedupe_bookings(tables.bookings(spark, data_dir))


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned bookings table."""
    return clean_rides(load_deduped(spark, data_dir), tables.category_codes(spark, data_dir))


def rides_of(deduped: DataFrame, category_codes: DataFrame) -> DataFrame:
    """The rides table of one current record per booking."""
    return ride_features(clean_rides(deduped, category_codes))


def load_rides(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The rides table: cleaned bookings with calendar fields and ride metrics.

    With ``columns``, only these: fill values are fitted for no others, and the
    scan and the shuffle carry only what they are worked out from.
    """
    if not columns:
        return ride_features(load_clean(spark, data_dir))
    sources = {source for c in columns for source in METRIC_SOURCES.get(c, [c])}
    fitted = [c for c in FITTED_COLUMNS if c in sources]
    return ride_features(fill_and_parse(load_deduped(spark, data_dir), fitted)).select(*columns)
