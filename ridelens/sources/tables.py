"""Readers for the ride-booking tables stored as Parquet.

Each table is read with its declared schema, so column pruning and filter
pushdown reach the Parquet scan and a drifting file schema fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder, with its fixed schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw booking records as delivered, repeats and corrections included."""
    return read_table(spark, data_dir, "bookings")


def booking_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed of later corrections and deletions of bookings."""
    return read_table(spark, data_dir, "booking_updates")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped CSV files, one row per text line."""
    return read_table(spark, data_dir, "feed_lines")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed list of service zones."""
    return read_table(spark, data_dir, "zones")


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed label dictionaries of the six categorical columns."""
    return read_table(spark, data_dir, "category_codes")
