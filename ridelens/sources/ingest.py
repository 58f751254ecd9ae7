"""Dropped CSV files, each loaded once, by a job that may stop and start again at any point.

A batch of files, its records, malformed lines and the names of the files, becomes part
of the table in one step. A job that starts again goes on with the first files that
the table lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridelens.operators.changes import ingest_feed_into_bookings
from ridelens.schema import FEED_LINES_SCHEMA, RAW_SCHEMA
from ridelens.sources.batches import add_batch, live_folders, read_batches
from ridelens.sources.feed import classify_lines, typed_fields

#: Files loaded in one batch; a stop costs one batch at most.
FILES_AT_ONCE = 10_000
#: ``kind`` is 'record', 'malformed', or 'file' for a file that is done.
INGEST_SCHEMA = StructType([StructField("kind", StringType()), *FEED_LINES_SCHEMA.fields, *RAW_SCHEMA.fields])


def ingest_new_files(feed_lines: DataFrame, table: str, files_at_once: int = FILES_AT_ONCE) -> int:
    """Load the files that ``table`` lacks, in order of their names; returns how many batches that took."""
    spark, batches = feed_lines.sparkSession, 0
    while True:
        done = read_batches(spark, table, INGEST_SCHEMA).where("kind = 'file'").select("file_name")
        files = feed_lines.select("file_name").distinct().join(done, "file_name", "left_anti") \
            .orderBy("file_name").limit(files_at_once)
        if files.isEmpty():
            return batches
        lines = classify_lines(feed_lines.join(files, "file_name", "left_semi"))
        parsed = typed_fields(lines.where(F.col("kind").isin("record", "malformed")), "kind",
                              F.when(F.col("kind") == "malformed", F.col("_text")).alias("line"))
        rows = parsed.unionByName(files.select("file_name", F.lit("file").alias("kind")), allowMissingColumns=True)
        add_batch(rows.select(INGEST_SCHEMA.fieldNames()), table, max(live_folders(spark, table), default=-1) + 1)
        batches += 1


def quarantined_lines(spark: SparkSession, table: str) -> DataFrame:
    """The malformed lines of all files loaded so far, with file and line number."""
    return read_batches(spark, table, INGEST_SCHEMA).where("kind = 'malformed'").select("file_name", "line_no", "line")


def bookings_with_files(current: DataFrame, table: str) -> DataFrame:
    """The bookings table ``current`` with the records of all files loaded so far."""
    return ingest_feed_into_bookings(current, read_batches(current.sparkSession, table, INGEST_SCHEMA).where("kind = 'record'"))
