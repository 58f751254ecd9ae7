"""Tolerant date and time parsing for exported booking text.

Bad text becomes NULL instead of failing the job: the export holds unpadded
dates, impossible days, foreign formats and times such as ``25:00:00``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.functions.numeric import col_

DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\z"
TIME_PATTERN = r"^([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"


def parse_date(c: str | Column) -> Column:
    """Year-month-day with 1-2 digit month and day; anything else is NULL."""
    text = col_(c)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_time(c: str | Column) -> Column:
    """Hour 0-23, minute and second 0-59 (1-2 digits each), as ``HH:mm:ss``."""
    text = col_(c)
    padded = F.regexp_replace(text, r"\b(\d)\b", "0$1")
    return F.when(text.rlike(TIME_PATTERN), padded)


def combine_datetime(date_col: str | Column, time_col: str | Column) -> Column:
    """Timestamp without zone from a parsed date and an ``HH:mm:ss`` time.

    NULL when either part is NULL. Expects the outputs of ``parse_date`` and
    ``parse_time``, whose parts are always in range. Each stands here once, as
    Spark would parse it again for every further mention.
    """
    return F.concat(col_(date_col).cast("string"), F.lit(" "), col_(time_col)).cast("timestamp_ntz")


def booking_timestamp(date_text: str | Column, time_text: str | Column) -> Column:
    """Parse raw date and time text straight into a booking timestamp."""
    return combine_datetime(parse_date(date_text), parse_time(time_text))


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(col_(ts), "EEEE")


def month_name(ts: str | Column) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(col_(ts), "MMMM")


def microseconds(ts: str | Column) -> Column:
    """Microseconds since 1970 of a timestamp without zone, for windows that reach over a range of time."""
    t = col_(ts)
    minutes = F.unix_date(t.cast("date")).cast("long") * 1440 + F.hour(t) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
