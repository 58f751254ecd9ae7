"""Parse dropped CSV files, held one text line per row, into typed booking records.

Files differ in column order, so each file's first line is its header and
columns are bound by title. Records are split with a CSV-aware pattern in the
JVM, the header is joined on by file name, and every field is looked up by the
position of its title in that header. Lines whose field count differs from the
header's are set aside with their file and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.schema import HEADER_TITLES, MISSING_TOKENS, RAW_COLUMNS, RAW_DOUBLE_COLUMNS

# One CSV field: a quoted field with doubled quotes inside, or unquoted text.
# The look-behind makes every field start at the line start or after a comma,
# so empty fields are kept. Quotes after the first character of unquoted text
# are text.
FIELD_PATTERN = r'(?<=^|,)("(?:[^"]|"")*"(?=,|$)|(?!")[^,]*|"[^,]*)'
BYTE_ORDER_MARK = "\ufeff"


def strip_line(c: str | Column) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(col, "^" + BYTE_ORDER_MARK, ""), "\r$", "")


def fields_of(line: Column) -> Column:
    """Split a CSV line into fields, unquoting quoted fields."""
    raw = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    # Few lines hold quotes, and all others are split much faster.
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ",", -1))


def classify_lines(feed_lines: DataFrame) -> DataFrame:
    """Every line of every file with its header, fields and kind.

    Kinds: 'header' (line 1), 'blank', 'record' (as many fields as the header)
    and 'malformed'.
    """
    text = strip_line("line")
    lines = feed_lines.select("file_name", "line_no", text.alias("_text"))
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.split("_text", ",", -1).alias("_titles")
    )
    with_header = lines.join(headers, "file_name", "left")
    fields = fields_of(F.col("_text"))
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("_text") == "", F.lit("blank"))
        .when(F.size(fields) == F.size("_titles"), F.lit("record"))
        .otherwise(F.lit("malformed"))
    )
    return with_header.select("file_name", "line_no", "_text", "_titles",
                              fields.alias("_fields"), kind.alias("kind"))


def _text_under(title: str) -> Column:
    pos = F.array_position(F.col("_titles"), F.lit(title))
    return F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))


def _present(value: Column) -> Column:
    return F.when(~value.isin(*MISSING_TOKENS), value)


def typed_fields(classified: DataFrame, *kept: str | Column) -> DataFrame:
    """File, line number, the columns ``kept``, and the typed fields bound by header title."""
    by_column = {col: title for title, col in HEADER_TITLES.items()}
    # Every field is looked up once here; the steps after it mention it several times.
    texts = classified.select("file_name", "line_no", *kept, *[_text_under(by_column[c]).alias(c) for c in RAW_COLUMNS])
    typed = {c: _present(F.col(c)) for c in RAW_COLUMNS}
    return texts.withColumns({c: v.try_cast("double") if c in RAW_DOUBLE_COLUMNS else v for c, v in typed.items()})


def parse_feed_files(feed_lines: DataFrame) -> DataFrame:
    """One typed raw record per well-formed record line, with its file and line number."""
    return typed_fields(classify_lines(feed_lines).where(F.col("kind") == "record"))


def malformed_lines(feed_lines: DataFrame) -> DataFrame:
    """Lines set aside because their field count differs from their file's header."""
    return classify_lines(feed_lines).where(F.col("kind") == "malformed").select(
        "file_name", "line_no", F.col("_text").alias("line")
    )


def feed_file_audit(feed_lines: DataFrame) -> DataFrame:
    """Per file: lines, header completeness, records, malformed and blank lines, missing ids."""
    classified = classify_lines(feed_lines)
    expected = sorted(HEADER_TITLES)
    booking_id = _present(_text_under("Booking ID"))
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("line_no") == 1, F.array_sort("_titles"))).alias("_sorted"),
        F.count(F.when(F.col("kind") == "record", 1)).alias("records"),
        F.count(F.when(F.col("kind") == "malformed", 1)).alias("malformed"),
        F.count(F.when(F.col("kind") == "blank", 1)).alias("blank"),
        F.count(F.when((F.col("kind") == "record") & booking_id.isNull(), 1)).alias("missing_ids"),
    )
    header_ok = F.coalesce(F.col("_sorted") == F.array(*[F.lit(t) for t in expected]), F.lit(False))
    return per_file.select("file_name", "lines", header_ok.alias("header_ok"),
                           "records", "malformed", "blank", "missing_ids")
