"""Boilerplate lines, by the share of a site's pages that have them.

A menu or a licence note is boilerplate where it stands on much of a site, and
text elsewhere, so each site is judged by itself: pages that have a line,
divided by all pages of the site. Lines over the ratio are dropped there.

Lines are compared without white space around them; blank lines always stay. A
line has to stand on a few pages at least, since on a site with one page every
line would be on all of them. A line counts once for each page, and rows with
the same text are one page, so copies of a page don't make its lines common.
Rows without a site form one site together. Null texts stay null.

A page that would lose nearly all its text stays as it is: it is one of many
that differ in a few words, and its lines are no frame around other content.

Very long texts are treated whole, other columns are handed on, and an empty table
gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.tables import text_key, written

#: Lines on a larger share of a site's pages than this are boilerplate.
MOST_PAGES = 0.02
#: Pages that have to have a line before it can be boilerplate.
LEAST_PAGES = 5
#: White space besides line feeds.
BLANKS = " \t\r\v\f\x1c\x1d\x1e\x1f\x85\xa0\u2028\u2029\u3000"
#: Share of its characters that a page has to keep; one that would keep less stays whole.
LEAST_KEPT = 0.2


def trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS))


def line_key(line: Column) -> Column:
    """128 bits that stand for a line."""
    line = trimmed(line)
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit("line"), line).alias("b"))


def characters(text: Column) -> Column:
    """Characters of a text besides spaces and line ends."""
    return F.length(F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("\n"), F.lit("")))


def boilerplate_lines(pages: DataFrame, site: str = "source", text: str = "text",
                      most_pages: float = MOST_PAGES, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(site, lines) for each site that has boilerplate: the keys of its lines.

    A site has at most as many such lines as an average page has lines, divided
    by ``most_pages``, so one row can hold them.
    """
    pages = pages.select(F.col(site).alias("site"), F.col(text).alias("text"), text_key(F.col(text)).alias("page"))
    lines = F.filter(F.split("text", "\n"), lambda line: trimmed(line) != "")
    keys = pages.select("site", "page", F.explode(F.array_distinct(F.transform(lines, line_key))).alias("line")).distinct()
    counts = keys.groupBy("site", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
    totals = pages.select("site", "page").distinct().groupBy(F.col("site").alias("of")).agg(F.count("*").alias("total"))
    return counts.join(totals, F.col("site").eqNullSafe(F.col("of"))) \
        .where(F.col("pages") > most_pages * F.col("total")) \
        .groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(pages: DataFrame, site: str = "source", text: str = "text", most_pages: float = MOST_PAGES,
                     least_pages: int = LEAST_PAGES, least_kept: float = LEAST_KEPT) -> DataFrame:
    """The rows of ``pages``, all columns kept, without the boilerplate lines of their site."""
    found = written(boilerplate_lines(pages, site, text, most_pages, least_pages)
                    .select(F.col("site").alias("boilerplate_site"), F.col("lines").alias("boilerplate_lines")),
                    "boilerplate")
    kept = F.filter(F.split(pages[text], "\n"),
                    lambda line: ~F.array_contains(found["boilerplate_lines"], line_key(line)))
    kept = F.when(found["boilerplate_lines"].isNotNull(), F.array_join(kept, "\n"))
    rows = pages.join(found, pages[site].eqNullSafe(found["boilerplate_site"]), "left") \
        .select(F.struct(*[pages[c] for c in pages.columns]).alias("row"), kept.alias("kept"))
    whole = F.col("row")[text]
    framed = characters(F.col("kept")) >= least_kept * characters(whole)
    cleaned = F.when(framed, F.col("kept")).otherwise(whole)
    return rows.select(*[(F.coalesce(cleaned, whole) if c == text else F.col("row")[c]).alias(c) for c in pages.columns])
