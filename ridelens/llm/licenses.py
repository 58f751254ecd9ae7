"""License notices in texts: named licenses, and reworded or broken-up copies of standard notices.

A license counts as named where the words of its name stand in a row. A notice is
found by an exact set-similarity join of text blocks with notice templates: a block
matches if it has nearly all distinct words of the template, in any order.

All words are ordered by how many documents have them, the rarest first. A block that
has enough of a template must have one of its few rarest words (prefix filter), as many
known words as the template needs (length filter), and enough of both left around a
common word (positional filter). Only blocks that pass are compared, so the usual words
of a language never join anything.

Blocks are runs of words that overlap by half, so every notice up to half a block long
lies whole in one. Null and empty texts have no words and no license. Repeated rows are
judged alike. Very long texts are cut into blocks like any other. Only Spark's own
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.tables import same_row, text_key, written

#: Names of licenses as lower-case words, and their labels.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening sentences of common license notices, and their labels.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction, including without limitation the rights to "
            "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "you may not use this file except in compliance with the License. Unless required by applicable law or agreed "
               "to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES "
               "OR CONDITIONS OF ANY KIND, either express or implied"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or any later "
            "version"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
            "of conditions and the following disclaimer"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License. If a copy of the MPL was not "
            "distributed with this file, you can obtain one"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License. To view a copy of this "
              "license, visit creativecommons.org/licenses/by"),
]
#: Share of a template's distinct words that a block has to have.
LEAST_CONTAINED = 0.8
#: Words of a block; every half block a new one starts.
BLOCK_WORDS = 160
#: All ASCII characters that are neither letters nor digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """The lower-case words of a text with a single space before and after each; null is one space."""
    return F.regexp_replace(F.concat(F.lit(" "), F.coalesce(F.lower(text), F.lit("")), F.lit(" ")), BETWEEN_WORDS, " ")


def spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def named_places(spaced: Column, name: str) -> Column:
    """How often a name stands in a text of ``spaced_words``, and the first and last word where it starts."""
    padded, words = f" {name} ", len(name.split())
    # Two names in a row share the space between them, so the one after the name is only looked at.
    count = F.regexp_count(spaced, F.lit(f" {name}(?= )")).cast("long")
    first = spaces(F.substring_index(spaced, padded, 1))
    last = spaces(spaced) - spaces(F.substring_index(spaced, padded, -1)) - words - 1
    return F.when(F.contains(spaced, F.lit(padded)), F.struct(count.alias("count"), first.alias("first"), last.alias("last")))


def template_words(texts: DataFrame, notices: list[tuple[str, str]], least: float) -> tuple[list[str], DataFrame]:
    """The words of all templates, the rarest in ``texts`` first, and per template its words in that order.

    The driver only gets a count for each word of the templates.
    """
    spark = texts.sparkSession
    templates = spark.createDataFrame(notices, "label string, notice string") \
        .select("label", F.array_distinct(F.split(F.trim(spaced_words(F.col("notice"))), " ")).alias("words")).collect()
    known = sorted({word for row in templates for word in row["words"]})
    counts = texts.select(F.explode(F.array_intersect(F.split("spaced", " "), F.array(*map(F.lit, known)))).alias("word")) \
        .groupBy("word").count().collect()
    counts = {row["word"]: row["count"] for row in counts}
    ranked = sorted(known, key=lambda word: (counts.get(word, 0), word))
    rows = []
    for row in templates:
        words = sorted(row["words"], key=ranked.index)
        rows.append((row["label"], words, -int(-least * len(words) // 1)))
    return ranked, spark.createDataFrame(rows, "label string, words array<string>, needed int")


def notice_matches(texts: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = LEAST_CONTAINED,
                   block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc_id, text_key, label, contained) for each block and template that match.

    ``texts`` has doc_id, text_key and spaced, the text's ``spaced_words``.
    """
    ranked, templates = template_words(texts, notices, least)
    prefixes = templates.select("label", "words", "needed", F.posexplode("words").alias("place", "word")) \
        .where(F.col("place") <= F.size("words") - F.col("needed"))
    rare = F.array(*[F.lit(row["word"]) for row in prefixes.select("word").distinct().collect()])
    half = block_words // 2
    split = texts.select("doc_id", "text_key", F.split("spaced", " ").alias("all_words")) \
        .where(F.arrays_overlap("all_words", rare))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all_words") - half, F.lit(1)), F.lit(half))
    # The known words of a block come out in the order of their rank.
    blocks = split.select("doc_id", "text_key", F.explode(F.transform(starts, lambda start: F.array_intersect(
        F.array(*map(F.lit, ranked)), F.slice("all_words", start, block_words)))).alias("block"))
    candidates = blocks.select("doc_id", "text_key", "block", F.posexplode("block").alias("at", "word")) \
        .join(F.broadcast(prefixes), "word") \
        .where(F.size("block") >= F.col("needed")) \
        .where(F.least("at", "place") + F.least(F.size("block") - F.col("at"), F.size("words") - F.col("place")) >= F.col("needed"))
    common = F.size(F.array_intersect("words", "block"))
    return candidates.where(common >= F.col("needed")) \
        .select("doc_id", "text_key", "label", (common / F.size("words")).alias("contained"))


def scan_licenses(docs: DataFrame, names: dict[str, str] = LICENSE_NAMES, notices: list[tuple[str, str]] = NOTICES,
                  least: float = LEAST_CONTAINED, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per row of ``docs`` its doc_id, words and licenses.

    ``n_words`` counts its words, ``n_named`` the places that name a license, and
    ``first_word`` and ``last_word`` are where the first and last of them start, from 0.
    ``named_labels`` has the licenses named, ``labels`` also those of notices. ``score``
    is 1 for a named license, else the largest share of a template found, else 0.
    """
    texts = docs.select("doc_id", text_key().alias("text_key"), spaced_words(F.col("text")).alias("spaced"))
    found = written(notice_matches(texts, notices, least, block_words).groupBy(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_set("label").alias("notice_labels"), F.max("contained").alias("contained")), "license-notices")
    places = F.filter(F.array(*[F.struct(F.lit(label).alias("label"), named_places(F.col("spaced"), name).alias("at"))
                                for name, label in names.items()]), lambda place: place["at"].isNotNull())
    rows = texts.select("doc_id", "text_key", (spaces(F.col("spaced")) - 1).alias("n_words"), places.alias("places"))
    none = F.array().cast("array<string>")
    named = F.array_sort(F.array_distinct("places.label"))
    return rows.join(found, same_row(rows, found), "left").select(
        "doc_id", "n_words",
        F.aggregate("places.at.count", F.lit(0).cast("long"), lambda total, count: total + count).alias("n_named"),
        F.array_min("places.at.first").alias("first_word"), F.array_max("places.at.last").alias("last_word"),
        named.alias("named_labels"),
        F.array_sort(F.array_union(named, F.coalesce("notice_labels", none))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"))
