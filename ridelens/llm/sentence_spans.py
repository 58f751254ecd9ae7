"""Passages that repeat across documents, found by spans of consecutive sentences.

A span starts at every sentence and runs on until it has several sentences and
enough words, so short sentences such as "Yes." never make a span by
themselves. Another one ends at every sentence and reaches back as far as it has
to, so that short sentences at the end of a repeated passage are covered as those
at its start are. Spans are compared over all documents by a hash of their words. Of
equal spans the first one stays: that with the smallest doc_id, then the
smallest start. Every sentence that another one covers is removed.

White space between words does not count. Null and empty texts have no spans.
Repeated rows (same doc_id and text) are one document and are judged alike.
Documents without a doc_id come last.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.tables import slices, text_key, written

#: A sentence ends with its stop and closing signs before white space, or with its line.
SENTENCE = re.compile(r"\S(?:[^.!?\n]|[.!?](?![\s\"')\]]))*(?:[.!?][\"')\]]*)?")
#: Sentences and words that a span has at least.
SPAN_SENTENCES = 2
SPAN_WORDS = 20


def sentences(text: str) -> list[tuple[int, int]]:
    """First and last (exclusive) character of each sentence."""
    return [found.span() for found in SENTENCE.finditer(text)]


def spans(text: str | None, least_sentences: int, least_words: int) -> Iterator[tuple[int, int, int]]:
    """(hash, start, end) of the shortest spans that start and that end at each sentence, where the
    text is long enough for one; each span comes once."""
    found = sentences(text or "")
    words = [text[a:b].encode().split() for a, b in found]
    before = np.append(0, np.cumsum([len(x) for x in words], dtype=np.int64))
    each = np.arange(len(found))
    last = np.maximum(np.searchsorted(before, before[:-1] + least_words) - 1, each + least_sentences - 1)
    first = np.minimum(np.searchsorted(before, before[1:] - least_words, "right") - 1, each - least_sentences + 1)
    joined = [b" ".join(x) for x in words]
    for start, end in sorted({*zip(each.tolist(), last.tolist()), *zip(first.tolist(), each.tolist())}):
        if start >= 0 and end < len(found):
            digest = xxhash.xxh3_64_intdigest(b" ".join(joined[start:end + 1]))
            yield digest - (1 << 63), found[start][0], found[end][1]


def _all_spans(docs: DataFrame, least_sentences: int, least_words: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                by_text = [np.array([*spans(x.as_py(), least_sentences, least_words)], np.int64).reshape(-1, 3)
                           for x in part.column("text")]
                rows = np.repeat(np.arange(len(by_text)), [len(x) for x in by_text])
                flat = np.concatenate(by_text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(flat[:, 0]), *(part.column(c).take(pa.array(rows)) for c in ("doc_id", "text_key")),
                     pa.array(flat[:, 1].astype(np.int32)), pa.array(flat[:, 2].astype(np.int32))],
                    ["span", "doc_id", "text_key", "start", "end"])

    return docs.select("doc_id", text_key().alias("text_key"), "text") \
        .mapInArrow(find, "span long, doc_id long, text_key long, start int, end int")


def repeated_spans(docs: DataFrame, least_sentences: int = SPAN_SENTENCES,
                   least_words: int = SPAN_WORDS) -> DataFrame:
    """(doc_id, text_key, start, end) of every span that is not the first of its kind."""
    found = _all_spans(docs, least_sentences, least_words)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "start")
    # Written, so that Spark can split the rows of a very common span when it joins them.
    firsts = written(found.groupBy("span").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                     .where("first <> last").select(F.col("span").alias("known"), "first"), "repeated-spans")
    return found.join(firsts, F.col("span") == F.col("known")).where(place != F.col("first")) \
        .select("doc_id", "text_key", "start", "end")


def without_ranges(text: str, starts: list[int], ends: list[int]) -> tuple[str, int, int]:
    """The text without the given ranges, the characters removed and the runs that they form."""
    kept, at, removed, runs, last = [], 0, 0, 0, -1
    for start, end in sorted(zip(starts, ends)):
        if start > last:
            # White space between two removed sentences goes too.
            if runs and not text[last:start].strip():
                removed += start - last
            else:
                kept.append(text[at:start])
                runs += 1
            last = start
        removed += max(0, end - last)
        at = last = max(last, end)
    return "".join([*kept, text[at:]]), removed, runs


def remove_repeated_spans(docs: DataFrame, least_sentences: int = SPAN_SENTENCES,
                          least_words: int = SPAN_WORDS) -> DataFrame:
    """(doc_id, text, n_removed, n_spans) per row: the text without repeated sentences, the
    characters removed and the passages that they form. Null texts stay null."""
    covered = repeated_spans(docs, least_sentences, least_words) \
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")) \
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select("doc_id", text_key().alias("text_key"), "text")
    rows = rows.join(covered, rows["doc_id"].eqNullSafe(covered["id"]) & (rows["text_key"] == covered["key"]), "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                done = []
                for text, starts, ends in zip(*(part.column(c).to_pylist() for c in ("text", "starts", "ends"))):
                    done.append(without_ranges(text, starts, ends) if starts else (text, 0, 0))
                text, removed, runs = zip(*done)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(text, pa.string()), pa.array(removed, pa.int64()),
                     pa.array(runs, pa.int64())], ["doc_id", "text", "n_removed", "n_spans"])

    return rows.select("doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")) \
        .mapInArrow(remove, "doc_id long, text string, n_removed long, n_spans long")
