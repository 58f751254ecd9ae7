"""URL rules with wildcards, all tried at once by a bit-parallel automaton.

Every glob is a row of bits, one for each of its characters, packed into 64-bit
words. Reading a character shifts all bits by one and keeps those whose
character fits (Shift-And), so one pass over a URL follows every glob, however
many there are. ``*`` stands for any characters but a slash, ``**`` for any at
all, and a backslash takes the special meaning from what follows it.

Rules such as ``example.org/es/`` hold for a host with all its subdomains and for
paths that begin so. The longest rule that fits decides, of equal ones the last.
Where none does, general globs may block the URL; all others are allowed.

Null URLs and those without ``://`` have an empty host and path and are allowed.
Repeated rows are judged alike, and very long URLs as a whole. Columns other than
the key and URL are not read. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.tables import slices, text_bytes

ANY, IN_SEGMENT = -1, -2


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def parse_glob(glob: str) -> list[int]:
    """The bytes and wildcards of a glob."""
    parts, raw, i = [], glob.encode(), 0
    while i < len(raw):
        if raw[i:i + 2] == b"**":
            parts.append(ANY)
            i += 2
        elif raw[i:i + 1] == b"*":
            parts.append(IN_SEGMENT)
            i += 1
        else:
            i += raw[i:i + 1] == b"\\" and i + 1 < len(raw)
            parts.append(raw[i])
            i += 1
    return parts


def rule_glob(rule: str) -> str:
    """The glob of a host and path rule, over URLs written as a dot, the host and the path."""
    return "*." + rule.replace("\\", "\\\\").replace("*", "\\*") + "**"


def host_globs(words: list[str]) -> list[str]:
    """Globs for hosts that have one of the words anywhere, with or without a path."""
    return [f"*{word}*{path}" for word in words for path in ("", "/**")]


class GlobAutomaton:
    """Follows all globs at once; each has a bit for its start and one for each of its characters."""

    def __init__(self, globs: list[str]):
        parsed = [parse_glob(glob) for glob in globs]
        sizes = [1 + sum(part >= 0 for part in parts) for parts in parsed]
        self._words = max(1, -(-sum(sizes) // 64))
        self._next = np.zeros((256, self._words), np.uint64)
        self._stay = np.zeros((256, self._words), np.uint64)
        self._start = np.zeros(self._words, np.uint64)
        self._ends = np.cumsum(sizes) - 1
        for parts, end, size in zip(parsed, self._ends.tolist(), sizes):
            bit = end - size + 1
            self._start[bit // 64] |= np.uint64(1 << bit % 64)
            for part in parts:
                bit += part >= 0
                word, mask = bit // 64, np.uint64(1 << bit % 64)
                if part >= 0:
                    self._next[part, word] |= mask
                else:
                    readable = np.arange(256) != ord("/") if part == IN_SEGMENT else slice(None)
                    self._stay[readable, word] |= mask

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row for each text, one column for each glob: whether it fits the whole text."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = offsets[:-1][order], lengths[order]
        alive = np.tile(self._start, (len(order), 1))
        for at in range(int(lengths[0]) if len(lengths) else 0):
            longer = int(np.searchsorted(-lengths, -at, "left"))
            read, now = data[starts[:longer] + at], alive[:longer]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            alive[:longer] = (moved & self._next[read]) | (now & self._stay[read])
        found = np.empty((len(order), len(self._ends)), bool)
        found[order] = alive[:, self._ends // 64] >> (self._ends % 64).astype(np.uint64) & np.uint64(1) != 0
        return found


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], blocked_globs: list[str],
               key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict, glob) per row.

    ``rules`` are pairs of a verdict, ``allow`` or ``block``, and a host with the
    beginning of a path. ``glob`` names the general glob that blocked the URL.
    """
    by_length = sorted(rules, key=lambda rule: len(rule[1]))
    names = [name for _, name in by_length]
    automaton = GlobAutomaton([rule_glob(name) for name in names] + blocked_globs)
    verdicts = pa.array([verdict for verdict, _ in by_length] + ["block"] * len(blocked_globs), pa.string())
    rule_names = pa.array([*names, *[None] * len(blocked_globs)], pa.string())
    glob_names = pa.array([*[None] * len(names), *blocked_globs], pa.string())
    # The last rule that fits is the longest; general globs count only where no rule fits.
    weight = np.append(np.arange(len(names)) + len(blocked_globs) + 1, np.arange(len(blocked_globs), 0, -1))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "canonical"):
                found = automaton.matches(*text_bytes(part.column("canonical"))) * weight
                best = pa.array(found.argmax(axis=1), mask=found.max(axis=1) == 0) if len(weight) \
                    else pa.nulls(part.num_rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("key", "host", "path")), rule_names.take(best),
                     verdicts.take(best).fill_null("allow"), glob_names.take(best)],
                    ["key", "host", "path", "rule", "verdict", "glob"])

    rows = pages.select(pages[key].alias("key"), F.coalesce(host_of(pages[url]), F.lit("")).alias("host"),
                        F.coalesce(path_of(pages[url]), F.lit("")).alias("path"))
    kind = pages.schema[key].dataType.simpleString()
    return rows.withColumn("canonical", F.concat(F.lit("."), "host", "path")) \
        .mapInArrow(judge, f"key {kind}, host string, path string, rule string, verdict string, glob string") \
        .withColumnRenamed("key", key)
