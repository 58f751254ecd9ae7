"""How far the sources of a language differ in their words, and which words set each apart.

Per language, the terms that enough documents have are kept. Each source, and the
language as a whole, gives every kept term a smoothed share p of its text, in
billionths. Two shares p and q are (p - q)^2 / (p + q) apart, rounded down.

The distance of two sources adds this up over all kept terms. It depends only on how
often each source has a term, its count level, so terms are gathered in joint tables:
how many terms have level i in one source and level j in the other. A block of
terms becomes a matrix with a column for each (source, level) that is 1 where a term
has that level. Its transpose times itself holds the joint tables of all pairs of
sources at once. Each entry of them is priced once. Every step is exact.

Null texts, languages and sources are read as empty ones. Repeated rows are documents
of their own. Other columns play no part, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.tables import slices, written

#: Documents of a language that have to have a term.
LEAST_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: What the shares of all terms add up to, about.
WHOLE = 1_000_000_000
#: Sources in one tile of the joint tables.
TILE = 64
#: Terms in one matrix; rare ones have few levels, so more of them fit.
BLOCK, RARE_BLOCK, RARE = 64, 2_048, 12
#: Distinct terms that a task counts before it hands them on.
TERMS_HELD = 300_000
#: Upper-case letters become lower case, all other ASCII characters a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def counted_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents, added up within each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, documents = defaultdict(Counter), defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in terms.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string()),
                    pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64()),
                    pa.array(map(documents[lang, source].__getitem__, counts), pa.int64())],
                    ["lang", "source", "term", "n", "docs"])
            terms.clear()
            documents.clear()

        for batch in batches:
            for part in slices(batch, "text"):
                for lang, source, text in zip(*(part.column(c).to_pylist() for c in ("lang", "source", "text"))):
                    found = text.translate(LETTERS).split()
                    terms[lang, source].update(found)
                    documents[lang, source].update(set(found))
                if sum(map(len, terms.values())) > TERMS_HELD:
                    yield from rows()
        yield from rows()

    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")) \
        .mapInArrow(count, "lang string, source string, term string, n long, docs long")


def share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, from 1."""
    scaled = (F.col(count).cast("decimal(20,0)") + 2) * F.lit(WHOLE)
    return F.call_function("div", scaled, F.col(total).cast("decimal(20,0)") + 2 * F.col(terms)) + 1


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """The same for many counts, by long division, as the scaled counts may exceed 64 bits."""
    left, whole = counts + 2, totals + 2 * terms
    result = np.zeros_like(left)
    for _ in range(3):
        result, left = result * 1000 + left * 1000 // whole, left * 1000 % whole
    return result + 1


def level_columns(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A matrix with a 1 where a term (row) has a source's level (column), and the source and level of each column."""
    wide = int(levels.max()) + 1
    known, column = np.unique(levels + wide * np.arange(levels.shape[1]), return_inverse=True)
    ones = np.zeros((len(levels), len(known)), np.float32)
    ones[np.arange(len(levels))[:, None], column.reshape(levels.shape)] = 1
    return ones, known // wide, known % wide


def block_distances(a: np.ndarray, b: np.ndarray, totals_a: np.ndarray, totals_b: np.ndarray, terms: int) -> np.ndarray:
    """Distance of each source of ``a`` to each of ``b`` over the terms of one block, from their joint tables."""
    ones_a, source_a, level_a = level_columns(a)
    ones_b, source_b, level_b = level_columns(b)
    joint = ones_a.T @ ones_b
    i, j = np.nonzero(joint)
    p = shares(level_a, totals_a[source_a], terms)[i]
    q = shares(level_b, totals_b[source_b], terms)[j]
    prices = (p - q) ** 2 // (p + q) * joint[i, j].astype(np.int64)
    # Sums stay below 2^53, where doubles are exact.
    cells = np.bincount(source_a[i] * len(totals_b) + source_b[j], prices, len(totals_a) * len(totals_b))
    return cells.astype(np.int64).reshape(len(totals_a), len(totals_b))


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, place_a, place_b, value) for pairs of sources, numbered by ``place``, in languages with terms."""
    sides = groups.where("terms > 0").groupBy("lang", "terms", F.floor(F.col("place") / TILE).cast("int").alias("tile")) \
        .agg(F.sort_array(F.collect_list(F.struct("place", "source", "total"))).alias("sources"))
    # Written, so that Spark knows the size: if small, the terms of a common language stay spread over all tasks.
    tiles = written(sides.withColumnsRenamed({"tile": "tile_a", "sources": "sources_a"}).join(
        sides.withColumnsRenamed({"tile": "tile_b", "sources": "sources_b"}), ["lang", "terms"]).where("tile_a <= tile_b"),
        "source-tiles")

    def levels(sources: str) -> Column:
        return F.transform(sources, lambda s: F.coalesce(F.try_element_at(F.col("counts"), s["source"]), F.lit(0)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            keys = batch.select(["lang", "tile_a", "tile_b"]).to_pandas()
            for key, rows in keys.groupby(["lang", "tile_a", "tile_b"]).indices.items():
                part = batch.take(pa.array(rows))
                a, b = (np.stack(part.column(c).to_numpy(zero_copy_only=False)) for c in ("levels_a", "levels_b"))
                totals = [part.column(c)[0].values.to_numpy() for c in ("totals_a", "totals_b")]
                most = np.maximum(a.max(axis=1), b.max(axis=1))
                for chosen, size in ((most < RARE, RARE_BLOCK), (most >= RARE, BLOCK)):
                    chosen = np.flatnonzero(chosen)
                    for start in range(0, len(chosen), size):
                        block = chosen[start:start + size]
                        sums[key] = sums.get(key, 0) + block_distances(
                            a[block], b[block], *totals, part.column("terms")[0].as_py())
        for (lang, tile_a, tile_b), cells in sums.items():
            a, b = (x.ravel() for x in np.indices(cells.shape))
            a, b, value = a + tile_a * TILE, b + tile_b * TILE, cells.ravel()
            if tile_a != tile_b:
                a, b, value = np.append(a, b), np.append(b, a), np.append(value, value)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(a), pa.string()), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)),
                 pa.array(value)], ["lang", "place_a", "place_b", "value"])

    return terms.join(tiles, "lang").select(
        "lang", "tile_a", "tile_b", "terms", levels("sources_a").alias("levels_a"), levels("sources_b").alias("levels_b"),
        F.col("sources_a.total").alias("totals_a"), F.col("sources_b.total").alias("totals_b")) \
        .mapInArrow(add_up, "lang string, place_a int, place_b int, value long") \
        .groupBy("lang", "place_a", "place_b").agg(F.sum("value").alias("value"))


def telling_terms(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for terms with a larger share in a source than in its language."""
    langs = groups.groupBy("lang", "terms").agg(F.sum("total").alias("lang_total"))
    in_lang = F.aggregate(F.map_values("counts"), F.lit(0).cast("long"), lambda total, n: total + n)
    usual = terms.withColumn("lang_count", in_lang).join(langs.where("terms > 0"), "lang") \
        .select("lang", "term", share("lang_count", "lang_total", "terms").alias("q"), F.explode("counts").alias("source", "n"))
    own = usual.join(groups.select("lang", "source", "total", "terms"), ["lang", "source"]) \
        .withColumn("p", share("n", "total", "terms")).where("p > q")
    return own.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language.

    Part ``pair`` has its distance to each other source of the language, part ``term``
    the ``top_terms`` terms that set it apart. Ranks start at 1 with the largest value.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Tasks hand on sums already, so one shuffle by term serves both steps.
    terms = written(
        counted_terms(docs).repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.map_from_entries(
            F.collect_list(F.struct("source", "n"))).alias("counts"))
        .where(F.col("docs") >= least_documents).select("lang", "term", "counts"), "kept-terms")
    totals = terms.select("lang", F.explode("counts").alias("source", "n")).groupBy("lang", "source") \
        .agg(F.sum("n").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left") \
        .na.fill(0, ["total", "terms"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = written(groups.withColumn("place", place), "sources")

    others = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("place_b"))
    pairs = groups.select("lang", "source", F.col("place").alias("place_a")).join(others, "lang").where("place_a <> place_b") \
        .join(source_distances(terms, groups), ["lang", "place_a", "place_b"], "left") \
        .select("lang", "source", "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(ranked))
    top = telling_terms(terms, groups).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(
        top.withColumn("part", F.lit("term")).select(columns))
