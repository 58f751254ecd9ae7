"""Benchmark items inside documents, also with other numbers, names or units.

Text becomes a template: names, numbers and units turn into typed placeholders,
all other words into lower case. Windows of the template that a document has in
common with a benchmark item are found by a hash join. A document that has
nearly all windows of an item in one place holds the item, if its slots agree:
wherever the item repeats a value, the document repeats one too. A question about
Ann with 5 apples and one about Ben with 7 pears match; a chance likeness does not.

Names are told by their capitals, which a copy in other letter case has elsewhere.
So windows match too if their words are the same with names left as they are, and
a window's first word may be a plain one, as "How" is in "Question: How many".

An item of a few words is one window by itself. It is found in longer texts with its
own names only, as too many sentences are built like it, and one of a single word or
two only matches a whole text. Null and empty texts match nothing. Repeated rows are
judged alike, very long texts as a whole; other columns play no part. Without
documents or items nothing is found. Only Spark's own functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.tables import text_key, written

WINDOW_WORDS = 5
#: Words that an item needs to be looked for inside longer texts.
LEAST_WORDS = 3
#: Share of an item's windows that a document has to have.
LEAST_WINDOWS = 0.8
#: Share of an item's slots that have to agree.
LEAST_SLOTS = 0.8
#: Characters for private use that mark the slots of a template.
NAME, NUMBER, UNIT, AFTER_MARKS = "\ue000", "\ue001", "\ue002", "\ue003"
#: Units of measure and of money, as written after a number.
UNITS = ("mm cm dm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
         "kilometer kilometers kilometre kilometres g kg mg t lb lbs oz gram grams kilogram kilograms ton tons "
         "pound pounds ounce ounces ml cl l liter liters litre litres gallon gallons s sec min h hr hrs ms second "
         "seconds minute minutes hour hours day days week weeks month months year years usd eur gbp dollar dollars "
         "cent cents euro euros percent mph kmh kph degrees celsius fahrenheit").split()


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, though functions inside ``use`` read it for each element."""
    return F.transform(F.array(value), use)[0]


def marked(text: Column) -> Column:
    """Words of a text in lower case, separated by spaces, with a mark before names, numbers and units.

    A capital makes a name only after another word, as every sentence begins with one.
    """
    steps = [
        (r"[.,:](?<=\p{Nd}.)(?=\p{Nd})", ""),
        (r"\p{Lu}(?<=[\p{L}\p{N},;:] .)", f"{NAME}$0"),
        (r"\p{Nd}+", f" {NUMBER}$0 "),
        (rf"({NUMBER}\p{{Nd}}+ {{1,3}}){NAME}?((?i:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}]))", f"$1{UNIT}$2"),
        (rf"[^\p{{L}}\p{{M}}\p{{N}}{NAME}{NUMBER}{UNIT}]+", " "),
    ]
    for pattern, put in steps:
        text = F.regexp_replace(text, pattern, put)
    return F.trim(F.lower(text))


def windows(texts: DataFrame, size: int, shorter: tuple[int, ...] | list[int] = ()) -> DataFrame:
    """The rows of ``texts`` once for each word ``at`` where a window starts, with its ``words`` and each hash ``window``.

    ``marked`` becomes these columns. A window has up to three hashes: with names as
    slots, with names as words, and with only its first word as a word. Fewer words than
    ``size`` are one window. ``shorter`` are sizes of windows that are hashed besides,
    with names as words.
    """
    kept = [c for c in texts.columns if c != "marked"]
    bare = F.replace("marked", F.lit(NAME), F.lit(""))
    split = texts.where("marked <> ''").select(
        *kept, F.split(F.regexp_replace("marked", f"([{NAME}{NUMBER}{UNIT}])[^ ]*", "$1"), " ").alias("slots"),
        F.split(F.regexp_replace(bare, f"([{NUMBER}{UNIT}])[^ ]*", "$1"), " ").alias("plain"), F.split(bare, " ").alias("words"))
    last = F.size("words") - min([size, *shorter])
    # Outside of functions on arrays, Spark compiles what follows.
    starts = split.select(*kept, "slots", "plain", "words", F.explode(F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).alias("at"))

    def hashed(column: str, first: int, count: int) -> Column:
        return F.xxhash64(*[F.get(column, F.col("at") + k) for k in range(first, count)])

    slots, plain = hashed("slots", 1, size), hashed("plain", 1, size)
    forms = [F.xxhash64(F.get(first, "at"), rest) for first, rest in (("slots", slots), ("plain", slots), ("plain", plain))]
    if shorter:
        whole = F.col("at") <= F.greatest(F.size("words") - size, F.lit(0))
        forms = [F.when(whole, form) for form in forms]
    alike = (forms[0] == forms[1]) & (forms[1] == forms[2])
    hashes = F.when(alike, F.array(forms[0])).otherwise(F.array(*forms))
    if shorter:
        # Hashed like an item of so many words, whose other words are missing.
        hashes = F.concat(hashes, F.array(*[F.when(F.col("at") + n <= F.size("words"), F.xxhash64(
            F.get("plain", "at"), hashed("plain", 1, n))) for n in shorter]))
    # An outer explode, as Spark would work out the hashes twice to skip empty arrays.
    return starts.select(*kept, "at", F.slice("words", F.col("at") + 1, size).alias("words"), hashes.alias("forms")) \
        .select(*kept, "at", "words", F.explode_outer("forms").alias("window")).where("window is not null")


def shared_windows(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """(doc_id, text_key, at, words, item_id, item_key, of, item_at): places where a document has a window of an item."""
    known = written(windows(items, size).select(
        "item_id", "item_key", "of", F.col("at").alias("item_at"), "window").distinct(), "benchmark-windows")
    hashes = written(known.select(F.col("window").alias("known")).distinct(), "benchmark-hashes")
    lengths = items.select(F.size(F.split("marked", " ")).alias("words")).where(F.col("words").between(LEAST_WORDS, size - 1)).distinct()
    texts = docs.select("doc_id", text_key().alias("text_key"), marked(F.col("text")).alias("marked"))
    found = windows(texts, size, sorted(row["words"] for row in lengths.collect())) \
        .join(hashes, F.col("window") == F.col("known"), "left_semi")
    return found.join(known, "window").select("doc_id", "text_key", "at", "words", "item_id", "item_key", "of", "item_at")


def contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                 least_windows: float = LEAST_WINDOWS, least_slots: float = LEAST_SLOTS) -> DataFrame:
    """(doc_id, text_key, item_id, windows, slots) for each document and item that it holds.

    ``windows`` is the share of the item's windows found, ``slots`` the share of
    its slots that agree, 1 for an item without slots.
    """
    items = benchmark.select("item_id", text_key().alias("item_key"), marked(F.col("text")).alias("marked")) \
        .where("marked <> ''").distinct()
    items = items.withColumn("of", F.greatest(F.size(F.split("marked", " ")) - window_words + 1, F.lit(1)))
    item_texts = items.select("item_id", "item_key", F.col("marked").alias("item_text"))
    pair = ["doc_id", "text_key", "item_id", "item_key"]
    # How far a window is shifted against the item tells copies apart. Edits change the shift inside a copy, so
    # windows are gathered from stretches of shifts twice as long as the item, each of which overlaps the next.
    stretch = F.floor((F.col("at") - F.col("item_at")) / (F.col("of") + window_words)).cast("int")
    # The words of each window come along, so that no text has to be read again.
    places = shared_windows(docs, items, window_words) \
        .withColumn("stretch", F.explode(F.array(stretch, stretch + 1))) \
        .groupBy(*pair, "of", "stretch", "item_at").agg(F.collect_set(F.struct("at", "words")).alias("found"))
    near = places.groupBy(*pair, "of", "stretch").agg(F.count("*").alias("windows"), F.collect_list(
        F.struct("item_at", "found")).alias("places")).where(F.col("windows") >= least_windows * F.col("of"))
    same_item = near["item_id"].eqNullSafe(item_texts["item_id"]) & (near["item_key"] == item_texts["item_key"])
    near = written(near.join(item_texts, same_item).select(
        *[near[c] for c in pair], "places", "item_text", (F.col("windows") / F.col("of")).alias("windows")),
        "benchmark-matches")
    shifts = F.array_distinct(F.flatten(F.transform("places", lambda place: F.transform(
        place["found"]["at"], lambda at: at - place["item_at"]))))
    both = near.withColumn("shift", F.explode(shifts))
    # Of the places of a window, the one nearest to the shift that is tried.
    both = both.withColumn("places", F.transform("places", lambda place: F.struct(place["item_at"].alias("item_at"), F.array_min(
        F.transform(place["found"], lambda f: F.struct(
            F.abs(f["at"] - place["item_at"] - F.col("shift")), f["words"].alias("words"))))["words"].alias("words"))))
    slots = bound(F.split("item_text", " "), lambda item_words: F.flatten(F.transform("places", lambda place: F.transform(
        F.sequence(F.lit(0), F.lit(window_words - 1)), lambda k: F.struct(
            (place["item_at"] + k).alias("slot"), F.get(item_words, place["item_at"] + k).alias("item_value"),
            F.get(place["words"], k).alias("value"))))))
    slots = F.array_distinct(F.filter(slots, lambda s: s["item_value"].rlike(f"^[{NAME}{NUMBER}{UNIT}]")))
    # A slot agrees if every slot with the same value in the item has the same value in the document.
    agreeing = F.filter("slots", lambda s: ~F.exists("slots", lambda other: (
        other["item_value"] == s["item_value"]) & (other["value"] != s["value"])))
    share = F.when(F.size("slots") > 0, F.size(agreeing) / F.size("slots")).otherwise(1.0)
    return both.withColumn("slots", slots).withColumn("slots", share).where(F.col("slots") >= least_slots) \
        .groupBy(*pair).agg(F.max(F.struct("windows", "slots")).alias("best")) \
        .select("doc_id", "text_key", "item_id", "best.windows", "best.slots")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """(doc_id, contaminated, item_ids) per row; item_ids has the items found, in order."""
    found = written(contaminated(docs, benchmark, **settings).groupBy(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")), "contaminated")
    rows = docs.select("doc_id", text_key().alias("text_key"))
    return rows.join(found, rows["doc_id"].eqNullSafe(found["id"]) & (rows["text_key"] == found["key"]), "left") \
        .select("doc_id", F.col("key").isNotNull().alias("contaminated"),
                F.coalesce("item_ids", F.array().cast(found.schema["item_ids"].dataType)).alias("item_ids"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents, all columns kept, that hold no item of the benchmark."""
    found = written(contaminated(docs, benchmark, **settings).select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct(), "contaminated")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["id"]) & (text_key(docs["text"]) == found["key"]),
                     "left_anti")
