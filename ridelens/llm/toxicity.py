"""Toxic texts, found after undoing disguises such as "1d10t", "i d i o t" or "idiooot".

Disguised spelling is treated as a noisy channel. Each character of a suspicious
word may stand for itself, for a letter that it looks like, for a separator or
for a repetition, each at a cost. Of all readings the Viterbi algorithm takes the
likeliest one under a character model, which is counted on the whole corpus.

Restored words are scored by what they have in common with words of toxic texts:
the whole word or its beginning. A beginning or word counts only if it is so much
more frequent in toxic texts that chance can't explain it among all that were
looked at. A text is as toxic as its most telling word.

Near copies in the labelled rows count once, as otherwise all their words would
seem telling. Null and empty texts, and texts without a telling word, get a score
below the share of toxic texts. Repeated rows are scored alike.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ridelens.llm.tables import slices, text_bytes, written

#: Labelled texts on which the word weights are fitted, at most.
TRAINING_ROWS = 20_000
#: Smallest hashes kept of a text, and the share that near copies have in common; two thirds mean texts half alike.
SKETCH_HASHES = 16
COPY_SHARE = 2 / 3
#: Lengths of the beginnings that are looked at.
BEGINNINGS = (4, 5, 6)
#: Expected number of words that seem telling by chance.
CHANCE_FINDS = 0.01
#: Share of toxic texts among those with a telling word, and among those with a telling beginning,
#: which also speaks for words never seen and so has to be surer.
LEAST_SURE, LEAST_SURE_BEGINNING = 0.9, 0.95
#: Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou", "#": "aeiou"}
#: What it costs to read a sign as a lookalike, to skip one, and to skip a repeated letter.
LOOKALIKE_COST, SKIP_COST, REPEAT_COST = 1.0, 10.0, 0.5
#: Distinct words that a task remembers before it starts anew.
WORDS_KEPT = 100_000
EDGES = ".,;:!?\"'()[]{}<>#%&*|/\\-_+=~^$€…«»“”„‚‘’¿¡"
LEFT_EDGES = EDGES.replace("$", "").replace("!", "")
#: Single letters with a space between each two.
SPACED = re.compile(r"(?<= )\w(?: \w){2,}(?= )")
DISGUISED = re.compile(r"[^\W\d_].*[\W\d_]|[\W\d_].*[^\W\d_]|(\w)\1\1", re.DOTALL)
#: The character model knows a word's end, 26 letters and any other letter.
SYMBOLS = 28
OTHER = SYMBOLS - 1


def _symbol_of_bytes() -> np.ndarray:
    symbols = np.zeros(256, np.int32)
    symbols[128:] = OTHER
    symbols[ord("a"):ord("z") + 1] = symbols[ord("A"):ord("Z") + 1] = np.arange(1, 27)
    return symbols


def symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else OTHER


def count_letters(docs: DataFrame) -> DataFrame:
    """(letters, times): how often each three symbols follow each other in the whole corpus."""
    table = _symbol_of_bytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                data, _ = text_bytes(part.column("text"))
                read = np.concatenate([[0, 0], table[data], [0]])
                total += np.bincount((read[:-2] * SYMBOLS + read[1:-1]) * SYMBOLS + read[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["letters", "times"])

    return docs.select("text").mapInArrow(count, "letters int, times long") \
        .groupBy("letters").agg(F.sum("times").alias("times"))


def letter_costs(counts: np.ndarray) -> list[list[float]]:
    """By the two symbols before, the cost (negative logarithm) of each symbol."""
    triples = counts.reshape(SYMBOLS * SYMBOLS, SYMBOLS).astype(float)
    pairs = triples.reshape(SYMBOLS, SYMBOLS, SYMBOLS).sum(0) + 0.5
    pairs /= pairs.sum(1, keepdims=True)
    smoothed = triples + 5 * np.tile(pairs, (SYMBOLS, 1))
    return (-np.log(smoothed / smoothed.sum(1, keepdims=True))).tolist()


def readings(sign: str, before: str) -> list[tuple[str, float]]:
    """What a character may stand for, and the cost of each reading; "" if it is skipped."""
    if sign.isalpha():
        return [(sign, 0.0), ("", REPEAT_COST)] if sign == before else [(sign, 0.0)]
    return [("", SKIP_COST if sign in LOOKALIKES else 0.0), *((x, LOOKALIKE_COST) for x in LOOKALIKES.get(sign, ""))]


def restore(word: str, costs: list[list[float]]) -> str:
    """The likeliest letters behind a word in lower case."""
    # By the last two symbols: the cost so far and the letters read, linked backwards.
    best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    before = ""
    for sign in word:
        after: dict[int, tuple[float, tuple | None]] = {}
        for letter, cost in readings(sign, before):
            code = symbol(letter) if letter else 0
            for state, (so_far, letters) in best.items():
                total = so_far + cost + (costs[state][code] if letter else 0.0)
                new = state % SYMBOLS * SYMBOLS + code if letter else state
                if new not in after or total < after[new][0]:
                    after[new] = total, (letters, letter) if letter else letters
        best, before = after, sign
    _, letters = min((so_far + costs[state][0], i, letters)
                     for i, (state, (so_far, letters)) in enumerate(best.items()))[1:]
    found = []
    while letters:
        letters, letter = letters
        found.append(letter)
    return "".join(reversed(found))


@dataclass
class WordReader:
    """Restores the words of texts and remembers them."""

    costs: list[list[float]]
    _known: dict[str, str] = field(default_factory=dict)

    def words(self, text: str | None) -> set[str]:
        """The distinct words of a text in lower case, disguises undone."""
        text = (text or "").lower()
        found = set(text.split())
        for run in SPACED.finditer(f" {text} "):
            # The first letter may be a word of its own, as in "a l o s e r".
            found.update((run[0], run[0][2:]))
        return {self._restored(word) for word in found}

    def _restored(self, word: str) -> str:
        known = self._known.get(word)
        if known is None:
            known = word.strip(EDGES) or ""
            if DISGUISED.search(word.lstrip(LEFT_EDGES).rstrip(EDGES)):
                known = restore(word.rstrip(EDGES), self.costs)
            if len(self._known) > WORDS_KEPT:
                self._known.clear()
            self._known[word] = known
        return known


def features(word: str) -> list[str]:
    """The beginnings of a word, and the whole word with a mark for its end."""
    return [word[:n] for n in BEGINNINGS if len(word) >= n] + ([word + "."] if len(word) > 2 else [])


def sampled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, toxic) of a bounded number of labelled rows, the same ones in each run."""
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_ROWS)
    chosen = written(chosen, "toxicity-sample").withColumnsRenamed({"doc_id": "id"})
    # The sample has a fixed bound, so it fits every task.
    joined = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["id"])
    return written(joined.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")), "toxicity-texts")


def text_sketch(text: str | None) -> list[int]:
    """The smallest hashes of three neighbouring words, in order; a shorter text has one of its own."""
    words = (text or "").split()
    runs = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
    return [x - (1 << 63) for x in sorted({xxhash.xxh3_64_intdigest(" ".join(run)) for run in runs})[:SKETCH_HASHES]]


def without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by kind and label, without those much like an earlier one of the same kind and label."""
    last, kept = None, []
    for batch in batches:
        chosen = []
        for i, (kind, toxic, sketch) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("kind", "toxic", "sketch")))):
            if (kind, toxic) != last:
                last, kept = (kind, toxic), []
            own = set(sketch)
            if all(len(own & other) < COPY_SHARE * max(len(own), len(other)) for other in kept):
                kept.append(own)
                chosen.append(i)
        yield batch.take(pa.array(chosen, pa.int64())).select(["toxic", "features"])


def word_weights(texts: DataFrame, costs: list[list[float]]) -> tuple[dict[str, float], float]:
    """How sure each telling word or beginning makes it that a text is toxic, and the share of toxic texts."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Near copies mostly agree in their smallest hash, their kind; the others tell whether they are copies."""
        reader = WordReader(costs)
        for batch in batches:
            for doc_id, text, toxic in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "toxic"))):
                hashes = text_sketch(text)
                found = {x for word in reader.words(text) for x in features(word)}
                yield pa.RecordBatch.from_pydict(
                    {"kind": pa.array(hashes[:1], pa.int64()), "toxic": pa.array([toxic], pa.int32()),
                     "doc_id": pa.array([doc_id], pa.int64()), "sketch": pa.array([hashes], pa.list_(pa.int64())),
                     "features": pa.array([list(found)], pa.list_(pa.string()))})

    sketched = texts.mapInArrow(sketch, "kind long, toxic int, doc_id long, sketch array<long>, features array<string>")
    seen = written(sketched.repartition("kind", "toxic").sortWithinPartitions("kind", "toxic", "doc_id", "sketch")
                   .mapInArrow(without_copies, "toxic int, features array<string>"), "toxicity-words")
    row = seen.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    if not row["all"] or not row["toxic"] or row["toxic"] == row["all"]:
        return {}, (row["toxic"] or 0) / max(row["all"], 1)
    share = row["toxic"] / row["all"]
    counts = seen.select("toxic", F.explode("features").alias("feature")).groupBy("feature") \
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
    looked_at = counts.count()
    # How unlikely the toxic texts among those with the feature are by chance.
    clean = F.col("all") - F.col("toxic")
    evidence = F.col("toxic") * F.log(F.col("toxic") / (F.col("all") * share)) \
        + F.when(clean > 0, clean * F.log(clean / (F.col("all") * (1 - share)))).otherwise(0.0)
    sure = F.when(F.col("feature").endswith("."), LEAST_SURE).otherwise(LEAST_SURE_BEGINNING)
    weight = (F.col("toxic") + share) / (F.col("all") + 1)
    # All of them are kept: each needs several toxic texts of the bounded sample, so few words pass.
    telling = counts.where((weight >= F.greatest(sure, F.lit(share))) & (evidence > math.log(looked_at / CHANCE_FINDS))) \
        .select("feature", weight.alias("weight"))
    return {r["feature"]: r["weight"] for r in telling.collect()}, share


def with_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows as (row, score): all columns of ``docs`` in one, and 0 to 1, higher for texts that are likelier toxic.

    ``labels`` (doc_id, toxic) are the rows to learn from.
    """
    counts = np.zeros(SYMBOLS ** 3, np.int64)
    for row in count_letters(docs).collect():
        counts[row["letters"]] = row["times"]
    costs = letter_costs(counts)
    weights, share = word_weights(sampled_texts(docs, labels), costs)
    model = docs.sparkSession.sparkContext.broadcast((costs, weights, share))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs, weights, share = model.value
        reader = WordReader(costs)
        telling = {x[:min(BEGINNINGS)] for x in weights} | {x[:-1] for x in weights if len(x) <= min(BEGINNINGS)}
        for batch in batches:
            batch = batch.append_column("text", batch.column("row").field("text"))
            for part in slices(batch, "text"):
                scores = []
                for text in part.column("text"):
                    found = [w for w in reader.words(text.as_py()) if w[:min(BEGINNINGS)] in telling]
                    scores.append(max((weights.get(x, 0.0) for w in found for x in features(w)), default=0.0))
                scores = np.maximum(scores, share / 2)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(scores)], ["row", "score"])

    kind = StructType([StructField("row", docs.schema), StructField("score", DoubleType())])
    return docs.select(F.struct(*docs.columns).alias("row")).mapInArrow(score, kind)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) per row of ``docs``."""
    return with_scores(docs.select("doc_id", "text"), labels).select("row.doc_id", "score")


def drop_toxic(docs: DataFrame, labels: DataFrame, least_score: float) -> DataFrame:
    """The documents, all columns kept, that score less than ``least_score``."""
    return with_scores(docs, labels).where(F.col("score") < least_score).select("row.*")
