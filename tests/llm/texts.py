"""Small invented texts for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: The last columns carry names that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, key long, row string, score int"


def prose(words: int, seed: int) -> str:
    """Made-up words in sentences, different for each seed."""
    rng = random.Random(seed)
    parts = ["".join(rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in range(rng.randint(2, 4)))
             for _ in range(words)]
    return "".join(w + (". " if i % 9 == 8 else " ") for i, w in enumerate(parts)).strip() + "."


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    rows = [(i, text, None if n % 3 else "en", None if n % 4 == 3 else "a", None, n, 7, "x", 1)
            for n, (i, text) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null and empty texts, a long one, ties, repeated rows, and missing and repeated ids."""
    same = prose(60, 1)
    return [(1, same), (2, same), (2, same), (3, None), (4, ""), (5, " \n\t"), (None, same), (None, None), (6, "Yes."),
            (7, prose(60, 2)), (7, prose(60, 3)), (8, prose(20_000, 4)), (9, "ä€😀 " * 90), (10, "a" * 700)]
