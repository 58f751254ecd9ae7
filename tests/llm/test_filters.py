"""URL rules, toxic texts and benchmark items."""

from __future__ import annotations

import fnmatch
import itertools
import math
import random

import numpy as np
import pyarrow as pa

from ridelens.llm import decontaminate, toxicity, url_filter
from tests.llm.texts import documents, odd_texts, prose

#: Made-up insults for these tests.
INSULTS = ["blockhead", "nincompoop", "dunderpate"]


def test_longest_rule_decides(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "example.org/es/ok")]
    urls = {"https://WWW.Example.org/es/1?x#y": ("www.example.org", "/es/1", "example.org/es/", "block"),
            "http://example.org/es/ok/2": ("example.org", "/es/ok/2", "example.org/es/ok", "allow"),
            "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
            "http://a.org": ("a.org", "", None, "allow"), "http://a.com/b.org/": ("a.com", "/b.org/", None, "allow"),
            "http://casino.com/": ("casino.com", "/", None, "block"),
            "http://my-casino.net": ("my-casino.net", "", None, "block"), "http://a.net/casino": ("a.net", "/casino", None, "allow"), "no scheme": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "http://x.org/" + "é" * 9000: ("x.org", "/" + "é" * 9000, "org/", "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = url_filter.judge_urls(pages, rules, url_filter.host_globs(["casino"])).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == list(urls.values())
    assert url_filter.judge_urls(pages.limit(0), rules, []).count() == 0


def test_globs_over_several_words_equal_plain_matching():
    rng = random.Random(1)
    globs = ["".join(rng.choices(["a", "b", "ab", "**"], k=rng.randint(1, 40))) for _ in range(60)]
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(200)]
    offsets = [0]
    for text in texts:
        offsets.append(offsets[-1] + len(text))
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    found = url_filter.GlobAutomaton(globs).matches(data, np.array(offsets))
    assert found.tolist() == [[fnmatch.fnmatchcase(t, g.replace("**", "*")) for g in globs] for t in texts]


def test_restored_word_is_the_likeliest_of_all_readings():
    rng = random.Random(3)
    costs = toxicity.letter_costs(np.random.default_rng(3).integers(0, 50, toxicity.SYMBOLS ** 3))

    def cost(letters: str) -> float:
        codes = [0, 0, *map(toxicity.symbol, letters), 0]
        return sum(costs[a * toxicity.SYMBOLS + b][c] for a, b, c in zip(codes, codes[1:], codes[2:]))

    for _ in range(300):
        word = "".join(rng.choices("aabo013$!*-é", k=rng.randint(1, 6)))
        read = {}
        for choice in itertools.product(*(toxicity.readings(sign, before) for sign, before in zip(word, ["", *word]))):
            letters = "".join(letter for letter, _ in choice)
            read[letters] = min(read.get(letters, math.inf), sum(x for _, x in choice) + cost(letters))
        assert math.isclose(read[toxicity.restore(word, costs)], min(read.values()))


def test_disguised_insults_are_found(spark):
    texts = [(i, prose(40, i) + (f" {INSULTS[i % 3]} {prose(5, i + 5000)}" if i % 4 == 0 else "")) for i in range(400)]
    disguised = ["bl0ckhead", "n i n c o m p o o p", "dunderpaaate", "d-u-n-d-e-r-p-a-t-e", "(Blockhead)!"]
    held = [(1000 + i, f"{prose(10, 900 + i)} {word} {prose(10, 800 + i)}") for i, word in enumerate(disguised)]
    clean = [(2000 + i, prose(80, 7000 + i)) for i in range(50)] + [(3000, None), (3001, ""), (None, "a"), (3002, "x" * 90_000)]
    docs = documents(spark, texts + held + clean)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert len(scores) == docs.count() and all(0 <= x <= 1 for x in scores.values())
    assert all(scores[i] >= 0.7 for i, _ in held) and all(scores[i] < 0.7 for i, _ in clean)
    kept = toxicity.drop_toxic(docs, labels, 0.7)
    assert kept.columns == docs.columns and kept.count() == 300 + len(clean)
    assert toxicity.drop_toxic(docs, labels.limit(0), 0.7).count() == docs.count()
    assert toxicity.drop_toxic(docs.limit(0), labels, 0.7).count() == 0


def test_items_are_found_with_other_names_and_numbers(spark):
    item = "Every morning Alice packs 12 red apples and 7 km later Alice sells half of them at the market."
    other = "Every morning Robert packs 3,500 red apples and 41 miles later Robert sells half of them at the market."
    chance = "Every morning Robert packs 12 red apples and 7 km later Susan sells half of them at the market."
    texts = [(1, f"{prose(30, 1)} {item} {prose(30, 2)}"), (2, f"{prose(30, 3)} {other}"), (3, chance), (4, prose(90, 5)),
             (5, " ".join(item.split()[:9])), *((i and i + 10, text) for i, text in odd_texts())]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, prose(30, 77)), (1, item)], "item_id long, text string")
    docs = documents(spark, texts)
    rows = decontaminate.benchmark_matches(docs, benchmark, least_slots=0.9).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: r["item_ids"] for r in rows if r["contaminated"]} == {1: [1], 2: [1]}
    kept = decontaminate.drop_contaminated(docs, benchmark, least_slots=0.9)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 2
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert decontaminate.drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_items_are_found_among_like_windows_and_like_questions(spark):
    numbers = "What comes next: 2, 4, 8, 16, 32, 64, 128?"
    sheet = "Then Maria buys {} pens and {} books, so that Maria has {} things and {} coins left."
    item = sheet.format(3, 4, 7, 3)
    texts = [(1, f"{prose(20, 1)} {numbers} {prose(20, 2)}"), (2, f"{sheet.format(5, 5, 5, 9)} {item} {sheet.format(8, 8, 8, 1)}"),
             (3, prose(50, 3)), (4, f"{prose(20, 4)} {item.replace('so that', 'so that in the very end')}")]
    benchmark = spark.createDataFrame([(1, numbers), (2, item)], "item_id long, text string")
    rows = decontaminate.benchmark_matches(documents(spark, texts), benchmark).collect()
    assert {r["doc_id"]: r["item_ids"] for r in rows} == {1: [1], 2: [2], 3: [], 4: []}


def test_items_are_found_in_other_letter_case(spark):
    named = "On Monday Alice met Robert and Susan near Lake Como, where Alice gave Robert 5 km of rope."
    short, other = "How many legs does a spider have?", "How many apples does Ann have?"
    texts = [(1, f"{prose(9, 1)} {named.lower()}"), (2, f"{prose(9, 2)} {named.upper()}"), (3, f"Question: {short}"),
             (4, f"Question: {other.replace('Ann', 'Ben')}"), (5, prose(50, 3))]
    benchmark = spark.createDataFrame([(1, named), (2, short), (3, other)], "item_id long, text string")
    rows = decontaminate.benchmark_matches(documents(spark, texts), benchmark).collect()
    assert {r["doc_id"]: r["item_ids"] for r in rows} == {1: [1], 2: [1], 3: [2], 4: [3], 5: []}


def test_short_items_are_found_in_longer_texts(spark):
    texts = [(1, f"{prose(9, 1)} Who wrote Hamlet? {prose(9, 2)}"), (2, f"{prose(9, 3)} who wrote Faust?"), (3, "Who wrote Faust?"),
             (4, f"{prose(20, 4)} Name 2 prime numbers"), (5, "Yes, said the fox. Yes."), (6, "yes")]
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "Name 2 prime numbers."), (3, "Yes")], "item_id long, text string")
    rows = decontaminate.benchmark_matches(documents(spark, texts), benchmark).collect()
    assert {r["doc_id"]: r["item_ids"] for r in rows} == {1: [1], 2: [], 3: [1], 4: [2], 5: [], 6: [3]}


def test_only_near_copies_count_once_in_training():
    shared = prose(12, 1)
    texts = [f"{shared} {prose(60, 2)}", f"{shared} {prose(60, 2)} again", f"{shared} {prose(60, 3)}", "one", "two words", "one"]
    rows = sorted((0, 1, i, toxicity.text_sketch(text), [str(i)]) for i, text in enumerate(texts))
    names = ["kind", "toxic", "doc_id", "sketch", "features"]
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in part]) for part in (rows[:2], rows[2:])]
    kept = [x for batch in toxicity.without_copies(iter(batches)) for x in batch.column("features").to_pylist()]
    assert kept == [["0"], ["2"], ["3"], ["4"]]
    assert toxicity.text_sketch("one") != toxicity.text_sketch("two words")
