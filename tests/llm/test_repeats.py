"""Repeated passages, sentences and lines against plain searches."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from ridelens.llm import line_dedup, repeated_bytes, sentence_spans
from tests.llm.texts import documents, odd_texts, prose


def plain_removal(texts: list[tuple[int, str | None]], length: int) -> dict[int, tuple[bytes, int, int]]:
    """Kept bytes, bytes removed and runs, from a set of all strings seen so far."""
    seen, found = set(), {}
    for doc_id, text in sorted(texts):
        raw = (text or "").encode()
        covered = np.zeros(len(raw), bool)
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                covered[i:i + length] = True
            seen.add(raw[i:i + length])
        runs = int((np.diff(np.append(0, covered.astype(int))) == 1).sum())
        found[doc_id] = bytes(np.frombuffer(raw, np.uint8)[~covered]), int(covered.sum()), runs
    return found


def test_repeated_bytes_equal_a_plain_search(spark):
    rng = random.Random(3)
    shared = [prose(40, 100 + i) for i in range(4)]
    texts = [(0, None), (1, ""), (2, "ab" * 300), (3, "ab" * 90), (4, "é" * 130)]
    for i in range(5, 60):
        text = prose(rng.randint(5, 80), i) + rng.choice(shared) + prose(rng.randint(0, 30), i + 1000)
        cut = rng.randint(0, len(text))
        texts.append((i, text[:cut] + "#" + text[cut:] if i % 2 else text))
    rows = repeated_bytes.remove_repeated_bytes(documents(spark, texts)).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in rows} == plain_removal(texts, 100)
    assert {r["doc_id"]: r["n_bytes"] for r in rows} == {i: len((t or "").encode()) for i, t in texts}


def test_passages_with_more_runs_than_a_task_holds_equal_a_plain_search(spark):
    shared = prose(40, 100)
    texts = [(i, f"{prose(20, i)} {shared[i % 7:]} {prose(20, i + 1000)}") for i in range(60)] + [(60, "ab" * 300)]
    for most_runs in (0, 20):
        rows = repeated_bytes.remove_repeated_bytes(documents(spark, texts), most_runs=most_runs).collect()
        assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in rows} == plain_removal(texts, 100)


def test_intervals_are_equal_strings():
    rng = np.random.default_rng(5)
    shards = [rng.integers(97, 99, size).astype(np.uint8) for size in (300, 1, 50, 400)]
    found = repeated_bytes.intervals(shards, 8)
    strings = [bytes(np.resize(np.roll(shard, -i), 8)) for shard in shards for i in range(len(shard))]
    number = {}
    assert len(set(zip(found.tolist(), strings))) == len(set(found.tolist())) == len(set(strings))
    assert all(number.setdefault(s, n) == n for s, n in zip(strings, found.tolist()))


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark, odd_texts())
    removed = {(r["doc_id"], r["n_bytes"]): r["n_removed"] for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    size = len(prose(60, 1))
    assert (removed[1, size], removed[2, size], removed[None, size]) == (0, size, size)
    assert removed[10, 700] == 699 and removed[3, 0] == 0
    for operator in (repeated_bytes.remove_repeated_bytes, sentence_spans.remove_repeated_spans, line_dedup.drop_boilerplate):
        assert operator(docs).count() == len(odd_texts())
        assert operator(docs.limit(0)).count() == 0


def test_sentences_in_a_repeated_run_go(spark):
    passage = "The first of these sentences has eleven words to be counted. Then comes a second one that is as long as it."
    texts = [(1, f"Alpha begins. {passage} Alpha ends here."), (2, f"Beta opens.\n{passage}\nBeta closes."),
             (3, "Yes. No. Yes. No."), (4, "Yes. No. Yes. No."), (5, None)]
    rows = {r["doc_id"]: r for r in sentence_spans.remove_repeated_spans(documents(spark, texts)).collect()}
    assert rows[1]["text"] == texts[0][1] and rows[1]["n_spans"] == 0
    assert passage not in rows[2]["text"] and "Beta opens." in rows[2]["text"] and rows[2]["text"].endswith("Beta closes.")
    assert rows[2]["n_removed"] == len(passage) and rows[2]["n_spans"] == 1
    assert rows[4]["text"] == texts[3][1] and rows[5]["text"] is None


def test_short_sentences_at_the_end_of_a_repeated_run_go(spark):
    sizes = [15, 4, 10, 4]
    passage = " ".join(" ".join(f"w{i}x{k}" for k in range(size)) + "." for i, size in enumerate(sizes))
    texts = [(1, passage), (2, passage), (3, f"{prose(9, 1)} {passage} {prose(40, 2)}")]
    rows = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_spans(documents(spark, texts)).collect()}
    assert rows[1] == passage and rows[2] == ""
    assert rows[3].split() == f"{prose(9, 1)} {prose(40, 2)}".split()


def test_removed_sentences_equal_comparing_all_runs(spark):
    rng, pool = random.Random(9), [" ".join(f"s{i}w{k}" for k in range(i % 13 + 1)) + "." for i in range(40)]
    texts = {i: [pool[(at + k) % 40] for at in rng.choices(range(40), k=rng.randint(0, 6)) for k in range(rng.randint(1, 5))] for i in range(60)}
    runs = []
    for doc_id, found in texts.items():
        for i in range(len(found)):
            # The shortest long enough run that starts at the sentence, and the one that ends at it.
            ahead = [(i, j) for j in range(i + 1, len(found))]
            back = [(j, i) for j in range(i - 1, -1, -1)]
            for choices in (ahead, back):
                enough = [(a, b) for a, b in choices if len(" ".join(found[a:b + 1]).split()) >= 20]
                runs += [(" ".join(found[a:b + 1]), doc_id, a, b) for a, b in enough[:1]]
    first, gone = {}, set()
    for words, doc_id, a, b in sorted(runs, key=lambda run: run[1:]):
        if first.setdefault(words, (doc_id, a)) != (doc_id, a):
            gone.update((doc_id, i) for i in range(a, b + 1))
    docs = documents(spark, [(i, " ".join(found)) for i, found in texts.items()])
    got = {r["doc_id"]: r["text"].split() for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert got == {i: " ".join(x for n, x in enumerate(found) if (i, n) not in gone).split() for i, found in texts.items()}
    assert 0 < len(gone) < sum(map(len, texts.values()))


def test_lines_on_much_of_a_site_go(spark):
    rows = [(i, f"Menu\nown {i}\n\n Menu ", "big") for i in range(8)] + [(i, f"Menu\nown {i}", "wide") for i in range(20, 26)]
    rows += [(40, "Menu\nsingle", "small"), (41, None, "big"), (42, "Menu", "big"), (43, "Menu", None)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(pages, most_pages=0.5).collect()}
    assert got[3] == "own 3\n" and got[21] == "own 21" and got[42] == "Menu"
    assert got[40] == "Menu\nsingle" and got[41] is None and got[43] == "Menu"


def test_copies_of_a_page_keep_their_lines(spark):
    lines = [prose(12, i) for i in range(20)]
    rows = [(i, "\n".join(["Menu", *lines]), "a") for i in range(30)]
    rows += [(i, "\n".join(["Menu", *lines[:9], f"Seen {i} times"]), "b") for i in range(100, 130)]
    rows += [(i, f"Menu\n{prose(20, i)}", site) for site, ids in (("a", range(200, 230)), ("b", range(300, 330))) for i in ids]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(pages).collect()}
    assert all(got[i] == "\n".join(lines) for i in range(30))
    assert all(got[i] == text for i, text, _ in rows if 100 <= i < 130)
    assert all(got[i] == prose(20, i) for i in [*range(200, 230), *range(300, 330)])


def plain_drop(rows: list[tuple], most_pages: float, least_pages: int, least_kept: float) -> list[str | None]:
    sites = {}
    for _, text, site in rows:
        sites.setdefault(site, set()).add(text)
    counts = {site: Counter(x for text in texts for x in {line.strip() for line in (text or "").split("\n")})
              for site, texts in sites.items()}

    def size(text: str) -> int:
        return len(text.replace(" ", "").replace("\n", ""))

    def cleaned(text: str | None, site: str | None) -> str | None:
        kept = [line for line in (text or "").split("\n") if not line.strip() or counts[site][line.strip()] < least_pages
                or counts[site][line.strip()] <= most_pages * len(sites[site])]
        return text if text is None or size("\n".join(kept)) < least_kept * size(text) else "\n".join(kept)

    return [cleaned(text, site) for _, text, site in rows]


def test_boilerplate_equals_plain_counting(spark):
    rng = random.Random(6)
    around = ["", " ", "\t", "\r", "\u3000"]
    words = ["Home", "About us", "", "Terms", "© 2024"] + [prose(6, i) for i in range(60)]
    texts = ["\n".join(rng.choice(around) + rng.choice(words[:5] if rng.random() < 0.4 else words) + rng.choice(around)
                       for _ in range(rng.randint(1, 9))) for _ in range(200)]
    rows = [(i, text, rng.choice(["a", "b", None])) for i, text in enumerate([*texts, texts[0], None, None, "", "Home", "Home\nHome"])]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = line_dedup.drop_boilerplate(pages, most_pages=0.1, least_pages=4).collect()
    assert [r["text"] for r in sorted(got)] == plain_drop(rows, 0.1, 4, line_dedup.LEAST_KEPT)
