"""The audit of sources against a plain version that compares every two sources term by term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ridelens.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, place int"


def plain_audit(docs: list[tuple], least_documents: int, top: int) -> set[tuple]:
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                 for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        sources[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    rows = set()
    for lang, names in sources.items():
        kept = [term for term, n in documents[lang].items() if n >= least_documents]
        totals = {name: sum(counts[lang, name][term] for term in kept) for name in names}

        def share(count: int, total: int) -> int:
            return 1 + 10**9 * (count + 2) // (total + 2 * len(kept))

        def apart(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        for name in names:
            own = {term: share(counts[lang, name][term], totals[name]) for term in kept}
            pairs = [(other, sum(apart(own[term], share(counts[lang, other][term], totals[other])) for term in kept))
                     for other in names - {name}]
            usual = {term: share(sum(counts[lang, other][term] for other in names), sum(totals.values())) for term in kept}
            telling = [(term, apart(own[term], usual[term])) for term in kept
                       if counts[lang, name][term] and own[term] > usual[term]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", telling, top)):
                found.sort(key=lambda row: (-row[1], row[0].encode()))
                rows |= {(lang, name, part, item, value, i + 1) for i, (item, value) in enumerate(found[:most])}
    return rows


def made_up_documents(count: int, sources: int) -> list[tuple]:
    rng = random.Random(3)
    words = ["Apfel", "apfel", "été", "ÉTÉ", "x1y", "naïve", "Z", "the", "THE", "日本", "don't"] + [f"w{chr(97 + i)}" for i in range(20)]
    docs = [(" ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randint(0, 40))), rng.choice(["en", "de", None]),
             f"s{rng.randint(1, sources)}") for _ in range(count)]
    return docs + [docs[0], (None, "en", None), (None, None, None), ("", "fr", "only"), ("rare words", "fr", "other"),
                   ("\x00tab\tline\n", "en", "s1")]


def found(spark, docs, **settings):
    rows = [(i, *doc, "x", 1, 2) for i, doc in enumerate(docs)]
    result = source_divergence.audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), **settings).collect()
    assert len(result) == len(set(result))
    return {tuple(row) for row in result}


def test_equals_plain_audit(spark):
    docs = made_up_documents(300, 5)
    assert found(spark, docs, least_documents=5, top_terms=4) == plain_audit(docs, 5, 4)


@pytest.mark.parametrize("setting", [("TILE", 3), ("TERMS_HELD", 10), ("BLOCK", 4)])
def test_tiles_blocks_and_early_sums_change_nothing(spark, monkeypatch, setting):
    monkeypatch.setattr(source_divergence, *setting)
    docs = made_up_documents(200, 7)
    assert found(spark, docs, least_documents=3) == plain_audit(docs, 3, 10)


def test_empty_table(spark):
    assert found(spark, []) == set()


def test_shares_beyond_64_bits():
    import numpy as np

    counts, totals = np.array([0, 9 * 10**12]), np.array([10**13, 10**13])
    assert source_divergence.shares(counts, totals, 7).tolist() == [
        1 + 10**9 * (int(n) + 2) // (10**13 + 14) for n in counts]
