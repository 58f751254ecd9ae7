"""License scans against a plain version that compares every block with every notice."""

from __future__ import annotations

import math
import random
import re

from ridelens.llm import licenses
from tests.llm.texts import documents, odd_texts, prose


def plain_scan(text: str | None, notices, block_words: int) -> tuple:
    def words_of(s: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), s))

    words = words_of(text or "")
    places = [(i, label) for name, label in licenses.LICENSE_NAMES.items() for i in range(len(words))
              if words[i:i + len(name.split())] == name.split()]
    shares, half = {}, block_words // 2
    # Blocks count the empty text before the first word and after the last one.
    padded = ["", *words, ""]
    for start in range(0, max(len(padded) - half, 1), half):
        block = set(padded[start:start + block_words])
        for label, notice in notices:
            template = set(words_of(notice))
            common = len(template & block)
            if common >= math.ceil(licenses.LEAST_CONTAINED * len(template)):
                shares[label] = max(shares.get(label, 0), common / len(template))
    named = sorted({label for _, label in places})
    return (len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None, named,
            sorted({*named, *shares}), 1.0 if places else max(shares.values(), default=0.0))


def test_equals_plain_scan(spark):
    rng = random.Random(1)
    texts = odd_texts()
    for n, (_, notice) in enumerate(licenses.NOTICES * 4):
        words = notice.split()
        kept = [w for w in words if rng.random() > (0, 0.1, 0.2, 0.3)[n // len(licenses.NOTICES)]]
        if n % 2:
            rng.shuffle(kept)
        texts.append((100 + n, f"{prose(rng.randint(0, 200), n)}\n{' * '.join(kept)} {prose(30, n + 50)}"))
    texts += [(200, "MIT License MIT license, mit-license"), (201, "Licensed under CC BY-NC 4.0."), (202, "commit license"),
              (203, "GNU General\nPublic (License)"), (204, "apache license" * 2), (205, "Apache License CC BY Apache LICENSE")]
    found = licenses.scan_licenses(documents(spark, texts)).collect()
    expected = [(i, *plain_scan(text, licenses.NOTICES, licenses.BLOCK_WORDS)) for i, text in texts]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_empty_table(spark):
    assert licenses.scan_licenses(documents(spark, [(1, "MIT License")]).limit(0)).collect() == []
