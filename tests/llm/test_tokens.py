"""Token ids against another encoder, and round trips through ids and shards."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from ridelens.llm import byte_bpe, training_order
from tests.llm.texts import documents, odd_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def other(rank_file) -> tiktoken.Encoding:
    ranks = byte_bpe.read_ranks(byte_bpe.read_file(rank_file))
    return tiktoken.Encoding("other", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_strings_are_encoded_alike(rank_file, other):
    rng = random.Random(9)
    parts = ["a", "aa", "=", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "é", "中文", "😀", "'s", "'ll", "12", "the", "The"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    ids, counts = byte_bpe.ByteBpe(byte_bpe.read_file(rank_file)).encode(texts)
    ends = np.cumsum(counts)
    assert [ids[a:b].tolist() for a, b in zip(ends - counts, ends)] == [other.encode_ordinary(x) for x in texts]


def test_tokens_offsets_and_decoding(spark, rank_file, other):
    docs = documents(spark, odd_texts())
    tokens = byte_bpe.encode_texts(docs, rank_file, carried=["text"])
    for row in byte_bpe.decode_ids(tokens, rank_file).collect():
        text = row["text"] or ""
        assert row["ids"] == other.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()
        spans = [text[a:b] for a, b in zip(row["starts"], row["ends"])]
        assert all(other.decode_single_token_bytes(i) in s.encode() for i, s in zip(row["ids"], spans))
    at_once = byte_bpe.encode_texts(docs, rank_file, carried=["text"], decoded=True).collect()
    assert len(at_once) == docs.count() and all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in at_once)
    assert byte_bpe.encode_texts(docs.limit(0), rank_file).count() == 0


def test_unknown_ids_are_an_error(rank_file):
    decoder = byte_bpe.Decoder({b"a": 0, b"bc": 2})
    assert decoder.decode(np.array([2, 0, 2]), np.array([2, 0, 1])).to_pylist() == [b"bca", b"", b"bc"]
    for unknown in (-1, 1, 3):
        with pytest.raises(ValueError):
            decoder.decode(np.array([unknown]), np.array([1]))


@pytest.mark.parametrize("size", [1, 2, 5, 17, 1000, 4097])
def test_permutation_reaches_every_place_once(size):
    places = training_order.permuted(np.arange(size), size, "key")
    assert sorted(places.tolist()) == list(range(size))


def test_shards_hold_every_sequence(spark, rank_file, other, tmp_path, monkeypatch):
    monkeypatch.setattr(training_order, "SHARD_BYTES", 2_000)
    texts = [(i, text) for i, text in odd_texts() if i != 7 and (i, text) != odd_texts()[2]][:-3] + [(11, "x y " * 3000)]
    folder = tmp_path.as_uri()
    slots = training_order.write_shards(documents(spark, texts), rank_file, folder).collect()
    assert sorted(r["slot"] for r in slots) == list(range(len(slots))) and len({r["shard"] for r in slots}) > 1
    found = {}
    for row in sorted(slots, key=lambda r: r["part"]):
        record = training_order.read_slots(folder, row["shard"], row["offset"], 1, 50_256)[0]
        assert record["doc_id"] == (training_order.NO_ID if row["doc_id"] is None else row["doc_id"])
        found.setdefault(row["doc_id"], []).extend(record["ids"][:record["tokens"]].tolist())
    assert found == {i: other.encode_ordinary(text) for i, text in texts if text}
    assert training_order.write_shards(documents(spark, texts).limit(0), rank_file, folder + "/none").count() == 0
