"""Near duplicates of texts and vectors against comparing all with all."""

from __future__ import annotations

import numpy as np
import pytest

from ridelens.llm import simhash, vector_links
from ridelens.llm.components import local_roots
from tests.llm.texts import documents, odd_texts, prose


@pytest.mark.parametrize("group_size", [simhash.GROUP_SIZE, 5])
def test_groups_equal_comparing_all_fingerprints(spark, monkeypatch, group_size):
    monkeypatch.setattr(simhash, "GROUP_SIZE", group_size)
    texts = odd_texts() + [(100 + i, " ".join(prose(400, i % 40).split()[i // 40:])) for i in range(160)]
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    bits = np.array([r["bits"] for r in rows], np.int64).view(np.uint64)
    root = local_roots(len(rows), *np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= 2))
    ids = np.array([1 << 60 if r["doc_id"] is None else r["doc_id"] for r in rows])
    smallest = np.full(len(rows), 1 << 60)
    np.minimum.at(smallest, root, ids)
    assert len(rows) == len(texts) and len(set(root.tolist())) < len(rows) - 20
    assert [r["component_id"] for r in rows] == smallest[root].tolist()


def test_one_of_each_group_stays_with_all_columns(spark):
    docs = documents(spark, odd_texts())
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    # One copy of the repeated text, one without words, both texts of the repeated id.
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == [1, 3, 6, 7, 7, 8, 9, 10]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_fingerprint_of_short_texts():
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0
    assert simhash.fingerprint("One  TWO", 3) == simhash.fingerprint("one two", 3) != simhash.fingerprint("one", 3)


def test_vector_links_equal_all_cosines(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((300, 16))
    vectors = np.concatenate([centres, centres[:120] + 0.18 * rng.standard_normal((120, 16)), centres[:20]])
    label = np.concatenate([np.arange(300) % 2, np.arange(120) % 2, np.arange(20) % 2])
    rows = [(i, v.tolist(), int(k), 1) for i, (v, k) in enumerate(zip(vectors, label))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0] * 4]
    rows += [(1000 + i, v, 0, 1) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node int")
    got = {r["vec_id"]: r for r in vector_links.linked_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    links = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.9 * near.sum() > 100
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in [*range(1000, 1007), 2000])
    assert got[420]["component_id"] == 0 and not got[420]["kept"]
    assert vector_links.linked_vectors(table.limit(0)).count() == 0


def test_blocks_leave_no_near_pair_apart():
    for taken in (0, (1 << 22) - 1, 0xFFFF << 48):
        parts = simhash.blocks(taken, 3)
        free = [part & ~taken for part in parts]
        assert sum(free) == free[0] | free[1] | free[2] == (1 << 64) - 1 - taken and all(part & taken == taken for part in parts)
