"""All stages over documents of which it is known what has to become of each. All texts are made up."""

from __future__ import annotations

import corpus_pipeline
from ridelens.llm import queries
from tests.llm.test_filters import INSULTS
from tests.llm.texts import documents, odd_texts, prose


def test_each_stage_takes_out_its_own(spark, tmp_path):
    item = "How many bricks does a mason need for a wall that is nine feet high and twenty feet long?"
    labelled = [(1000 + i, prose(40, i) + (f" {INSULTS[i % 3]} {prose(5, i + 5000)}" if i % 4 == 0 else "")) for i in range(600)]
    copy = prose(80, 9001)
    own = [(5001, copy), (5002, copy), (5003, f"{prose(30, 9002)} {item}"), (5004, prose(50, 9003)), (5005, f"{prose(20, 9004)} bl0ckhead")]
    docs = documents(spark, labelled + own + odd_texts())
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1000 + i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = [r["doc_id"] for r in rows]
    assert all(r["intact"] and r["n_tokens"] == len(r["ids"]) for r in rows)
    assert {i for i in kept if i and i > 5000} == {5001, 5004}
    assert {i for i in kept if i and 1000 <= i < 5000} == {1000 + i for i in range(600) if i % 4}
    # Of the odd rows, one copy of the repeated text and one without words stay.
    assert sorted(i for i in kept if i is None or i < 1000) == [1, 3, 6, 7, 7, 8, 9, 10]


def test_stages_are_named_once_and_keep_columns(spark, tmp_path):
    assert len({name for name, _ in corpus_pipeline.STAGES}) == len(corpus_pipeline.STAGES) == 5
    docs = documents(spark, odd_texts())
    assert corpus_pipeline.drop_boilerplate(spark, docs, "").columns == docs.columns
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0 and queries.TOXIC_SCORE > 0.5
