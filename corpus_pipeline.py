"""From raw documents to token ids for training a language model, stage by stage.

Each stage is a function of (spark, docs, data_dir), works on what the one before
it kept and returns the columns of ``docs``; the last returns token ids. Between
stages the rows are written as Parquet and read again, so a lost executor costs
one stage at most.

Documents with a null or empty text pass the first two stages; the third keeps one
of them. Repeated rows and equal texts end as one row, a very long text is treated
whole, and columns besides ``doc_id``, ``text`` and ``source`` are only handed on. An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import byte_bpe, decontaminate, line_dedup, queries, simhash, toxicity
from ridelens.llm.tables import read, written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    labels = read(spark, data_dir, "labels").where(~queries.held_out())
    return toxicity.drop_toxic(docs, labels, queries.TOXIC_SCORE)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that stand on much of a source go; every document stays."""
    return line_dedup.drop_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates one document stays."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontaminate.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens, intact): the token ids, and whether they decode to the same text."""
    tokens = byte_bpe.encode_texts(docs, queries.vocabulary_file(), carried=["text"], decoded=True)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return tokens.select("doc_id", "ids", F.size("ids").alias("n_tokens"), (F.col("decoded") == text).alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
