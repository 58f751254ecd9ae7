"""Runnable jobs over the text, page and vector tables; each takes (spark, data_dir).

``documents`` has doc_id, text, lang, source and n_chars, ``labels`` doc_id and
toxic, ``pages`` page_id and url, ``embeddings`` vec_id, embedding and label, and
``benchmark`` item_id and text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import (
    byte_bpe, centroids, decontaminate, licenses, line_dedup, repeated_bytes, sentence_spans, simhash, source_divergence,
    toxicity, training_order, url_filter, vector_links,
)
from ridelens.llm.tables import read

#: Hosts and paths that are always or never read.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/")]
#: Signs of spam in a host, for URLs that no rule knows.
SPAM_WORDS = ["casino", "cialis", "escorts", "online-poker", "payday-loan", "porn", "sports-betting", "viagra"]
#: Cosine from which two vectors are near duplicates.
LEAST_COSINE = 0.93
#: Score from which a text counts as toxic.
TOXIC_SCORE = 0.7

#: Clusters of vectors, rounds in which their centroids move, and what picks the first ones.
CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED = 40, 5, 2


def vocabulary_file() -> str:
    """The rank file of the byte-level vocabulary for many languages, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from training, so that it can measure the result."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page with its host, path, the rule that fits and whether it may be read."""
    return url_filter.judge_urls(read(spark, data_dir, "pages"), URL_RULES, url_filter.host_globs(SPAM_WORDS))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector with its links, the smallest id of its group and whether it is the one kept."""
    return vector_links.linked_vectors(read(spark, data_dir, "embeddings"), LEAST_COSINE)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with a score learned from the labelled documents that are not held out."""
    labels = read(spark, data_dir, "labels").where(~held_out())
    return toxicity.toxicity_scores(read(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def materialise_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token sequences in a shuffled order; each sequence with its slot and place."""
    docs = read(spark, data_dir, "documents")
    return training_order.write_shards(docs, vocabulary_file(), training_order.new_folder(docs))


def drop_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without the lines that stand on much of their source."""
    return line_dedup.drop_boilerplate(read(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the bytes removed because 100 or more in a row stand earlier in the corpus."""
    return repeated_bytes.remove_repeated_bytes(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with digests of its token ids and of the bytes decoded from them."""
    return byte_bpe.encode_texts(read(spark, data_dir, "documents"), vocabulary_file(), decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its fingerprint and the smallest doc_id of its near duplicates."""
    return simhash.near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the benchmark items that it holds, also with other names, numbers or units."""
    return decontaminate.benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def remove_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without sentences that stand in a run of sentences found earlier."""
    return sentence_spans.remove_repeated_spans(read(spark, data_dir, "documents"))


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector with its cluster, its squared distance to the centroid and a digest of that centroid."""
    clusters = centroids.centroid_clusters(read(spark, data_dir, "embeddings"), CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED)
    return clusters.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256).alias("centroid_sha256"))


def audit_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each source apart."""
    return source_divergence.audit_sources(read(spark, data_dir, "documents"))


def scan_for_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the licenses that it names or whose notices it holds."""
    found = licenses.scan_licenses(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", F.col("n_named").alias("n_base"), "first_word", "last_word",
                        F.array_join("named_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
