"""One function per job over the document and vector tables, taking (spark, base_dir).

base_dir holds the tables as <name>.parquet. Each job covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import (
    best_fit,
    decontaminate,
    lexical_search,
    license_scan,
    packing,
    quality,
    repeats,
    resampling,
    secret_scan,
    simhash,
    surrogates,
    token_counts,
    vector_dedup,
)

SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: one in three by a hash of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of each document."""
    groups = simhash.simhash_groups(table(spark, base_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def credentials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the credentials in each document."""
    return secret_scan.span_digests(secret_scan.find_secrets(table(spark, base_dir, "documents"))).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and how close they come to it."""
    found = decontaminate.find_items(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies among training sequences."""
    pieces = packing.token_pieces(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS).withColumnRenamed("id", "doc_id")


def unigram_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each document under a unigram vocabulary."""
    return token_counts.token_counts(table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model")).withColumnRenamed("id", "doc_id")


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, group and whether to keep each vector; a group keeps its smallest id."""
    found = vector_dedup.similar_vectors(table(spark, base_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of each document."""
    return license_scan.notice_digests(license_scan.find_licenses(table(spark, base_dir, "documents"))).withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document, learnt from the labels that are not held out."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    model = quality.fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    scores = quality.quality_scores(docs, model)
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes or more that repeat."""
    left = repeats.remove_repeats(table(spark, base_dir, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def surrogate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with personal data replaced, under the key that cadence.surrogate.key sets."""
    key = spark.conf.get("cadence.surrogate.key", "cadence")
    return surrogates.replace_personal_data(table(spark, base_dir, "documents"), key).select("doc_id", "text", "n_replaced")


def whole_document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document lies among training sequences when only those longer than a sequence are cut."""
    packed = best_fit.pack_whole(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packed.withColumnRenamed("id", "doc_id")


def target_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How close each document's wording comes to the benchmark's, and which twentieth is drawn by it."""
    rated = resampling.resample(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return rated.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def best_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by rare words."""
    found = lexical_search.search(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return found.withColumnsRenamed({"item": "item_id", "id": "doc_id"}).select("item_id", "rank", "doc_id", "score")
