"""Turns raw documents into packed training sequences, one written stage after the other.

Every stage takes rows with null or empty texts, repeated rows, missing or repeated
ids and further columns as they come, and an empty table gives an empty one. What a
stage makes of them stands in its docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.llm.decontaminate import drop_contaminated
from cadence.llm.packing import pack, token_pieces
from cadence.llm.quality import fit_quality, keep_good
from cadence.llm.runs import SEQUENCE_TOKENS, table, tokenizer_file
from cadence.llm.secret_scan import redact_secrets
from cadence.llm.simhash import drop_near_copies
from cadence.session import run_dir


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones takes for good; a null text is rated as an empty one."""
    return keep_good(docs, fit_quality(docs, table(spark, sf_dir, "labels")))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Null, empty and other texts without words are copies of each other. Of repeated rows one stays.
    """
    return drop_near_copies(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item, decided by each row's text; null and empty texts stay."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the credentials in their text replaced by their kind; null texts stay null."""
    return redact_secrets(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies among the training sequences; a null or empty text is its end mark alone."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality_filter", quality_filter),
    ("near_dedup", near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_redaction", secret_redaction),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages over the table documents; what each returns is written and read again."""
    docs, folder = table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
