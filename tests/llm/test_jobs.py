"""The document jobs over stored tables, and the pipeline from documents to sequences."""

from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadence.llm import runs
from cadence.session import run_dir


@pytest.fixture(scope="module")
def base(spark, request):
    """Small tables with null and empty texts, copies, a leak and a made-up credential."""
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = run_dir(spark, "documents")
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    item = spark.read.parquet(f"{sf}/benchmark.parquet").where("length(text) > 100").first().text
    good = docs.join(spark.read.parquet(f"{sf}/labels.parquet").where("quality = 1"), "doc_id").orderBy("doc_id").first().text
    extra = [(900_001, None), (900_002, ""), (900_003, good), (900_004, f"{good} {item}"), (900_005, f"{good} AKIA{'Q' * 16}")]
    made = spark.createDataFrame(extra, "doc_id long, text string")
    docs.unionByName(made, allowMissingColumns=True).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark", "embeddings"):
        spark.read.parquet(f"{sf}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_jobs_return_a_row_for_each_document(spark, base):
    ids = sorted(r.doc_id for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id").collect())
    rows = {r.doc_id: r for r in runs.near_copy_groups(spark, base).collect()}
    assert sorted(rows) == ids and rows[900_001].fingerprint == "0" * 16 and rows[900_002].component_id == rows[900_001].component_id
    assert all(len(r.fingerprint) == 16 and int(r.fingerprint, 16) >= 0 for r in rows.values())
    rows = {r.doc_id: r for r in runs.document_quality(spark, base).collect()}
    assert sorted(rows) == ids and all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and r.predicted == (r.score >= 0.5) for i, r in rows.items())
    rows = {r.doc_id: r for r in runs.passages_removed(spark, base).collect()}
    assert sorted(rows) == ids and rows[900_003].n_removed == rows[900_003].n_bytes > 0
    rows = {r.doc_id: r for r in runs.credentials(spark, base).collect()}
    assert sorted(rows) == ids and rows[900_005].n_access == 1 and rows[900_001].spans == ""
    assert runs.license_notices(spark, base).columns[:4] == ["doc_id", "n_words", "n_base", "first_word"]
    assert 900_004 in {r.doc_id for r in runs.benchmark_leaks(spark, base).collect()}
    vectors = runs.near_vectors(spark, base)
    assert vectors.columns == ["vec_id", "n_links", "component_id", "kept"] and vectors.where("kept <> (vec_id = component_id)").count() == 0


def test_stages_treat_odd_rows_as_stated(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    odd = docs.where("doc_id >= 900001")
    odd = odd.union(odd).withColumn("key", F.lit(1)).withColumn("found", F.lit("x"))
    left = {name: [r.doc_id for r in stage(spark, odd, base).collect()] for name, stage in corpus_pipeline.STAGES[1:4]}
    assert sorted(left["near_dedup"])[0] == 900_001 and 900_002 not in left["near_dedup"] and len({*left["near_dedup"]}) == len(left["near_dedup"])
    assert sorted(left["benchmark_decontamination"]) == sorted([900_001, 900_002, 900_003, 900_005] * 2)
    assert sorted(left["secret_redaction"]) == sorted([*range(900_001, 900_006)] * 2)
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, odd, base).columns == odd.columns, name
        assert stage(spark, odd.limit(0), base).count() == 0, name


@needs_tokenizer
def test_pipeline_keeps_clean_documents_once(spark, base):
    rows = corpus_pipeline.run(spark, base).collect()
    kept = {r.doc_id for r in rows}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    assert kept and 900_004 not in kept and 900_003 not in kept  # the leak, and the later of two copies
    assert sum(labels.get(i) == 0 for i in kept) <= 0.05 * len(kept)
    spans = {}
    for r in rows:
        spans.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sum(n for _, n in s) <= runs.SEQUENCE_TOKENS for s in spans.values())
