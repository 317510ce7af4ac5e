"""Erasing users and merging files, also when a run stops part way."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from tests.compare import assert_same_rows

from cadence import runs, schemas
from cadence.operators.warehouse import TableSpec, open_warehouse
from cadence.plans import upkeep
from cadence.session import run_dir

PLAIN = TableSpec("plain", schemas.struct(("user_id", schemas.I), ("name", schemas.S)))
FOLDERS = TableSpec("folders", PLAIN.schema, partition_by=("name",))
BUCKETED = TableSpec("bucketed", PLAIN.schema, bucket_by=("user_id",), buckets=3, sort_by=("user_id",))
SPECS = [PLAIN, FOLDERS, BUCKETED]


@pytest.fixture
def wh(spark):
    made = open_warehouse(spark, run_dir(spark, "upkeep test"))
    rows = spark.createDataFrame([(i % 7 or None, f"n{i % 2}") for i in range(60)], "user_id int, name string")
    for spec in SPECS:
        made.overwrite(spec, rows.limit(5))
        made.overwrite(spec, rows.repartition(4))
        for part in range(3):
            made.append(spec, rows.where(F.col("user_id") == part))
    return made


def _on_disk(wh, spec):
    return [f for f in glob.glob(f"{wh.root}/{spec.name}/**/*.parquet", recursive=True)]


def _users_on_disk(spark, wh, spec):
    return {r[0] for path in _on_disk(wh, spec) for r in spark.read.parquet(path).select("user_id").distinct().collect()}


def test_erased_users_leave_no_file(spark, wh):
    tables = {spec.name: "user_id" for spec in SPECS}
    gone = spark.createDataFrame([(1,), (2,), (2,), (99,), (None,)], "user_id int")
    kept = {spec.name: wh.read(spec.name).where("user_id is null or user_id > 2").collect() for spec in SPECS}
    before = {spec.name: wh.read(spec.name).count() for spec in SPECS}
    for r in upkeep.erase_users(wh, gone, tables).collect():
        assert r.rows_kept == len(kept[r.table_name]) and r.rows_erased == before[r.table_name] - r.rows_kept > 0
    for spec in SPECS:
        assert_same_rows(wh.read(spec.name).collect(), kept[spec.name])
        assert _users_on_disk(spark, wh, spec) == {None, 3, 4, 5, 6}
    files = {spec.name: _on_disk(wh, spec) for spec in SPECS}
    assert {r.rows_erased for r in upkeep.erase_users(wh, gone, tables).collect()} == {0}
    assert files == {spec.name: _on_disk(wh, spec) for spec in SPECS}


@pytest.mark.parametrize("step", ["overwrite", "delete_replaced"])
def test_a_stopped_erasure_is_finished_by_the_next(spark, wh, monkeypatch, step):
    gone, done = spark.createDataFrame([(1,)], "user_id int"), getattr(wh, step)

    def stop(*args):
        if step == "overwrite":
            done(*args)  # the table has moved on, its old files are still there
        raise RuntimeError("stopped")

    before = wh.read("plain").where("user_id is null or user_id <> 1").collect()
    monkeypatch.setattr(wh, step, stop)
    with pytest.raises(RuntimeError):
        upkeep.erase_users(wh, gone, {"plain": "user_id"})
    assert 1 in _users_on_disk(spark, wh, PLAIN)
    monkeypatch.undo()
    upkeep.erase_users(wh, gone, {"plain": "user_id"})
    assert 1 not in _users_on_disk(spark, wh, PLAIN)
    assert_same_rows(wh.read("plain").collect(), before)


def test_maintenance_merges_files_and_drops_old_versions(spark, wh):
    rows = {spec.name: wh.read(spec.name).collect() for spec in SPECS}
    told = {r.table_name: r for r in upkeep.maintain(wh, [s.name for s in SPECS]).collect()}
    for spec in SPECS:
        r = told[spec.name]
        assert r.row_count == len(rows[spec.name]) and r.files_after == len(_on_disk(wh, spec)) < r.files_before
        assert_same_rows(wh.read(spec.name).collect(), rows[spec.name])
    buckets = wh.read("bucketed").select(F.expr("pmod(hash(user_id), 3)")).distinct().count()
    assert [told[n].files_after for n in ("plain", "folders", "bucketed")] == [1, 2, buckets]
    files = {spec.name: _on_disk(wh, spec) for spec in SPECS}
    upkeep.maintain(wh, [s.name for s in SPECS])
    assert files == {spec.name: _on_disk(wh, spec) for spec in SPECS}


def test_folders_of_other_runs_stay(spark, wh):
    other = open_warehouse(spark, wh.root, wh.database)
    other.specs = dict(wh.specs)
    files = len(_on_disk(wh, PLAIN))
    other.delete_replaced("plain")
    assert len(_on_disk(wh, PLAIN)) == files and other.replaced_versions("plain") == []


def test_erase_and_maintain_jobs(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/log_feed.parquet")
    told = {r.table_name: r for r in runs.erase_users(spark, sf0001).collect()}
    assert told["staging_events"].rows_erased + told["staging_events"].rows_kept == log.count()
    ids = [r[0] for r in upkeep.cancelled_users(log).collect()]
    assert told["staging_events"].rows_erased == log.where(F.expr("try_cast(userId as int)").isin(ids)).count()
    for r in runs.lake_maintenance(spark, sf0001).collect():
        assert r.files_after <= r.files_before


def test_erasing_a_few_users_does_not_shuffle_the_stored_rows(spark, monkeypatch):
    wh = open_warehouse(spark, run_dir(spark, "erase_few"))
    rows = spark.range(50_000).select((F.col("id") % 900).cast("string").alias("userId"), F.lit("Home").alias("page"))
    log = wh.overwrite(TableSpec("staging_events", rows.schema), rows)
    plans, overwrite = [], wh.overwrite
    monkeypatch.setattr(wh, "overwrite", lambda name, kept: plans.append(kept._jdf.queryExecution().executedPlan().toString()) or overwrite(name, kept))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    try:
        few = log.where("userId = '7'").selectExpr("cast(userId as int) as user_id")
        told = upkeep.erase_users(wh, few, {"staging_events": "try_cast(userId as int)"}).first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert tuple(told) == ("staging_events", 56, 49_944)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
