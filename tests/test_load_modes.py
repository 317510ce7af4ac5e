"""Load modes: reruns replace, appends add, idempotent appends add nothing twice, resets empty."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadence import runs, schemas
from cadence.operators.quality import QualityCheckError
from cadence.operators.warehouse import TableSpec, open_warehouse
from cadence.plans import dims, jobs
from cadence.session import prepare, run_dir
from cadence.sources.tables import read_feed


def _feeds(spark, base):
    prepare(spark)
    return read_feed(spark, base, "log_feed"), read_feed(spark, base, "song_feed")


def test_truncate_false_keeps_both_loads(spark, sf001):
    once = sorted(map(tuple, runs.dimension_truncate_reload(spark, sf001, True).collect()), key=repr)
    twice = sorted(map(tuple, runs.dimension_truncate_reload(spark, sf001, False).collect()), key=repr)
    assert sorted(once + once, key=repr) == twice


def test_batch_jobs_rerun_to_same_counts(spark, sf001):
    log, songs = _feeds(spark, sf001)
    wh = open_warehouse(spark, run_dir(spark, "rerun"))
    first = sorted(map(tuple, jobs.star_schema_batch_load(wh, log, songs).collect()))
    again = sorted(map(tuple, jobs.star_schema_batch_load(wh, log, songs).collect()))
    assert first == again
    wh2 = open_warehouse(spark, run_dir(spark, "rerun"))
    a = sorted(map(tuple, jobs.warehouse_batch_load(wh2, log, songs, 8).collect()))
    b = sorted(map(tuple, jobs.warehouse_batch_load(wh2, log, songs, 8).collect()))
    assert a == b
    ids = [r.songplay_id for r in wh2.read("songplays").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_second_hourly_cycle_doubles_fact_and_time_only(spark, sf001):
    log, songs = _feeds(spark, sf001)
    wh = open_warehouse(spark, run_dir(spark, "hourly"))
    one = {r.table_name: r.row_count for r in jobs.hourly_cycle(wh, log, songs, 8).collect()}
    two = {r.table_name: r.row_count for r in jobs.hourly_cycle(wh, log, songs, 8).collect()}
    for t in one:
        assert two[t] == (2 * one[t] if t in ("songplays", "time") else one[t]), t


def test_idempotent_append_adds_only_new_files(spark, sf001):
    from pyspark.sql import functions as F

    log, songs = _feeds(spark, sf001)
    wh = open_warehouse(spark, run_dir(spark, "append"))
    first_file = log.agg(F.min("src_file")).collect()[0][0]
    part = log.where(F.col("src_file") == first_file)
    n1 = runs.append_log_batch(wh, part, songs).count()
    n2 = runs.append_log_batch(wh, log, songs).count()
    n3 = runs.append_log_batch(wh, log, songs).count()
    assert n1 > 0 and n2 == n3 == runs.songplays_whole_second(spark, sf001).count()


def test_reset_leaves_declared_empty_tables(spark, sf001):
    rows = runs.star_schema_reset(spark, sf001).collect()
    assert {r.table_name for r in rows} == {
        "staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"}
    assert all(r.rows_after == 0 for r in rows)
    assert all(r.rows_before > 0 for r in rows)
    buckets = {r.table_name: r.bucket_by for r in rows}
    # One very active user would fill a bucket of the fact.
    assert buckets["users"] == "user_id" and buckets["songplays"] == ""


def test_insert_ignore_keeps_stored_rows(spark, sf001):
    known = {r.song_id: tuple(r) for r in read_feed(spark, sf001, "known_songs").collect()}
    out = runs.songs_insert_ignore_into_known(spark, sf001).collect()
    assert len({r.song_id for r in out}) == len(out)
    for r in out:
        if r.song_id in known:
            assert tuple(r) == known[r.song_id]


def test_overwrite_swaps_versions_for_readers(spark):
    prepare(spark)
    wh = open_warehouse(spark, run_dir(spark, "swap"))
    spec = TableSpec("users", schemas.USERS)
    # Made-up user rows for the test.
    a = spark.createDataFrame([(1, "A", "B", None, "free")], schemas.USERS)
    b = spark.createDataFrame([(2, "C", "D", "F", "paid"), (3, "E", "F", "M", "free")], schemas.USERS)
    wh.overwrite(spec, a)
    before = wh.read("users").collect()
    wh.overwrite(spec, b)
    assert [tuple(r) for r in before] == [(1, "A", "B", None, "free")]
    assert sorted(tuple(r) for r in wh.read("users").collect()) == [(2, "C", "D", "F", "paid"), (3, "E", "F", "M", "free")]
    assert dims.USER_COLUMNS == wh.read("users").columns


def test_stopped_load_is_loaded_again_once(spark, sf001):
    log, songs = _feeds(spark, sf001)
    wh = open_warehouse(spark, run_dir(spark, "append-stopped"))
    # A load that wrote its rows and file records but stopped before committing.
    runs.stage_load(wh, log, songs)
    assert runs.committed_fact(wh).count() == 0
    n1 = runs.append_log_batch(wh, log, songs).count()
    n2 = runs.append_log_batch(wh, log, songs).count()
    assert n1 == n2 == runs.songplays_whole_second(spark, sf001).count()


def test_failed_checks_come_after_the_counts(spark, sf0001):
    log, songs = (read_feed(spark, sf0001, n) for n in ("log_feed", "song_feed"))
    wh = open_warehouse(spark, run_dir(spark, "hourly failure"))
    with pytest.raises(QualityCheckError) as failure:
        jobs.hourly_cycle(wh, log, songs.withColumn("song_id", F.lit(None).cast("string")), 8, on_failure="raise")
    counts = {r.table_name: r.row_count for r in failure.value.table_counts}
    assert len(counts) == 7 and counts["staging_events"] == log.count()
