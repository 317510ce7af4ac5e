"""Fact ids: unique per row, given per play before the join, dense in log order."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from cadence import runs
from cadence.operators.ids import dense_id
from cadence.plans.facts import FACT_COLUMNS


def test_exact_match_ids_unique_and_rows_match_whole_fact(spark, sf001):
    fact = runs.songplays_exact_match(spark, sf001)
    rows = fact.collect()
    assert len({r.songplay_id for r in rows}) == len(rows)
    before = runs.songplays_ids_before_join(spark, sf001).collect()
    def key(r):
        return tuple(getattr(r, c) for c in FACT_COLUMNS[1:])

    assert sorted(map(key, rows), key=repr) == sorted(map(key, before), key=repr)


def test_ids_before_join_are_per_play_and_follow_time(spark, sf001):
    rows = runs.songplays_ids_before_join(spark, sf001).collect()
    by_id = defaultdict(list)
    for r in rows:
        by_id[r.songplay_id].append(r)
    for copies in by_id.values():
        first = copies[0]
        for c in copies[1:]:
            assert (c.start_time, c.user_id, c.session_id) == (first.start_time, first.user_id, first.session_id)
        if len(copies) > 1:
            assert all(c.song_id is not None for c in copies)
    ordered = sorted(by_id)
    times = [by_id[i][0].start_time for i in ordered]
    assert times == sorted(times)


def test_dense_ids_run_one_to_n(spark, sf001):
    ids = [r.event_id for r in runs.staging_events_load(spark, sf001).select("event_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_dense_ids_store_their_rows_as_columns(spark):
    """Rows whose texts repeat take little space while they are numbered."""
    def stored() -> int:
        folder = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
        return sum(os.path.getsize(f"{at}/{name}") for at, _, names in os.walk(folder) for name in names)

    rows = spark.range(0, 20_000, 1, 4).select("id", F.lit("agent " * 50).alias("agent"))
    before = stored()
    numbered = dense_id(rows, "n", ["id"])
    assert numbered.where("n = id + 1").count() == 20_000
    assert stored() - before < 1_000_000
