"""Batches merged into a keyed table, and sessions kept by them."""

from __future__ import annotations

import glob
import random

import pytest
from pyspark.sql import functions as F

from cadence import schemas
from cadence.operators.keyed_table import KeyedTable
from cadence.operators.warehouse import open_warehouse
from cadence.session import run_dir
from cadence.streaming import sessions

SCHEMA = schemas.struct(("user_id", schemas.I), ("n", schemas.L))


def _total(stored, new):
    return stored.unionByName(new).groupBy("user_id").agg(F.sum("n").alias("n"))


def _rows(spark, *users):
    return spark.createDataFrame([(u, 1) for u in users], "user_id int, n long")


def test_a_batch_rewrites_only_the_parts_of_its_keys(spark):
    wh = open_warehouse(spark, run_dir(spark, "keyed"))
    table = KeyedTable(wh, "totals", SCHEMA, "user_id", 16)
    table.merge(0, _rows(spark, *range(100), None), _total)
    before = table.current()
    assert len(before) == 16 and table.read().count() == 100
    table.merge(1, _rows(spark, 5, 5, 7), _total)
    changed = {part for part, now in table.current().items() if now != before[part]}
    assert 1 <= len(changed) <= 2
    assert {r.user_id: r.n for r in table.read().collect()} == {u: {5: 3, 7: 2}.get(u, 1) for u in range(100)}
    table.merge(1, _rows(spark, 5), _total)  # delivered again
    table.merge(2, _rows(spark), _total)
    assert {r.n for r in table.read().where("user_id = 5").collect()} == {3}
    table.merge(3, _rows(spark, 5), _total)
    # The versions that the batch before last replaced are gone, those of the last stay for open readers.
    assert len(glob.glob(f"{wh.root}/totals/**/version=*", recursive=True)) <= 16 + 2


def test_a_batch_stopped_before_its_commit_counts_once(spark, monkeypatch):
    wh = open_warehouse(spark, run_dir(spark, "keyed stop"))
    table = KeyedTable(wh, "totals", SCHEMA, "user_id", 4)
    table.merge(0, _rows(spark, 1, 2), _total)
    append = wh.append

    def stop(name, rows):
        if name == table.commits.name:
            raise RuntimeError("stopped")
        return append(name, rows)

    monkeypatch.setattr(wh, "append", stop)
    with pytest.raises(RuntimeError):
        table.merge(1, _rows(spark, 1), _total)
    monkeypatch.undo()
    assert {r.user_id: r.n for r in table.read().collect()} == {1: 1, 2: 1}
    again = KeyedTable(wh, "totals", SCHEMA, "user_id", 4)
    again.merge(1, _rows(spark, 1), _total)
    assert {r.user_id: r.n for r in again.read().collect()} == {1: 2, 2: 1}


def test_sessions_are_the_same_in_any_order_of_arrival(spark):
    rng = random.Random(0)
    minute = 60_000
    events = [(str(u), rng.randrange(0, 3000) * minute + rng.choice([0, 1, 59_999]), rng.choice(["NextSong", "Home"])) for u in (1, 2) for _ in range(60)]
    events += [("3", 0, "Home"), ("3", 30 * minute, "Home"), ("3", 60 * minute - 1, "Home"), ("", 5, "Home"), (None, 5, "Home"), ("x", 5, "Home")]
    expected = []
    for user in "123":
        run = []
        for _, ts, page in sorted(e for e in events if e[0] == user):
            if run and ts - run[-1][0] >= 30 * minute:
                expected.append((int(user), run[0][0], run[-1][0], len(run), sum(p for _, p in run)))
                run = []
            run.append((ts, page == "NextSong"))
        expected.append((int(user), run[0][0], run[-1][0], len(run), sum(p for _, p in run)))
    rng.shuffle(events)
    stored = spark.createDataFrame([], sessions.STORED)
    for at in range(0, len(events), 45):
        batch = spark.createDataFrame(events[at : at + 45], "userId string, ts long, page string")
        stored = sessions.joined_spans(stored, sessions.event_spans(batch)).checkpoint()
    assert sorted(map(tuple, stored.select(*sessions.STORED.names).collect())) == sorted(expected)
