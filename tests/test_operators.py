"""Operators on small rows built here, odd cases included, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions.time import time_parts
from cadence.operators.ids import dense_id
from cadence.operators.matching import match_fanout
from cadence.plans import analytics
from cadence.plans.merges import merge_users, user_events
from cadence.session import prepare
from cadence.sources import files

LOG_COLS = [f.name for f in schemas.LOG_FEED.fields]


def log_rows(spark, rows):
    """Log rows from dicts; fields not given are null."""
    full = [tuple(r.get(c) for c in LOG_COLS) for r in rows]
    return spark.createDataFrame(full, schemas.LOG_FEED)


def brute_level_history(rows):
    out = []
    by_user = {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["src_file"], r["src_line"])):
        uid = r["userId"]
        if uid is None or not uid.strip().lstrip("-").isdigit():
            continue
        by_user.setdefault(int(uid), []).append(r)
    for uid, evs in by_user.items():
        runs = []
        for e in evs:
            if runs and runs[-1][0] == e["level"]:
                runs[-1][2] += 1
            else:
                runs.append([e["level"], e["ts"], 1])
        for i, (level, ts, n) in enumerate(runs):
            nxt = runs[i + 1][1] if i + 1 < len(runs) else None
            out.append((uid, level, ts, nxt, n))
    return sorted(out, key=repr)


def test_level_history_across_chunk_borders(spark):
    prepare(spark)
    rng = random.Random(7)
    rows = []
    for i in range(400):
        rows.append({
            "src_file": f"f{rng.randint(0, 3)}", "src_line": i + 1, "ts": rng.randint(0, 300),
            "userId": rng.choice(["1", "2", "2", "2", "", None, "x"]), "level": rng.choice(["free", "paid"]),
            "page": "NextSong", "auth": "Logged In", "itemInSession": 0, "method": "PUT", "sessionId": 1,
            "status": 200,
        })
    got = analytics.user_level_history(log_rows(spark, rows), chunk_ms=7).collect()

    def ms(t):
        return None if t is None else round((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)

    actual = sorted(((r.user_id, r.level, ms(r.valid_from), ms(r.valid_to), r.events) for r in got), key=repr)
    assert actual == brute_level_history(rows)


def test_dense_id_over_many_partitions_with_ties(spark):
    prepare(spark)
    rows = [(i % 13, f"r{i}") for i in range(1000)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(7)
    out = dense_id(df, "id", ["k"]).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(1, 1001))
    by_id = sorted(out, key=lambda r: r.id)
    assert [r.k for r in by_id] == sorted(r.k for r in out)


def test_fanout_match_null_keys_and_whole_seconds(spark):
    plays = spark.createDataFrame(
        [("a", "x", 218.93), ("a", None, 218.93), (None, "x", 10.0), ("b", "y", 5.5), ("c", "z", 1.0)],
        "song string, artist string, length double",
    )
    songs = spark.createDataFrame(
        [("a", "x", 218.1, "S1", "A1"), ("a", "x", 218.93, "S2", "A1"), ("b", "y", 5.5, "S3", "A2"),
         ("b", "y", 5.5, None, "A2"), (None, "x", 10.0, "S4", "A3")],
        "title string, artist_name string, duration double, song_id string, artist_id string",
    )
    exact = sorted(((r.song, r.artist, r.song_id) for r in match_fanout(plays, songs).collect()), key=repr)
    assert exact == sorted([("a", "x", "S2"), ("a", None, None), (None, "x", None), ("b", "y", "S3"),
                            ("b", "y", None), ("c", "z", None)], key=repr)
    whole = sorted((r.song, r.song_id) for r in match_fanout(plays, songs, whole_seconds=True).collect()
                   if r.song == "a" and r.artist == "x")
    assert whole == [("a", "S1"), ("a", "S2")]


def test_time_parts_at_year_borders(spark):
    prepare(spark)
    instants = [
        dt.datetime(2024, 12, 30, 23, 59, 59, 999000),
        dt.datetime(2021, 1, 3, 0, 0, 0, 1000),
        dt.datetime(2024, 3, 3, 12, 0, 0, 500000),
    ]
    epoch = dt.datetime(1970, 1, 1)
    ms = [round((t - epoch).total_seconds() * 1000) for t in instants]
    df = spark.createDataFrame([(m,) for m in ms], "ts bigint")
    mon = df.select(*time_parts("ts", "ms", "monday0")).collect()
    sec = df.select(*time_parts("ts", "s", "sunday0")).collect()
    abbr = df.select(*time_parts("ts", "ms", "abbr")).collect()
    for t, m, s, a in zip(instants, mon, sec, abbr):
        assert m.start_time == t
        assert s.start_time == t.replace(microsecond=0)
        assert (m.hour, m.day, m.month, m.year) == (t.hour, t.day, t.month, t.year)
        assert m.week == t.isocalendar()[1]
        assert m.weekday == t.weekday()
        assert s.weekday == (t.weekday() + 1) % 7
        assert a.weekday == t.strftime("%a")


def test_late_event_does_not_overwrite_newer_level(spark):
    prepare(spark)
    base = {"page": "NextSong", "auth": "Logged In", "itemInSession": 0, "method": "PUT", "sessionId": 1,
            "status": 200, "userId": "5", "firstName": "Ann", "lastName": "Lee", "gender": "F"}
    first = log_rows(spark, [dict(base, src_file="d2", src_line=1, ts=200, level="paid")])
    late = log_rows(spark, [dict(base, src_file="d3", src_line=1, ts=100, level="free", firstName="Anne")])
    stored = spark.createDataFrame([], schemas.USER_ROSTER_STORED)
    after_one = merge_users(stored, user_events(first))
    after_two = merge_users(after_one, user_events(late)).collect()
    assert [(r.first_name, r.level) for r in after_two] == [("Anne", "paid")]


def test_first_line_per_file(spark):
    df = spark.createDataFrame([("b", 2, "y"), ("a", 3, "z"), ("b", 1, "x"), ("a", 2, None)],
                               "src_file string, src_line int, v string")
    assert sorted(tuple(r) for r in files.first_per_file(df).collect()) == [("a", None), ("b", "x")]
