"""Lookup tables keep the last row per key in source order; point queries read them."""

from __future__ import annotations

import struct

from cadence import runs
from cadence.plans import loads


def _f32(x):
    return None if x is None else struct.unpack("f", struct.pack("f", x))[0]


def curated(spark, base):
    lines = spark.read.parquet(f"{base}/event_csv_lines.parquet")
    rows = loads.curated_rows(loads.parse_event_csv(lines), keep_source=True).collect()
    return sorted(rows, key=lambda r: (r.src_file, r.src_line))


def last_by_key(rows, key, value):
    out = {}
    for r in rows:
        k = key(r)
        if any(v is None for v in k):
            continue
        out[k] = value(r)
    return out


def test_session_item_table(spark, sf001):
    want = last_by_key(curated(spark, sf001), lambda r: (r.sessionId, r.itemInSession),
                       lambda r: (r.artist, r.song, _f32(r.length)))
    got = {(r.session_id, r.item_in_session): (r.artist_name, r.song, r.song_length)
           for r in runs.session_item_table(spark, sf001).collect()}
    assert got == want
    (sid, item), value = next(iter(sorted(want.items(), key=repr)))
    hit = runs.session_item_lookup(spark, sf001, sid, item).collect()
    assert [tuple(r) for r in hit] == [value]
    assert runs.session_item_lookup(spark, sf001, -1, -1).count() == 0


def test_user_session_playlist(spark, sf001):
    rows = curated(spark, sf001)
    want = last_by_key(rows, lambda r: (r.userId, r.sessionId, r.itemInSession),
                       lambda r: (r.artist, r.song, r.firstName, r.lastName))
    table = runs.user_session_playlist_table(spark, sf001)
    got = {(r.user_id, r.session_id, r.item_in_session): (r.artist_name, r.song, r.first_name, r.last_name)
           for r in table.collect()}
    assert got == want
    user, session, _ = max(want, key=lambda k: sum(1 for x in want if x[:2] == k[:2]))
    expected = sorted((k[2], *v) for k, v in want.items() if k[:2] == (user, session))
    got_rows = [tuple(r) for r in runs.user_session_playlist(spark, sf001, user, session).collect()]
    assert got_rows == expected


def test_song_listeners(spark, sf001):
    rows = curated(spark, sf001)
    want = last_by_key(rows, lambda r: (r.song, r.userId), lambda r: (r.firstName, r.lastName, r.gender))
    got = {(r.song, r.user_id): (r.first_name, r.last_name, r.gender)
           for r in runs.song_listeners_table(spark, sf001).collect()}
    assert got == want
    song = max({k[0] for k in want}, key=lambda s: (sum(1 for k in want if k[0] == s), s))
    expected = sorted((k[1], v[0], v[1]) for k, v in want.items() if k[0] == song)
    assert [tuple(r) for r in runs.song_listeners(spark, sf001, song).collect()] == expected
    assert runs.song_listeners(spark, sf001, song + " ").count() == 0


def test_lookup_job_counts(spark, sf001):
    counts = {r.table_name: r.row_count for r in runs.event_lookup_tables_job(spark, sf001).collect()}
    assert counts == {
        "curated_events": runs.curated_event_csv(spark, sf001).count(),
        "session_item": runs.session_item_table(spark, sf001).count(),
        "user_session_playlist": runs.user_session_playlist_table(spark, sf001).count(),
        "song_listeners": runs.song_listeners_table(spark, sf001).count(),
    }
