"""The normalised match report agrees with a plain Python count over the same rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

from cadence import runs


def norm_artist(s):
    s = s.strip().lower()
    s = re.sub(r"\s+(feat\.|ft\.|featuring)\s.*$", "", s)
    s = re.sub(r"^(.*),\s*the$", r"the \1", s)
    s = re.sub(r"\s*&\s*", " and ", s)
    return re.sub(r"\s+", " ", s)


def test_normalised_match_gain_by_brute_force(spark, sf001):
    log = spark.read.parquet(f"{sf001}/log_feed.parquet").where("page = 'NextSong'").collect()
    songs = spark.read.parquet(f"{sf001}/song_feed.parquet").collect()
    exact = {(s.title, s.artist_name, s.duration) for s in songs}
    near = defaultdict(list)
    for s in songs:
        if s.title is not None and s.artist_name is not None and s.duration is not None:
            near[(s.title.strip().lower(), norm_artist(s.artist_name))].append(s.duration)
    want = defaultdict(lambda: [0, 0, 0])
    for p in log:
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=p.ts)).date()
        w = want[day]
        w[0] += 1
        hit = p.song is not None and p.artist is not None and p.length is not None and (p.song, p.artist, p.length) in exact
        close = (
            p.song is not None and p.artist is not None and p.length is not None
            and any(abs(p.length - d) < 0.5 for d in near.get((p.song.strip().lower(), norm_artist(p.artist)), []))
        )
        w[1] += hit
        w[2] += hit or close
    got = {r.play_date: [r.plays, r.exact_matched, r.normalised_matched] for r in runs.normalised_match_gain(spark, sf001).collect()}
    assert got == {k: v for k, v in want.items()}
    assert any(v[2] > v[1] for v in want.values())
