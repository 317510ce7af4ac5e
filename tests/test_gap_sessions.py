"""Inactivity sessions agree with a plain Python sessioniser, across chunk borders too."""

from __future__ import annotations

import random

from cadence import runs
from cadence.plans import analytics
from cadence.session import prepare
from tests.test_operators import log_rows


def brute(rows, gap):
    by_user = {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["src_file"], r["src_line"])):
        u = r["userId"]
        if u is None or not u.strip().isdigit():
            continue
        by_user.setdefault(int(u), []).append(r)
    out = []
    for u, evs in by_user.items():
        cur = None
        for e in evs:
            if cur is None or e["ts"] - cur[2] > gap:
                if cur:
                    out.append(tuple(cur))
                cur = [u, e["ts"], e["ts"], 0, 0]
            cur[2] = e["ts"]
            cur[3] += 1
            cur[4] += e["page"] == "NextSong"
        out.append(tuple(cur))
    return sorted(out)


def _ms(t):
    import datetime as dt

    return round((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def test_gap_sessions_on_built_rows(spark):
    prepare(spark)
    rng = random.Random(3)
    rows = [
        {"src_file": f"f{rng.randint(0, 2)}", "src_line": i, "ts": rng.randint(0, 2000), "userId": rng.choice(["1", "1", "2", "", None]),
         "page": rng.choice(["NextSong", "Home"]), "level": "free", "auth": "Logged In", "itemInSession": 0,
         "method": "GET", "sessionId": 1, "status": 200}
        for i in range(500)
    ]
    got = analytics.gap_sessions(log_rows(spark, rows), gap_ms=15, chunk_ms=40).collect()
    actual = sorted((r.user_id, _ms(r.session_start), _ms(r.session_end), r.events, r.plays) for r in got)
    assert actual == brute(rows, 15)


def test_gap_sessions_on_feed(spark, sf001):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf001}/log_feed.parquet").collect()]
    got = runs.gap_sessions(spark, sf001).collect()
    actual = sorted((r.user_id, _ms(r.session_start), _ms(r.session_end), r.events, r.plays) for r in got)
    assert actual == brute(rows, 30 * 60 * 1000)
