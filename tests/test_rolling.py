"""Rolling listeners from daily summaries against exact counts."""

from __future__ import annotations

import datetime

from cadence import runs


def test_close_to_exact_counts(spark, sf0001, sf001):
    for base in (sf0001, sf001):
        days = {}
        for r in spark.read.parquet(f"{base}/log_feed.parquet").where("page = 'NextSong' and try_cast(userId as int) is not null").selectExpr("userId", "ts").collect():
            days.setdefault(datetime.date(1970, 1, 1) + datetime.timedelta(days=r.ts // 86_400_000), set()).add(int(r.userId))
        span = lambda day, first, last: set().union(*(days.get(day - datetime.timedelta(days=k), set()) for k in range(first, last + 1)))
        rows = runs.rolling_listeners(spark, base).collect()
        assert {r.play_date for r in rows} == {*days} and len(rows) == len(days)
        for r in rows:
            week, before, month = span(r.play_date, 0, 6), span(r.play_date, 7, 13), span(r.play_date, 0, 27)
            assert (r.listeners_7d, r.listeners_28d, r.returning_7d) == (len(week), len(month), len(week & before))
