"""Plays that no song fits stay out of the match, on made-up plays and songs."""

from __future__ import annotations

from functools import partial

from cadence import schemas
from cadence.operators.matching import match_apart, match_fanout
from cadence.operators.warehouse import open_warehouse
from cadence.plans import facts, jobs
from cadence.session import prepare, run_dir
from cadence.streaming import loads
from tests.test_late_arrivals import HEARD, play, rows_of, song


def watch(monkeypatch, module, name):
    """Lines of the plays that each call of a match gets."""
    compared, match = [], getattr(module, name)

    def counted(plays, songs, **how):
        compared.append(sorted(r.src_line for r in plays.select("src_line").collect()))
        return match(plays, songs, **how)

    monkeypatch.setattr(module, name, counted)
    return compared


def feeds(spark):
    others = [play("log_data/2024/03/a", n, n, **{**HEARD, "song": f"U{n}"}) for n in range(3, 40)]
    log = [play("log_data/2024/03/a", 1, 1, **HEARD), play("log_data/2024/03/a", 2, 2), *others]
    return rows_of(spark, schemas.LOG_FEED, *log), rows_of(spark, schemas.SONG_FEED, song("S1", 1))


def test_streamed_plays_without_a_song_are_not_matched(spark, monkeypatch):
    prepare(spark)
    log, songs = feeds(spark)
    compared = watch(monkeypatch, loads, "match_lookup")
    found = {r.src_line: r.song_id for r in loads.stream_songplays(log, loads.song_lookup(songs)).collect()}
    assert compared == [[1]]
    assert found == {n: "S1" if n == 1 else None for n in range(1, 40)}


def test_cycle_matches_only_plays_that_may_have_a_song(spark, monkeypatch):
    prepare(spark)
    log, songs = feeds(spark)
    compared = watch(monkeypatch, facts, "match_fanout")
    wh = open_warehouse(spark, run_dir(spark, "cycle"))
    jobs.hourly_cycle(wh, log, songs, buckets=2)
    assert compared == [[1]]
    assert sorted(r.song_id or "" for r in wh.read("songplays").collect()) == [""] * 38 + ["S1"]


def test_match_apart_finds_what_the_plain_match_finds(spark):
    prepare(spark)
    lengths = [None, 0.0, -0.0, 0.4, 2.0, 2.5, 2.999, 3.0, float("nan"), float("inf"), 1e300]
    log = rows_of(spark, schemas.LOG_FEED, *(
        play("a", 100 * n + m, 1, song=title, artist="N", length=length)
        for n, title in enumerate([None, "", "T", "é", "U"]) for m, length in enumerate(lengths)
    ))
    songs = rows_of(spark, schemas.SONG_FEED, *(
        {**song(f"S{title}{m}", m), "title": title, "duration": length}
        for title in ("", "T", "é") for m, length in enumerate(lengths)
    ))
    for whole_seconds in (False, True):
        match = partial(match_fanout, whole_seconds=whole_seconds)
        plain, apart = (
            sorted((r.src_line, r.song_id or "", r.artist_id or "") for r in found.collect())
            for found in (match(log, songs), match_apart(log, songs, match))
        )
        assert apart == plain and len(plain) > 55
