"""The likeness join against comparing every play with every song."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F
from tests.compare import assert_same_rows

from cadence import runs, schemas
from cadence.operators.similar_text import letter_groups, marks, may_be_alike
from cadence.plans import misspelt
from cadence.plans.misspelt import songplays_misspelt_match


def _groups(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {padded[i : i + 3] for w in words for padded in [f"  {w} "] for i in range(len(padded) - 2)}


def _likeness(a, b):
    if a == b:
        return 1.0
    either = len(_groups(a) | _groups(b))
    return len(_groups(a) & _groups(b)) / either if either else 0.0


def _expected(log, songs):
    songs = [s for s in songs if None not in (s.song_id, s.title, s.artist_name, s.duration)]
    known, rows = {}, []
    for p in log:
        if p.page != "NextSong":
            continue
        key = (p.song, p.artist, p.length)
        if key not in known and None not in key:
            near = [s for s in songs if abs(s.duration - p.length) < 0.5]
            fits = [(-_likeness(p.song, s.title), -_likeness(p.artist, s.artist_name), abs(p.length - s.duration), s.song_id, s.src_file, s.src_line, s.artist_id) for s in near]
            fits = [f for f in fits if f[0] <= -0.5 and f[1] <= -0.5]
            known[key] = (min(fits)[3], min(fits)[6], -min(fits)[0], -min(fits)[1]) if fits else (None,) * 4
        rows.append((p.src_file, p.src_line, *known.get(key, (None,) * 4)))
    return rows


def test_equals_all_pairs(spark, sf0001):
    read = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet").collect()
    found = runs.songplays_misspelt_match(spark, sf0001).collect()
    assert_same_rows(found, _expected(read("log_feed"), read("song_feed")))
    assert sum(r.song_id is not None for r in found) > len(found) / 3


def test_odd_spellings(spark):
    songs = [("!!!", "???", 10.0), ("Love the Night", "The Sun & Moon", 200.2), ("Night Love", "Sun and Moon", 200.4), (None, "x", 1.0), ("Élan vital", "Ünal", 99.9)]
    feed = [("f", i, 1, f"A{i}", artist, None, None, None, f"S{i}", title, length, 0) for i, (title, artist, length) in enumerate(songs)]
    song_feed = spark.createDataFrame([dict(zip(("src_file", "src_line", "num_songs", "artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude", "song_id", "title", "duration", "year"), row)) for row in feed], schemas.SONG_FEED)
    heard = [("!!!", "???", 10.2), ("!!", "???", 10.0), ("the night, LOVE", "moon sun", 200.0), ("ÉLAN VITAL", "ünal", 100.3), ("élan vital", "ünal", 100.5), (None, "x", 1.0), ("Night", None, 200.4)]
    log = spark.createDataFrame([{"src_file": "l", "src_line": i, "page": "NextSong", "song": s, "artist": a, "length": n} for i, (s, a, n) in enumerate(heard)], schemas.LOG_FEED)
    found = songplays_misspelt_match(log, song_feed).collect()
    assert_same_rows(found, _expected(log.collect(), song_feed.collect()))
    assert [r.song_id for r in sorted(found, key=lambda r: r.src_line)] == ["S0", None, "S1", "S4", None, None, None]


def test_marks_never_part_alike_texts(spark):
    rng = random.Random(3)
    words = ["The", "Quiet", "Quite", "Sun", "Suns", "Moon", "Élan", "!!", "nova", "novas"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(4))) for _ in range(60)]
    side = lambda c: spark.createDataFrame([(t,) for t in texts], [c]).select(c, letter_groups(F.col(c)).alias(f"{c}_g")).withColumn(f"{c}_m", marks(F.col(f"{c}_g")))
    may = may_be_alike(F.size("a_g"), F.col("a_m"), F.size("b_g"), F.col("b_m"))
    told = side("a").crossJoin(side("b")).select("a", "b", may.alias("may")).collect()
    assert all(r.may for r in told if _likeness(r.a, r.b) >= 0.5)
    assert sum(r.may for r in told) < len(told) / 2


def test_songs_of_other_artists_are_not_compared_closely(spark, monkeypatch):
    artists = ["Vesna Ralpre", "Wömor", "Odessa Dalkaori", "Halle Quovek", "Pell Ostsel", "Neon Wolves"]
    song = {"src_file": "f", "title": "Blue Kites", "duration": 200.0}
    song_feed = spark.createDataFrame([{**song, "src_line": i, "song_id": f"S{i}", "artist_name": a} for i, a in enumerate(artists)], schemas.SONG_FEED)
    wanted = spark.createDataFrame([("blue kites", a.upper(), 200.1) for a in artists], "song string, artist string, length double")
    near, compared = misspelt._near_pairs, []
    monkeypatch.setattr(misspelt, "_near_pairs", lambda *sides: compared.append(near(*sides)) or compared[0])
    assert {(r.artist, r.song_id) for r in misspelt.alike_songs(wanted, song_feed).collect()} == {(a.upper(), f"S{i}") for i, a in enumerate(artists)}
    assert compared[0].count() == len(artists)
