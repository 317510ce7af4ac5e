"""Songs of plays whose client spelt title or artist differently or measured another length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.similar_text import LIKENESS, first_groups, letter_groups, likeness, marks, may_be_alike
from cadence.plans.plays import plays
from cadence.session import stored

KEY = ["song", "artist", "length"]
#: Seconds by which the lengths of a play and its song may differ, not included.
TOLERANCE = 0.5


def _with_groups(rows: DataFrame, title: str, artist: str, titles: DataFrame, number: str) -> DataFrame:
    """``rows`` stored under ``number`` with the letter groups of their title and artist, the number of groups and their marks."""
    side = lambda name: F.col(f"{number}_{name}")
    found = rows.join(titles, F.col(title) == F.col("_text")).withColumns({
        number: F.monotonically_increasing_id(),
        f"{number}_title": F.col("_text_groups"),
        f"{number}_artist": letter_groups(F.col(artist)),
    })
    told = {f"{number}_{name}_{kind}": of(side(name)) for name in ("title", "artist") for kind, of in (("size", F.size), ("marks", marks))}
    return stored(found.drop("_text", "_text_groups").withColumns(told), f"spellings{number}")


def _near_pairs(asked: DataFrame, songs: DataFrame) -> DataFrame:
    """Numbers of the pairs that may fit, each once; few others remain.

    A pair meets when its titles share one of their rarest letter groups and its
    lengths lie in neighbouring half seconds, so a group that many titles hold is
    spread over all lengths. Only numbers and marks are moved for that, no texts.
    """
    half = lambda seconds: F.floor(F.col(seconds) / TOLERANCE)
    told = lambda rows, number: [c for c in rows.columns if c == number or c.endswith(("_size", "_marks"))]
    group = F.explode("_text_first").alias("_group")
    left = asked.select(*told(asked, "_asked"), "length", half("length").alias("_half"), group)
    right = songs.select(*told(songs, "_song"), "duration", group)
    right = right.withColumn("_half", F.explode(F.sequence(half("duration") - 1, half("duration") + 1)))
    fits = F.abs(F.col("length") - F.col("duration")) < TOLERANCE
    for name in ("title", "artist"):
        fits &= may_be_alike(*(F.col(f"{number}_{name}_{kind}") for number in ("_asked", "_song") for kind in ("size", "marks")))
    return left.join(right, ["_group", "_half"]).where(fits).select("_asked", "_song").distinct()


def alike_songs(wanted: DataFrame, song_feed: DataFrame) -> DataFrame:
    """The best song for each distinct (song, artist, length) of ``wanted`` that has one.

    Best are the most alike title, then artist, then the closest length, then the
    smallest song_id, file and line.
    """
    known = song_feed.dropna(subset=["song_id", "title", "artist_name", "duration"]).select(
        "title", "artist_name", "duration", "song_id", "artist_id", "src_file", "src_line"
    )
    titles = stored(first_groups(wanted.select(F.col("song").alias("_text")).union(known.select("title")), "_text"), "title_groups")
    asked = _with_groups(wanted, "song", "artist", titles, "_asked")
    songs = _with_groups(known, "title", "artist_name", titles, "_song")
    pairs = _near_pairs(asked, songs)
    met = pairs.join(asked.select("_asked", *KEY, "_asked_title", "_asked_artist"), "_asked").join(songs.select("_song", *known.columns, "_song_title", "_song_artist"), "_song")
    met = met.withColumn("title_likeness", likeness(F.col("song"), F.col("_asked_title"), F.col("title"), F.col("_song_title")))
    met = met.withColumn("artist_likeness", likeness(F.col("artist"), F.col("_asked_artist"), F.col("artist_name"), F.col("_song_artist")))
    order = F.struct(-F.col("title_likeness"), -F.col("artist_likeness"), F.abs(F.col("length") - F.col("duration")), "song_id", "src_file", "src_line")
    found = ["song_id", "artist_id", "title_likeness", "artist_likeness"]
    alike = (F.col("title_likeness") >= LIKENESS) & (F.col("artist_likeness") >= LIKENESS)
    best = met.where(alike).groupBy(*KEY).agg(F.min_by(F.struct(*found), order).alias("_best"))
    return best.select(*KEY, "_best.*")


def songplays_misspelt_match(log: DataFrame, song_feed: DataFrame) -> DataFrame:
    """Every play with its best song, or nulls. Spellings are compared once, however often they were played."""
    heard = plays(log).select("src_file", "src_line", *KEY)
    best = alike_songs(stored(heard.dropna(subset=KEY).select(*KEY).distinct(), "heard_spellings"), song_feed)
    return heard.join(best, KEY, "left").select("src_file", "src_line", "song_id", "artist_id", "title_likeness", "artist_likeness")
