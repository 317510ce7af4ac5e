"""Songplays fact builders, one per way the warehouses key and match plays.

``exact_match``      all plays, fan-out join on the raw song feed, ms times,
                     a unique id per output row, year and month for layout.
``ids_before_join``  as ``exact_match`` but each play is numbered in time order
                     before the join, so the copies of a fanned-out play share
                     their id.
``whole_second``     times cut to the second, lengths matched on whole
                     seconds, MD5 key of session and second.
``dim_lookup``       plays with a user id, one row each, looked up in the
                     first-wins songs and artists dimensions, ids 1..n in log
                     order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.keys import session_second_key
from cadence.functions.time import epoch_ms_to_ts
from cadence.operators.ids import dense_id, ordered_id
from cadence.operators.matching import collapse_candidates, match_apart, match_fanout, match_lookup
from cadence.plans.dims import artists_first, songs_first
from cadence.plans.plays import LOG_ORDER, known_user_plays, plays

FACT_COLUMNS = [
    "songplay_id",
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
]


def _fact_columns(matched: DataFrame, precision: str) -> list:
    return [
        epoch_ms_to_ts("ts", precision).alias("start_time"),
        "user_id",
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    ]


def _with_year_month(fact: DataFrame) -> DataFrame:
    return fact.withColumns(
        {"year": F.year("start_time").cast("int"), "month": F.month("start_time").cast("int")}
    )


def songplays_exact_match(log: DataFrame, song_feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every play matched against every song record; one row per match, ids unique per row.

    Log columns named in ``keep`` come last.
    """
    matched = match_fanout(plays(log), song_feed)
    fact = matched.select(F.monotonically_increasing_id().alias("songplay_id"), *_fact_columns(matched, "ms"), *keep)
    return _with_year_month(fact)


def songplays_ids_before_join(log: DataFrame, song_feed: DataFrame) -> DataFrame:
    """As ``songplays_exact_match`` with ids given per play, increasing with start time."""
    # File and line break ties in time, so many plays at one instant spread over several tasks.
    numbered = ordered_id(plays(log), "songplay_id", LOG_ORDER)
    matched = match_fanout(numbered, song_feed)
    return _with_year_month(matched.select("songplay_id", *_fact_columns(matched, "ms")))


def songplays_whole_second(log: DataFrame, song_feed: DataFrame, apart: bool = False) -> DataFrame:
    """Plays at whole-second precision, matched on whole seconds of length, MD5-keyed.

    With ``apart``, plays that no song fits take no part in the match (see ``match_apart``).
    """
    match = partial(match_fanout, whole_seconds=True)
    matched = match_apart(plays(log), song_feed, match) if apart else match(plays(log), song_feed)
    fact = matched.select(*_fact_columns(matched, "s"))
    return fact.select(session_second_key("session_id", "start_time").alias("songplay_id"), *fact.columns)


def song_candidates(song_feed: DataFrame) -> DataFrame:
    """Candidates of the one-match lookup: first-wins songs joined to first-wins artists."""
    songs = songs_first(song_feed)
    artists = artists_first(song_feed).select("artist_id", F.col("name").alias("artist_name"))
    joined = songs.join(artists, "artist_id")
    return collapse_candidates(joined)


def songplays_dim_lookup(log: DataFrame, song_feed: DataFrame) -> DataFrame:
    """Plays with a user id, one row each, songs looked up in the deduplicated dimensions."""
    matched = match_lookup(known_user_plays(log), song_candidates(song_feed))
    staged = matched.select(*LOG_ORDER, *_fact_columns(matched, "ms"))
    return dense_id(staged, "songplay_id", LOG_ORDER).select(*FACT_COLUMNS)
