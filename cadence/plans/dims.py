"""Dimension builders: songs, artists, users and time.

Each builder is a pure DataFrame function under one duplicate policy (see
``cadence.operators.dedup``). ``distinct`` is the bulk-load policy; ``first``
is insert-or-ignore in delivery order; ``latest level`` is an upsert that keeps
a user's first names and updates only the level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.time import floor_div, time_parts
from cadence.operators.dedup import distinct_rows, first_and_last, first_by
from cadence.plans.plays import LOG_ORDER, known_user_plays, plays

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]
FEED_ORDER = ["src_file", "src_line"]


def _artist_rows(song_feed: DataFrame, with_order: bool = False) -> DataFrame:
    return song_feed.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
        *(FEED_ORDER if with_order else []),
    )


def _user_rows(play_rows: DataFrame, with_order: bool = False) -> DataFrame:
    return play_rows.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *(LOG_ORDER if with_order else []),
    )


# Songs -----------------------------------------------------------------------


def songs_distinct(song_feed: DataFrame, keep_null_ids: bool = False) -> DataFrame:
    """Distinct song tuples; records without a song id are dropped unless asked to keep them."""
    rows = song_feed if keep_null_ids else song_feed.where(F.col("song_id").isNotNull())
    return distinct_rows(rows, SONG_COLUMNS)


def songs_first(song_feed: DataFrame) -> DataFrame:
    """One row per song id: the first record delivered, in (src_file, src_line) order."""
    rows = song_feed.where(F.col("song_id").isNotNull())
    return first_by(rows, ["song_id"], FEED_ORDER, SONG_COLUMNS[1:]).select(*SONG_COLUMNS)


# Artists ---------------------------------------------------------------------


def artists_distinct(song_feed: DataFrame, keep_null_ids: bool = False) -> DataFrame:
    """Distinct artist tuples; another spelling of a name gives another row."""
    rows = _artist_rows(song_feed)
    if not keep_null_ids:
        rows = rows.where(F.col("artist_id").isNotNull())
    return distinct_rows(rows, ARTIST_COLUMNS)


def artists_first(song_feed: DataFrame) -> DataFrame:
    """One row per artist id: the first record delivered, nulls copied as they are."""
    rows = _artist_rows(song_feed, with_order=True).where(F.col("artist_id").isNotNull())
    return first_by(rows, ["artist_id"], FEED_ORDER, ARTIST_COLUMNS[1:]).select(*ARTIST_COLUMNS)


# Users -----------------------------------------------------------------------


def users_distinct(log: DataFrame, keep_null_ids: bool = False) -> DataFrame:
    """Distinct user tuples of plays; a user seen with two levels gets two rows."""
    rows = plays(log) if keep_null_ids else known_user_plays(log)
    return distinct_rows(_user_rows(rows), USER_COLUMNS)


def users_latest_level(log: DataFrame) -> DataFrame:
    """One row per user: names and gender from the first play, level from the last, in log order."""
    rows = _user_rows(known_user_plays(log), with_order=True)
    return first_and_last(
        rows, ["user_id"], LOG_ORDER, first=["first_name", "last_name", "gender"], last=["level"]
    ).select(*USER_COLUMNS)


# Time ------------------------------------------------------------------------


def time_dim(
    log: DataFrame,
    precision: str = "ms",
    weekday_style: str = "monday0",
    known_users_only: bool = False,
) -> DataFrame:
    """One row per distinct play start time with its calendar parts in UTC.

    ``precision`` is ``ms`` (milliseconds kept) or ``s`` (cut to the whole
    second). Distinct instants are found on the epoch number before the parts
    are derived, so the deduplicating shuffle moves one long per row.
    """
    rows = known_user_plays(log) if known_users_only else plays(log)
    if precision == "ms":
        instants = rows.select(F.col("ts").alias("_ms")).distinct()
    elif precision == "s":
        instants = rows.select((floor_div("ts", 1000) * 1000).alias("_ms")).distinct()
    else:
        raise ValueError(f"unknown precision {precision!r}")
    return instants.select(*time_parts("_ms", precision, weekday_style))


def time_dim_from_fact(fact: DataFrame) -> DataFrame:
    """One row per fact row (repeats kept): parts of start_time, month and weekday as text."""
    ms = F.unix_millis(F.col("start_time"))
    parts = time_parts(ms, "ms", "sunday0_text", text_month=True)
    return fact.select(F.col("start_time"), *parts[1:])
