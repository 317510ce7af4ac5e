"""Facts that stay right when songs arrive after their plays, or events are delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions.casts import user_id_int
from cadence.functions.time import epoch_ms_to_ts
from cadence.operators.matching import first_candidates, match_apart, match_lookup
from cadence.operators.warehouse import TableSpec, Warehouse
from cadence.plans.plays import PLAY_PAGE, plays
from cadence.session import stored

PLAYS_BY_LINE = TableSpec("songplays", schemas.SONGPLAYS_BY_LINE, key=("src_file", "src_line"))
EVENT_DELIVERIES = TableSpec("event_deliveries", schemas.EVENT_DELIVERIES, key=("event_id", "src_file"))


# Late songs ----------------------------------------------------------------------


def store_plays(wh: Warehouse, log: DataFrame, song_feed: DataFrame) -> DataFrame:
    """Store every play of the log with its song, if that has arrived; one row per play."""
    matched = match_apart(plays(log), stored(first_candidates(song_feed), "song_lookup"), match_lookup)
    return wh.overwrite(PLAYS_BY_LINE, matched.withColumns({
        "start_time": epoch_ms_to_ts("ts"),
        "session_id": F.col("sessionId"),
        "user_agent": F.col("userAgent"),
        "rematched": F.lit(False),
    }))


def rematch_songs(wh: Warehouse, late_songs: DataFrame) -> DataFrame:
    """Give stored plays without a song theirs among ``late_songs``; matches made before stay.

    Only plays without a song take part in the join. The table is swapped to its
    new version in one step, so a stopped run leaves the old one.
    """
    fact = wh.read(PLAYS_BY_LINE.name)
    waiting = fact.where(F.col("song_id").isNull()).drop("song_id", "artist_id")
    matched = match_apart(waiting, stored(first_candidates(late_songs), "song_lookup"), match_lookup)
    found = matched.withColumn("rematched", F.col("song_id").isNotNull())
    return wh.overwrite(PLAYS_BY_LINE, fact.where(F.col("song_id").isNotNull()).unionByName(found))


# Repeated deliveries --------------------------------------------------------------


def event_deliveries(log: DataFrame, song_feed: DataFrame) -> DataFrame:
    """One row per event and file: the event's first delivery there with its song, and the number of deliveries."""
    values = [c for c in log.columns if c not in ("event_id", "src_file")]
    per_file = log.groupBy("event_id", "src_file").agg(
        F.min_by(F.struct(*values), F.struct("received_at", "src_line")).alias("_first"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    matched = match_lookup(per_file.select("event_id", "src_file", "deliveries", "_first.*"), first_candidates(song_feed))
    return matched.withColumns({
        "start_time": epoch_ms_to_ts("ts"),
        "user_id": user_id_int("userId"),
        "session_id": F.col("sessionId"),
        "user_agent": F.col("userAgent"),
    })


def append_deliveries(wh: Warehouse, log: DataFrame, song_feed: DataFrame) -> DataFrame:
    """Add the events of log files that are not stored yet; stored rows stay untouched.

    A file's rows are also the record that it was loaded, so loading it again
    adds nothing. Whole files are expected: lines added to one later are not read.
    """
    if not wh.exists(EVENT_DELIVERIES.name):
        wh.create(EVENT_DELIVERIES)
    loaded = wh.read(EVENT_DELIVERIES.name).select("src_file").distinct()
    return wh.append(EVENT_DELIVERIES, event_deliveries(log.join(loaded, "src_file", "left_anti"), song_feed))


def plays_once(wh: Warehouse) -> DataFrame:
    """One row per stored event whose first delivery is a play, with the number of its deliveries."""
    stored = wh.read(EVENT_DELIVERIES.name)
    values = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
    events = stored.groupBy("event_id").agg(
        F.min_by(F.struct("page", *values), F.struct("received_at", "src_file", "src_line")).alias("_first"),
        F.sum("deliveries").alias("deliveries"),
    )
    first = [F.col(f"_first.{c}").alias(c) for c in values]
    return events.where(F.col("_first.page") == F.lit(PLAY_PAGE)).select("event_id", *first, "deliveries")
