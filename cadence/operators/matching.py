"""Matching plays to songs on the natural key (title, artist name, length).

Three policies, one per way a warehouse resolves a play's song:

``fanout``        left join on every song record with the same title, artist
                  name and duration; a play matching several records yields
                  several rows, a play matching none keeps null ids.
``whole_second``  as ``fanout`` but length and duration are compared after
                  cutting each to its whole-second part.
``lookup``        at most one match per play: candidates are collapsed to one
                  row per key (smallest song id) before the join, so the join
                  never multiplies plays.

Null keys never match (plain equi-join semantics). The song side is left to
the optimizer: it is broadcast only when its measured size is under the
session's broadcast threshold, otherwise both sides shuffle on the key and
adaptive execution splits skewed key partitions (a popular song can carry a
large share of all plays).

``match_apart`` keeps plays that no song can match out of such a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.casts import whole_part
from cadence.session import stored

# Play columns and song columns that form the natural key, in pairs.
KEY_PAIRS = [("song", "title"), ("artist", "artist_name"), ("length", "duration")]
#: Bits that tell which keys the songs have: 8 MB, however many songs there are.
KEY_BITS = 1 << 26


def song_keys(songs: DataFrame, name_col: str = "artist_name") -> DataFrame:
    """Song records reduced to key and ids, with the key columns renamed for the join."""
    return songs.select(
        F.col("title").alias("_m_title"),
        F.col(name_col).alias("_m_artist"),
        F.col("duration").alias("_m_duration"),
        "song_id",
        "artist_id",
    )


def _join_cond(plays: DataFrame, keys: DataFrame, whole_seconds: bool):
    cond = (plays["song"] == keys["_m_title"]) & (plays["artist"] == keys["_m_artist"])
    if whole_seconds:
        return cond & (whole_part(plays["length"]) == whole_part(keys["_m_duration"]))
    return cond & (plays["length"] == keys["_m_duration"])


def match_fanout(plays: DataFrame, songs: DataFrame, whole_seconds: bool = False) -> DataFrame:
    """Plays left-joined to every song record on the natural key.

    Adds ``song_id`` and ``artist_id``; a play keeps one row with nulls when
    nothing matches and gets one row per matching record otherwise.
    """
    keys = song_keys(songs)
    joined = plays.join(keys, _join_cond(plays, keys, whole_seconds), "left")
    return joined.drop("_m_title", "_m_artist", "_m_duration")


def collapse_candidates(candidates: DataFrame, name_col: str = "artist_name") -> DataFrame:
    """One candidate per (title, artist name, duration): the smallest song id and its artist id.

    Rows with a null key part can never match and are dropped first.
    """
    keyed = candidates.where(
        F.col("title").isNotNull() & F.col(name_col).isNotNull() & F.col("duration").isNotNull()
    )
    best = keyed.groupBy(
        F.col("title").alias("title"), F.col(name_col).alias("artist_name"), F.col("duration")
    ).agg(F.min(F.struct("song_id", "artist_id")).alias("_best"))
    return best.select(
        "title", "artist_name", "duration", F.col("_best.song_id").alias("song_id"),
        F.col("_best.artist_id").alias("artist_id"),
    )


def first_candidates(song_feed: DataFrame) -> DataFrame:
    """As ``collapse_candidates`` for records with a song id; among records of one song the first delivered wins."""
    keyed = song_feed.dropna(subset=["song_id", "title", "artist_name", "duration"])
    best = keyed.groupBy("title", "artist_name", "duration").agg(
        F.min_by(F.struct("song_id", "artist_id"), F.struct("song_id", "src_file", "src_line")).alias("_best")
    )
    return best.select("title", "artist_name", "duration", "_best.song_id", "_best.artist_id")


def match_lookup(plays: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Plays left-joined to collapsed candidates: exactly one row per play."""
    keys = song_keys(collapsed)
    joined = plays.join(keys, _join_cond(plays, keys, False), "left")
    return joined.drop("_m_title", "_m_artist", "_m_duration")


def matched_keys(songs: DataFrame) -> DataFrame:
    """Distinct natural keys of the song records, for existence tests."""
    return (
        song_keys(songs)
        .select("_m_title", "_m_artist", "_m_duration")
        .where(F.col("_m_title").isNotNull() & F.col("_m_artist").isNotNull() & F.col("_m_duration").isNotNull())
        .distinct()
    )


def _key_bit(title: str, artist: str, length: str) -> Column:
    """The bit of a natural key, the same for all lengths within a second; null if a part of the key is."""
    known = F.col(title).isNotNull() & F.col(artist).isNotNull() & F.col(length).isNotNull()
    return F.when(known, F.pmod(F.xxhash64(title, artist, whole_part(F.col(length)).cast("long")), F.lit(KEY_BITS)))


def match_apart(plays: DataFrame, songs: DataFrame, match: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """``match(plays, songs)``, where only plays that may have a song take part.

    Every song sets one bit, and each task gets all bits. A play whose bit is not set
    has no song and stays where it is, so a log with many unknown songs is not shuffled
    whole once the songs are too many to broadcast. Plays are read twice.
    """
    bit = F.col("_bit")
    set_bits = songs.select(_key_bit("title", "artist_name", "duration").alias("_bit")).where(bit.isNotNull()).distinct()
    bits = stored(set_bits.groupBy(F.bitmap_bucket_number(bit).alias("_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits")
    ), "song_bits")
    placed = plays.withColumn("_bit", _key_bit("song", "artist", "length")).withColumn("_block", F.bitmap_bucket_number(bit))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    told = placed.join(F.broadcast(bits), "_block", "left").withColumn("_may_match", is_set)
    found = match(told.where("_may_match").select(*plays.columns), songs)
    no_song = {c: F.lit(None).cast(songs.schema[c].dataType) for c in ("song_id", "artist_id")}
    return found.unionByName(told.where("not _may_match").select(*plays.columns).withColumns(no_song))
