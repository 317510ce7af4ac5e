"""Plays: the song-play events of the activity log.

A play is a log row whose page is exactly ``NextSong`` (the lower-case
spelling that some clients send is not a play). The user id arrives as text
and is read leniently as an integer: empty, missing or non-numeric text gives
null. Log order is (ts, src_file, src_line), which also places late-delivered
events at their own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.casts import user_id_int

PLAY_PAGE = "NextSong"
LOG_ORDER = ["ts", "src_file", "src_line"]


def plays(log: DataFrame) -> DataFrame:
    """Play rows of the log with an integer ``user_id`` column added."""
    return log.where(F.col("page") == F.lit(PLAY_PAGE)).withColumn("user_id", user_id_int("userId"))


def known_user_plays(log: DataFrame) -> DataFrame:
    """Plays whose user id reads as an integer."""
    return plays(log).where(F.col("user_id").isNotNull())
