"""How many different users listen: over any span of days, from stored daily summaries, and at one moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions.casts import whole_part
from cadence.functions.time import epoch_ms_to_ts, floor_div, utc_date
from cadence.operators.warehouse import TableSpec, Warehouse
from cadence.plans.plays import known_user_plays

DAILY_LISTENERS = TableSpec("daily_listeners", schemas.DAILY_LISTENERS, key=("play_date",))
#: Logarithm of the hashes that a sketch keeps; up to so many listeners are counted exactly, more to about one in a hundred.
LOG_ENTRIES = 14


def store_daily_listeners(wh: Warehouse, log: DataFrame) -> DataFrame:
    """One theta sketch of the listeners of each day, of bounded size whatever their number."""
    days = known_user_plays(log).groupBy(utc_date("ts").alias("play_date"))
    return wh.overwrite(DAILY_LISTENERS, days.agg(F.theta_sketch_agg("user_id", LOG_ENTRIES).alias("listeners")))


def rolling_listeners(daily: DataFrame) -> DataFrame:
    """Per day: listeners of the 7 and 28 days that end with it, and those of the 7 who also listened in the 7 before.

    Each day's sketch goes to the 28 days that it counts for, and the sketches of
    a day are merged.
    """
    sent = daily.select("play_date", "listeners", F.explode(F.sequence(F.lit(0), F.lit(27))).alias("_ago"))
    sent = sent.select(F.date_add("play_date", F.col("_ago")).alias("play_date"), "_ago", "listeners")
    merged = lambda first, last: F.theta_union_agg(F.when(F.col("_ago").between(first, last), F.col("listeners")), LOG_ENTRIES)
    spans = sent.join(daily.select("play_date"), "play_date", "left_semi").groupBy("play_date").agg(
        merged(0, 6).alias("_week"), merged(7, 13).alias("_before"), merged(0, 27).alias("_month")
    )
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    return spans.select(
        "play_date", count("_week").alias("listeners_7d"), count("_month").alias("listeners_28d"),
        count(F.theta_intersection("_week", "_before")).alias("returning_7d"),
    )


HOUR_MS = 3_600_000


def peak_listeners(log: DataFrame) -> DataFrame:
    """Per hour in which a play starts: the most users who listen at one moment, and the first such moment.

    A play is heard for the whole seconds of its length. Plays are cut at full
    hours, so that neither a very active user nor a busy day fills one task: each
    user's plays of an hour are merged where they overlap, and an hour's starts and
    ends are summed by millisecond before they are put in order.
    """
    heard = known_user_plays(log).where("length >= 1").select("user_id", "ts", (F.col("ts") + whole_part("length") * 1000).alias("_end"))
    hours = F.sequence(floor_div("ts", HOUR_MS), floor_div(F.col("_end") - 1, HOUR_MS))
    cut = heard.select("user_id", "ts", "_end", F.explode(hours).alias("_hour"), floor_div("ts", HOUR_MS).alias("_first"))
    cut = cut.groupBy("user_id", "_hour", F.greatest("ts", F.col("_hour") * HOUR_MS).alias("_from")).agg(
        F.max(F.least("_end", (F.col("_hour") + 1) * HOUR_MS)).alias("_to"), F.max(F.col("_first") == F.col("_hour")).alias("_starts")
    )
    before = Window.partitionBy("user_id", "_hour").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    # What earlier plays of the user cover already does not count again.
    cut = cut.withColumn("_new", F.greatest("_from", F.coalesce(F.max("_to").over(before), "_from")))
    moves = F.array(F.struct(F.col("_new").alias("at"), F.lit(1).alias("by")), F.struct(F.greatest("_to", "_new").alias("at"), F.lit(-1).alias("by")))
    moments = cut.select("_hour", "_starts", F.explode(moves).alias("_move")).groupBy("_hour", F.col("_move.at").alias("_at")).agg(
        F.sum("_move.by").alias("_by"), F.max("_starts").alias("_starts")
    )
    listening = moments.withColumn("_now", F.sum("_by").over(Window.partitionBy("_hour").orderBy("_at")))
    peaks = listening.groupBy("_hour").agg(F.max(F.struct("_now", (-F.col("_at")).alias("_back"))).alias("_peak"), F.max("_starts").alias("_starts"))
    return peaks.where("_starts").select(
        epoch_ms_to_ts(F.col("_hour") * HOUR_MS).alias("hour_start"), F.col("_peak._now").alias("peak_listeners"), epoch_ms_to_ts(-F.col("_peak._back")).alias("peak_at")
    )
