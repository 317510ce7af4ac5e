"""Artists that listeners have not played yet, recommended by how many others play them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.ids import dense_id
from cadence.plans.plays import known_user_plays

DAY_MS = 86_400_000


def heard_artists(log: DataFrame) -> DataFrame:
    """Distinct (user_id, artist) of the plays that name both."""
    return known_user_plays(log).where(F.col("artist").isNotNull()).select("user_id", "artist").distinct()


def recommend_artists(log: DataFrame, k: int = 10) -> DataFrame:
    """The k artists with most listeners among those a user never played, all of them for users with fewer left.

    Artists are ranked once. A user who played n artists finds k new ones among
    the first n + k, so no user is compared with every artist and the rows looked
    at grow with the plays. The score is the share of listeners who play the artist.
    """
    heard = heard_artists(log).checkpoint()
    listeners = heard.groupBy("artist").agg(F.count("*").alias("listeners")).withColumn("_fewer", -F.col("listeners"))
    ranked = dense_id(listeners, "place", ["_fewer", "artist"]).select("place", "artist", "listeners")
    users = heard.groupBy("user_id").agg(F.count("*").alias("_n"))
    places = users.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n") + k)).alias("place"))
    new = places.join(ranked, "place").join(heard, ["user_id", "artist"], "left_anti")
    top = new.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy("place"))).where(F.col("rank") <= k)
    total = users.count()
    return top.select("user_id", "rank", "artist", (F.col("listeners") / F.lit(float(total or 1))).alias("score"))


def recommendation_quality(log: DataFrame, k: int = 10, days: int = 14) -> DataFrame:
    """How many recommended artists users took up in the last days, when learned from the time before.

    One row: users with a list, artists on the lists that their user first played
    in those days, and how many of them random lists of the same lengths would hold.
    """
    last = log.agg(F.max("ts")).first()[0] or 0
    before, after = (log.where(F.col("ts") <= last - days * DAY_MS), log.where(F.col("ts") > last - days * DAY_MS))
    lists, heard = recommend_artists(before, k), heard_artists(before)
    artists = heard.select("artist").distinct()
    taken_up = heard_artists(after).join(heard, ["user_id", "artist"], "left_anti").join(artists, "artist", "left_semi")
    hits = lists.join(taken_up.withColumn("_hit", F.lit(1)), ["user_id", "artist"], "left").groupBy("user_id").agg(
        F.count("*").alias("_listed"), F.count("_hit").alias("_found")
    )
    known = heard.groupBy("user_id").agg(F.count("*").alias("_heard"))
    new = taken_up.groupBy("user_id").agg(F.count("*").alias("_new"))
    share = F.coalesce("_new", F.lit(0)) / (F.lit(artists.count()) - F.col("_heard"))
    return hits.join(known, "user_id").join(new, "user_id", "left").agg(
        F.count("*").alias("users"), F.sum("_found").alias("found"), F.sum(F.col("_listed") * share).alias("found_at_random")
    )
