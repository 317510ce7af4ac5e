"""How likely each listener is to play nothing in the two weeks after the log ends.

The log itself shows what listeners did after earlier days. Users who were as
active then, and had been silent as long, tell how users of today will behave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.time import floor_div
from cadence.plans.plays import known_user_plays

DAY_MS = 86_400_000
#: Days ahead that are foretold, and days back over which activity counts.
AHEAD, BACK = 14, 28
#: Days before the log's end after which behaviour is learned from.
LEARNED_AT = (14, 21, 28)
#: Users that the average of an activity level counts for in a group of it.
PRIOR_USERS = 5


def churn_risk(log: DataFrame) -> DataFrame:
    """(user_id, risk) for every user with a play; a log too short to learn from rates by days played alone."""
    end = log.agg(F.max("ts")).first()[0] or 0
    played = known_user_plays(log).select("user_id", floor_div(F.lit(end) - F.col("ts"), DAY_MS).alias("age")).distinct()
    cut = F.explode(F.array(*map(F.lit, (0, *LEARNED_AT)))).alias("cut")
    since = F.col("age") - F.col("cut")
    users = played.select("*", cut).groupBy("user_id", "cut").agg(
        F.min(F.when(since >= 0, since)).alias("silent"), F.count_if(since.between(0, BACK - 1)).alias("days"), F.count_if(since.between(-AHEAD, -1)).alias("later")
    ).where("silent is not null")
    users = users.withColumns({"_silent": F.floor(F.log2(F.col("silent") + 1)), "_days": F.floor(2 * F.log2(F.col("days") + 1))})
    groups = users.where("cut > 0").groupBy("_silent", "_days").agg(F.count("*").alias("n"), F.count_if(F.col("later") == 0).alias("away"))
    level = Window.partitionBy("_days")  # a few groups for each level, whatever the number of users
    average = F.sum("away").over(level) / F.sum("n").over(level)
    learned = groups.select("_silent", "_days", ((F.col("away") + PRIOR_USERS * average) / (F.col("n") + PRIOR_USERS)).alias("risk"))
    now = users.where("cut = 0").join(learned, ["_silent", "_days"], "left")
    return now.select("user_id", F.coalesce("risk", 1 / (F.col("days") + 1.0)).alias("risk"))


def churn_quality(log: DataFrame) -> DataFrame:
    """How well users who stayed away in the log's last two weeks are told from others, when learned from the time before.

    One row: users who stayed away, users who played, and the share of pairs of
    both in which the first has the higher risk; equal risks count half.
    """
    held_out = F.col("ts") > (log.agg(F.max("ts")).first()[0] or 0) - AHEAD * DAY_MS
    back = known_user_plays(log.where(held_out)).select("user_id").distinct().withColumn("_back", F.lit(1))
    rated = churn_risk(log.where(~held_out)).join(back, "user_id", "left")
    # One row for each group of users that share a risk.
    risks = rated.groupBy("risk").agg(F.count("_back").alias("back"), F.count_if(F.col("_back").isNull()).alias("away"))
    lower = F.coalesce(F.sum("back").over(Window.orderBy("risk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    right = risks.withColumn("_right", F.col("away") * (lower + F.col("back") / 2))
    return right.agg(
        F.sum("away").alias("away"), F.sum("back").alias("back"), F.try_divide(F.sum("_right"), F.sum("away") * F.sum("back")).alias("pairs_right")
    )
