"""Churn risk: held-out quality on the log, measured anew pair by pair, and short logs."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadence.plans import churn
from cadence.plans.plays import known_user_plays


def test_quality_equals_counting_pairs(spark, sf001):
    log = spark.read.parquet(f"{sf001}/log_feed.parquet")
    cut = log.agg(F.max("ts")).first()[0] - 14 * churn.DAY_MS
    risks = {r.user_id: r.risk for r in churn.churn_risk(log.where(F.col("ts") <= cut)).collect()}
    users = lambda rows: {r.user_id for r in known_user_plays(rows).select("user_id").distinct().collect()}
    assert risks.keys() == users(log.where(F.col("ts") <= cut)) and all(0 <= r <= 1 for r in risks.values())
    back = users(log.where(F.col("ts") > cut)) & risks.keys()
    pairs = [(risks[a] > risks[b]) + (risks[a] == risks[b]) / 2 for a in risks.keys() - back for b in back]
    measured = churn.churn_quality(log).first()
    assert (measured.away, measured.back) == (len(risks) - len(back), len(back))
    assert abs(measured.pairs_right - sum(pairs) / len(pairs)) < 1e-9 and measured.pairs_right > 0.6


def test_short_and_empty_logs(spark, sf001):
    log = spark.read.parquet(f"{sf001}/log_feed.parquet")
    day = log.where(F.col("ts") < log.agg(F.min("ts")).first()[0] + churn.DAY_MS)
    rated = churn.churn_risk(day).collect()
    assert rated and all(0 < r.risk < 1 for r in rated)
    assert churn.churn_risk(log.limit(0)).count() == 0
    assert churn.churn_quality(log.limit(0)).first().pairs_right is None
