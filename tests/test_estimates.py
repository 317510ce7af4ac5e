"""Estimating reports stay within their stated error of the exact answers."""

from __future__ import annotations

from cadence import runs


def test_daily_listener_estimates_within_five_percent(spark, sf001):
    exact = {r.play_date: r.users for r in runs.daily_active_users(spark, sf001).collect()}
    est = {r.play_date: r.users_estimate for r in runs.approx_daily_listeners(spark, sf001).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert est[day] == n, day
        else:
            assert abs(est[day] - n) <= 0.05 * n, day


def test_session_length_quantiles_rank_error(spark, sf001):
    values = sorted(r.listen_seconds for r in runs.session_summary(spark, sf001).collect())
    n = len(values)
    rows = runs.approx_session_length_quantiles(spark, sf001).collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert r.seconds in values
        ranks = [i for i, v in enumerate(values) if v == r.seconds]
        assert any(abs(i - r.quantile * n) <= 0.01 * n + 1 for i in ranks)
