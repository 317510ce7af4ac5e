"""Quality checks: every check is evaluated and returned before a failure is raised."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadence import runs
from cadence.operators.quality import Check, QualityCheckError, report_failures, run_checks


def test_suite_raises_after_reporting_all(spark):
    df = spark.createDataFrame([(1, None), (2, "b"), (None, "c")], "k int, v string")
    checks = [
        Check("k_null", "t", F.count_if(F.col("k").isNull()), 0),
        Check("v_null", "t", F.count_if(F.col("v").isNull()), 0),
        Check("rows", "t", F.count(F.lit(1)), 3),
    ]
    results = run_checks(spark, {"t": df}, checks)
    assert sorted(tuple(r) for r in results.collect()) == [
        ("k_null", 1, 0, False), ("rows", 3, 3, True), ("v_null", 1, 0, False)]
    with pytest.raises(QualityCheckError) as err:
        report_failures(results, "raise")
    assert sorted(err.value.failed) == ["k_null", "v_null"]
    assert len(err.value.rows) == 3


def test_null_key_check_raises_on_request(spark, sf001):
    rows = runs.null_key_check(spark, sf001, on_failure="ignore").collect()
    assert len(rows) == 3
    if not all(r.passed for r in rows):
        with pytest.raises(QualityCheckError):
            runs.null_key_check(spark, sf001, on_failure="raise")
