"""Raw lines, layouts and reports on small rows worked out by hand; all lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

from cadence import schemas
from cadence.operators.warehouse import TableSpec, open_warehouse
from cadence.plans import analytics, loads
from cadence.session import run_dir

REST = ",Logged In,Ann,F,0,Lee,1.5,free,Rome,PUT,NextSong,1,5,Song,200,1709251200000,7"


def _lines(spark, bodies):
    return spark.createDataFrame([("f", i, b) for i, b in enumerate(bodies, 2)], "src_file string, src_line int, body string")


def test_bucketed_table_keeps_a_key_in_one_sorted_file(spark):
    spec = TableSpec("t", schemas.T.StructType.fromDDL("k int, v int"), bucket_by=("k",), buckets=4, sort_by=("k", "v"))
    rows = spark.range(4000).selectExpr("cast(id % 50 as int) k", "cast(4000 - id as int) v").repartition(8)
    stored = open_warehouse(spark, run_dir(spark, "bucket-test")).overwrite(spec, rows)
    files = stored.selectExpr("k", "_metadata.file_path f").distinct().groupBy("k").count()
    assert {r["count"] for r in files.collect()} == {1}


def test_empty_text_survives_as_a_partition(spark):
    spec = TableSpec("p", schemas.T.StructType.fromDDL("v int, a string"), partition_by=("a",))
    rows = spark.createDataFrame([(1, ""), (2, None), (3, "x")], "v int, a string")
    stored = open_warehouse(spark, run_dir(spark, "partition-test")).overwrite(spec, rows)
    assert sorted(map(tuple, stored.collect())) == [(1, ""), (2, None), (3, "x")]


def _log(spark, rows):
    fields = {n: None for n, _ in schemas.LOG_FIELDS}
    made = [{**fields, "src_file": "f", "src_line": i, "page": "NextSong", **r} for i, r in enumerate(rows, 1)]
    ddl = "src_file string, src_line int, " + ", ".join(f"`{n}` {t.simpleString()}" for n, t in schemas.LOG_FIELDS)
    order = ["src_file", "src_line", *fields]
    return spark.createDataFrame([tuple(m[c] for c in order) for m in made], ddl)


def test_null_levels_form_one_interval(spark):
    log = _log(spark, [{"userId": "1", "ts": i * 1000, "level": v} for i, v in enumerate([None, None, None, "free", "free", None])])
    assert sorted(r.events for r in analytics.user_level_history(log).collect()) == [1, 2, 3]


def test_day_without_known_users_has_an_estimate(spark):
    log = _log(spark, [{"userId": "", "ts": 0}, {"userId": "5", "ts": 86_400_000}])
    got = {r.play_date: r.users_estimate for r in analytics.approx_daily_listeners(log).collect()}
    assert got == {dt.date(1970, 1, 1): 0, dt.date(1970, 1, 2): 1}
