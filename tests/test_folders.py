"""Tables of many small partitions."""

import os

from cadence import schemas
from cadence.operators.warehouse import TableSpec, open_warehouse
from cadence.session import run_dir

SPEC = TableSpec(
    "songs", schemas.struct(("title", schemas.S), ("year", schemas.I), ("artist_id", schemas.S)),
    partition_by=("year", "artist_id"), cluster_on_write=True,
)
ROWS = [
    ("a", 1999, "AR1"), ("b", 1999, "AR1"), (None, 0, None), ("c", None, ""), ("d", 2001, "a/b=c%20 d"),
    ("e", 2001, "Zoë 'n' [x] {y}^*?:\"#\\"), ("f", 2001, "tab\tend"), ("g", 2001, " 7 "),
]


def test_small_partitions_hold_one_file_each_and_read_back_whole(spark):
    root = run_dir(spark, "folders")
    wh = open_warehouse(spark, root)
    stored = wh.overwrite(SPEC, spark.createDataFrame(ROWS, SPEC.schema))
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(ROWS, key=str)
    files = [(folder, names) for folder, _, names in os.walk(wh.location("songs").removeprefix("file:")) if names]
    assert len(files) == 7 and all(names == ["part-0.parquet"] for _, names in files)

    # The folders are named as Spark's own writer names them.
    spark.createDataFrame(ROWS, SPEC.schema).replace("", "__EMPTY__", "artist_id").write.partitionBy("year", "artist_id").parquet(f"{root}/plain")
    plain = {folder.split("/plain/")[1] for folder, folders, _ in os.walk(f"{root}/plain") if not folders}
    assert {"/".join(folder.rsplit("/", 2)[1:]) for folder, _ in files} == plain


def test_a_table_is_replaced_by_later_rows_and_by_none(spark):
    wh = open_warehouse(spark, run_dir(spark, "folders"))
    first = wh.overwrite(SPEC, spark.createDataFrame(ROWS, SPEC.schema))
    assert first.count() == len(ROWS)
    assert [tuple(r) for r in wh.overwrite(SPEC, spark.createDataFrame(ROWS[:1], SPEC.schema)).collect()] == ROWS[:1]
    assert wh.overwrite(SPEC, spark.createDataFrame([], SPEC.schema)).count() == 0


def test_partitions_are_counted_as_they_are_written(spark):
    wh = open_warehouse(spark, run_dir(spark, "folders"))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "3")  # so that one partition comes in several batches
    try:
        told = wh.overwrite_counted(SPEC, spark.createDataFrame(ROWS * 5, SPEC.schema))
    finally:
        spark.conf.set(key, before)
    sizes = {(year, artist): rows for year, artist, rows in told.collect()}
    assert sizes == {(1999, "AR1"): 10} | {(year, artist): 5 for _, year, artist in ROWS[2:]}
    assert sorted(map(tuple, wh.read("songs").collect()), key=str) == sorted(ROWS * 5, key=str)
    assert not any("songs/v-" in name for name in told.inputFiles())  # no partition is opened to count it
