"""Upkeep of stored tables: erasing users, merging small files, deleting replaced versions.

Every change is written as a new version of its table before the table is
switched to it, and the replaced version is deleted last. A run that stops in
between leaves each table readable with all its rows; the next one deletes what
was left over.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.casts import user_id_int
from cadence.operators.warehouse import Warehouse
from cadence.session import stored

CANCELLED_PAGE = "Cancellation Confirmation"
#: Bytes that a data file should have.
FILE_BYTES = 128 << 20
#: Tables that hold rows of users, with the SQL expression of the user's number in each.
USER_TABLES = {"staging_events": "try_cast(userId as int)", "songplays": "user_id", "users": "user_id"}
ERASED = "table_name string, rows_erased bigint, rows_kept bigint"
MAINTAINED = "table_name string, row_count bigint, files_before bigint, files_after bigint"


# Erasing -------------------------------------------------------------------------


def cancelled_users(log: DataFrame) -> DataFrame:
    """Numbers of the users who closed their account."""
    users = log.where(F.col("page") == CANCELLED_PAGE).select(user_id_int("userId").alias("user_id"))
    return users.where("user_id is not null").distinct()


def erase_users(wh: Warehouse, users: DataFrame, tables: dict[str, str] | None = None) -> DataFrame:
    """Remove every row of ``users`` (user_id) from the stored tables, and the files that held them.

    Returns table_name, rows_erased and rows_kept. Other rows stay as they are,
    generated ids and rows without a user included. A table without such rows is
    not written again, so erasing twice costs one read.
    """
    tables = tables or USER_TABLES
    erased = stored(users.select(F.col("user_id").alias("_erased")).where("_erased is not null").distinct(), "erased_users")
    told = []
    for name, user in tables.items():
        rows, is_user = wh.read(name), F.expr(user) == F.col("_erased")
        marked = rows.join(erased, is_user, "left")
        gone, kept = marked.agg(F.count("_erased"), F.count_if(F.col("_erased").isNull())).first()
        if gone:
            wh.overwrite(name, rows.join(erased, is_user, "left_anti"))
        wh.delete_replaced(name)
        told.append((name, gone, kept))
    return wh.spark.createDataFrame(told, ERASED)


# Files ---------------------------------------------------------------------------


def files_wanted(sizes: list[int], file_bytes: int = FILE_BYTES) -> int:
    """How many files a folder should have; as many as now, unless most are far too small."""
    wanted = max(1, math.ceil(sum(sizes) / file_bytes))
    return wanted if len(sizes) > wanted and sum(sizes) / len(sizes) < file_bytes / 2 else len(sizes)


def merge_small_files(wh: Warehouse, name: str, file_bytes: int = FILE_BYTES) -> None:
    """Write the table again with fewer files, if any of its folders holds many small ones.

    Rows of a partition are dealt to as many files as the largest one needs.
    Bucketed tables always get one file for each bucket.
    """
    spec, sizes = wh.specs[name], wh.file_sizes(name)
    most = spec.buckets if spec.bucket_by and spec.buckets else 0
    if all(len(files) <= max(most, files_wanted(files, file_bytes)) for files in sizes.values()):
        return
    rows = wh.read(name)
    if spec.partition_by:
        parts = max(files_wanted(files, file_bytes) for files in sizes.values())
        others = [c for c in spec.columns if c not in spec.partition_by]
        rows = rows.repartition(len(sizes) * parts, *spec.partition_by, F.pmod(F.xxhash64(*others), F.lit(parts)))
    elif most:
        # As plain files: rows read from buckets count as dealt out already and would keep their files.
        rows = wh.spark.read.schema(spec.schema).parquet(wh.location(name))
    else:
        rows = rows.repartition(sum(files_wanted(files, file_bytes) for files in sizes.values()))
    wh.overwrite(name, rows)


def maintain(wh: Warehouse, names: Sequence[str], file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge small files of the tables and delete those of replaced versions.

    Returns table_name, row_count, files_before and files_after, old versions
    included. Only versions written through ``wh`` are deleted.
    """
    told = []
    for name in names:
        before = wh.file_count(name)
        merge_small_files(wh, name, file_bytes)
        wh.delete_replaced(name)
        told.append((name, wh.read(name).count(), before, wh.file_count(name)))
    return wh.spark.createDataFrame(told, MAINTAINED)
