"""Merges into stored tables: user upsert, song insert-or-ignore, idempotent fact append.

Plain Parquet tables have no row-level update, so a merge computes the merged
rows as one aggregation over (stored rows union incoming rows) and the
warehouse swaps the table to the new version in one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence import schemas
from cadence.functions.time import epoch_ms_to_ts
from cadence.operators.warehouse import TableSpec, Warehouse
from cadence.plans.plays import known_user_plays

NAME_COLUMNS = ["first_name", "last_name", "gender"]
ORDER_TYPE = schemas.LOG_POSITION
STORED_USERS = TableSpec("users", schemas.USER_ROSTER_STORED, key=("user_id",))


def _before_events_at(ms: Column) -> Column:
    """The log position just before the events of a millisecond."""
    return F.struct(ms.alias("ts"), F.lit("").alias("src_file"), F.lit(0).alias("src_line")).cast(ORDER_TYPE)


def roster_users(roster: DataFrame, dated: bool = False) -> DataFrame:
    """A roster as rows of the stored users table.

    Its names count as older than every play, so they always stay. So does its
    level, which any play then replaces; when ``dated``, only plays later than
    the row's ``loaded_at`` do.
    """
    oldest = _before_events_at(F.lit(-(2**63)).cast("bigint"))
    loaded = F.when(F.col("loaded_at").isNotNull(), _before_events_at(F.unix_millis("loaded_at") + 1)).otherwise(oldest)
    return roster.select(
        "user_id", *NAME_COLUMNS, "level", F.col("loaded_at").alias("level_since"),
        oldest.alias("first_seen"), (loaded if dated else oldest).alias("last_seen"),
    )


def user_events(log: DataFrame) -> DataFrame:
    """Per user of a log batch: names of the first play and level of the last, with their log positions."""
    rows = known_user_plays(log).select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        F.struct(F.col("ts"), F.col("src_file"), F.col("src_line")).cast(ORDER_TYPE).alias("_at"),
    )
    return rows.groupBy("user_id").agg(
        F.min_by(F.struct(*NAME_COLUMNS), F.col("_at")).alias("_names"),
        F.min(F.col("_at")).alias("first_seen"),
        F.max_by(F.col("level"), F.col("_at")).alias("level"),
        F.max(F.col("_at")).alias("last_seen"),
    ).select(
        "user_id", *[F.col(f"_names.{c}").alias(c) for c in NAME_COLUMNS], "level",
        epoch_ms_to_ts(F.col("last_seen.ts")).alias("level_since"), "first_seen", "last_seen",
    )


def merge_users(stored: DataFrame, incoming: DataFrame, id_type: T.DataType = T.LongType()) -> DataFrame:
    """Upsert incoming users into stored ones: insert new users, update only the level of known ones.

    ``incoming`` is ``user_events`` of a batch. ``stored`` holds the rows of
    earlier merges or of ``roster_users``. A late event never overwrites a newer
    level because levels are compared by log position, not by arrival.
    """
    cols = [F.col("user_id").cast(id_type).alias("user_id"), *NAME_COLUMNS, "level", "level_since", "first_seen", "last_seen"]
    both = stored.select(*cols).unionByName(incoming.select(*cols))
    merged = both.groupBy("user_id").agg(
        F.min_by(F.struct(*NAME_COLUMNS), F.col("first_seen")).alias("_names"),
        F.min("first_seen").alias("first_seen"),
        F.max_by(F.struct("level", "level_since"), F.col("last_seen")).alias("_level"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select(
        "user_id", *[F.col(f"_names.{c}").alias(c) for c in NAME_COLUMNS], "_level.*", "first_seen", "last_seen"
    )


def merge_user_batch(wh: Warehouse, log: DataFrame) -> DataFrame:
    """Merge the users of a log batch into the stored users table and return the table."""
    return wh.overwrite(STORED_USERS, merge_users(wh.read("users"), user_events(log)))


def new_files(batch_log: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Distinct source files of a batch that are not recorded as loaded."""
    files = batch_log.select("src_file").distinct()
    return files.join(loaded_files.select("src_file"), "src_file", "left_anti")


def rows_of_files(batch_log: DataFrame, files: DataFrame) -> DataFrame:
    """Batch rows that come from the given files."""
    return batch_log.join(files, "src_file", "left_semi")
