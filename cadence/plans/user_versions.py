"""Every past state of a user, and the one in force at the time of each play.

A user may hold a large share of all events. Their timeline is therefore cut into
chunks, and what one chunk needs of the earlier ones travels in a summary of one
row for each chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence import schemas
from cadence.functions.casts import user_id_int
from cadence.functions.time import epoch_ms_to_ts, floor_div
from cadence.operators.warehouse import TableSpec, Warehouse
from cadence.plans.plays import LOG_ORDER, plays

STATE = ["first_name", "last_name", "gender", "level"]
CHUNK = ["user_id", "_chunk"]
USER_VERSIONS = TableSpec("user_versions", schemas.USER_VERSIONS, key=("user_id", "version"))


def user_versions(log: DataFrame, chunk_ms: int = 60_000) -> DataFrame:
    """(user_id, version, valid_from, names, gender, level): a row for each run of events of a user that agree in all four."""
    state = F.struct(F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level")
    rows = log.select(user_id_int("userId").alias("user_id"), state.alias("_state"), *LOG_ORDER, floor_div("ts", chunk_ms).alias("_chunk"))
    rows = rows.where("user_id is not null")
    in_chunk, order = Window.partitionBy(*CHUNK).orderBy(*LOG_ORDER), F.struct(*LOG_ORDER)
    per_user = Window.partitionBy("user_id").orderBy("_chunk")
    ends = rows.groupBy(*CHUNK).agg(F.max_by("_state", order).alias("_last"))
    ends = ends.select(*CHUNK, F.lag("_last").over(per_user).alias("_carried"))
    local = rows.withColumn("_before", F.lag("_state").over(in_chunk)).join(ends, CHUNK)
    # A user's very first row has no state before it, while every state itself is a struct and never null.
    starts = local.where(~F.coalesce("_before", "_carried").eqNullSafe(F.col("_state"))).select(*CHUNK, "_state", *LOG_ORDER)
    counts = starts.groupBy(*CHUNK).agg(F.count("*").alias("_n"))
    counts = counts.select(*CHUNK, (F.sum("_n").over(per_user) - F.col("_n")).alias("_offset"))
    version = (F.col("_offset") + F.row_number().over(in_chunk)).cast("int").alias("version")
    return starts.join(counts, CHUNK).select("user_id", version, epoch_ms_to_ts("ts").alias("valid_from"), "_state.*")


def with_version(events: DataFrame, versions: DataFrame, chunk_ms: int = 60_000) -> DataFrame:
    """events (user_id, start_time) with the user's highest version whose valid_from is not later, or nulls."""
    chunk = lambda time: floor_div(F.unix_millis(time), chunk_ms).alias("_chunk")
    found = F.struct("version", "valid_from", *STATE).alias("_version")
    columns = events.columns
    known = versions.select("user_id", F.col("valid_from").alias("_at"), chunk("valid_from"), found, F.lit(None).cast(events.schema).alias("_event"))
    asked = events.select("user_id", F.col("start_time").alias("_at"), chunk("start_time"), F.lit(None).cast(known.schema["_version"].dataType).alias("_version"), F.struct(*columns).alias("_event"))
    both = known.union(asked.where("user_id is not null"))
    # Versions are numbered in time order, so the latest one is the largest.
    per_user = Window.partitionBy("user_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*CHUNK).agg(F.max("_version").alias("_last")).select(*CHUNK, F.max("_last").over(per_user).alias("_carried"))
    so_far = F.max("_version").over(Window.partitionBy(*CHUNK).orderBy("_at").rangeBetween(Window.unboundedPreceding, 0))
    dated = both.withColumn("_so_far", so_far).where("_event is not null").join(carried, CHUNK)
    told = dated.select("_event.*", F.coalesce("_so_far", "_carried").alias("_version")).union(asked.where("user_id is null").select("_event.*", "_version"))
    return told.select(*columns, "_version.*")


def plays_with_user_version(wh: Warehouse, log: DataFrame, stamped_log: DataFrame) -> DataFrame:
    """Store the users' versions from the log, then tie each play of ``stamped_log`` to the one in force."""
    stored = wh.overwrite(USER_VERSIONS, user_versions(log))
    heard = plays(stamped_log).select("src_file", "src_line", epoch_ms_to_ts("ts").alias("start_time"), "user_id")
    return with_version(heard, stored)
