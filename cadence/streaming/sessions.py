"""Listening sessions kept current while log files arrive, cut by pauses.

A batch's events join the stored sessions of their users, wherever their time
belongs: they may extend a session, start one, or close the pause between two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence import schemas
from cadence.functions.casts import user_id_int
from cadence.functions.time import epoch_ms_to_ts, floor_div
from cadence.operators.keyed_table import KeyedTable
from cadence.operators.warehouse import Warehouse
from cadence.plans.plays import PLAY_PAGE
from cadence.streaming.loads import read_log_stream

PAUSE_MS = 30 * 60 * 1000
STORED = schemas.struct(("user_id", schemas.I), ("start_ms", schemas.L), ("end_ms", schemas.L), ("events", schemas.L), ("plays", schemas.L))


def session_table(wh: Warehouse, parts: int = 64) -> KeyedTable:
    return KeyedTable(wh, "sessions", STORED, "user_id", parts)


def event_spans(log: DataFrame) -> DataFrame:
    """Events of known users as one span for each user and minute, so a very active user costs a row a minute."""
    rows = log.select(user_id_int("userId").alias("user_id"), "ts", (F.col("page") == PLAY_PAGE).cast("long").alias("play"))
    return rows.where("user_id is not null").groupBy("user_id", floor_div("ts", 60_000).alias("minute")).agg(
        F.min("ts").alias("start_ms"), F.max("ts").alias("end_ms"), F.count("*").alias("events"), F.sum("play").alias("plays")
    ).drop("minute")


def joined_spans(stored: DataFrame, spans: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Spans of a user with less than ``pause_ms`` between them as one."""
    both = stored.unionByName(spans)
    in_order = Window.partitionBy("user_id").orderBy("start_ms", "end_ms")
    before = F.max("end_ms").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = both.withColumn("_starts", F.coalesce(F.col("start_ms") - before >= pause_ms, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_session", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("events").alias("events"), F.sum("plays").alias("plays")
    ).drop("_session")


def start_sessions_stream(
    spark: SparkSession, landing_dir: str, sessions: KeyedTable, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep ``sessions`` current while log files arrive; a restart from the checkpoint repeats no batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sessions.merge(batch_id, event_spans(batch), joined_spans)

    writer = read_log_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.option("checkpointLocation", checkpoint_dir).start()


def read_sessions(sessions: KeyedTable) -> DataFrame:
    """One row per session: user_id, session_start, session_end, events and plays."""
    return sessions.read().select(
        "user_id", epoch_ms_to_ts("start_ms").alias("session_start"), epoch_ms_to_ts("end_ms").alias("session_end"), "events", "plays"
    )
