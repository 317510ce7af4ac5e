"""Incremental loads of arriving log files with Structured Streaming.

``songplays_stream``   plays of each batch of arrived files, matched against a
                       fixed song lookup (stream-static left join), appended to
                       a Parquet fact by the file sink. The sink and the
                       checkpoint commit each batch once, so a query stopped
                       at any point and restarted from its checkpoint neither
                       loses nor repeats rows.
``users_stream``       the users dimension, merged batch by batch: names of each
                       user's first play and level of the last, by log position,
                       so late events never overwrite newer levels. A batch
                       rewrites only the parts of the table with its users.
``plays_per_hour_stream``  plays per clock hour as a streaming aggregation;
                       the state holds one row per hour, so events arriving
                       days late still count in their own hour.

Every query takes the folder files arrive in, a checkpoint folder and a
trigger; ``availableNow`` processes what has arrived and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence import schemas
from cadence.functions.time import epoch_ms_to_ts, hour_start
from cadence.operators.keyed_table import KeyedTable
from cadence.operators.matching import collapse_candidates, match_apart, match_lookup
from cadence.operators.warehouse import TableSpec, Warehouse
from cadence.plans.merges import NAME_COLUMNS, merge_users, user_events
from cadence.plans.plays import plays
from cadence.session import run_dir

STREAM_FACT_COLUMNS = [
    "src_file",
    "src_line",
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
]
PLAYS_PER_HOUR = TableSpec(
    "plays_per_hour",
    schemas.struct(("hour_start", schemas.TS), ("plays", schemas.L)),
    key=("hour_start",),
)


def read_log_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The log feed as a stream of arriving files, with the declared feed schema."""
    reader = spark.readStream.schema(schemas.LOG_FEED).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def song_lookup(song_feed: DataFrame) -> DataFrame:
    """Songs with an id, one per (title, artist name, duration), smallest song id first."""
    return collapse_candidates(song_feed.where(F.col("song_id").isNotNull()))


def stream_songplays(log_stream: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fact rows of the streamed plays, matched against the static lookup."""
    matched = match_apart(plays(log_stream), lookup, match_lookup)
    return matched.select(
        "src_file",
        "src_line",
        epoch_ms_to_ts("ts").alias("start_time"),
        "user_id",
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def start_songplays_stream(
    spark: SparkSession,
    landing_dir: str,
    song_feed: DataFrame,
    fact_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the continuous songplays load into the Parquet fact at ``fact_dir``.

    The song lookup is stored once for the stream, so no batch computes it again.
    """
    path = run_dir(spark, "song_lookup")
    song_lookup(song_feed).write.parquet(path)
    facts = stream_songplays(read_log_stream(spark, landing_dir, max_files_per_trigger), spark.read.parquet(path))
    writer = facts.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(fact_dir)


def read_stream_fact(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The committed rows of the streamed fact (the sink's log lists committed files only)."""
    schema = schemas.struct(
        ("src_file", schemas.S), ("src_line", schemas.I), ("start_time", schemas.TS), ("user_id", schemas.I),
        ("level", schemas.S), ("song_id", schemas.S), ("artist_id", schemas.S), ("session_id", schemas.I),
        ("location", schemas.S), ("user_agent", schemas.S),
    )
    return spark.read.schema(schema).parquet(fact_dir).select(*STREAM_FACT_COLUMNS)


def _swap_into(wh: Warehouse, spec: TableSpec):
    def write(batch: DataFrame, batch_id: int) -> None:
        wh.overwrite(spec, batch)

    return write


def users_table(wh: Warehouse, parts: int = 64) -> KeyedTable:
    """The users of a warehouse with the log positions that later merges need."""
    return KeyedTable(wh, "users", schemas.USER_ROSTER_STORED, "user_id", parts)


def start_users_stream(
    spark: SparkSession, landing_dir: str, users: KeyedTable, checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``users`` current while log files arrive."""

    def write(batch: DataFrame, batch_id: int) -> None:
        users.merge(batch_id, user_events(batch), merge_users)

    stream = read_log_stream(spark, landing_dir, max_files_per_trigger).writeStream
    return stream.option("checkpointLocation", checkpoint_dir).foreachBatch(write).trigger(availableNow=True).start()


def read_users(users: KeyedTable) -> DataFrame:
    """The users dimension: names of each user's first play, level of the last."""
    return users.read().select(F.col("user_id").cast("int").alias("user_id"), *NAME_COLUMNS, "level")


def stream_plays_per_hour(log_stream: DataFrame) -> DataFrame:
    """Running count of plays per UTC clock hour of the event time."""
    return plays(log_stream).groupBy(hour_start("ts").alias("hour_start")).agg(F.count(F.lit(1)).alias("plays"))


def start_plays_per_hour_stream(
    spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``wh``'s plays_per_hour table current while log files arrive."""
    counts = stream_plays_per_hour(read_log_stream(spark, landing_dir, max_files_per_trigger))
    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_swap_into(wh, PLAYS_PER_HOUR))
        .trigger(availableNow=True)
        .start()
    )
