"""Typed reads of the feed tables.

Every feed is read with its declared schema and columns are selected by name
in declared order, so a scan reads only the Parquet columns a query uses
(Catalyst prunes the rest) and never runs a schema-inference job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence import schemas

FEED_SCHEMAS: dict[str, T.StructType] = {
    "log_feed": schemas.LOG_FEED,
    "stamped_log": schemas.STAMPED_LOG,
    "log_lines": schemas.RAW_LINES,
    "event_csv_lines": schemas.RAW_LINES,
    "song_feed": schemas.SONG_FEED,
    "user_roster": schemas.USER_ROSTER,
    "known_songs": schemas.KNOWN_SONGS,
}


def feed_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One feed table below ``base_dir``, cast to its declared schema."""
    schema = FEED_SCHEMAS[name]
    df = spark.read.parquet(feed_path(base_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def log_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "log_feed")


def song_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "song_feed")


def log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "log_lines")


def event_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "event_csv_lines")


def user_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "user_roster")


def known_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "known_songs")
