"""End-to-end load jobs over a warehouse, one per way the star schema is loaded.

``star_schema_batch_load``  data-lake job: five star tables as Parquet,
                            overwritten on every run.
``warehouse_batch_load``    warehouse job: drop and recreate every table,
                            stage both feeds, build the star at whole-second
                            precision with dense fact ids.
``hourly_cycle``            one scheduled cycle: staging cleared and loaded,
                            fact appended, dimensions truncated and reloaded,
                            null-key checks.
``file_by_file_load``       relational job: first-wins dimensions, user upsert,
                            one-match fact rows.
``event_lookup_tables``     query-shaped job: curated CSV and three lookup
                            tables.

Each returns one row per table with its row count, computed by Spark from
the written tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence import schemas
from cadence.operators.ids import dense_id
from cadence.operators.matching import match_fanout
from cadence.operators.quality import Check, QualityCheckError, report_failures, run_checks
from cadence.operators.warehouse import TableSpec, Warehouse
from cadence.functions.time import epoch_ms_to_ts
from cadence.plans import dims, facts, loads, lookups
from cadence.plans.plays import plays
from cadence.sources.files import delivered_under, month_folders
from cadence.sources.json_lines import parse_log_lines, rejected_log_lines
from cadence.sources.raw_files import read_lines, read_song_json

# Data-lake layout: songs by release year and artist, time and songplays by year and month.
LAKE_SONGS = TableSpec(
    "songs", schemas.SONGS, partition_by=("year", "artist_id"), key=("song_id",), cluster_on_write=True
)
LAKE_ARTISTS = TableSpec("artists", schemas.ARTISTS, key=("artist_id",))
LAKE_USERS = TableSpec("users", schemas.USERS, key=("user_id",))
LAKE_TIME = TableSpec("time", schemas.TIME_NAMED_WEEKDAY, partition_by=("year", "month"), key=("start_time",))
LAKE_SONGPLAYS = TableSpec("songplays", schemas.SONGPLAYS_PARTITIONED, partition_by=("year", "month"), key=("songplay_id",))


def warehouse_specs(buckets: int, hash_fact: bool = False) -> list[TableSpec]:
    """Staging and star tables of the warehouse with their layout hints.

    The users dimension is bucketed on its key. The fact is not: one very
    active user would fill a bucket, while adaptive execution splits such a user
    in a join that shuffles. The small dimensions are not bucketed either: the
    optimizer broadcasts them when their size allows.
    """
    fact_schema = schemas.SONGPLAYS_HASH_ID if hash_fact else schemas.SONGPLAYS_LONG_ID
    time_schema = schemas.TIME_TEXT if hash_fact else schemas.TIME_INT_WEEKDAY
    return [
        loads.STAGING_EVENTS,
        loads.STAGING_SONGS,
        TableSpec("songplays", fact_schema, key=("songplay_id",)),
        TableSpec("users", schemas.USERS, bucket_by=("user_id",), buckets=buckets, sort_by=("user_id",),
                  key=("user_id",), not_null=tuple(schemas.NOT_NULL_COLUMNS["users"])),
        TableSpec("songs", schemas.SONGS, key=("song_id",), not_null=tuple(schemas.NOT_NULL_COLUMNS["songs"])),
        TableSpec("artists", schemas.ARTISTS, key=("artist_id",), not_null=tuple(schemas.NOT_NULL_COLUMNS["artists"])),
        TableSpec("time", time_schema, key=("start_time",), not_null=tuple(schemas.NOT_NULL_COLUMNS["time"])),
    ]


def row_counts(wh: Warehouse, names: list[str], labels: list[str] | None = None) -> DataFrame:
    """One row per table: its name and row count, counted by Spark over the stored table."""
    labels = labels or names
    parts = [
        wh.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(lbl).alias("table_name"), "row_count")
        for n, lbl in zip(names, labels)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Data lake ---------------------------------------------------------------------


def star_schema_batch_load(
    wh: Warehouse, log_feed: DataFrame, song_feed: DataFrame, songplays: TableSpec = LAKE_SONGPLAYS
) -> DataFrame:
    """Write songs, artists, users, time and songplays as Parquet, replacing earlier output."""
    songs = wh.overwrite_counted(LAKE_SONGS, dims.songs_distinct(song_feed))
    wh.overwrite(LAKE_ARTISTS, dims.artists_distinct(song_feed))
    wh.overwrite(LAKE_USERS, dims.users_distinct(log_feed))
    wh.overwrite(LAKE_TIME, dims.time_dim(log_feed, "ms", "abbr"))
    extra = [c for c in songplays.columns if c not in LAKE_SONGPLAYS.columns]
    wh.overwrite(songplays, facts.songplays_exact_match(log_feed, song_feed, extra))
    count = songs.agg(F.lit("songs").alias("table_name"), F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"))
    return count.unionByName(row_counts(wh, ["artists", "users", "time", "songplays"]))


# Songplays of raw files also tell the file they come from.
LAKE_SONGPLAYS_BY_FILE = replace(LAKE_SONGPLAYS, schema=T.StructType([*schemas.SONGPLAYS_PARTITIONED.fields, schemas.LOG_FEED["src_file"]]))
RAW_LOG = TableSpec("raw_log", schemas.LOG_FEED)
RAW_SONGS = TableSpec("raw_songs", schemas.SONG_FEED)
REJECTED_LINES = TableSpec("rejected_lines", schemas.RAW_LINES)


def star_schema_from_files(wh: Warehouse, root: str) -> DataFrame:
    """Write the star schema from the JSON files below ``root``; return the songplays with their files.

    Log files lie at any depth below log_json, song files below song_data. Files
    are parsed once into typed tables, log lines that are not JSON objects set
    aside with their file and line.
    """
    lines = read_lines(wh.spark, f"{root}/log_json").withColumn("src_file", F.concat(F.lit("log_json/"), "src_file"))
    wh.overwrite(REJECTED_LINES, rejected_log_lines(lines))
    log = wh.overwrite(RAW_LOG, parse_log_lines(lines))
    songs = wh.overwrite(RAW_SONGS, read_song_json(wh.spark, f"{root}/song_data"))
    star_schema_batch_load(wh, log, songs, LAKE_SONGPLAYS_BY_FILE)
    return wh.read("songplays")


# Warehouse ---------------------------------------------------------------------


def warehouse_songplays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Fact from staged plays: whole-second times, exact fan-out match, dense ids in any order."""
    play_rows = plays(staged_events)
    matched = match_fanout(play_rows, staged_songs)
    fact = matched.select(
        epoch_ms_to_ts("ts", "s").alias("start_time"),
        "user_id",
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )
    return dense_id(fact, "songplay_id")


def warehouse_batch_load(wh: Warehouse, log_feed: DataFrame, song_feed: DataFrame, buckets: int) -> DataFrame:
    """Reset every table, stage both feeds, then insert the star schema."""
    specs = warehouse_specs(buckets)
    wh.reset(specs)
    staged_e = loads.load_staging_events(wh, log_feed)
    staged_s = loads.load_staging_songs(wh, song_feed)
    wh.append("songplays", warehouse_songplays(staged_e, staged_s))
    wh.append("users", dims.users_distinct(staged_e))
    wh.append("songs", dims.songs_distinct(staged_s))
    wh.append("artists", dims.artists_distinct(staged_s))
    wh.append("time", dims.time_dim(staged_e, "s", "sunday0", known_users_only=True))
    return row_counts(wh, ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"])


# Hourly cycle ------------------------------------------------------------------


def hourly_checks() -> list[Check]:
    """Default checks of the scheduled cycle: no null keys in users, songs and time."""
    return [
        Check("users_null_id", "users", F.count_if(F.col("user_id").isNull()), 0),
        Check("songs_null_id", "songs", F.count_if(F.col("song_id").isNull()), 0),
        Check("time_null_start", "time", F.count_if(F.col("start_time").isNull()), 0),
    ]


def hourly_tables(log_feed: DataFrame, song_feed: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    """The dimensions a cycle loads: distinct tuples with null keys kept, time from the whole fact."""
    return {
        "users": dims.users_distinct(log_feed, keep_null_ids=True),
        "songs": dims.songs_distinct(song_feed, keep_null_ids=True),
        "artists": dims.artists_distinct(song_feed, keep_null_ids=True),
        "time": dims.time_dim_from_fact(fact),
    }


def hourly_cycle(
    wh: Warehouse, log_feed: DataFrame, song_feed: DataFrame, buckets: int, on_failure: str = "log"
) -> DataFrame:
    """One scheduled cycle on existing tables (created empty when absent); log_feed holds the run's own log files.

    Failed checks are reported after the tables were counted and undo no load; an
    error carries the counts as ``table_counts``.
    """
    for spec in warehouse_specs(buckets, hash_fact=True):
        if not wh.exists(spec.name):
            wh.create(spec)
        wh.specs[spec.name] = spec
    loads.load_staging_events(wh, log_feed)
    loads.load_staging_songs(wh, song_feed)
    fact = wh.append("songplays", facts.songplays_whole_second(log_feed, song_feed, apart=True))
    tables = hourly_tables(log_feed, song_feed, fact)
    for name in ("users", "songs", "artists", "time"):
        wh.overwrite(name, tables[name])
    counted = row_counts(wh, ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"])
    counts = counted.collect()
    stored = {n: wh.read(n) for n in ("users", "songs", "time")}
    try:
        report_failures(run_checks(wh.spark, stored, hourly_checks()), on_failure)
    except QualityCheckError as error:
        error.table_counts = counts
        raise
    return wh.spark.createDataFrame(counts, counted.schema)


RUN_COUNTS = TableSpec("run_counts", schemas.RUN_COUNTS)


def monthly_backfill(wh: Warehouse, log_feed: DataFrame, song_feed: DataFrame, buckets: int) -> DataFrame:
    """One cycle per delivery month, oldest first, each staging only the log files of its month.

    Returns the rows that each table had right after each run. Null keys are
    logged for their run and stop no later one.
    """
    for folder in month_folders(log_feed):
        counts = hourly_cycle(wh, delivered_under(log_feed, folder), song_feed, buckets)
        month = "-".join(folder.split("/")[1:3])
        wh.append(RUN_COUNTS, counts.select(F.lit(month).alias("run_month"), "table_name", "row_count").coalesce(1))
    return wh.read(RUN_COUNTS.name)


# Relational job ----------------------------------------------------------------


def file_by_file_load(wh: Warehouse, log_feed: DataFrame, song_feed: DataFrame) -> DataFrame:
    """First-wins songs and artists, then time, users (latest level) and one-match songplays."""
    specs = [
        TableSpec("songs", schemas.SONGS, key=("song_id",)),
        TableSpec("artists", schemas.ARTISTS, key=("artist_id",)),
        TableSpec("time", schemas.TIME_INT_WEEKDAY, key=("start_time",)),
        TableSpec("users", schemas.USERS, key=("user_id",)),
        TableSpec("songplays", schemas.SONGPLAYS_LONG_ID, key=("songplay_id",)),
    ]
    wh.reset(specs)
    wh.overwrite("songs", dims.songs_first(song_feed))
    wh.overwrite("artists", dims.artists_first(song_feed))
    wh.overwrite("time", dims.time_dim(log_feed, "ms", "monday0"))
    wh.overwrite("users", dims.users_latest_level(log_feed))
    wh.overwrite("songplays", facts.songplays_dim_lookup(log_feed, song_feed))
    return row_counts(wh, ["songs", "artists", "time", "users", "songplays"])


# Query-shaped job --------------------------------------------------------------


def event_lookup_tables(
    wh: Warehouse, event_csv_lines: DataFrame, curated_path: str, buckets: int, drop_after: bool = False
) -> DataFrame:
    """Curate the CSV events, then build and fill the three lookup tables."""
    parsed = loads.parse_event_csv(event_csv_lines)
    curated_src = loads.curated_rows(parsed, keep_source=True)
    curated_csv = loads.write_curated_csv(curated_src, curated_path)
    specs = lookups.lookup_specs(buckets)
    wh.overwrite(specs["session_item"], lookups.session_item_rows(curated_src))
    wh.overwrite(specs["user_session_playlist"], lookups.user_session_playlist_rows(curated_src))
    wh.overwrite(specs["song_listeners"], lookups.song_listeners_rows(curated_src))
    counts = curated_csv.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("curated_events").alias("table_name"), "row_count"
    ).unionByName(row_counts(wh, ["session_item", "user_session_playlist", "song_listeners"]))
    if drop_after:
        # Four counts, computed before the tables go away.
        counts = wh.spark.createDataFrame(counts.collect(), "table_name string, row_count bigint")
        for name in specs:
            wh.drop(name)
    return counts
