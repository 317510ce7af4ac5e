"""Runnable jobs and reports: each takes a Spark session and the folder holding the feed tables.

Every function reads the feed tables below ``base_dir`` (``<name>.parquet``),
runs one job or report on Spark and returns its result as a DataFrame. Jobs
that write tables do so below a fresh folder inside the session's shared
checkpoint folder, so runs never interfere.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.operators import quality
from cadence.operators.warehouse import TableSpec, Warehouse, open_warehouse
from cadence.plans import (
    analytics,
    churn,
    dims,
    facts,
    feed_review,
    jobs,
    key_search,
    late_arrivals,
    loads,
    lookups,
    merges,
    misspelt,
    recommend,
    rolling,
    upkeep,
    user_versions,
)
from cadence.session import prepare, run_dir
from cadence.sources import files, tables


def _feeds(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [tables.read_feed(spark, base_dir, n) for n in names]


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return open_warehouse(spark, run_dir(spark, name))


def _buckets(spark: SparkSession) -> int:
    """Buckets of a table: as many as the session has shuffle partitions; set those by the data's size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Popularity and traffic --------------------------------------------------------


def top_songs(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return analytics.top_songs(log, songs, k)


def top_artists(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return analytics.top_artists(log, songs, k)


def traffic_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return analytics.traffic_by_hour(log)


def plays_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return analytics.plays_by_level(log)


def plays_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return analytics.plays_by_weekday(log)


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return analytics.daily_active_users(log)


def weekly_listener_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return analytics.weekly_listener_retention(log)


def approx_daily_listeners(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return analytics.approx_daily_listeners(log)


def user_listening_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return analytics.user_listening_profile(log)


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return analytics.session_summary(log)


def approx_session_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return analytics.approx_session_length_quantiles(log)


def user_level_history(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return analytics.user_level_history(log)


def song_match_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return analytics.song_match_rate(log, songs)


def unmatched_songs_top(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return analytics.unmatched_songs_top(log, songs, k)


# Dimensions --------------------------------------------------------------------


def songs_dim_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    (songs,) = _feeds(spark, base_dir, "song_feed")
    wh = _warehouse(spark, "songs_dim")
    return wh.overwrite(jobs.LAKE_SONGS, dims.songs_distinct(songs))


def songs_dim_first_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    (songs,) = _feeds(spark, base_dir, "song_feed")
    return dims.songs_first(songs)


def artists_dim_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    (songs,) = _feeds(spark, base_dir, "song_feed")
    return _warehouse(spark, "artists_dim").overwrite(jobs.LAKE_ARTISTS, dims.artists_distinct(songs))


def artists_dim_first_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    (songs,) = _feeds(spark, base_dir, "song_feed")
    return dims.artists_first(songs)


def users_dim_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return _warehouse(spark, "users_dim").overwrite(jobs.LAKE_USERS, dims.users_distinct(log))


def users_dim_distinct_nulls_kept(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return dims.users_distinct(log, keep_null_ids=True)


def users_dim_latest_level(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return dims.users_latest_level(log)


def time_dim_ms(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return _warehouse(spark, "time_dim").overwrite(jobs.LAKE_TIME, dims.time_dim(log, "ms", "abbr"))


def time_dim_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return dims.time_dim(log, "s", "sunday0", known_users_only=True)


def time_dim_monday_first(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return dims.time_dim(log, "ms", "monday0")


def time_dim_from_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    wh = _warehouse(spark, "time_from_fact")
    fact = wh.overwrite(TableSpec("songplays", schemas.SONGPLAYS_HASH_ID), facts.songplays_whole_second(log, songs))
    return dims.time_dim_from_fact(fact)


# Facts -------------------------------------------------------------------------


def songplays_exact_match(spark: SparkSession, base_dir: str) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return _warehouse(spark, "songplays").overwrite(jobs.LAKE_SONGPLAYS, facts.songplays_exact_match(log, songs))


def songplays_ids_before_join(spark: SparkSession, base_dir: str) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return _warehouse(spark, "songplays").overwrite(jobs.LAKE_SONGPLAYS, facts.songplays_ids_before_join(log, songs))


def songplays_whole_second(spark: SparkSession, base_dir: str) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return facts.songplays_whole_second(log, songs)


def songplays_dim_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return facts.songplays_dim_lookup(log, songs)


# End-to-end jobs ---------------------------------------------------------------


def star_schema_batch_load(spark: SparkSession, base_dir: str) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return jobs.star_schema_batch_load(_warehouse(spark, "lake"), log, songs)


def warehouse_batch_load(spark: SparkSession, base_dir: str) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return jobs.warehouse_batch_load(_warehouse(spark, "warehouse"), log, songs, _buckets(spark))


def hourly_dag_run(spark: SparkSession, base_dir: str, on_failure: str = "log") -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return jobs.hourly_cycle(_warehouse(spark, "hourly"), log, songs, _buckets(spark), on_failure)


def monthly_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return jobs.monthly_backfill(_warehouse(spark, "backfill"), log, songs, _buckets(spark))


def file_by_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return jobs.file_by_file_load(_warehouse(spark, "relational"), log, songs)


def event_lookup_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = _feeds(spark, base_dir, "event_csv_lines")
    root = run_dir(spark, "lookups")
    wh = open_warehouse(spark, root + "/tables")
    return jobs.event_lookup_tables(wh, lines, root + "/curated_events", _buckets(spark))


# Raw-line loads ----------------------------------------------------------------


def log_json_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = _feeds(spark, base_dir, "log_lines")
    return loads.parse_log_json(lines, run_dir(spark, "quarantine") + "/log_lines")


def log_jsonpath_load(spark: SparkSession, base_dir: str) -> DataFrame:
    from cadence.sources.json_lines import load_by_paths

    (lines,) = _feeds(spark, base_dir, "log_lines")
    return load_by_paths(lines)


def event_csv_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = _feeds(spark, base_dir, "event_csv_lines")
    return loads.parse_event_csv(lines, run_dir(spark, "quarantine") + "/event_csv_lines")


def curated_event_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = _feeds(spark, base_dir, "event_csv_lines")
    curated = loads.curated_rows(loads.parse_event_csv(lines))
    return loads.write_curated_csv(curated, run_dir(spark, "curated") + "/event_datafile")


def raw_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    log_lines, csv_lines = _feeds(spark, base_dir, "log_lines", "event_csv_lines")
    rejects = loads.rejected_lines(log_lines, csv_lines)
    return loads.write_quarantine(rejects, run_dir(spark, "quarantine") + "/raw_lines")


def song_feed_first_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    (songs,) = _feeds(spark, base_dir, "song_feed")
    return files.first_per_file(songs)


def staging_events_load(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return loads.load_staging_events(_warehouse(spark, "staging"), log)


def staging_songs_load(spark: SparkSession, base_dir: str) -> DataFrame:
    (songs,) = _feeds(spark, base_dir, "song_feed")
    return loads.load_staging_songs(_warehouse(spark, "staging"), songs)


def monthly_log_slice(spark: SparkSession, base_dir: str, year: int = 2024, month: int = 3) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return files.monthly_log_slice(log, year, month)


def log_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return files.log_load_audit(log)


def event_csv_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = _feeds(spark, base_dir, "event_csv_lines")
    curated = loads.curated_rows(loads.parse_event_csv(lines))
    audit = lines.agg(
        F.countDistinct("src_file").alias("files"), F.count_if(F.col("src_line") != 1).alias("lines")
    )
    kept = curated.agg(F.count(F.lit(1)).alias("curated_rows"))
    # Both sides are single aggregate rows.
    return audit.withColumn("_one", F.lit(1)).join(kept.withColumn("_one", F.lit(1)), "_one").drop("_one")


def first_file_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return files.first_file_preview(log, n)


# Merges and load modes ---------------------------------------------------------


def users_upsert_into_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    roster, log = _feeds(spark, base_dir, "user_roster", "log_feed")
    wh = _warehouse(spark, "users_upsert")
    wh.overwrite(merges.STORED_USERS, merges.roster_users(roster))
    return merges.merge_user_batch(wh, log).select(*dims.USER_COLUMNS)


def users_merge_late_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The roster after merging the log into it one delivery month at a time, newest month first."""
    roster, log = _feeds(spark, base_dir, "user_roster", "log_feed")
    wh = _warehouse(spark, "users_late")
    wh.overwrite(merges.STORED_USERS, merges.roster_users(roster, dated=True))
    for folder in reversed(files.month_folders(log)):
        merges.merge_user_batch(wh, files.delivered_under(log, folder))
    return wh.read("users").select(*dims.USER_COLUMNS, "level_since")


def song_rematch_after_late_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays stored while only the known songs had arrived, after the rest of the song feed came in."""
    log, songs, known = _feeds(spark, base_dir, "log_feed", "song_feed", "known_songs")
    wh = _warehouse(spark, "song_rematch")
    known = known.select("song_id")
    late_arrivals.store_plays(wh, log, songs.join(known, "song_id", "left_semi"))
    fact = late_arrivals.rematch_songs(wh, songs.join(known, "song_id", "left_anti"))
    return fact.drop("song", "artist", "length")


def songplays_once_per_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays by event id, loaded one delivery month after the other."""
    log, songs = _feeds(spark, base_dir, "stamped_log", "song_feed")
    wh = _warehouse(spark, "events_once")
    for folder in files.month_folders(log):
        late_arrivals.append_deliveries(wh, files.delivered_under(log, folder), songs)
    return late_arrivals.plays_once(wh)


def songs_insert_ignore_into_known(spark: SparkSession, base_dir: str) -> DataFrame:
    known, songs = _feeds(spark, base_dir, "known_songs", "song_feed")
    wh = _warehouse(spark, "songs_insert")
    spec = TableSpec("songs", schemas.SONGS, key=("song_id",))
    wh.overwrite(spec, known)
    return wh.insert_ignore(spec, dims.songs_first(songs), ["song_id"])


LOADED_FILES = TableSpec("loaded_files", schemas.LOADED_FILES, key=("src_file",))
COMMITTED_LOADS = TableSpec("committed_loads", schemas.COMMITTED_LOADS, key=("load_id",))
LOADED_FACT = TableSpec("songplays", schemas.SONGPLAYS_BY_LOAD, partition_by=("load_id",))


def append_log_batch(wh: Warehouse, batch_log: DataFrame, song_feed: DataFrame) -> DataFrame:
    """Append the fact rows of the batch's files not loaded before, record those files, return the fact.

    A load writes its fact rows into a partition of its own, records its files
    and then commits by adding one row for itself. Fact rows and file records
    count only once their load is committed, so a load that stops part way is
    never seen and its files are loaded again by the next run, never twice.
    """
    commit_load(wh, stage_load(wh, batch_log, song_feed))
    return committed_fact(wh)


def _ensure_load_tables(wh: Warehouse) -> None:
    for spec in (LOADED_FILES, COMMITTED_LOADS, LOADED_FACT):
        if not wh.exists(spec.name):
            wh.create(spec)
        wh.specs[spec.name] = spec


def _committed(wh: Warehouse, table: str) -> DataFrame:
    return wh.read(table).join(wh.read("committed_loads").select("load_id"), "load_id", "left_semi")


def stage_load(wh: Warehouse, batch_log: DataFrame, song_feed: DataFrame) -> str:
    """Write the fact rows and file records of the batch's new files under a new load id; return the id."""
    _ensure_load_tables(wh)
    load_id = uuid.uuid4().hex
    # The new files are written to the shared folder, so both appends see the same
    # set even when a task is recomputed after the file records changed.
    files_path = f"{wh.root}/_loads/{load_id}"
    merges.new_files(batch_log, _committed(wh, "loaded_files")).write.mode("error").parquet(files_path)
    fresh = wh.spark.read.parquet(files_path)
    rows = merges.rows_of_files(batch_log, fresh)
    tag = F.lit(load_id).alias("load_id")
    wh.append(LOADED_FACT, facts.songplays_whole_second(rows, song_feed).select("*", tag))
    wh.append(LOADED_FILES, fresh.select("src_file", tag, F.current_timestamp().alias("loaded_at")))
    return load_id


def commit_load(wh: Warehouse, load_id: str) -> None:
    """Make a staged load count: one row, written as a single file."""
    marker = wh.spark.range(0, 1, 1, 1).select(F.lit(load_id).alias("load_id"), F.current_timestamp().alias("committed_at"))
    wh.append(COMMITTED_LOADS, marker)


def committed_fact(wh: Warehouse) -> DataFrame:
    """The fact rows of committed loads, without the load column."""
    return _committed(wh, "songplays").select(*[f.name for f in schemas.SONGPLAYS_HASH_ID.fields])


def fact_append_idempotent(spark: SparkSession, base_dir: str) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    wh = _warehouse(spark, "fact_append")
    append_log_batch(wh, log, songs)
    return append_log_batch(wh, log, songs)


def dimension_truncate_reload(spark: SparkSession, base_dir: str, truncate: bool = True) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    wh = _warehouse(spark, "truncate_reload")
    spec = TableSpec("users", schemas.USERS, key=("user_id",))
    users = dims.users_distinct(log, keep_null_ids=True)
    wh.load(spec, users, truncate)
    return wh.load(spec, users, truncate)


def partition_sizes(table: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows per written partition (reads only the partition columns)."""
    return table.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("rows"))


def songplays_partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    written = songplays_exact_match(spark, base_dir)
    return partition_sizes(written, ["year", "month"])


def songs_partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    (songs,) = _feeds(spark, base_dir, "song_feed")
    return _warehouse(spark, "songs_dim").overwrite_counted(jobs.LAKE_SONGS, dims.songs_distinct(songs))


def star_schema_reset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the warehouse, then drop and recreate every table empty; report layout and rows before and after."""
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    wh = _warehouse(spark, "reset")
    before = jobs.warehouse_batch_load(wh, log, songs, _buckets(spark)).withColumnRenamed("row_count", "rows_before")
    specs = jobs.warehouse_specs(_buckets(spark))
    before = spark.createDataFrame(before.collect(), "table_name string, rows_before bigint")
    wh.reset(specs)
    after = jobs.row_counts(wh, [s.name for s in specs]).withColumnRenamed("row_count", "rows_after")
    layout = spark.createDataFrame(
        [
            (s.name, schemas.ddl(s.schema), ",".join(s.key), ",".join(s.partition_by), ",".join(s.bucket_by),
             s.buckets, ",".join(s.sort_by))
            for s in specs
        ],
        "table_name string, columns string, primary_key string, partition_by string, bucket_by string, "
        "buckets int, sort_by string",
    )
    return layout.join(before, "table_name", "left").join(after, "table_name", "left")


# Lookup tables -----------------------------------------------------------------


def _curated_with_source(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = _feeds(spark, base_dir, "event_csv_lines")
    return loads.curated_rows(loads.parse_event_csv(lines), keep_source=True)


def _lookup_table(spark: SparkSession, base_dir: str, name: str, rows) -> DataFrame:
    spec = lookups.lookup_specs(_buckets(spark))[name]
    return _warehouse(spark, name).overwrite(spec, rows(_curated_with_source(spark, base_dir)))


def session_item_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lookup_table(spark, base_dir, "session_item", lookups.session_item_rows)


def session_item_lookup(
    spark: SparkSession, base_dir: str, session_id: int = lookups.DEFAULT_SESSION_ITEM[0],
    item_in_session: int = lookups.DEFAULT_SESSION_ITEM[1],
) -> DataFrame:
    return lookups.session_item_lookup(lookups.session_item_rows(_curated_with_source(spark, base_dir)), session_id, item_in_session)


def user_session_playlist_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lookup_table(spark, base_dir, "user_session_playlist", lookups.user_session_playlist_rows)


def user_session_playlist(
    spark: SparkSession, base_dir: str, user_id: int = lookups.DEFAULT_USER_SESSION[0],
    session_id: int = lookups.DEFAULT_USER_SESSION[1],
) -> DataFrame:
    return lookups.user_session_playlist(lookups.user_session_playlist_rows(_curated_with_source(spark, base_dir)), user_id, session_id)


def song_listeners_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lookup_table(spark, base_dir, "song_listeners", lookups.song_listeners_rows)


def song_listeners(spark: SparkSession, base_dir: str, song: str = lookups.DEFAULT_SONG_TITLE) -> DataFrame:
    return lookups.song_listeners(lookups.song_listeners_rows(_curated_with_source(spark, base_dir)), song)


# Data quality ------------------------------------------------------------------


def _hourly_dims(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return jobs.hourly_tables(log, songs, facts.songplays_whole_second(log, songs))


def null_key_check(spark: SparkSession, base_dir: str, on_failure: str = "log") -> DataFrame:
    t = _hourly_dims(spark, base_dir)
    results = (
        quality.null_counts(t["users"], "users", ["user_id"])
        .unionByName(quality.null_counts(t["songs"], "songs", ["song_id"]))
        .unionByName(quality.null_counts(t["time"], "time", ["start_time"]))
    )
    return quality.report_failures(results, on_failure, ("table_name", "column_name"))


def key_uniqueness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return (
        quality.key_duplicates(dims.users_distinct(log), "users", "user_id")
        .unionByName(quality.key_duplicates(dims.songs_distinct(songs), "songs", "song_id"))
        .unionByName(quality.key_duplicates(dims.artists_distinct(songs), "artists", "artist_id"))
        .unionByName(quality.key_duplicates(dims.time_dim(log, "ms", "abbr"), "time", "start_time"))
    )


def not_null_columns_check(spark: SparkSession, base_dir: str) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    built = {
        "users": dims.users_distinct(log),
        "songs": dims.songs_distinct(songs),
        "artists": dims.artists_distinct(songs),
        "time": dims.time_dim(log, "s", "sunday0", known_users_only=True),
    }
    out = None
    for name, cols in schemas.NOT_NULL_COLUMNS.items():
        part = quality.null_counts(built[name], name, cols)
        out = part if out is None else out.unionByName(part)
    return out


def max_length_check(spark: SparkSession, base_dir: str) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    staged = {"staging_events": log, "staging_songs": songs}
    out = None
    for name, limits in schemas.MAX_BYTES.items():
        part = quality.too_long(staged[name], name, limits)
        out = part if out is None else out.unionByName(part)
    return out


def quality_check_suite(spark: SparkSession, base_dir: str, on_failure: str = "log") -> DataFrame:
    t = _hourly_dims(spark, base_dir)
    results = quality.run_checks(spark, t, jobs.hourly_checks())
    return quality.report_failures(results, on_failure)


RECOMMENDATION_QUALITY = TableSpec(
    "recommendation_quality", schemas.struct(("users", schemas.L), ("found", schemas.L), ("found_at_random", schemas.D))
)


def artist_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten new artists for each listener; how well such lists did on the log's last two weeks is stored and logged."""
    (log,) = _feeds(spark, base_dir, "log_feed")
    measured = _warehouse(spark, "recommendations").overwrite(RECOMMENDATION_QUALITY, recommend.recommendation_quality(log))
    logging.getLogger(__name__).warning("recommendations on held-out days: %s", measured.first())
    return recommend.recommend_artists(log)


CHURN_QUALITY = TableSpec("churn_quality", schemas.struct(("away", schemas.L), ("back", schemas.L), ("pairs_right", schemas.D)))


def listener_churn_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listener's risk to stay away for two weeks; how well it told so on the log's last two weeks is stored and logged."""
    (log,) = _feeds(spark, base_dir, "log_feed")
    measured = _warehouse(spark, "churn").overwrite(CHURN_QUALITY, churn.churn_quality(log))
    logging.getLogger(__name__).warning("churn risk on held-out days: %s", measured.first())
    return churn.churn_risk(log)


def normalised_match_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return analytics.normalised_match_gain(log, songs)


def gap_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return analytics.gap_sessions(log)


# Upkeep of stored tables ----------------------------------------------------------


def erase_users(spark: SparkSession, base_dir: str, users: DataFrame | None = None) -> DataFrame:
    """Store the log, its plays and users, then erase ``users`` (user_id); by default those who cancelled."""
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    wh = _warehouse(spark, "erase_users")
    loads.load_staging_events(wh, log)
    wh.overwrite(jobs.LAKE_SONGPLAYS, facts.songplays_exact_match(log, songs))
    wh.overwrite(jobs.LAKE_USERS, dims.users_distinct(log))
    return upkeep.erase_users(wh, upkeep.cancelled_users(log) if users is None else users)


def lake_maintenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the warehouse month by month, then merge its small files and delete those of replaced versions."""
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    wh = _warehouse(spark, "maintenance")
    jobs.monthly_backfill(wh, log, songs, _buckets(spark))
    return upkeep.maintain(wh, [spec.name for spec in jobs.warehouse_specs(_buckets(spark))])


# Matching, histories and reviews ---------------------------------------------------


def songplays_misspelt_match(spark: SparkSession, base_dir: str) -> DataFrame:
    log, songs = _feeds(spark, base_dir, "log_feed", "song_feed")
    return misspelt.songplays_misspelt_match(log, songs)


def plays_with_user_version(spark: SparkSession, base_dir: str) -> DataFrame:
    log, stamped = _feeds(spark, base_dir, "log_feed", "stamped_log")
    return user_versions.plays_with_user_version(_warehouse(spark, "user_versions"), log, stamped)


def rolling_listeners(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return rolling.rolling_listeners(rolling.store_daily_listeners(_warehouse(spark, "rolling"), log))


def peak_listeners(spark: SparkSession, base_dir: str) -> DataFrame:
    (log,) = _feeds(spark, base_dir, "log_feed")
    return rolling.peak_listeners(log)


def known_songs_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    known, songs = _feeds(spark, base_dir, "known_songs", "song_feed")
    return feed_review.songs_reconciled(known, songs)


def log_field_history(spark: SparkSession, base_dir: str) -> DataFrame:
    (lines,) = _feeds(spark, base_dir, "log_lines")
    return feed_review.log_field_history(lines)


def table_key_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every smallest key of the feeds and of the tables stored before a load."""
    names = ("log_feed", "song_feed", "stamped_log", "known_songs", "user_roster")
    return key_search.table_keys(dict(zip(names, _feeds(spark, base_dir, *names))))
