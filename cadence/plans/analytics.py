"""Listening analytics over the log: popularity, traffic, users and sessions.

Aggregations are written so that hot keys stay cheap: counts are combined
partially inside each task before the shuffle, and the song match of the
popularity reports runs on plays already counted per (song, artist, length),
so the join moves one row per distinct key instead of one per play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.time import epoch_ms_to_ts, floor_div, utc_date, utc_hour, WEEKDAY_NAMES_FROM_MONDAY
from cadence.operators.matching import matched_keys, song_keys
from cadence.operators.timeline import with_next_start
from cadence.plans.dims import artists_first, songs_first
from cadence.plans.facts import song_candidates
from cadence.plans.plays import known_user_plays, plays

PLAY_KEY = ["song", "artist", "length"]


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows in ``order`` with their 1-based rank (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def _lookup_counts(counted: DataFrame, song_feed: DataFrame) -> DataFrame:
    """Per-key play counts joined to the one-match song lookup (inner: matched only)."""
    keys = song_keys(song_candidates(song_feed))
    cond = (
        (counted["song"] == keys["_m_title"])
        & (counted["artist"] == keys["_m_artist"])
        & (counted["length"] == keys["_m_duration"])
    )
    return counted.join(keys, cond, "inner")


def top_songs(log: DataFrame, song_feed: DataFrame, k: int = 10) -> DataFrame:
    """The k songs with most matched plays, ties by song id."""
    counted = known_user_plays(log).groupBy(*PLAY_KEY).agg(F.count(F.lit(1)).alias("_n"))
    per_song = _lookup_counts(counted, song_feed).groupBy("song_id").agg(F.sum("_n").alias("plays"))
    titled = per_song.join(songs_first(song_feed).select("song_id", "title"), "song_id", "left")
    ranked = _ranked(titled.select("song_id", "title", "plays"), [F.desc("plays"), F.asc("song_id")], k)
    return ranked.select("rank", "song_id", "title", F.col("plays").cast("long").alias("plays"))


def top_artists(log: DataFrame, song_feed: DataFrame, k: int = 10) -> DataFrame:
    """The k artists with most matched plays and their distinct listeners, ties by artist id."""
    counted = known_user_plays(log).groupBy(*PLAY_KEY, "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_artist = _lookup_counts(counted, song_feed).groupBy("artist_id").agg(
        F.sum("_n").alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
    named = per_artist.join(artists_first(song_feed).select("artist_id", "name"), "artist_id", "left")
    ranked = _ranked(
        named.select("artist_id", "name", "plays", "listeners"), [F.desc("plays"), F.asc("artist_id")], k
    )
    return ranked.select(
        "rank", "artist_id", "name", F.col("plays").cast("long").alias("plays"),
        F.col("listeners").cast("long").alias("listeners"),
    )


def _fill_calendar(counts: DataFrame, key: str, values: list[int]) -> DataFrame:
    """Left-join counts onto a fixed calendar axis (hours or weekdays), 0 where absent."""
    spark = counts.sparkSession
    axis = spark.createDataFrame([(v,) for v in values], f"{key} int")
    return axis.join(counts, key, "left").fillna(0, subset=["plays"])


def traffic_by_hour(log: DataFrame) -> DataFrame:
    """Plays per UTC hour of day, all 24 hours, with each hour's share of all plays."""
    counts = plays(log).groupBy(utc_hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("plays"))
    full = _fill_calendar(counts, "hour", list(range(24)))
    total = F.sum("plays").over(Window.partitionBy(F.lit(0)))
    share = F.when(total > 0, F.col("plays") / total).otherwise(F.lit(0.0))
    return full.select("hour", F.col("plays").cast("long").alias("plays"), share.cast("double").alias("share"))


def plays_by_level(log: DataFrame) -> DataFrame:
    """Plays and distinct listeners per subscription level."""
    return plays(log).groupBy("level").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("users")
    )


def plays_by_weekday(log: DataFrame) -> DataFrame:
    """Plays per UTC weekday, Monday = 0, all seven days."""
    wd = F.weekday(utc_date("ts")).cast("int")
    counts = plays(log).groupBy(wd.alias("weekday")).agg(F.count(F.lit(1)).alias("plays"))
    full = _fill_calendar(counts, "weekday", list(range(7)))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES_FROM_MONDAY])
    return full.select(
        "weekday", F.element_at(names, F.col("weekday") + 1).alias("weekday_name"),
        F.col("plays").cast("long").alias("plays"),
    )


def daily_active_users(log: DataFrame) -> DataFrame:
    """Distinct listeners and plays per UTC day with at least one play."""
    return plays(log).groupBy(utc_date("ts").alias("play_date")).agg(
        F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("plays")
    )


def weekly_listener_retention(log: DataFrame) -> DataFrame:
    """How many of the listeners who began in one week play again in each later week.

    Weeks run from Monday to Sunday in UTC. A user's first week is their cohort;
    cohort weeks in which nobody of the cohort plays have no row.
    """
    weeks = known_user_plays(log).select("user_id", F.trunc(utc_date("ts"), "week").alias("week")).distinct()
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = weeks.join(first, "user_id").groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("listeners"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_later", "cohort_users", "listeners", (F.col("listeners") / F.col("cohort_users")).alias("retention")
    )


def approx_daily_listeners(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct listeners per UTC day from mergeable HLL sketches.

    A sketch with 2**14 buckets has a relative standard error under 1%, and
    below a few thousand distinct users it still holds the hashed ids
    themselves, so small days come out exact. Sketches merge across tasks, so
    the aggregate never gathers the users of a day in one place. A day whose
    plays all lack a user has an estimate of 0.
    """
    sketches = plays(log).groupBy(utc_date("ts").alias("play_date")).agg(
        F.hll_sketch_agg("user_id", lg_config_k).alias("_sk")
    )
    return sketches.select("play_date", F.coalesce(F.hll_sketch_estimate("_sk"), F.lit(0)).cast("long").alias("users_estimate"))


def user_listening_profile(log: DataFrame) -> DataFrame:
    """Per user: plays, distinct (song, artist) pairs and artists, listening time and active span.

    A missing song or artist makes a pair of its own; missing lengths add nothing.
    """
    # Counted by song first, so that distinct counts work on songs instead of plays.
    heard = known_user_plays(log).groupBy("user_id", "song", "artist").agg(
        F.count(F.lit(1)).alias("_plays"), F.sum("length").alias("_seconds"), F.min("ts").alias("_first"), F.max("ts").alias("_last")
    )
    return heard.groupBy("user_id").agg(
        F.sum("_plays").alias("plays"),
        F.count(F.lit(1)).alias("songs"),
        F.countDistinct("artist").alias("artists"),
        F.coalesce(F.sum("_seconds"), F.lit(0.0)).alias("listen_seconds"),
        epoch_ms_to_ts(F.min("_first")).alias("first_play"),
        epoch_ms_to_ts(F.max("_last")).alias("last_play"),
    )


def session_summary(log: DataFrame) -> DataFrame:
    """Per (user, session): events of any page, plays, start, end and listening time."""
    from cadence.functions.casts import user_id_int
    from cadence.plans.plays import PLAY_PAGE

    rows = log.withColumn("user_id", user_id_int("userId")).where(F.col("user_id").isNotNull())
    is_play = F.col("page") == F.lit(PLAY_PAGE)
    return rows.groupBy("user_id", F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play).alias("plays"),
        epoch_ms_to_ts(F.min("ts")).alias("session_start"),
        epoch_ms_to_ts(F.max("ts")).alias("session_end"),
        F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
    )


def approx_session_length_quantiles(
    log: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Quantiles of listening time per session from a mergeable quantile sketch.

    Each result is one of the session values; its rank is within 1/accuracy
    of the requested rank.
    """
    sessions = session_summary(log)
    est = sessions.agg(F.percentile_approx("listen_seconds", list(quantiles), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("_q").alias("seconds"))
    return est.select(F.inline(pairs)).select(
        F.col("quantile").cast("double"), F.col("seconds").cast("double")
    )


def song_match_rate(log: DataFrame, song_feed: DataFrame) -> DataFrame:
    """Per UTC day: plays, plays whose song is in the song feed, and their ratio."""
    counted = plays(log).groupBy(utc_date("ts").alias("play_date"), *PLAY_KEY).agg(
        F.count(F.lit(1)).alias("_n")
    )
    keys = matched_keys(song_feed).withColumn("_hit", F.lit(True))
    cond = (
        (counted["song"] == keys["_m_title"])
        & (counted["artist"] == keys["_m_artist"])
        & (counted["length"] == keys["_m_duration"])
    )
    flagged = counted.join(keys, cond, "left")
    daily = flagged.groupBy("play_date").agg(
        F.sum("_n").alias("plays"), F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).alias("matched")
    )
    return daily.select(
        "play_date",
        F.col("plays").cast("long"),
        F.col("matched").cast("long"),
        (F.col("matched") / F.col("plays")).cast("double").alias("match_rate"),
    )


def unmatched_songs_top(log: DataFrame, song_feed: DataFrame, k: int = 20) -> DataFrame:
    """The k most played (song, artist) pairs whose plays find no song record."""
    counted = plays(log).groupBy(*PLAY_KEY).agg(F.count(F.lit(1)).alias("_n"))
    keys = matched_keys(song_feed)
    cond = (
        (counted["song"] == keys["_m_title"])
        & (counted["artist"] == keys["_m_artist"])
        & (counted["length"] == keys["_m_duration"])
    )
    missing = counted.join(keys, cond, "left_anti")
    pairs = missing.groupBy("song", "artist").agg(F.sum("_n").cast("long").alias("plays"))
    return _ranked(pairs, [F.desc("plays"), F.asc("song"), F.asc("artist")], k)


def user_level_history(log: DataFrame, chunk_ms: int = 60_000) -> DataFrame:
    """Each user's level as intervals: runs of consecutive events with the same level.

    Runs are found without a window over a user's whole history, which would
    put the most active user (a large share of the log) in one task. The
    timeline of each user is cut into chunks of ``chunk_ms``; runs are found
    inside each chunk, and a small per-chunk summary (first level, last level,
    row count) stitches runs across chunk borders and gives every row its
    position in the user's timeline. Interval lengths and ends then follow
    from the positions of consecutive run starts.
    """
    from cadence.functions.casts import user_id_int

    order = [F.col("ts"), F.col("src_file"), F.col("src_line")]
    rows = (
        log.withColumn("user_id", user_id_int("userId"))
        .where(F.col("user_id").isNotNull())
        .select("user_id", "level", "ts", "src_file", "src_line", floor_div("ts", chunk_ms).alias("_chunk"))
    )
    in_chunk = Window.partitionBy("user_id", "_chunk").orderBy(*order)
    local = rows.select(
        "*",
        F.row_number().over(in_chunk).alias("_pos"),
        F.lag("level").over(in_chunk).alias("_prev"),
    )
    o = F.struct(*order)
    chunks = rows.groupBy("user_id", "_chunk").agg(
        F.min_by("level", o).alias("_first_level"),
        F.max_by("level", o).alias("_last_level"),
        F.count(F.lit(1)).alias("_rows"),
    )
    per_user = Window.partitionBy("user_id").orderBy("_chunk")
    chunks = chunks.select(
        "user_id",
        "_chunk",
        F.lag("_last_level").over(per_user).alias("_prev_chunk_level"),
        F.coalesce(
            F.sum("_rows").over(per_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy("user_id")).alias("_user_rows"),
    )
    prev = F.when(F.col("_pos") == 1, F.col("_prev_chunk_level")).otherwise(F.col("_prev"))
    starts = (
        local.join(chunks, ["user_id", "_chunk"])
        .where((F.col("_offset") + F.col("_pos") == 1) | ~prev.eqNullSafe(F.col("level")))
        .select("user_id", "_chunk", "level", "ts", (F.col("_offset") + F.col("_pos")).alias("_gpos"), "_user_rows")
    )
    linked = with_next_start(starts, "user_id", "_chunk", "_gpos", ["ts"])
    return linked.select(
        "user_id",
        "level",
        epoch_ms_to_ts("ts").alias("valid_from"),
        epoch_ms_to_ts(F.col("_next_ts")).alias("valid_to"),
        (F.coalesce(F.col("_next__gpos"), F.col("_user_rows") + 1) - F.col("_gpos")).cast("long").alias("events"),
    )


def normalised_match_gain(log: DataFrame, song_feed: DataFrame, tolerance_seconds: float = 0.5) -> DataFrame:
    """Per UTC day: plays, plays matched exactly, and plays matched after normalising.

    The normalised match folds the spelling variants of artist names (case, a
    featured-artist credit, "X, The", "&" for "and"), the case of titles, and
    accepts a length within ``tolerance_seconds`` of the song's duration. The
    difference between the two counts is what the exact join of the star
    schema loses to dirty client data.
    """
    from cadence.functions.text import normalised_artist, normalised_title

    counted = plays(log).groupBy(utc_date("ts").alias("play_date"), *PLAY_KEY).agg(F.count(F.lit(1)).alias("_n"))
    exact = matched_keys(song_feed).withColumn("_exact", F.lit(True))
    cond = (
        (counted["song"] == exact["_m_title"])
        & (counted["artist"] == exact["_m_artist"])
        & (counted["length"] == exact["_m_duration"])
    )
    flagged = counted.join(exact, cond, "left").select("play_date", *PLAY_KEY, "_n", "_exact")
    keys = flagged.select(*PLAY_KEY).distinct().select(
        *PLAY_KEY, normalised_title(F.col("song")).alias("_nt"), normalised_artist(F.col("artist")).alias("_na")
    )
    songs = (
        song_feed.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull())
        .select(
            normalised_title(F.col("title")).alias("_st"),
            normalised_artist(F.col("artist_name")).alias("_sa"),
            F.col("duration").alias("_sd"),
        )
        .distinct()
    )
    near = keys.join(
        songs,
        (keys["_nt"] == songs["_st"]) & (keys["_na"] == songs["_sa"])
        & (F.abs(keys["length"] - songs["_sd"]) < F.lit(tolerance_seconds)),
    ).select(*PLAY_KEY).distinct().withColumn("_near", F.lit(True))
    both = flagged.join(near, [flagged[c].eqNullSafe(near[c]) for c in PLAY_KEY], "left").select(
        "play_date", "_n", "_exact", "_near"
    )
    daily = both.groupBy("play_date").agg(
        F.sum("_n").alias("plays"),
        F.coalesce(F.sum(F.when(F.col("_exact"), F.col("_n"))), F.lit(0)).alias("exact_matched"),
        F.coalesce(F.sum(F.when(F.col("_exact") | F.col("_near"), F.col("_n"))), F.lit(0)).alias("normalised_matched"),
    )
    return daily.select(
        "play_date",
        F.col("plays").cast("long"),
        F.col("exact_matched").cast("long"),
        F.col("normalised_matched").cast("long"),
        ((F.col("normalised_matched") - F.col("exact_matched")) / F.col("plays")).cast("double").alias("gain"),
    )


def gap_sessions(log: DataFrame, gap_ms: int = 30 * 60 * 1000, chunk_ms: int = 3_600_000) -> DataFrame:
    """Listening sessions cut by inactivity: a new session starts after ``gap_ms`` without events.

    Works on all events of users with an id, in log order, whatever session
    number the client sent. Like ``user_level_history`` it never orders a
    user's whole history in one task: gaps are found inside (user, chunk)
    groups, a per-chunk summary (last event time, row and play counts)
    carries the previous event across chunk borders, and session sizes come
    from the positions of consecutive session starts.
    """
    from cadence.functions.casts import user_id_int
    from cadence.plans.plays import PLAY_PAGE

    order = [F.col("ts"), F.col("src_file"), F.col("src_line")]
    rows = (
        log.withColumn("user_id", user_id_int("userId"))
        .where(F.col("user_id").isNotNull())
        .select(
            "user_id", "ts", "src_file", "src_line",
            (F.col("page") == F.lit(PLAY_PAGE)).cast("long").alias("_play"),
            floor_div("ts", chunk_ms).alias("_chunk"),
        )
    )
    in_chunk = Window.partitionBy("user_id", "_chunk").orderBy(*order)
    local = rows.select(
        "*",
        F.row_number().over(in_chunk).alias("_pos"),
        F.lag("ts").over(in_chunk).alias("_prev_ts"),
        F.sum("_play").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_plays_before"),
    )
    chunks = rows.groupBy("user_id", "_chunk").agg(
        F.max("ts").alias("_last_ts"), F.count(F.lit(1)).alias("_rows"), F.sum("_play").alias("_plays")
    )
    per_user = Window.partitionBy("user_id").orderBy("_chunk")
    before = per_user.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("user_id")
    chunks = chunks.select(
        "user_id",
        "_chunk",
        F.lag("_last_ts").over(per_user).alias("_prev_chunk_ts"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_off"),
        F.coalesce(F.sum("_plays").over(before), F.lit(0)).alias("_play_off"),
        F.sum("_rows").over(whole).alias("_user_rows"),
        F.sum("_plays").over(whole).alias("_user_plays"),
        F.max("_last_ts").over(whole).alias("_user_last_ts"),
    )
    prev = F.when(F.col("_pos") == 1, F.col("_prev_chunk_ts")).otherwise(F.col("_prev_ts"))
    starts = (
        local.join(chunks, ["user_id", "_chunk"])
        .withColumn("_prev", prev)
        .where(F.col("_prev").isNull() | ((F.col("ts") - F.col("_prev")) > F.lit(gap_ms)))
        .select(
            "user_id", "_chunk", "ts", "_prev", "_user_rows", "_user_plays", "_user_last_ts",
            (F.col("_row_off") + F.col("_pos")).alias("_gpos"),
            (F.col("_play_off") + F.coalesce(F.col("_plays_before"), F.lit(0))).alias("_gplays"),
        )
    )
    linked = with_next_start(starts, "user_id", "_chunk", "_gpos", ["_prev", "_gplays"])
    last = F.col("_next__gpos").isNull()
    return linked.select(
        "user_id",
        epoch_ms_to_ts("ts").alias("session_start"),
        epoch_ms_to_ts(F.when(last, F.col("_user_last_ts")).otherwise(F.col("_next__prev"))).alias("session_end"),
        (F.coalesce(F.col("_next__gpos"), F.col("_user_rows") + 1) - F.col("_gpos")).cast("long").alias("events"),
        (F.when(last, F.col("_user_plays")).otherwise(F.col("_next__gplays")) - F.col("_gplays")).cast("long").alias("plays"),
    )
