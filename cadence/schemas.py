"""Declared schemas of the feeds, staging tables and star tables.

Every reader in the package applies one of these schemas instead of inferring
one, so a scan never runs an inference job and column types never drift
between loads.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 18 fields of an activity-log event, in staging order.
LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("artist", S),
    ("auth", S),
    ("firstName", S),
    ("gender", S),
    ("itemInSession", I),
    ("lastName", S),
    ("length", D),
    ("level", S),
    ("location", S),
    ("method", S),
    ("page", S),
    ("registration", D),
    ("sessionId", I),
    ("song", S),
    ("status", I),
    ("ts", L),
    ("userAgent", S),
    ("userId", S),
]

SRC_FIELDS: list[tuple[str, T.DataType]] = [("src_file", S), ("src_line", I)]

LOG_FEED = struct(*SRC_FIELDS, *LOG_FIELDS)
RAW_LINES = struct(*SRC_FIELDS, ("body", S))
# Log rows of clients that number their events, with the time each delivery came in.
STAMPED_LOG = struct(
    *SRC_FIELDS, ("event_id", L), ("received_at", TS),
    *[(n, L if n == "sessionId" else t) for n, t in LOG_FIELDS],
)
# Place of an event in log order.
LOG_POSITION = struct(("ts", L), ("src_file", S), ("src_line", I))

# The 10 fields of a song record, in staging order.
SONG_FIELDS: list[tuple[str, T.DataType]] = [
    ("num_songs", I),
    ("artist_id", S),
    ("artist_latitude", D),
    ("artist_longitude", D),
    ("artist_location", S),
    ("artist_name", S),
    ("song_id", S),
    ("title", S),
    ("duration", D),
    ("year", I),
]
SONG_FEED = struct(*SRC_FIELDS, *SONG_FIELDS)

# Column order of the event CSV files (every file starts with this header).
CSV_FIELDS: list[tuple[str, T.DataType]] = [
    ("artist", S),
    ("auth", S),
    ("firstName", S),
    ("gender", S),
    ("itemInSession", I),
    ("lastName", S),
    ("length", D),
    ("level", S),
    ("location", S),
    ("method", S),
    ("page", S),
    ("registration", D),
    ("sessionId", I),
    ("song", S),
    ("status", I),
    ("ts", L),
    ("userId", I),
]
CSV_HEADER = ",".join(n for n, _ in CSV_FIELDS)

# The 11 columns of the curated event feed.
CURATED_FIELDS: list[tuple[str, T.DataType]] = [
    ("artist", S),
    ("firstName", S),
    ("gender", S),
    ("itemInSession", I),
    ("lastName", S),
    ("length", D),
    ("level", S),
    ("location", S),
    ("sessionId", I),
    ("song", S),
    ("userId", I),
]
CURATED = struct(*CURATED_FIELDS)

USER_ROSTER = struct(
    ("user_id", L),
    ("first_name", S),
    ("last_name", S),
    ("gender", S),
    ("level", S),
    ("loaded_at", TS),
)
# The users table as stored by merges, with the log positions that gave names and level,
# so that batches may arrive in any order.
USER_ROSTER_STORED = struct(
    ("user_id", L), ("first_name", S), ("last_name", S), ("gender", S), ("level", S),
    ("level_since", TS), ("first_seen", LOG_POSITION), ("last_seen", LOG_POSITION),
)
# Past states of users, numbered in time order.
USER_VERSIONS = struct(
    ("user_id", I), ("version", I), ("valid_from", TS), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)
)
# One sketch of the listeners of each day.
DAILY_LISTENERS = struct(("play_date", T.DateType()), ("listeners", T.BinaryType()))
# Source files appended to the fact, with the load that appended them.
LOADED_FILES = struct(("src_file", S), ("load_id", S), ("loaded_at", TS))
# Loads whose fact rows and file records are both complete.
COMMITTED_LOADS = struct(("load_id", S), ("committed_at", TS))
KNOWN_SONGS = struct(
    ("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D)
)

# Plays by file and line, with the natural key that later songs are matched on.
SONGPLAYS_BY_LINE = struct(
    *SRC_FIELDS, ("start_time", TS), ("user_id", I), ("level", S), ("song_id", S), ("artist_id", S),
    ("session_id", I), ("location", S), ("user_agent", S), ("rematched", T.BooleanType()),
    ("song", S), ("artist", S), ("length", D),
)
# One row per event and file that delivered it: its first delivery there, and how many there were.
EVENT_DELIVERIES = struct(
    *SRC_FIELDS, ("event_id", L), ("received_at", TS), ("deliveries", L), ("page", S), ("start_time", TS),
    ("user_id", I), ("level", S), ("song_id", S), ("artist_id", S), ("session_id", L), ("location", S), ("user_agent", S),
)
# Rows of each table after each run of a load.
RUN_COUNTS = struct(("run_month", S), ("table_name", S), ("row_count", L))

# Star tables.
SONGS = KNOWN_SONGS
ARTISTS = struct(
    ("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)
)
USERS = struct(
    ("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)
)
TIME_INT_WEEKDAY = struct(
    ("start_time", TS),
    ("hour", I),
    ("day", I),
    ("week", I),
    ("month", I),
    ("year", I),
    ("weekday", I),
)
TIME_NAMED_WEEKDAY = struct(
    ("start_time", TS),
    ("hour", I),
    ("day", I),
    ("week", I),
    ("month", I),
    ("year", I),
    ("weekday", S),
)
TIME_TEXT = struct(
    ("start_time", TS),
    ("hour", I),
    ("day", I),
    ("week", I),
    ("month", S),
    ("year", I),
    ("weekday", S),
)
SONGPLAYS_COLUMNS = [
    "songplay_id",
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
]
SONGPLAYS_LONG_ID = struct(
    ("songplay_id", L),
    ("start_time", TS),
    ("user_id", I),
    ("level", S),
    ("song_id", S),
    ("artist_id", S),
    ("session_id", I),
    ("location", S),
    ("user_agent", S),
)
SONGPLAYS_PARTITIONED = T.StructType(
    SONGPLAYS_LONG_ID.fields
    + [T.StructField("year", I, True), T.StructField("month", I, True)]
)
SONGPLAYS_HASH_ID = struct(
    ("songplay_id", S),
    ("start_time", TS),
    ("user_id", I),
    ("level", S),
    ("song_id", S),
    ("artist_id", S),
    ("session_id", I),
    ("location", S),
    ("user_agent", S),
)

# The MD5-keyed fact as appended by file loads, one partition per load.
SONGPLAYS_BY_LOAD = T.StructType(SONGPLAYS_HASH_ID.fields + [T.StructField("load_id", S, True)])

STAGING_EVENTS = struct(("event_id", L), *LOG_FIELDS)
STAGING_SONGS = struct(("song_seq", L), *SONG_FIELDS)

# Declared NOT NULL columns of the warehouse star tables.
NOT_NULL_COLUMNS: dict[str, list[str]] = {
    "users": ["user_id", "first_name", "last_name", "gender", "level"],
    "songs": ["song_id", "title", "artist_id", "year"],
    "artists": ["artist_id"],
    "time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
}

# Declared primary keys of the dimensions.
PRIMARY_KEYS: dict[str, str] = {
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
}

# Declared maximum byte lengths of the staged text columns.
MAX_BYTES: dict[str, dict[str, int]] = {
    "staging_events": {
        "artist": 256,
        "auth": 40,
        "firstName": 40,
        "gender": 20,
        "lastName": 40,
        "level": 20,
        "location": 100,
        "method": 256,
        "page": 256,
        "song": 200,
        "userAgent": 200,
    },
    "staging_songs": {
        "artist_id": 30,
        "artist_location": 300,
        "artist_name": 256,
        "song_id": 40,
        "title": 200,
    },
}


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
