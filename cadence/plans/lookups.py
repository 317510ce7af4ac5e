"""Query-shaped lookup tables over the curated events, and the point queries they serve.

Each table is keyed the way its question is asked. Rows are written by key
with the last row (in source-line order) winning, the way a keyed store
overwrites on insert. Tables are bucketed on the leading key and sorted on
the full key, so a point lookup reads one bucket and skips row groups by
their min/max statistics instead of scanning the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators.dedup import last_by
from cadence.operators.warehouse import TableSpec

SOURCE_ORDER = ["src_file", "src_line"]

# Point-query parameters the modelling notebook asks about.
DEFAULT_SESSION_ITEM = (338, 4)
DEFAULT_USER_SESSION = (10, 182)
DEFAULT_SONG_TITLE = "All Hands Against His Own"


def _keyed_last(curated: DataFrame, keys: dict[str, str], values: dict[str, str]) -> DataFrame:
    """One row per key (renamed), values of the last source row; rows with a null key part are left out."""
    rows = curated.select(
        *[F.col(src).alias(dst) for dst, src in keys.items()],
        *[F.col(src).alias(dst) for dst, src in values.items()],
        *SOURCE_ORDER,
    )
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return last_by(rows, list(keys), SOURCE_ORDER, list(values))


def session_item_rows(curated: DataFrame) -> DataFrame:
    """Artist, song and 32-bit length per (session_id, item_in_session)."""
    t = _keyed_last(
        curated,
        {"session_id": "sessionId", "item_in_session": "itemInSession"},
        {"artist_name": "artist", "song": "song", "song_length": "length"},
    )
    return t.select("session_id", "item_in_session", "artist_name", "song", F.col("song_length").cast("float"))


def user_session_playlist_rows(curated: DataFrame) -> DataFrame:
    """Artist, song and user name per (user_id, session_id, item_in_session)."""
    return _keyed_last(
        curated,
        {"user_id": "userId", "session_id": "sessionId", "item_in_session": "itemInSession"},
        {"artist_name": "artist", "song": "song", "first_name": "firstName", "last_name": "lastName"},
    )


def song_listeners_rows(curated: DataFrame) -> DataFrame:
    """User name and gender per (song, user_id)."""
    return _keyed_last(
        curated,
        {"song": "song", "user_id": "userId"},
        {"first_name": "firstName", "last_name": "lastName", "gender": "gender"},
    )


def _spec(name: str, schema: T.StructType, bucket: Sequence[str], sort: Sequence[str], buckets: int) -> TableSpec:
    return TableSpec(name, schema, bucket_by=tuple(bucket), buckets=buckets, sort_by=tuple(sort), key=tuple(sort))


def lookup_specs(buckets: int) -> dict[str, TableSpec]:
    """Declared layout of the three lookup tables with ``buckets`` buckets each."""
    S, I, Fl = T.StringType(), T.IntegerType(), T.FloatType()

    def st(*f):
        return T.StructType([T.StructField(n, t) for n, t in f])

    return {
        "session_item": _spec(
            "session_item",
            st(("session_id", I), ("item_in_session", I), ("artist_name", S), ("song", S), ("song_length", Fl)),
            ["session_id"], ["session_id", "item_in_session"], buckets,
        ),
        "user_session_playlist": _spec(
            "user_session_playlist",
            st(("user_id", I), ("session_id", I), ("item_in_session", I), ("artist_name", S), ("song", S),
               ("first_name", S), ("last_name", S)),
            ["user_id", "session_id"], ["user_id", "session_id", "item_in_session"], buckets,
        ),
        "song_listeners": _spec(
            "song_listeners",
            st(("song", S), ("user_id", I), ("first_name", S), ("last_name", S), ("gender", S)),
            ["song"], ["song", "user_id"], buckets,
        ),
    }


def session_item_lookup(table: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """Artist, song and length heard at one session and item; no row when absent."""
    hit = table.where((F.col("session_id") == session_id) & (F.col("item_in_session") == item_in_session))
    return hit.select("artist_name", "song", "song_length")


def user_session_playlist(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """Songs one user played in one session, in play order, with the user's name."""
    hit = table.where((F.col("user_id") == user_id) & (F.col("session_id") == session_id))
    return hit.select("item_in_session", "artist_name", "song", "first_name", "last_name").orderBy("item_in_session")


def song_listeners(table: DataFrame, song: str) -> DataFrame:
    """Every user who played the exact song title, ordered by user id."""
    hit = table.where(F.col("song") == F.lit(song))
    return hit.select("user_id", "first_name", "last_name").orderBy("user_id")
