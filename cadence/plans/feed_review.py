"""Where a feed departs from what is declared or already stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence import schemas
from cadence.plans.dims import songs_first
from cadence.sources.json_lines import is_json_object

COMPARED = ["title", "artist_id", "year", "duration"]


def songs_reconciled(known_songs: DataFrame, song_feed: DataFrame) -> DataFrame:
    """Songs that are only stored, only in the feed, or differ: song_id, status and the columns that differ."""
    stored = known_songs.select("song_id", F.struct(*COMPARED).alias("_stored"))
    fed = songs_first(song_feed).select("song_id", F.struct(*COMPARED).alias("_fed"))
    differs = [F.when(~F.col(f"_stored.{c}").eqNullSafe(F.col(f"_fed.{c}")), F.lit(c)) for c in COMPARED]
    status = F.when(F.col("_fed").isNull(), "only_stored").when(F.col("_stored").isNull(), "only_in_feed").otherwise("changed")
    both = stored.join(fed, "song_id", "full").where(~F.col("_stored").eqNullSafe(F.col("_fed"))).withColumn("status", status)
    return both.select("song_id", "status", F.when(F.col("status") == "changed", F.concat_ws(",", *differs)).alias("changed_columns"))


def log_field_history(log_lines: DataFrame) -> DataFrame:
    """Per month, field and JSON type of the raw log: its lines, whether it is declared, and whether it is new."""
    fields = log_lines.where(is_json_object(F.col("body"))).select(
        F.regexp_replace(F.regexp_extract("src_file", r"(\d{4}/\d{2})/", 1), "/", "-").alias("month"),
        F.explode(F.from_json("body", "map<string,variant>")).alias("field", "_value"),
    )
    told = F.lower(F.regexp_extract(F.schema_of_variant("_value"), "^[A-Z]+", 0))
    kind = F.when(told.isin("string", "boolean", "object", "array"), told).when(told.isNull() | (told == "void"), "null").otherwise("number")
    counts = fields.groupBy("month", "field", kind.alias("json_type")).agg(F.count("*").alias("lines"))
    first = F.min("month").over(Window.partitionBy("field", "json_type"))
    return counts.select("*", F.col("field").isin(*[n for n, _ in schemas.LOG_FIELDS]).alias("declared"), (F.col("month") == first).alias("is_new"))
