"""Raw-line loads with quarantine, staging loads and the curated event CSV.

Lines that cannot be loaded are never dropped silently: each parse returns
the loaded rows and writes the rejected lines, unchanged, to a quarantine
folder, so every input line is either loaded or kept aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence import schemas
from cadence.operators.ids import dense_id
from cadence.operators.warehouse import TableSpec, Warehouse
from cadence.plans.plays import LOG_ORDER
from cadence.sources import csv_lines, json_lines
from cadence.sources.csv_lines import CSV_OPTIONS

CURATED_COLUMNS = [n for n, _ in schemas.CURATED_FIELDS]
REJECT_COLUMNS = ["source", "src_file", "src_line", "body"]


def rejected_lines(log_lines: DataFrame | None, event_csv_lines: DataFrame | None) -> DataFrame:
    """Every raw log line that is not loaded: JSON lines that are not objects, CSV lines without 17 fields."""
    parts = []
    if log_lines is not None:
        parts.append(json_lines.rejected_log_lines(log_lines).select(F.lit("log_lines").alias("source"), "*"))
    if event_csv_lines is not None:
        parts.append(csv_lines.rejected_csv_lines(event_csv_lines).select(F.lit("event_csv_lines").alias("source"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REJECT_COLUMNS)


def write_quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Write rejected lines to the new folder ``path`` and return them as stored."""
    rejects.write.mode("error").parquet(path)
    return rejects.sparkSession.read.parquet(path).select(*rejects.columns)


def parse_log_json(log_lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Typed log rows of the JSON object lines; the other lines go to the quarantine."""
    if quarantine_path:
        write_quarantine(rejected_lines(log_lines, None), quarantine_path)
    return json_lines.parse_log_lines(log_lines)


def parse_event_csv(event_csv_lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Typed 17-column rows of the event CSV lines; malformed lines go to the quarantine."""
    if quarantine_path:
        write_quarantine(rejected_lines(None, event_csv_lines), quarantine_path)
    return csv_lines.parse_event_csv(event_csv_lines)


def curated_rows(parsed_csv: DataFrame, keep_source: bool = False) -> DataFrame:
    """Parsed CSV rows with an artist, reduced to the 11 curated columns."""
    kept = parsed_csv.where(F.col("artist").isNotNull() & (F.col("artist") != F.lit("")))
    extra = ["src_file", "src_line"] if keep_source else []
    return kept.select(*extra, *CURATED_COLUMNS)


def write_curated_csv(curated: DataFrame, path: str) -> DataFrame:
    """Write the curated feed as CSV to the new folder ``path``, header and every field quoted; return it read back."""
    (
        curated.select(*CURATED_COLUMNS)
        .write.mode("error")
        .options(header=True, quoteAll=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **CSV_OPTIONS)
        .csv(path)
    )
    return read_curated_csv(curated.sparkSession, path)


def read_curated_csv(spark: SparkSession, path: str) -> DataFrame:
    """The curated CSV read back with its declared types."""
    return spark.read.schema(schemas.CURATED).options(header=True, **CSV_OPTIONS).csv(path)


STAGING_EVENTS = TableSpec("staging_events", schemas.STAGING_EVENTS)
STAGING_SONGS = TableSpec("staging_songs", schemas.STAGING_SONGS)
SONG_COLUMNS = [n for n, _ in schemas.SONG_FIELDS]
LOG_COLUMNS = [n for n, _ in schemas.LOG_FIELDS]


def staged_events(log: DataFrame) -> DataFrame:
    """Every log row with a dense event number in log order (ts, src_file, src_line)."""
    return dense_id(log, "event_id", LOG_ORDER).select("event_id", *LOG_COLUMNS)


def staged_songs(song_feed: DataFrame) -> DataFrame:
    """Every song record with a dense record number in delivery order."""
    return dense_id(song_feed, "song_seq", ["src_file", "src_line"]).select("song_seq", *SONG_COLUMNS)


def load_staging_events(wh: Warehouse, log: DataFrame) -> DataFrame:
    """Replace the staged events with the whole log feed."""
    return wh.overwrite(STAGING_EVENTS, staged_events(log))


def load_staging_songs(wh: Warehouse, song_feed: DataFrame) -> DataFrame:
    """Replace the staged songs with the whole song feed."""
    return wh.overwrite(STAGING_SONGS, staged_songs(song_feed))
