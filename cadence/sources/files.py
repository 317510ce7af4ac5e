"""File-level views of a feed: first record per file, delivery-month slices, audits, previews.

Every feed row carries the file it came from (``src_file``) and its 1-based
line (``src_line``), so file-level questions are plain aggregations and
filters on those columns; a prefix filter on ``src_file`` is pushed down to
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.plans.plays import PLAY_PAGE

# Folder layout of the activity log: log_data/<year>/<two-digit month>/
LOG_MONTH_TEMPLATE = "log_data/{year}/{month:02d}/"


def render_path(template: str, **context) -> str:
    """A source path rendered from the run's context, e.g. its year and month."""
    return template.format(**context)


def first_per_file(feed: DataFrame) -> DataFrame:
    """One row per file: the row with the smallest line number, all columns unchanged.

    ``min_by`` aggregates partially inside each task, so a file with many
    lines never has to be gathered in one place.
    """
    cols = [c for c in feed.columns if c not in ("src_file", "src_line")]
    first = feed.groupBy("src_file").agg(F.min_by(F.struct(*cols), F.col("src_line")).alias("_r"))
    return first.select("src_file", *[F.col(f"_r.{c}").alias(c) for c in cols])


def delivered_under(feed: DataFrame, prefix: str) -> DataFrame:
    """Rows delivered in files below the folder ``prefix``."""
    return feed.where(F.col("src_file").startswith(prefix))


def month_folders(feed: DataFrame) -> list[str]:
    """Folders of the delivery months (<feed>/<year>/<month>/) that hold files of the feed, oldest first."""
    folder = F.regexp_extract("src_file", r"^[^/]+/\d{4}/\d{2}/", 0)
    # One row per month.
    return sorted(r[0] for r in feed.select(folder).distinct().collect() if r[0])


def monthly_log_slice(log: DataFrame, year: int, month: int, template: str = LOG_MONTH_TEMPLATE) -> DataFrame:
    """Log rows delivered in the files of one month, selected by folder rather than by ts."""
    return delivered_under(log, render_path(template, year=year, month=month))


def log_load_audit(log: DataFrame) -> DataFrame:
    """Files read, rows read and plays among them, in one pass."""
    return log.agg(
        F.countDistinct("src_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("page") == F.lit(PLAY_PAGE)).alias("plays"),
    )


def first_file_preview(feed: DataFrame, n: int = 5) -> DataFrame:
    """Lines 1..n of the first file in binary text order."""
    first = feed.agg(F.min("src_file").alias("_first"))
    picked = feed.where(F.col("src_line") <= n).join(F.broadcast(first), F.col("src_file") == F.col("_first"))
    return picked.select(*feed.columns).orderBy("src_line")
