"""Epoch-millisecond conversions and calendar parts.

All parts are computed from whole numbers of days and hours since the epoch,
so they are UTC whatever the session time zone is, and every expression stays
a built-in (code-generated) Spark function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Three-letter English weekday names, Sunday first (the order of dayofweek).
WEEKDAY_NAMES_FROM_SUNDAY = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
# Three-letter English weekday names, Monday first (the order of weekday).
WEEKDAY_NAMES_FROM_MONDAY = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Integer division rounding toward minus infinity."""
    c = _c(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def epoch_ms_to_ts(ts: Column | str, precision: str = "ms") -> Column:
    """Epoch milliseconds to a timestamp, milliseconds kept or cut to the second."""
    ts = _c(ts)
    if precision == "ms":
        return F.timestamp_millis(ts)
    if precision == "s":
        return F.timestamp_seconds(floor_div(ts, 1000))
    raise ValueError(f"unknown precision {precision!r}")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(floor_div(ts, MS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day (0-23) of epoch milliseconds."""
    return F.pmod(floor_div(ts, MS_PER_HOUR), F.lit(24)).cast("int")


def hour_start(ts: Column | str) -> Column:
    """Epoch milliseconds truncated to the clock hour, as a timestamp."""
    return F.timestamp_seconds(floor_div(ts, MS_PER_HOUR) * 3600)


def weekday(date: Column, style: str) -> Column:
    """Day of week of a date.

    ``monday0``: Monday = 0 .. Sunday = 6; ``sunday0``: Sunday = 0 .. Saturday = 6;
    ``abbr``: Mon .. Sun; ``sunday0_text``: '0' .. '6' with Sunday = '0'.
    """
    if style == "monday0":
        return F.weekday(date).cast("int")
    if style == "sunday0":
        return (F.dayofweek(date) - 1).cast("int")
    if style == "sunday0_text":
        return (F.dayofweek(date) - 1).cast("string")
    if style == "abbr":
        names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES_FROM_SUNDAY])
        return F.element_at(names, F.dayofweek(date))
    raise ValueError(f"unknown weekday style {style!r}")


def time_parts(
    ts: Column | str, precision: str = "ms", weekday_style: str = "monday0", text_month: bool = False
) -> list[Column]:
    """The six calendar parts of a time-dimension row, from epoch milliseconds.

    Returns columns start_time, hour, day, week (ISO 8601), month, year and
    weekday, all in UTC.
    """
    ts = _c(ts)
    d = utc_date(ts)
    month = F.month(d)
    return [
        epoch_ms_to_ts(ts, precision).alias("start_time"),
        utc_hour(ts).alias("hour"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.weekofyear(d).cast("int").alias("week"),
        (month.cast("string") if text_month else month.cast("int")).alias("month"),
        F.year(d).cast("int").alias("year"),
        weekday(d, weekday_style).alias("weekday"),
    ]
