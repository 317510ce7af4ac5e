"""Column expressions: epoch conversions, calendar parts, lenient casts, keys."""

from cadence.functions.casts import user_id_int, whole_part
from cadence.functions.time import (
    epoch_ms_to_ts,
    hour_start,
    time_parts,
    utc_date,
    utc_hour,
    weekday,
)

__all__ = [
    "epoch_ms_to_ts",
    "hour_start",
    "time_parts",
    "user_id_int",
    "utc_date",
    "utc_hour",
    "weekday",
    "whole_part",
]
