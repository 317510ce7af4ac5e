"""Lenient casts used at raw boundaries.

Spark runs with ANSI mode on, where a plain cast of bad text fails the whole
job; raw feeds carry empty and malformed values, so every raw boundary uses
``try_cast`` and turns what cannot be read into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_id_int(c: Column | str = "userId") -> Column:
    """User id text as an integer; empty, null or non-numeric text gives null."""
    return _c(c).try_cast("int")


def whole_part(c: Column | str) -> Column:
    """The whole-number part of a double, fraction dropped (not rounded)."""
    return _c(c).try_cast("long")
