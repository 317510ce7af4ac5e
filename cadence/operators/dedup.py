"""Duplicate policies for dimension rows.

``distinct``   one row per distinct tuple (the bulk-load policy);
``first``      one row per key, values of the first row in a given order
               (insert-or-ignore);
``last``       one row per key, values of the last row (a keyed store that
               overwrites on insert);
``mixed``      one row per key, some columns from the first row and some from
               the last (an upsert that updates only some columns).

The keyed policies are plain ``min_by`` / ``max_by`` aggregates over a struct
of the order columns. They aggregate partially before the shuffle, so a key
holding a large share of the rows costs one partial row per task instead of a
sorted window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of the given columns; nulls compare equal."""
    return df.select(*columns).distinct()


def first_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """One row per key holding the values of its first row in ``order``."""
    return first_and_last(df, keys, order, first=values, last=())


def last_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """One row per key holding the values of its last row in ``order``."""
    return first_and_last(df, keys, order, first=(), last=values)


def first_and_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Sequence[str],
    last: Sequence[str],
) -> DataFrame:
    """One row per key: ``first`` columns from its first row, ``last`` from its last.

    Nulls are copied as they are: the whole row is picked, not the first
    non-null value of each column.
    """
    o = _order(order)
    aggs = []
    if first:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in first]), o).alias("_first"))
    if last:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in last]), o).alias("_last"))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_first.{c}").alias(c) for c in first]
    cols += [F.col(f"_last.{c}").alias(c) for c in last]
    return out.select(*cols)
