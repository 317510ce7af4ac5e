"""Surrogate keys for fact and staging rows.

``dense_id``    1..n without gaps in a given order (an identity column). The
                rows are range-partitioned on the order and sorted within each
                partition; every row gets its index inside its partition from
                ``monotonically_increasing_id`` and a per-partition offset from
                the row counts of the partitions before it. Only the counts (one
                row per partition) are combined, so no single task ever sees
                all rows, and the numbered rows are stored as Parquet in the
                shared folder so both passes see the same partitions.
``ordered_id``  unique ids that increase with a given order, not dense.
``hash_key``    a content hash (see ``cadence.functions.keys``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import stored

# monotonically_increasing_id keeps the partition index in the upper 31 bits
# and the row index within the partition in the lower 33 bits.
_ROW_BITS = 33


def _partition_of(mid):
    return F.shiftright(mid, _ROW_BITS)


def _row_in_partition(mid):
    return mid.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))


def dense_id(df: DataFrame, name: str, order: Sequence[str] | None = None) -> DataFrame:
    """``df`` with a leading column ``name`` running 1..n in ``order``.

    Without ``order`` the numbering follows the existing partitions, which
    avoids the range shuffle when any order will do. Ties in ``order`` are
    numbered in an arbitrary but fixed way.
    """
    if order:
        staged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    else:
        staged = df
    # Stored by column, the rows take a fraction of the space of a checkpoint.
    staged = stored(staged.withColumn("_mid", F.monotonically_increasing_id()), "numbered")
    mid = F.col("_mid")
    sizes = staged.groupBy(_partition_of(mid).alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    # One row per partition: bounded by the partition count, not the data.
    numbered = staged.join(F.broadcast(offsets), _partition_of(mid) == offsets["_pid"])
    ident = (F.col("_off") + _row_in_partition(mid) + 1).cast("long").alias(name)
    return numbered.select(ident, *[F.col(c) for c in df.columns])


def ordered_id(df: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    """``df`` with a leading column ``name``: unique ids increasing with ``order``."""
    ranked = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranked.select(F.monotonically_increasing_id().alias(name), *df.columns)
