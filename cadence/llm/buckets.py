"""Compares the rows that share a bucket, in groups of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import arrow_schema

#: Rows of a bucket that one group may hold; larger buckets are cut into tiles.
TILE_ROWS = 1024


def tiled(rows: DataFrame, bucket: str, member: str) -> DataFrame:
    """rows of buckets with two members or more, with columns tile and side.

    A bucket of more than TILE_ROWS rows is cut into chunks by a hash of the
    member, and each pair of chunks becomes a tile of its own, so that any two
    rows of a bucket meet in exactly one tile however large the bucket is. In
    tiles of two chunks side tells them apart, and only rows of different sides
    are to be compared; in other tiles side is 0 throughout.
    """
    sizes = rows.groupBy(bucket).agg(F.count("*").alias("_n")).where("_n > 1")
    chunks = F.ceil(F.col("_n") / TILE_ROWS).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_chunks")).cast("int")
    met = rows.join(sizes, bucket).withColumn("_chunks", chunks).withColumn("_own", own)
    met = met.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
    tile = F.xxhash64(bucket, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return met.select(*rows.columns, tile.alias("tile"), (F.col("_own") > F.col("_other")).cast("int").alias("side"), (F.col("_own") != F.col("_other")).alias("cross"))


def map_tiles(rows: DataFrame, compare: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]], schema: str, most: int = 65536) -> DataFrame:
    """What compare yields for the rows of whole tiles, given as a table with the tiles' first rows.

    A call gets as many whole tiles as come to about `most` rows.
    """
    arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        count = 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count < most:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            tile = table["tile"].to_numpy()
            last = int(np.searchsorted(tile, tile[-1]))
            if last:
                yield from compare(table.slice(0, last), _firsts(tile[:last]))
            held = table.slice(last).to_batches()
            count = table.num_rows - last
        if count:
            table = pa.Table.from_batches(held).combine_chunks()
            yield from compare(table, _firsts(table["tile"].to_numpy()))

    return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, schema)


def _firsts(tile: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])


def lowest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n rows, the smallest row that the links (a, b) reach from it."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new
