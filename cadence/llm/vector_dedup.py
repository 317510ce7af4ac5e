"""Near-duplicate vectors of one label, by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.buckets import lowest_reached, map_tiles, tiled
from cadence.llm.components import components
from cadence.session import shared_dir


def rotated(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows of x after a random rotation: rounds of random signs and a fast Hadamard transform.

    The width of x is a power of two; the length of rows is not kept.
    """
    for sign in signs:
        x = x * sign
        half = 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(x.shape)
            half *= 2
    return x


def probes(x: np.ndarray, tables: int, seed: int = 7) -> np.ndarray:
    """Buckets of each row of x, in three places for each table.

    A hash is the signed axis closest to the rotated vector, and two of them make
    a bucket. The two further probes take the second closest axis for the hash
    that was nearer to a tie, then for the other one.
    """
    width = 1 << max(1, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    rng, rows = np.random.default_rng(seed), np.arange(len(x))
    out = np.empty((len(x), tables, 3), np.int64)
    for table in range(tables):
        first, second, gap = [], [], []
        for _ in range(2):
            y = rotated(x, rng.choice([-1.0, 1.0], (3, width)))
            size = np.abs(y)
            for axes in (first, second):
                axis = size.argmax(1)
                axes.append(axis * 2 + (y[rows, axis] < 0))
                gap.append(size[rows, axis])
                size[rows, axis] = -1
        swap = gap[0] - gap[1] > gap[2] - gap[3]
        code = lambda a, b: (table * 2 * width + a) * 2 * width + b
        ways = code(second[0], first[1]), code(first[0], second[1])
        out[:, table] = np.stack([code(first[0], first[1]), np.where(swap, ways[1], ways[0]), np.where(swap, ways[0], ways[1])], 1)
    return out


def similar_vectors(vectors: DataFrame, cosine: float = 0.93, tables: int = 8, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component) for every row of vectors.

    Vectors link when their labels are equal, they have one width and their
    cosine is at least `cosine`. Null, zero and empty vectors, those with null or
    non-finite parts and those without a label have no link. Equal vectors are
    compared once. Hashing proposes pairs and the cosine decides; a link between
    vectors is counted in the first bucket that they share, so no list of pairs
    is ever made. component is the smallest id reached, the vector's own included.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    distinct = rows.where(F.col("label").isNotNull() & sound).groupBy("label", "v").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    distinct = distinct.where("node is not null").withColumn("kind", F.xxhash64("label", F.size("v"))).checkpoint()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch["v"]])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                keys = probes(_unit(part["v"], size), tables).reshape(part.num_rows, -1)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in ("node", "copies", "kind", "v")), pa.array(list(keys))], names=["node", "copies", "kind", "v", "keys"])

    width = distinct.schema["v"].dataType.simpleString()
    keyed = distinct.select("node", "copies", "kind", "v").mapInArrow(hashed, f"node long, copies long, kind long, v {width}, keys array<long>")
    keyed = keyed.withColumn("key", F.explode("keys")).withColumn("bucket", F.xxhash64("kind", "key"))

    def compare(table: pa.Table, firsts: np.ndarray) -> Iterator[pa.RecordBatch]:
        node, copies, key, side, cross = (table[c].to_numpy() for c in ("node", "copies", "key", "side", "cross"))
        keys = np.stack(table["keys"].to_numpy()).reshape(len(node), tables, 3)
        size = np.diff(np.r_[firsts, len(node)])
        linked, low = np.zeros(len(node), np.int64), np.arange(len(node))
        for first, n in zip(firsts[size > 1].tolist(), size[size > 1].tolist()):
            tile = slice(first, first + n)
            x = _unit(table["v"].slice(first, n), len(table["v"][first]))
            near = np.triu(x @ x.T >= cosine, 1)
            if cross[first]:
                near &= side[tile, None] != side[None, tile]
            i, j = (k + first for k in np.nonzero(near))
            met = keys[i][:, :, :, None] == keys[j][:, :, None, :]
            shared = np.where(met.any(3), keys[i], np.iinfo(np.int64).max).reshape(len(i), tables * 3)
            here = shared.min(1, initial=np.iinfo(np.int64).max) == key[first]
            np.add.at(linked, i[here], copies[j[here]])
            np.add.at(linked, j[here], copies[i[here]])
            low[tile] = first + lowest_reached(n, i - first, j - first)
        told = np.flatnonzero((linked > 0) | (low != np.arange(len(node))))
        yield pa.RecordBatch.from_arrays([pa.array(c[told]) for c in (node, linked, node[low])], names=["node", "linked", "low"])

    found = map_tiles(tiled(keyed, "bucket", "node"), compare, "node long, linked long, low long", most=8192).checkpoint()
    counts = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    reached = components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    nodes = distinct.join(counts, "node", "left").join(reached, "node", "left")
    nodes = nodes.select("label", "v", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("c"))
    told = rows.join(nodes, ["label", "v"], "left")
    return told.select("id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("c", "id").alias("component"))


def _unit(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    parts = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = parts.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)
