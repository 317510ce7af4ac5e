"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

A fingerprint has a bit for each of 64 places, set where over half of the
text's word shingles have it set in their hash. Texts that share most shingles
have fingerprints that differ in few bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import id_and_bytes, map_rows
from cadence.llm.buckets import lowest_reached, map_tiles, tiled
from cadence.llm.components import components
from cadence.session import shared_dir

SEED = 42
#: Byte v as a word of eight counters, one for each bit of v.
_SPREAD = np.array([sum((v >> j & 1) << 8 * j for j in range(8)) for v in range(256)], np.uint64)


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The text's fingerprint; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text of fewer words than a shingle has one shingle, of all its words.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counters = _SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    # A byte-wide counter holds 255 hashes; wider sums follow.
    votes = np.add.reduceat(counters, np.arange(0, len(hashes), 255), axis=0).view(np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp): each document's fingerprint as a signed long; a null text counts as empty."""

    def one(ident: object, text: bytes) -> Iterator[tuple]:
        value = fingerprint(text, shingle_words)
        yield ident, value - (value >> 63 << 64)

    ident = docs.schema[id_col].dataType.simpleString()
    return map_rows(id_and_bytes(docs, id_col, text_col), one, f"id {ident}, fp long")


def near_in_tiles(values: np.ndarray, firsts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), i < j, of rows of one tile whose values differ in at most radius bits.

    Tiles are stored as vertical bit planes, 64 values to a word. For each value
    and word of its tile, saturating carry-save counters add up the differing
    bits of all 64 at once; words in which all have passed the radius are dropped.
    """
    sizes = np.diff(np.r_[firsts, len(values)])
    words = -(-sizes // 64)
    first_word = np.cumsum(words) - words
    tile = np.repeat(np.arange(len(sizes)), sizes)
    lane = first_word[tile] * 64 + np.arange(len(values)) - firsts[tile]
    lanes = np.zeros(words.sum() * 64, np.uint64)
    lanes[lane] = values
    row_of = np.full(len(lanes), -1)
    row_of[lane] = np.arange(len(values))
    # One entry for each value and each word of its tile.
    query = np.repeat(np.arange(len(values)), words[tile])
    ends = np.cumsum(words[tile])
    word = first_word[tile[query]] + np.arange(len(query)) - (ends - words[tile])[query]
    passed = ~np.packbits(row_of >= 0, bitorder="little").view(np.uint64)[word]
    counters = [np.zeros(len(query), np.uint64) for _ in range(radius.bit_length())]
    for bit in range(64):
        plane = np.packbits((lanes >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), bitorder="little").view(np.uint64)
        carry = plane[word] ^ (np.uint64(0) - (values[query] >> np.uint64(bit) & np.uint64(1)))
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        # Beyond the radius: an overflow, or a count whose bits exceed it.
        above, equal = carry, ~np.uint64(0)
        for k in reversed(range(len(counters))):
            if radius >> k & 1:
                equal = equal & counters[k]
            else:
                above = above | (equal & counters[k])
                equal = equal & ~counters[k]
        passed |= above
        if bit % 8 == 7:
            left = np.flatnonzero(~passed)
            query, word, passed = query[left], word[left], passed[left]
            counters = [c[left] for c in counters]
    at, place = np.nonzero(np.unpackbits((~passed).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    i, j = query[at], row_of[word[at] * 64 + place]
    return i[i < j], j[i < j]


def near_links(values: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that join all nodes whose values are within radius bits, directly or by steps.

    values has rows (node, fp), fp distinct. Values within the radius agree on
    two at least of radius + 2 bit blocks, so each pair of blocks is a bucket key.
    Within a tile each node is tied to the smallest row it reaches, not to all.
    """
    cut = np.linspace(0, 64, radius + 3).astype(int)
    masks = [sum(1 << b for k in pair for b in range(cut[k], cut[k + 1])) for pair in combinations(range(radius + 2), 2)]
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(m - (m >> 63 << 64)))) for k, m in enumerate(masks)))

    def compare(table: pa.Table, firsts: np.ndarray) -> Iterator[pa.RecordBatch]:
        nodes = table["node"].to_numpy()
        i, j = near_in_tiles(table["fp"].to_numpy().view(np.uint64), firsts, radius)
        low = lowest_reached(len(nodes), i, j)
        tied = np.flatnonzero(low != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[low[tied]])], names=["a", "b"])

    return map_tiles(tiled(values.withColumn("bucket", F.explode(keys)), "bucket", "node"), compare, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp, component): each document's fingerprint and the smallest id that near fingerprints reach.

    Documents link at radius or fewer differing bits. Null and empty texts have
    fingerprint 0 and link like any other. Rows repeat as they do in docs; ids
    must be longs, and rows with a null id form no group of their own: their
    component is that of their fingerprint, or null. No documents give no rows.
    """
    shared_dir(docs.sparkSession)
    found = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    nodes = found.groupBy("fp").agg(F.min("id").alias("node"))
    reached = components(near_links(nodes.where("node is not null").repartition("fp"), radius))
    named = nodes.join(reached, "node", "left").select("fp", F.coalesce("component", "node").alias("component"))
    return found.join(named, "fp").select("id", "fp", "component")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of docs for each group of near copies: that with the smallest id.

    Rows without an id come last. Of rows with the same id and text one stays.
    """
    shared_dir(docs.sparkSession)
    key = F.xxhash64(id_col, text_col)
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), key.alias("key"))
    found = fingerprints(docs.select(order.alias("id"), F.col(text_col).alias("text")), shingle_words, "id", "text")
    firsts = found.groupBy("fp").agg(F.min("id").alias("first")).checkpoint()
    reached = components(near_links(firsts.select(F.col("fp").alias("node"), "fp").repartition("fp"), radius))
    groups = firsts.withColumnRenamed("fp", "node").join(reached, "node", "left").groupBy(F.coalesce("component", "node").alias("group"))
    kept = groups.agg(F.min("first").alias("first")).select(F.col("first.key").alias("key"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
