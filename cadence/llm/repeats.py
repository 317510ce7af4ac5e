"""Removes passages that occur more than once in a corpus, byte for byte.

A passage is a string of `length` bytes. Sorting every suffix of the corpus would
find those that repeat, but moves some twenty bytes for each byte of text. So the
positions that take part are sampled first, by content: the smallest hash among
the short grams of a passage marks its anchor, and equal passages have their
anchors at the same distance. The passages of one anchor form a context.

1. Anchors are sorted by the names of their gram and context. A gram that no
   neighbour shares rules its passages out; a shared context settles them.
2. What remains, contexts that part from each other within reach of a shared
   gram, goes through a suffix array, in which equal passages are neighbours.
   A gram of very many contexts would overfill one; there, each passage gets a
   name of 128 bits and the names are sorted, so work grows with the contexts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm import buckets
from cadence.llm.batches import map_rows, stored
from cadence.llm.suffix_array import suffix_array
from cadence.session import shared_dir

#: Bytes of an anchor's gram.
GRAM = 64
#: Passages of a text that are looked at together.
SEGMENT = 1 << 18
#: Parts that the contexts of a very common gram are dealt to.
SALTS = 64
_RNG = np.random.default_rng(5)
_BYTES = _RNG.integers(0, 2**63, 256).astype(np.uint64)
_BASE = int(_RNG.integers(1 << 62)) * 2 + 1
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(SEGMENT * 4 - 1)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base % 2**64, np.uint64)])


class Anchors:
    """Finds the anchors of texts; the hash of a string is the same wherever it stands."""

    def __init__(self, length: int):
        self.length, self.grams = length, length - GRAM + 1
        self.powers = _powers(_BASE, SEGMENT + length)
        self.inverse = _powers(pow(_BASE, -1, 2**64), SEGMENT + length)

    def of(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Names of gram and context, first passage and number of passages of each anchor, by segment."""
        for at in range(0, len(text) - self.length + 1, SEGMENT):
            x = np.frombuffer(text, np.uint8)[at : at + SEGMENT + self.length - 1]
            sums = np.r_[np.uint64(0), np.cumsum(_BYTES[x] * self.powers[: len(x)])]
            gram = (sums[GRAM:] - sums[:-GRAM]) * self.inverse[: len(x) - GRAM + 1]
            gram = (gram ^ gram >> np.uint64(31)) * _MIX
            # The place in the low bits makes the first of equal grams the smallest.
            least, wide = gram & ~_PLACE | np.arange(len(gram), dtype=np.uint64), 1
            while wide * 2 <= self.grams:
                least, wide = np.minimum(least[:-wide], least[wide:]), wide * 2
            if wide < self.grams:
                least = np.minimum(least[: len(least) - self.grams + wide], least[self.grams - wide :])
            anchor = (least & _PLACE).astype(np.int64)
            first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
            end = np.r_[first[1:], len(anchor)]
            whole = (sums[end + self.length - 1] - sums[first]) * self.inverse[first]
            context = ((whole ^ whole >> np.uint64(29)) * _MIX + (anchor[first] - first).astype(np.uint64)) * _MIX + (end - first).astype(np.uint64)
            yield gram[anchor[first]].view(np.int64), context.view(np.int64), first + at, end - first


def _anchor_rows(texts: DataFrame, length: int) -> DataFrame:
    """(gram, context, key, place): place holds the first passage and, in the low byte, how many follow it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [(key, *one) for key, text in zip(part["key"].to_pylist(), part["text"].to_pylist()) for one in anchors.of(text)]
                if found:
                    key = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                    gram, context, first, count = (np.concatenate(c) for c in zip(*(f[1:] for f in found)))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (gram, context, key, first << 8 | count - 1)], names=["gram", "context", "key", "place"])

    return texts.mapInArrow(run, "gram long, context long, key long, place long")


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, place, gram, settled) of sorted anchors that share their gram with a neighbour.

    An anchor whose context is shared is settled. One beside another context of
    its gram stays open, and keeps the gram; of equal contexts only those at the
    ends of their run do. Neighbours may lie in the batch or partition before or
    after, so the first and last row of a batch stay open in any case.
    """
    for batch in batches:
        if batch.num_rows:
            gram, context = batch["gram"].to_numpy(), batch["context"].to_numpy()
            same, twin = gram[1:] == gram[:-1], context[1:] == context[:-1]
            other, twin = same & ~twin, same & twin
            open_ = np.r_[True, other] | np.r_[other, True]
            settled = np.r_[False, twin] | np.r_[twin, False]
            keep = np.flatnonzero(open_ | settled)
            rows = pa.array(keep)
            yield pa.RecordBatch.from_arrays([batch["key"].take(rows), batch["place"].take(rows), pa.array(gram[keep], mask=~open_[keep]), pa.array(settled[keep])], names=["key", "place", "gram", "settled"])


def _compare(length: int):
    """Spans of passages that repeat among the contexts of whole tiles."""

    def run(table: pa.Table, firsts: np.ndarray) -> Iterator[pa.RecordBatch]:
        parts = table["part"].to_pylist()
        text = np.frombuffer(b"".join(parts), np.uint8)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        start = np.cumsum(sizes) - sizes
        marks = np.zeros(len(text) + 1, np.int64)
        np.add.at(marks, start, 1)
        np.add.at(marks, start + sizes - length + 1, -1)
        order = suffix_array(text.astype(np.int64) + 1)
        order = order[np.cumsum(marks)[order] > 0]  # starts of whole passages
        windows = np.lib.stride_tricks.sliding_window_view(text, length)
        repeated = np.zeros(len(text) + 1, bool)
        for at in range(0, len(order) - 1, 1 << 16):
            a, b = order[at : at + (1 << 16)], order[at + 1 : at + 1 + (1 << 16)]
            same = np.flatnonzero(text[a[: len(b)] + length - 1] == text[b + length - 1])
            same = same[(windows[a[same]] == windows[b[same]]).all(1)]
            repeated[a[same]] = repeated[b[same]] = True
        edge = np.flatnonzero(np.diff(np.r_[False, repeated].astype(np.int8)))
        begin, stop = edge[::2], edge[1::2]
        part = np.searchsorted(start, begin, "right") - 1
        offset = table["first"].to_numpy()[part] - start[part]
        yield pa.RecordBatch.from_arrays([table["key"].combine_chunks().take(pa.array(part)), pa.array(begin + offset), pa.array(stop + offset + length - 1)], names=["key", "begin", "stop"])

    return run


def repeated_spans(texts: DataFrame, length: int = 200) -> DataFrame:
    """(key, begin, stop) of bytes in strings of `length` bytes that start more than once in texts (key, text as bytes).

    Spans of one text may overlap. length is from GRAM + 1 to GRAM + 256.
    """
    anchors = _anchor_rows(texts, length)
    order = ["gram", "context", "key", "place"]
    open_or_settled = stored(anchors.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_settle, "key long, place long, gram long, settled boolean"))
    first, count = F.shiftright("place", 8), F.col("place").bitwiseAND(F.lit(255)) + 1
    settled = open_or_settled.where("settled").select("key", first.alias("begin"), (first + count + length - 1).alias("stop"))
    left = open_or_settled.where("gram is not null").groupBy("key").agg(F.collect_list(F.struct("gram", first.alias("first"), count.alias("count"))).alias("open"))

    def cut(key: int, text: bytes, contexts: list[dict]) -> Iterator[tuple]:
        for c in contexts:
            yield c["gram"], key, c["first"], text[c["first"] : c["first"] + c["count"] + length - 1]

    parts = stored(map_rows(texts.join(left, "key").select("key", "text", "open"), cut, "gram long, key long, first long, part binary"))
    dealt = parts.withColumn("salt", F.pmod(F.xxhash64("key", "first"), F.lit(SALTS)).cast("int"))
    common = parts.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > buckets.TILE_ROWS)
    common = common.select("gram", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), F.lit(True).alias("common"))
    dealt = dealt.join(common, ["gram", "salt"], "left").drop("salt")
    rare = dealt.where("common is null").select(F.col("gram").alias("tile"), "key", "first", "part")
    compared = buckets.map_tiles(rare, _compare(length), "key long, begin long, stop long", most=2048)
    return settled.union(compared).union(_counted_passages(dealt.where("common").select("key", "first", "part"), length))


def _twins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, first, at, twin, name) of sorted passages that equal a neighbour, and of a partition's first and last.

    Only those two keep their name, since their neighbours may lie in other partitions.
    """

    def told(rows: pa.Table, twin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        keep = pa.array(np.flatnonzero(twin | end))
        name = pc.if_else(pa.array(end), rows["name"].combine_chunks(), None).take(keep)
        columns = [rows[c].combine_chunks().take(keep) for c in ("key", "first", "at")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(twin).take(keep), name], names=["key", "first", "at", "twin", "name"])

    held: list[pa.RecordBatch] = []  # the last row so far, whose next neighbour is not known yet
    matched, opening = False, True
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([*held, batch])
            name = rows["name"]
            same = pc.equal(name.slice(1).combine_chunks(), name.slice(0, len(name) - 1).combine_chunks()).to_numpy(zero_copy_only=False).astype(bool)
            twin, end = np.r_[matched, same] | np.r_[same, False], np.arange(len(name)) < opening
            yield told(rows.slice(0, len(name) - 1), twin[:-1], end[:-1])
            held, matched, opening = rows.slice(len(name) - 1).to_batches(), bool(np.r_[matched, same][-1]), opening and len(name) == 1
    if held:
        yield told(pa.Table.from_batches(held), np.array([matched]), np.array([True]))


def _counted_passages(contexts: DataFrame, length: int) -> DataFrame:
    """Spans (key, begin, stop) of passages that occur more than once in contexts (key, first, part)."""

    def name(key: int, first: int, part: bytes) -> Iterator[tuple]:
        for at in range(len(part) - length + 1):
            yield xxhash.xxh3_128_digest(part[at : at + length]), key, first, first + at

    order = ["name", "key", "at"]
    named = map_rows(contexts, name, "name binary, key long, first long, at long")
    told = stored(named.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_twins, "key long, first long, at long, twin boolean, name binary"))
    # At most two rows of each partition.
    ends = told.where("name is not null").groupBy("name").agg(F.collect_list(F.struct("key", "first", "at", "twin")).alias("ends"))
    across = ends.where("size(ends) > 1").select(F.inline("ends")).where("not twin")
    repeated = told.where("twin").drop("name").union(across)
    # Neighbouring passages of a context, at most 256, become one span.
    run = F.col("at") - F.row_number().over(Window.partitionBy("key", "first").orderBy("at"))
    runs = repeated.withColumn("run", run).groupBy("key", "first", "run").agg(F.min("at").alias("begin"), (F.max("at") + length).alias("stop"))
    return runs.select("key", "begin", "stop")


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for every row of docs; kept is what is left of the text, as bytes.

    Each byte goes that lies in a string of `length` bytes which starts anywhere
    else too, in the same document or another; all copies go. Null texts count as
    empty. Repeated rows are copies of each other. The texts are stored once with
    a number for each row, since ids may repeat.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    numbered = docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("id"), text.alias("text"))
    texts = stored(numbered, **{"parquet.block.size": str(1 << 24)})  # small row groups, as a task holds one in memory
    spans = repeated_spans(texts.select("key", "text"), length).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("begin", "stop"))).alias("spans"))

    def remove(ident: object, text: bytes, spans: list[dict] | None) -> Iterator[tuple]:
        kept, removed, runs, done = [], 0, 0, 0
        for span in spans or ():
            if span["begin"] > done or not runs:
                kept.append(text[done : span["begin"]])
                runs += 1
                done = span["begin"]
            if span["stop"] > done:
                removed += span["stop"] - done
                done = span["stop"]
        yield ident, len(text), removed, runs, b"".join([*kept, text[done:]])

    ident = docs.schema[id_col].dataType.simpleString()
    return map_rows(texts.join(spans, "key", "left").select("id", "text", "spans"), remove, f"id {ident}, n_bytes long, n_removed long, n_spans long, kept binary")
