"""Packs tokenized documents into as few training sequences as possible, cutting none that fits into one.

Only the number of pieces of each length decides where they go. Each sequence
starts from the longest piece left. An index of the sums that one, two or three
lengths make tells which pieces fill the rest exactly; where none do, the longest
piece that fits goes in and the index is asked again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.batches import stored
from cadence.llm.packing import token_pieces

#: About how many pieces of one length are numbered together.
NUMBERED_TOGETHER = 5_000


def _raised(sums: np.ndarray, by: int) -> np.ndarray:
    """sums with each entry moved up by a length."""
    return np.r_[np.zeros(min(by, len(sums)), np.int64), sums[: max(0, len(sums) - by)]]


class SumIndex:
    """Which sums up to room one, two or three of the lengths left make.

    ones, twos and threes count the ordered choices of lengths for each sum, a
    length as often as wanted; a choice is then held against the pieces left.
    """

    def __init__(self, counts: dict[int, int], room: int):
        self.left = np.zeros(room + 1, np.int64)
        self.left[list(counts)] = list(counts.values())
        self.ones = (self.left > 0).astype(np.int64)
        self.twos = np.convolve(self.ones, self.ones)[: room + 1]
        self.threes = np.convolve(self.twos, self.ones)[: room + 1]

    def take(self, length: int, n: int) -> None:
        """Use n pieces up; sums with this length go when none is left."""
        self.left[length] -= n
        if n and not self.left[length]:
            alone = np.zeros_like(self.ones)
            alone[0] = 1
            self.threes -= 3 * _raised(self.twos, length) - 3 * _raised(self.ones, 2 * length) + _raised(alone, 3 * length)
            self.twos -= 2 * _raised(self.ones, length) - _raised(alone, 2 * length)
            self.ones[length] = 0

    def _pairs(self, gap: int) -> Iterator[list[int]]:
        large = np.arange(gap - 1, (gap - 1) // 2, -1)
        return ([a, gap - a] for a in large[(self.ones[large] > 0) & (self.ones[gap - large] > 0)].tolist())

    def _triples(self, gap: int) -> Iterator[list[int]]:
        large = np.arange(gap - 2, (gap - 1) // 3, -1)
        for a in large[(self.ones[large] > 0) & (self.twos[gap - large] > 0)].tolist():
            yield from ([a, *pair] for pair in self._pairs(gap - a) if pair[0] <= a)

    def exact(self, gap: int) -> list[int]:
        """At most three lengths that fill the gap to the last token, few and long ones first; or none."""
        if self.ones[gap]:
            return [gap]
        choices = [*([self._pairs(gap)] if self.twos[gap] else []), *([self._triples(gap)] if self.threes[gap] else [])]
        return next((c for found in choices for c in found if all(self.left[x] >= n for x, n in Counter(c).items())), [])

    def longest(self, room: int) -> list[int]:
        """The longest length left that fits into room, or none."""
        return np.flatnonzero(self.ones[: room + 1])[-1:].tolist()


def plan(counts: dict[int, int], room: int) -> pd.DataFrame:
    """Where pieces go, by length and number among the pieces of that length.

    A choice of pieces is repeated as long as its lengths last, so the work depends
    on how many lengths there are, not on how many pieces. Rows: the pieces from
    `first` on of `length` go `each` to a sequence, from sequence_id and offset on.
    """
    index, used, rows, sequence = SumIndex(counts, room), Counter(), [], 0
    while more := index.longest(room):
        choice, gap = Counter(), room
        while more:
            choice.update(more)
            gap -= sum(more)
            for length in more:
                index.take(length, 1)
            more = index.exact(gap) or index.longest(gap)
        again, offset = min(int(index.left[x]) // n for x, n in choice.items()), 0
        for length, n in choice.items():
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n * (again + 1)
            offset += length * n
            index.take(length, n * again)
        sequence += again + 1
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence_id", "offset"], dtype="int64").sort_values(["length", "first"])


def numbered(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """pieces with a column number that runs from 0 among the pieces of each length.

    A length with many pieces is numbered in groups, dealt by a hash of the row.
    """
    columns = pieces.columns
    groups = pieces.sparkSession.createDataFrame([(x, 1 + n // NUMBERED_TOGETHER) for x, n in counts.items()], "length long, groups long")
    dealt = pieces.join(F.broadcast(groups), "length").withColumn("group", F.pmod(F.xxhash64(*columns), "groups"))
    sizes = dealt.groupBy("length", "group").agg(F.count("*").alias("n"))
    before = sizes.select("length", "group", (F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy(*columns)) - 1
    return dealt.withColumn("within", within).join(before, ["length", "group"]).select(*columns, (F.col("before") + F.col("within")).alias("number"))


def pack_whole(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset): where each document lies among the sequences.

    A document is its token ids and end_id; a null or empty text is end_id alone.
    Only documents longer than a sequence are cut, every `length` ids. Pieces of a
    sequence follow each other without a gap. Repeated rows are packed one by one.
    No documents give no rows. Only the number of pieces of each length reaches
    the driver.
    """
    pieces = stored(token_pieces(docs, tokenizer, length, end_id, id_col, text_col).drop("doc_tokens"))
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    spots = plan(counts, length)
    keys = spots["length"].to_numpy() << 48 | spots["first"].to_numpy()  # a length has far below 2**48 pieces

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        spot = spots.iloc[np.searchsorted(keys, lengths.to_numpy() << 48 | numbers.to_numpy(), "right") - 1].reset_index(drop=True)
        nth = numbers - spot["first"]
        return pd.DataFrame({"sequence_id": spot.sequence_id + nth // spot.each, "offset": spot.offset + nth % spot.each * lengths})

    placed = numbered(pieces, counts).withColumn("at", place("length", "number"))
    return placed.select("id", F.floor(F.col("start") / length).cast("int").alias("piece"), "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
