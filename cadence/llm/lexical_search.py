"""Ranks documents for each item of a query set by the words they share.

Documents are turned into postings of the query set's terms once. Each task then
holds blocks of postings as lists sorted by impact, and finds an item's best
documents with the Best Position Algorithm. A document met in one list is looked
up in all others at once, which marks its place there. How far a list is seen
without a gap bounds what an unmet document can still score in it; reading stops
once the sum of these bounds is below the lowest score kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.batches import id_and_bytes, stored
from cadence.llm.decontaminate import words_of

#: Items of the query set that one pass over the documents serves; more items take more passes.
ITEMS_PER_PASS = 10_000
#: Postings of a block of documents, which bounds a task's memory.
BLOCK_POSTINGS = 1 << 21
#: Stands for a missing id, so that it comes last among equals.
_NO_ID = 2**63 - 1


def postings(texts: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, tf) of texts (id, text as bytes): all terms counted, those numbered listed with how often they occur."""
    width = len(number) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                coded = [np.fromiter(map(number.get, words_of(text), repeat(0)), np.int64) for text in part["text"].to_pylist()]
                n = np.array([len(c) for c in coded])
                keys, tf = np.unique(np.concatenate(coded) + np.repeat(np.arange(len(n)) * width, n), return_counts=True)
                known = keys % width > 0
                keys, tf = keys[known], tf[known]
                offsets = pa.array(np.searchsorted(keys, np.arange(len(n) + 1) * width).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(c.astype(np.int32))) for c in (keys % width, tf)]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(n), *lists], names=["id", "n", "terms", "tf"])

    return texts.mapInArrow(run, "id long, n long, terms array<int>, tf array<int>")


class Best:
    """The k highest-scoring documents met so far, the smaller id first among equals."""

    def __init__(self, k: int):
        self.k, self.score, self.ident = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, score: np.ndarray, ident: np.ndarray) -> None:
        above = score > 0 if len(self.score) < self.k else score >= self.score[-1]
        score, ident = np.r_[self.score, score[above]], np.r_[self.ident, ident[above]]
        order = np.lexsort((ident, -score))[: self.k]
        self.score, self.ident = score[order], ident[order]

    def beats(self, bound: int) -> bool:
        """Whether no document that scores at most bound can come in; one that equals the last could, by its id."""
        return len(self.score) == self.k and bound < self.score[-1]


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, size of them."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


class Block:
    """Postings of some documents, by document and as lists of each term sorted by impact."""

    def __init__(self, ident: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impact: np.ndarray, width: int):
        self.ident, self.sizes, self.terms, self.impact = ident, sizes, terms, impact
        self.start = np.cumsum(sizes) - sizes
        order = np.lexsort((-impact, terms))
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.listed = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.falling = np.r_[impact[order], 0]
        self.begin = np.searchsorted(terms[order], np.arange(width + 1))
        self.seen = np.zeros(len(order) + 1, bool)  # the last place is past every list and never seen
        self.met = np.zeros(len(sizes), bool)

    def search(self, terms: np.ndarray, weight: np.ndarray, best: Best, step: int = 8) -> None:
        """Add the block's documents to the best of an item; weight has each term's weight in it, 0 for others."""
        place, end = self.begin[terms], self.begin[terms + 1]
        read, marked, known = 0, [], []
        while True:
            bound = np.where(place < end, self.falling[place], 0) @ weight[terms]
            if bound == 0 or best.beats(bound):
                break
            at = self.begin[terms][:, None] + np.arange(read, read + step)
            docs = np.unique(self.listed[at[at < end[:, None]]])
            docs = docs[~self.met[docs]]
            read, step = read + step, step * 2
            self.met[docs] = True
            known.append(docs)
            found = _ranges(self.start[docs], self.sizes[docs])
            owner = np.repeat(np.arange(len(docs)), self.sizes[docs])
            held = weight[self.terms[found]] > 0
            found, owner = found[held], owner[held]
            # Sums stay far below 2**53, so they are exact.
            score = np.bincount(owner, weight[self.terms[found]] * self.impact[found], len(docs)).astype(np.int64)
            best.add(score, self.ident[docs])
            self.seen[self.place[found]] = True
            marked.append(self.place[found])
            place = self._unseen(np.minimum(self.begin[terms] + read, end), end)
        for places in marked:
            self.seen[places] = False
        for docs in known:
            self.met[docs] = False

    def _unseen(self, place: np.ndarray, end: np.ndarray, window: int = 64) -> np.ndarray:
        """The first place in each list, from place on, whose document has not been met."""
        going = np.flatnonzero(place < end)
        while len(going):
            ahead = np.minimum(place[going][:, None] + np.arange(window), end[going][:, None])
            unseen = ~self.seen[ahead] | (ahead == end[going][:, None])
            found = unseen.any(1)
            place[going] = np.where(found, ahead[np.arange(len(going)), unseen.argmax(1)], ahead[:, -1] + 1)
            going = going[~found]
        return place


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item, rank, id, score): the k documents that score highest for each row of items, if above 0.

    A term is a run of letters and digits, whatever its case in A-Z. A document
    scores, for each distinct term of the item, the term's rarity times a share
    that rises with its count there and falls with the document's length. Equal
    scores rank by id, which must be a long; rows without one come last. Repeated
    rows rank one by one, and repeated items get a ranking each. Null and empty
    texts are in no ranking, and items without known terms have none.
    """
    ids = id_and_bytes(docs, id_col, text_col).withColumn("id", F.coalesce("id", F.lit(_NO_ID)))
    wanted = items.select(F.col(item_col).alias("item"), F.coalesce(item_text_col, F.lit("")).cast("binary").alias("text"))
    passes = 1 + wanted.count() // ITEMS_PER_PASS
    ranked = None
    for part in range(passes):
        chosen = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).collect()
        found = _search(ids, [(row.item, words_of(bytes(row.text))) for row in chosen], k, items.schema[item_col].dataType.simpleString())
        ranked = found if ranked is None else ranked.union(found)
    return ranked


def _search(texts: DataFrame, items: list[tuple[object, list[bytes]]], k: int, item_type: str) -> DataFrame:
    number = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in items for w in words), 1)}
    width = len(number) + 1
    listed = stored(postings(texts, number))
    total = listed.where("n > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    holding = np.zeros(width, np.int64)
    # One row for each term of the query set.
    for row in listed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).collect():
        holding[row.term] = row.df
    rarity = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    coded = [np.array(sorted({number[w] for w in words}), np.int64) for _, words in items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held, count = [Best(k) for _ in coded], [], 0

        def close() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            sizes = table["terms"].combine_chunks().value_lengths().to_numpy()
            terms, tf = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
            length = 10 + 90 * table["n"].to_numpy() * total.docs // total.terms
            impact = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(length, sizes))
            block, weight = Block(table["id"].to_numpy(), sizes, terms, impact, width), np.zeros(width, np.int64)
            for mine, top in zip(coded, best):
                weight[mine] = rarity[mine]
                block.search(mine, weight, top)
                weight[mine] = 0

        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                held.append(batch.slice(at, 512))
                count += len(held[-1]["terms"].flatten())
                if count >= BLOCK_POSTINGS:
                    close()
                    held, count = [], 0
        if held:
            close()
        size = [len(b.score) for b in best]
        columns = np.repeat(np.arange(len(best)), size), np.concatenate([b.ident for b in best] or [np.zeros(0, np.int64)]), np.concatenate([b.score for b in best] or [np.zeros(0, np.int64)])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["place", "id", "score"])

    tops = listed.where(F.size("terms") > 0).mapInArrow(run, "place long, id long, score long")
    order = [F.desc("score"), "id"]
    # Tasks send k rows an item each; a first cut within parts keeps one item's rows from piling up in a task.
    part = Window.partitionBy("place", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy(*order)
    tops = tops.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    tops = tops.withColumn("rank", F.row_number().over(Window.partitionBy("place").orderBy(*order))).where(F.col("rank") <= k)
    names = texts.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], f"place long, item {item_type}")
    return tops.join(names, "place").select("item", "rank", F.when(F.col("id") != _NO_ID, F.col("id")).alias("id"), "score")
