"""Finds benchmark items in documents, also where some of their words were changed."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import arrow_schema, id_and_bytes

#: Share of an item's words that a window has to keep.
SIMILARITY = 0.8
#: Items that one pass over the documents looks for; more items take more passes.
ITEMS_PER_PASS = 10_000
#: Lower case for A-Z; other ASCII but digits and letters parts words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class ItemIndex:
    """Benchmark items under repeated samples of their random-walk embedding.

    A walk reads a window of words: at each step it puts out the word it stands
    on, and a random bit of that word and step says whether it moves on; past the
    window's end it puts out nothing. Two windows with few edits between them soon
    fall into step again, so their outputs differ in few places. Items are grouped
    by size, and windows are as long as the group's shortest items. Each
    repetition walks with bits of its own, samples some of the outputs as a key,
    and starts further into the item, so that an edit spoils few of the keys. A
    document's window is tried from each word that some item has too, followed by
    the same word there at once or after one more, and is given up at the first
    sampled output that no item has.
    """

    #: Entries of the table of hashed word pairs.
    PAIRS = 1 << 22

    def __init__(self, items: list[tuple[object, bytes]], repetitions: int = 24, sampled: int = 4, similarity: float = SIMILARITY, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.similarity = similarity
        self.items = [(ident, words) for ident, text in items if (words := words_of(text or b""))]
        self.number = {w: i for i, w in enumerate(dict.fromkeys(w for _, ws in self.items for w in ws), 1)}
        self.coded = [np.array([self.number[w] for w in ws], np.int64) for _, ws in self.items]
        self.marks = [{w: sum(1 << i for i in np.flatnonzero(c == w).tolist()) for w in set(c.tolist())} for c in self.coded]
        self.paired, self.alone = np.zeros(self.PAIRS, bool), np.zeros(len(self.number) + 1, bool)
        groups: dict[int, list[int]] = {}
        for i, words in enumerate(self.coded):
            groups.setdefault(1 << len(words).bit_length() - 1, []).append(i)
            for apart in (1, 2):
                self.paired[self._pair(words, apart)] = True
            self.alone[words[: len(words) < 3]] = True
        self.steps, self.walks = max(groups, default=1) * 3 // 2, []
        for size, members in groups.items():
            # Long windows hold more edits, so that fewer of their keys agree.
            tries = repetitions * (3 if size >= 32 else 2) // 2
            for r in range(tries):
                moves = rng.integers(0, 2**63, len(self.number) + 1).astype(np.uint64)
                self.walks.append(self._walk(size, members, r / tries, moves, sampled, rng))

    @staticmethod
    def _moved(moves: np.ndarray, words: np.ndarray, step: int) -> np.ndarray:
        return (moves[words] >> np.uint64(step % 63) & np.uint64(1)).astype(np.int64)

    def _pair(self, words: np.ndarray, apart: int) -> np.ndarray:
        """Where each word's pair with the word `apart` after it stands in the table."""
        first, second = words[: max(0, len(words) - apart)].astype(np.uint64), words[apart:].astype(np.uint64)
        return (first * np.uint64(0x9E3779B97F4A7C15) + second * np.uint64(0xC2B2AE3D27D4EB4F + 2 * apart)) >> np.uint64(42)

    def _walk(self, size: int, members: list[int], shift: float, moves: np.ndarray, sampled: int, rng: np.random.Generator) -> tuple:
        steps = size * 3 // 2
        # An early second sample ends most walks after a few steps.
        second = np.arange(1, steps)[:3]
        early = rng.choice(second, min(1, len(second)), replace=False)
        later = np.setdiff1d(np.arange(1, steps), early)
        picked = [0, *sorted([*early.tolist(), *rng.choice(later, min(sampled - 2, len(later)), replace=False).tolist()])]
        factors = dict(zip(picked, (rng.integers(1, 2**62, len(picked)) * 2 + 1).tolist()))
        start = np.array([int(len(self.coded[i]) / 3 * shift) for i in members])
        ends = np.minimum(start + size, [len(self.coded[i]) for i in members])
        joined = np.concatenate([*(self.coded[i] for i in members), np.zeros(steps, np.int64)])
        base = np.cumsum([0, *(len(self.coded[i]) for i in members[:-1])])
        at, key, known = start.copy(), np.zeros(len(members), np.int64), {}
        for t in range(picked[-1] + 1):
            word = np.where(at < ends, joined[base + at], 0)
            if t in factors:
                known[t] = np.zeros(len(self.number) + 1, bool)
                known[t][word] = True
                key += word * factors[t]
            at += self._moved(moves, word, t)
        placed: dict[int, list[tuple[int, int]]] = {}
        for k, i, offset in zip(key.tolist(), members, start.tolist()):
            placed.setdefault(k, []).append((i, offset))
        return size, moves, factors, known, np.array(sorted(placed), np.int64), placed

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, word where its window starts, word that matched); words ends with as many zeros as a walk has steps."""
        near, far = self.paired[self._pair(words, 1)], self.paired[self._pair(words, 2)]
        follows = np.r_[near, False] | np.r_[far, False, False]
        likely = np.flatnonzero((words > 0) & (follows | self.alone[words]))
        for size, moves, factors, known, keys, placed in self.walks:
            start = likely[known[0][words[likely]]]
            at, key = start, np.zeros(len(start), np.int64)
            for t in range(max(factors) + 1):
                word = words[at] if t < size else np.where(at - start < size, words[at], 0)
                if t in factors:
                    keep = known[t][word]
                    start, at, word = start[keep], at[keep], word[keep]
                    key = key[keep] + word * factors[t]
                at = at + self._moved(moves, word, t)
            hit = np.isin(key, keys)
            for s, k in zip(start[hit].tolist(), key[hit].tolist()):
                for item, offset in placed[k]:
                    yield item, s - offset, s

    def distance(self, item: int, words: np.ndarray, start: int) -> int:
        """Fewest word edits that turn the item into some run of words about start, which may lie before the first.

        Bit i of rises and falls holds how the column of the edit table changes
        from row i to the next, so a column takes a few operations on whole numbers.
        """
        marks, n = self.marks[item], len(self.coded[item])
        slack = int(n * (1 - self.similarity)) + 1
        last, everything = 1 << n - 1, (1 << n) - 1
        rises, falls, edits = everything, 0, n
        least = n
        window = words[max(0, start - slack) : max(0, start + n + slack)].tolist()
        if len(marks.keys() & {*window}) < len(marks) - slack:
            return n  # an edit removes one word at most, so this is no near copy
        for word in window:
            same = marks.get(word, 0)
            across = ((same & rises) + rises ^ rises) | same
            up, down = falls | ~(across | rises) & everything, rises & across
            edits += bool(up & last) - bool(down & last)
            up, down, kept = up << 1 & everything, down << 1 & everything, same | falls
            rises, falls = down | ~(kept | up) & everything, up & kept
            least = min(least, edits)
        return least

    def found(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, edits) for the items found in texts that start at the words `first`."""
        best: dict[tuple[int, int], int] = {}
        seen = set()
        ends = np.r_[first[1:], len(words)]
        for item, start, matched in self.candidates(words):
            # An item that lost its first words may start before the text that holds it.
            text = int(np.searchsorted(first, matched, "right")) - 1
            # Starts a few words apart have the same verified run.
            if (text, item, start >> 1) not in seen and best.get((text, item)) != 0:
                seen.add((text, item, start >> 1))
                edits = self.distance(item, words[first[text] : ends[text]], start - int(first[text]))
                if edits <= len(self.coded[item]) * (1 - self.similarity) + 1e-9:
                    best[text, item] = min(edits, best.get((text, item), edits))
        yield from ((text, item, edits) for (text, item), edits in best.items())


def find_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, edits, similarity): documents that hold a benchmark item, and the fewest word edits to it.

    A document holds an item when a run of its words is at most a share of
    1 - similarity of the item's words away from it, in inserted, dropped or
    changed words. Case and punctuation do not count. Null and empty texts hold
    nothing, and items without words are in no document. The benchmark is a
    stated query set: it goes to the tasks in parts of ITEMS_PER_PASS items.
    """
    ident, item_type = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"id {ident}, item {item_type}, edits int, similarity double"
    out = arrow_schema(schema)

    def search(items: list[tuple[object, bytes]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items, similarity=similarity)
            end = np.zeros(index.steps + 1, np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, 512):
                    part = batch.slice(at, 512)
                    coded = [np.r_[np.fromiter(map(index.number.get, words_of(text), repeat(0)), np.int64), 0] for text in part["text"].to_pylist()]
                    first = np.cumsum([0, *map(len, coded[:-1])])
                    rows = [(part["id"][t].as_py(), index.items[i][0], e, 1 - e / len(index.coded[i])) for t, i, e in index.found(np.concatenate([*coded, end]), first)]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), out.types)], schema=out)

        return id_and_bytes(docs, id_col, text_col).mapInArrow(run, schema)

    wanted = benchmark.select(F.col(item_col), F.col(item_text_col).cast("binary"))
    passes = 1 + wanted.count() // ITEMS_PER_PASS
    found = None
    for k in range(passes):
        items = [tuple(r) for r in wanted.where(F.pmod(F.xxhash64(*wanted.columns), F.lit(passes)) == k).sort(*wanted.columns).collect()]
        part = search(items)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs without those that hold a benchmark item, decided by each row's text, whatever its id."""
    text_key = F.sha2(F.col(text_col).cast("binary"), 256)
    found = find_items(docs.select(text_key.alias("id"), F.col(text_col).alias("text")), benchmark, similarity, "id", "text").select("id").distinct()
    rows = docs.select(F.struct("*").alias("row"), text_key.alias("id"))
    return rows.join(found, "id", "left_anti").select("row.*")
