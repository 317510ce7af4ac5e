"""Packs tokenized documents into training sequences of one length with little padding."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from cadence.llm.batches import id_and_text, map_rows
from cadence.session import shared_dir

#: Words whose ids a Python process remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000
_LATIN = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: Latin letters, then ASCII marks that begin neither a contraction nor a special token.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=-@[-`{-~]*)")
_NO_TOKENIZER_SPACE = re.compile(r"[\x1c-\x1f]")


class WordIds(dict):
    """Ids of words as bytes, four to an id, for a lower-casing BPE that drops white space.

    Such a tokenizer treats each word by itself, so a text's ids are those of its
    words, most of which have come before. Plain words skip the normaliser and
    the splitter, which cost more than the merges.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {ord(c): letters.pre_tokenize_str(c)[0][0] for c in _LATIN}

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if not plain:
            ids = self.whole(word)
        elif plain[2]:
            ids = self[plain[1].lower()] + self[plain[2]]
        elif plain[1].islower():
            ids = array("I", [t.id for t in self.model.tokenize(word.translate(self.as_bytes))]).tobytes()
        else:
            ids = self[word.lower()]
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _NO_TOKENIZER_SPACE.search(text):
            return self.whole(text)
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@cache
def word_ids(path: str) -> WordIds:
    """The ids of a tokenizer file; one for each Python process."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens): documents' ids and an end id, cut every `length` ids.

    A null or empty text is its end id alone.
    """
    end = array("I", [end_id]).tobytes()

    def one(words: WordIds, ident: object, text: str) -> Iterator[tuple]:
        ids = words.encode(text) + end
        for at in range(0, len(ids), 4 * length):
            piece = ids[at : at + 4 * length]
            yield ident, at // 4, len(piece) // 4, crc32(piece), len(ids) // 4

    ident = docs.schema[id_col].dataType.simpleString()
    return map_rows(id_and_text(docs, id_col, text_col), one, f"id {ident}, start long, length long, ids_crc32 long, doc_tokens long", lambda: (word_ids(tokenizer),))


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to room from below.

    Bit k of a set says that some choice sums to k. Lengths join in groups of 1,
    2, 4 ... copies; going back over the sets tells which groups were used.
    """
    reached, steps, everything = 1, [], (1 << room + 1) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, group = min(counts[length], room // length), 1
        while left:
            group = min(group, left)
            steps.append((length, group, reached))
            reached |= reached << length * group & everything
            left -= group
            group *= 2
        if reached >> room & 1:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + group
            total -= length * group
    return taken


def plan(counts: dict[int, int], length: int) -> pd.DataFrame:
    """Where pieces go, by length and number among the pieces of that length.

    Every sequence starts from the longest piece left and takes the choice of
    others with the least slack; the choice is repeated as long as its pieces
    last. Rows: the pieces [first, first + n) of `length` go `each` to a sequence,
    from sequence_id and offset on.
    """
    left, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        taken = fill(left | {longest: left[longest] - 1}, length - longest)
        taken[longest] = taken.get(longest, 0) + 1
        times, offset = min(left[x] // n for x, n in taken.items()), 0
        for x, n in sorted(taken.items(), reverse=True):
            rows.append((x, used[x], n, sequence, offset))
            used[x] += n * times
            left[x] -= n * times
            offset += x * n
            if not left[x]:
                del left[x]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence_id", "offset"], dtype="int64").sort_values(["length", "first"])


def _placed(spots: pd.DataFrame, length: pd.Series, number: pd.Series) -> pd.DataFrame:
    # Both parts of the key are whole numbers below 2**53 together in any real table.
    keys = spots["length"].to_numpy() << 48 | spots["first"].to_numpy()
    spot = spots.iloc[np.searchsorted(keys, length.to_numpy() << 48 | number.to_numpy(), "right") - 1].reset_index(drop=True)
    nth = number.to_numpy() - spot["first"]
    return pd.DataFrame({"sequence_id": spot.sequence_id + nth // spot.each, "offset": spot.offset + nth % spot.each * length.to_numpy()})


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """pieces with sequence_id and offset: no gaps within a sequence, none above `length`.

    pieces has a column length of 1 to `length`. Only the number of pieces of each
    length reaches the driver. Pieces of one length are numbered within salted
    groups, so a length that very many share is no single task's work.
    """
    shared_dir(pieces.sparkSession)
    order = [c for c in pieces.columns if c != "length"]
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    salts = 1 + sum(counts.values()) // 5_000
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)))
    groups = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("_n")
    groups = groups.select(F.col("length").alias("_length"), F.col("_salt").alias("_group"), before.alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*order)) - 1
    numbered = salted.withColumn("_within", within).join(groups, (F.col("length") == F.col("_length")) & (F.col("_salt") == F.col("_group")))
    spots = plan(counts, length)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        return _placed(spots, lengths, numbers)

    return numbered.select(*pieces.columns, place("length", F.col("_before") + F.col("_within")).alias("_at")).select(*pieces.columns, "_at.*")
