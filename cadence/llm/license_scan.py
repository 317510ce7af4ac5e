"""Finds short license notices in texts, spelt exactly or with a few errors."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import id_and_bytes, map_rows

#: Notices and their labels.
NOTICES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: One error is allowed for so many characters of a notice.
CHARACTERS_PER_ERROR = 10
#: Lower case for A-Z, a space for each other ASCII byte outside a word.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
PLACES = "array<struct<label:string,word:int,errors:int,found:string>>"


class Notice:
    """A notice, its exact seeds and the pattern that verifies a place.

    With k errors allowed, one at least of k + 1 pieces of the notice occurs
    unchanged, so places without any piece need no look.
    """

    def __init__(self, phrase: str, label: str, per_error: int = CHARACTERS_PER_ERROR):
        self.label, self.phrase, self.errors = label, phrase, len(phrase) // per_error
        cut = [len(phrase) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.seeds = [(a, phrase[a:b]) for a, b in zip(cut, cut[1:])]
        self.pattern = regex.compile(rf"(?b)(?<= )(?:{regex.escape(phrase, literal_spaces=True)}){{e<={self.errors}}}(?= )")

    def places(self, text: str) -> dict[int, tuple[int, str]]:
        """Errors and wording by start; text has a space before and after each word."""
        found: dict[int, tuple[int, str]] = {}
        for before, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                start = at - before
                if text.startswith(f" {self.phrase} ", start - 1):
                    found[start] = 0, self.phrase
                elif self.errors and start not in found:
                    m = self.pattern.search(text, max(0, start - self.errors - 1), start + len(self.phrase) + self.errors + 2)
                    if m and m.start() not in found:
                        found[m.start()] = sum(m.fuzzy_counts), m[0]
                at = text.find(seed, at + 1)
        exact, size = sorted(s for s, (errors, _) in found.items() if not errors), len(self.phrase)
        # An inexact place that overlaps an exact one is the same notice.
        return {s: v for s, v in found.items() if not v[0] or bisect_right(exact, s - size) == bisect_left(exact, s + size)}


def find_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, places) for every row of docs.

    Words are runs of digits, letters and anything beyond ASCII, with A-Z in
    lower case. A place has the notice's label, its first word's number from 0,
    the edits found and the wording. Null and empty texts have no words.
    """

    def one(*args: object) -> Iterator[tuple]:
        *ready, ident, text = args
        words = text.translate(_WORD_BYTES).split()
        spaced = f" {b' '.join(words).decode()} "
        found = sorted((start, notice.label, *how) for notice in ready for start, how in notice.places(spaced).items())
        places, word, done = [], -1, 0
        for start, label, errors, wording in found:
            word, done = word + spaced.count(" ", done, start), start
            places.append((word, label, errors, wording))
        yield ident, len(words), [{"label": la, "word": w, "errors": e, "found": f} for w, la, e, f in sorted(places)]

    ident = docs.schema[id_col].dataType.simpleString()
    return map_rows(id_and_bytes(docs, id_col, text_col), one, f"id {ident}, n_words long, places {PLACES}", lambda: tuple(Notice(*n) for n in notices.items()))


def notice_digests(found: DataFrame) -> DataFrame:
    """Counts, positions and labels of the exact notices, and a score, for each row.

    An inexact notice adds the label with "-like" unless the exact one is there.
    The score is 1 with an exact notice, less by a tenth for each error of the
    closest inexact one, and 0 without any.
    """
    exact = F.filter("places", lambda p: p["errors"] == 0)
    names = lambda places: F.array_sort(F.array_distinct(places))
    base = names(F.transform(exact, lambda p: p["label"]))
    like = F.transform(F.filter("places", lambda p: (p["errors"] > 0) & ~F.array_contains(base, p["label"])), lambda p: F.concat(p["label"], F.lit("-like")))
    words = F.transform(exact, lambda p: p["word"].cast("long"))
    fewest = F.array_min(F.transform("places", lambda p: p["errors"]))
    return found.select(
        "id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(names(F.concat(base, like)), ",").alias("labels"), F.coalesce(1 - fewest / 10, F.lit(0.0)).alias("score"),
    )
