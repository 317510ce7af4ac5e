"""Counts the tokens of a unigram tokenizer without making them."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cadence.llm.batches import id_and_text, map_rows

SPACE = "▁"
#: What an unknown character costs below the vocabulary's lowest score.
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 1_000_000


class UnigramCounts(dict):
    """Token counts of words under the best-scored segmentation into vocabulary pieces.

    The automaton finds every piece that ends at a character, longest first; the
    best way there is kept as a score and a count alone. A later piece replaces
    an earlier, longer one only with a higher score, as the tokenizer does. A
    character without a piece of its own counts as its UTF-8 bytes.

    Words are counted by themselves and remembered, as long as no piece of the
    vocabulary reaches from a word over the next space. Scores have to add up
    exactly for ties to be the same as over the whole text; whole numbers do.
    """

    def __init__(self, pieces: Sequence[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.known = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        self.split = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s:.+)").findall

    def __missing__(self, word: str) -> int:
        nothing = float("-inf")
        score, count = [0.0] + [nothing] * len(word), [0] * (len(word) + 1)
        strange = [i for i, c in enumerate(word) if c not in self.known]
        at = 0

        def pass_unknown(until: int) -> None:
            nonlocal at
            while at < len(strange) and strange[at] < until:
                i = strange[at]
                at += 1
                if score[i] + self.unknown > score[i + 1]:
                    score[i + 1], count[i + 1] = score[i] + self.unknown, count[i] + len(word[i].encode())

        for last, (length, own) in self.automaton.iter(word):
            if strange:
                pass_unknown(last)
            start, end = last + 1 - length, last + 1
            if score[start] + own > score[end]:
                score[end], count[end] = score[start] + own, count[start] + 1
        pass_unknown(len(word))
        if len(word) <= 64:
            self[word] = count[-1]
        return count[-1]

    def count(self, text: str) -> int:
        """Tokens of text, with a space put before it; 0 for an empty text."""
        if not text:
            return 0
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return sum(map(self.__getitem__, self.split(SPACE + text.replace(" ", SPACE))))


@cache
def vocabulary_counts(path: str) -> UnigramCounts:
    """Counts for the pieces and scores of a sentencepiece file; one for each Python process."""
    model = SentencePieceProcessor(model_file=path)
    return UnigramCounts([(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())])


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens) for every row of docs; null and empty texts have 0 tokens."""

    def one(counts: UnigramCounts, ident: object, text: str) -> Iterator[tuple]:
        yield ident, counts.count(text)

    ident = docs.schema[id_col].dataType.simpleString()
    return map_rows(id_and_text(docs, id_col, text_col), one, f"id {ident}, n_tokens long", lambda: (vocabulary_counts(vocabulary),))
