"""Draws documents whose wording comes closest to that of a target set.

Importance resampling over hashed word runs: each bucket of features gains as much
as it is commoner in the target than in the corpus, a document weighs the sum of
its features' gains, and Gumbel noise turns the highest scores into a random draw
in which heavier documents are likelier.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from cadence.llm.batches import id_and_bytes, map_rows, stored
from cadence.operators.ids import dense_id

#: Features that share a place in the histograms.
BUCKETS = 10_000
#: Longest run of words that makes a feature.
RUN_WORDS = 3
#: What parts words, once A-Z are in lower case: ASCII but digits and small letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Characters that are split at a time, which bounds the memory that a long text takes.
PART = 1 << 20


def word_splitter() -> pre_tokenizers.PreTokenizer:
    return pre_tokenizers.Split(Regex(SEPARATORS), "removed")


def spaced_words(splitter: pre_tokenizers.PreTokenizer, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The text's words joined by one space, and where each of them starts and ends there, in bytes."""
    lowered, words, sizes, at = text.translate(_LOWER).decode(), [], [], 0
    while at < len(lowered):
        cut = lowered.find(" ", at + PART)
        part = PreTokenizedString(lowered[at:] if cut < 0 else lowered[at:cut])
        splitter.pre_tokenize(part)
        for word, (start, end), _ in part.get_splits("original", "byte"):
            words.append(word)
            sizes.append(end - start)
        at = len(lowered) if cut < 0 else cut
    ends = np.cumsum(np.array(sizes, np.int64) + 1) - 1
    return " ".join(words).encode(), ends - sizes, ends


def feature_buckets(splitter: pre_tokenizers.PreTokenizer, text: bytes) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to RUN_WORDS words, in ascending order.

    A run reaches from one word's start to a later word's end, so each pair of
    such offsets cuts a feature out of the text.
    """
    data, starts, ends = spaced_words(splitter, text)
    first, last = starts.tolist(), ends.tolist()
    codes = [crc32(data[a:b]) % BUCKETS for more in range(RUN_WORDS) for a, b in zip(first, last[more:])]
    return len(first), np.sort(np.array(codes, np.uint16))


def bucketed(texts: DataFrame) -> DataFrame:
    """(id, n_words, steps) of texts (id, text as bytes); steps are the gaps between a text's sorted buckets."""

    def one(splitter: pre_tokenizers.PreTokenizer, ident: object, text: bytes) -> Iterator[tuple]:
        words, codes = feature_buckets(splitter, text)
        yield ident, words, np.diff(codes, prepend=np.uint16(0)).tobytes()

    ident = texts.schema["id"].dataType.simpleString()
    return map_rows(texts, one, f"id {ident}, n_words long, steps binary", lambda: (word_splitter(),))


def _codes(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, np.uint16), dtype=np.int64)


def histogram(features: DataFrame) -> np.ndarray:
    """How many features fall into each bucket; each task sends its sums, one row for a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for steps in batch["steps"]:
                total += np.bincount(_codes(steps.as_py()), minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    sums = features.select("steps").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which each bucket's smoothed share of the target exceeds that of the corpus, as a logarithm."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight, score, rank) for every row of docs.

    Drawn are `percent` of the documents with at least `least_words` words: those
    with the highest scores, smaller ids first among equals. rank numbers them
    from 1 up and is null for the rest. Null and empty texts have no features and
    weigh 0. Repeated rows are rated alike and drawn one by one; rows without an
    id share their noise and come first among equals. An empty target makes
    commoner wording weigh less. No documents give no rows.
    """
    features = stored(bucketed(id_and_bytes(docs, id_col, text_col)), compression="zstd")
    wanted = bucketed(target.select(F.lit(0).alias("id"), F.coalesce(target_text_col, F.lit("")).cast("binary").alias("text")))
    gain = gains(histogram(features), histogram(wanted))

    def weigh(ident: object, n_words: int, steps: bytes) -> Iterator[tuple]:
        codes = _codes(steps)
        yield ident, n_words, len(codes), int(gain[codes].sum())

    ident = docs.schema[id_col].dataType.simpleString()
    rated = map_rows(features, weigh, f"id {ident}, n_words long, n_features long, weight long")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    rated = stored(rated.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    able = F.col("n_words") >= least_words
    drawn = percent * rated.where(able).count() // 100
    ranked = dense_id(rated.where(able).withColumn("_order", -F.col("score")), "rank", ["_order", "id"])
    ranked = ranked.select(*rated.columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return ranked.union(rated.where(~able).withColumn("rank", F.lit(None).cast("long")))
