"""Scores documents for quality with gradient-boosted trees over statistics of their text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import arrow_schema, id_and_bytes

#: Kinds of bytes whose shares are features; bytes from 128 up are a kind of their own.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:'\"?-()", b"#$%&*+/<=>@[\\]^_`{|}~!")
_OF_KIND = np.array([[byte in kind for kind in KINDS] + [byte > 127] for byte in range(256)], float)
FEATURES = 6 + len(KINDS) + 1
#: Most labelled documents that a model is fitted on.
SAMPLE_ROWS = 20_000


def statistics(text: bytes) -> np.ndarray:
    """Length, word length, repetition and the shares of kinds of characters; zeros for an empty text."""
    out = np.zeros(FEATURES)
    words = text.split()
    if words:
        n, counts = len(words), Counter(words)
        out[:6] = np.log1p(n), len(text) / n, len(counts) / n, max(counts.values()) / n, sum(map(eq, words, words[1:])) / n, sum(map(len, counts)) / len(counts)
    if text:
        out[6:] = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _OF_KIND / len(text)
    return out


@dataclass(frozen=True)
class Trees:
    """Complete binary trees as flat arrays: the children of node k are 2k + 1 and 2k + 2.

    feature and cut have a row of inner nodes for each tree, value a row of leaves.
    """

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of x."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), int)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, least: float = 1.0) -> Trees:
    """Trees boosted on the log loss, with splits found in histograms of the binned features.

    Without rows every score is 0.5. A node without a useful split sends all its
    rows to the left.
    """
    inner = 2**depth - 1
    feature, cut, value = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if not len(x):
        return Trees(feature, cut, value, 0.0)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(x), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(len(x), int)
        for level in range(depth):
            first, wide = 2**level - 1, 2**level
            at = (node - first) * bins
            hist = np.array([[np.bincount(at + b, w, wide * bins).reshape(wide, bins) for w in (grad, hess)] for b in binned])
            left = hist.cumsum(-1)
            whole = left[..., -1:]
            right = whole - left
            gain = sum(s[:, 0] ** 2 / (s[:, 1] + least) for s in (left, right)) - whole[:, 0] ** 2 / (whole[:, 1] + least)
            gain[..., -1] = 0
            best = gain.transpose(1, 0, 2).reshape(wide, -1)
            pick = best.argmax(1)
            f, b = pick // bins, pick % bins
            useful = best[np.arange(wide), pick] > 1e-9
            feature[t, first : first + wide] = f
            cut[t, first : first + wide] = np.where(useful, edges[f, np.minimum(b, bins - 2)], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > cut[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, grad, inner + 1) / (np.bincount(leaf, hess, inner + 1) + least)
        total += value[t][leaf]
    return Trees(feature, cut, value, base)


def _in_batches(docs: DataFrame, schema: str, columns) -> DataFrame:
    """columns(ids, statistics of the texts) for each batch of (id, text as bytes)."""
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.stack([statistics(text) for text in batch["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns(batch, x), out.types)], schema=out)

    return docs.mapInArrow(run, schema)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Trees:
    """Trees fitted on at most sample_rows labelled documents, picked by a hash of their id.

    Rows of labels with a null id or label are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    picked = known.orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    # sample_rows bounds what is sent to each task and what comes back.
    texts = id_and_bytes(docs, id_col, text_col).join(F.broadcast(picked), "id").select("text", "label")
    rows = _in_batches(texts, "x array<double>, label double", lambda batch, x: (list(x), batch["label"])).toPandas()
    rows = rows.iloc[np.lexsort([*np.stack(rows.x).T, rows.label])] if len(rows) else rows
    return fit(np.stack(rows.x) if len(rows) else np.zeros((0, FEATURES)), rows.label.to_numpy())


def quality_scores(docs: DataFrame, model: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row of docs: the probability that the text is good.

    Null and empty texts get the score of a text of no length. Only the text counts.
    """
    ident = docs.schema[id_col].dataType.simpleString()
    return _in_batches(id_and_bytes(docs, id_col, text_col), f"id {ident}, score double", lambda batch, x: (batch["id"], model.score(x)))


def keep_good(docs: DataFrame, model: Trees, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """Whole rows of docs whose text scores at least `least`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.stack([statistics((text or "").encode()) for text in batch[text_col].to_pylist()])
                yield batch.filter(pa.array(model.score(x) >= least))

    return docs.mapInArrow(run, docs.schema)
