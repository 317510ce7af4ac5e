"""Packing whole documents, drawing target-like ones and ranked search, against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cadence.llm import best_fit, lexical_search, resampling

DOCS = "doc_id long, text string, id string, rank int, score double"


def _docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 0.5) for i, t in enumerate(texts)], DOCS)


def _texts(rng, n):
    vocabulary = [f"w{i}" for i in range(60)] + ["Straße", "été", "O'Neill", "x-1", "ÀB", "日本"]
    marks = [" ", "  ", ", ", ".\n", "\t", "\x1c", "-"]
    made = ["".join(w + str(rng.choice(marks)) for w in rng.choice(vocabulary, rng.integers(1, 60))) for _ in range(n)]
    return [None, "", " ,. ", "one", *made, made[0], made[0], made[1].upper(), " ".join(made)]


# Packing ---------------------------------------------------------------------------


def test_sum_index_follows_what_is_left():
    rng = np.random.default_rng(0)
    counts = {int(x): int(n) for x, n in zip(rng.choice(np.arange(1, 40), 15, replace=False), rng.integers(1, 4, 15))}
    index = best_fit.SumIndex(counts, 70)
    for length in list(counts)[:12]:
        index.take(length, counts.pop(length))
        anew = best_fit.SumIndex(counts, 70)
        assert (index.twos == anew.twos).all() and (index.threes == anew.threes).all()
        pieces = [x for x, n in counts.items() for _ in range(min(n, 3))]
        for gap in range(1, 71):
            fits = gap in pieces or any(gap - a in [x for j, x in enumerate(pieces) if j != i] for i, a in enumerate(pieces))
            fits = fits or any(a + b + c == gap for i, a in enumerate(pieces) for j, b in enumerate(pieces[:i]) for c in pieces[:j])
            choice = index.exact(gap)
            assert bool(choice) == fits and (not choice or sum(choice) == gap and all(counts[x] >= n for x, n in Counter(choice).items()))


@pytest.mark.parametrize("most", [1, 900])
def test_plans_place_every_piece_once(most):
    rng = np.random.default_rng(most)
    counts = {int(x): int(rng.integers(1, most + 1)) for x in rng.choice(np.arange(1, 257), 80, replace=False)}
    filled, placed = {}, 0
    for length, rows in best_fit.plan(counts, 256).groupby("length"):
        ends = [*rows["first"].tolist()[1:], counts[length]]
        for row, end in zip(rows.itertuples(), ends):
            for k in range(end - row.first):
                filled.setdefault(row.sequence_id + k // row.each, []).append((row.offset + k % row.each * length, length))
                placed += 1
    assert placed == sum(counts.values())
    for spans in filled.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert ends[-1] <= 256 and [s for s, _ in sorted(spans)] == [0, *ends[:-1].tolist()]
    # No packing needs fewer: no two pieces of over half a sequence share one.
    least = max(sum(x * n for x, n in counts.items()) / 256, sum(n for x, n in counts.items() if x > 128))
    assert len(filled) <= 1.05 * least + 1


def test_whole_documents_round_trip(spark, sf0001, monkeypatch):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(best_fit, "NUMBERED_TOGETHER", 5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    exact = Tokenizer.from_file(path)
    texts = [None, "", "", "word " * 3000] + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    ids = [np.array([*exact.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    docs = _docs(spark, texts)
    rows = best_fit.pack_whole(docs.union(docs.where("doc_id = 4")), path, 512).collect()
    assert sorted(r.start for r in rows if r.id == 3) == list(range(0, 3001, 512))
    assert sum(r.length for r in rows) == sum(map(len, ids)) + len(ids[4])
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.offset + r.length <= 512
        assert r.start == 512 * r.piece and r.length == min(512, len(ids[r.id]) - r.start)
        assert r.ids_crc32 == zlib.crc32(ids[r.id][r.start : r.start + r.length].tobytes())
        ends[r.sequence_id] = r.offset + r.length
    assert len(ends) <= 1.02 * sum(r.length for r in rows) / 512 + 1
    assert best_fit.pack_whole(docs.limit(0), path, 512).count() == 0


# Drawing ----------------------------------------------------------------------------


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("part", [40, resampling.PART])
def test_draws_documents_like_the_target(spark, monkeypatch, part):
    monkeypatch.setattr(resampling, "PART", part)
    rng = np.random.default_rng(1)
    texts, wanted = _texts(rng, 80), ["w1 w2 w3 w1 w2", None, "Straße w5"]
    target = spark.createDataFrame([(i, t) for i, t in enumerate(wanted)], "item_id long, text string")
    made = [_features(t) for t in texts]
    corpus, goal = Counter(b for _, f in made for b in f), Counter(b for t in wanted for b in _features(t)[1])
    s_all, t_all = corpus.total() + 10_000, goal.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((goal[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    expected = {}
    for i, (n, found) in enumerate(made):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i, (n, _) in enumerate(made) if n >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(able[: 30 * len(able) // 100], 1):
        expected[i][3] = rank
    rows = resampling.resample(_docs(spark, texts), target, percent=30).collect()
    assert {r.id: [r.n_features, r.weight, r.score, r["rank"]] for r in rows} == expected and len(rows) == len(texts)


def test_drawing_from_odd_tables(spark):
    schema = "doc_id long, text string"
    target = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    docs = spark.createDataFrame([(None, "a b c"), (None, None), (3, "a b"), (3, "a b")], schema)
    rows = resampling.resample(docs, target, percent=50, least_words=1).collect()
    assert len(rows) == 4 and sorted(r["rank"] for r in rows if r["rank"]) == [1]
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == 4


# Search ------------------------------------------------------------------------------


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _ranked(texts, item, k=10):
    bags = [Counter(_terms(t)) for t in texts]
    docs, total = sum(1 for b in bags if b), sum(b.total() for b in bags)
    scored = []
    for i, bag in enumerate(bags):
        score = 0
        for term in set(_terms(item)) & set(bag):
            weight = math.floor(1000 * math.log((2 * docs + 2) / (2 * sum(term in b for b in bags) + 1)))
            score += weight * (10**9 * bag[term] // (1000 * bag[term] + 8 * (10 + 90 * bag.total() * docs // total)))
        scored.append((-score, i))
    return [(i, -score) for score, i in sorted(scored) if score][:k]


@pytest.mark.parametrize("block", [40, 1 << 21])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", block)
    rng = np.random.default_rng(2)
    texts = _texts(rng, 150) + ["rare w1", "rare w1", "RARE w1", "w59 " * 400]
    items = [*(" ".join(rng.choice([f"w{i}" for i in range(62)], n)) for n in (1, 5, 30)), "rare", "w1 Été", "unknown", "", None]
    asked = spark.createDataFrame([(f"q{i}", t) for i, t in enumerate(items)], "item_id string, text string")
    found = {}
    for r in sorted(lexical_search.search(_docs(spark, texts).repartition(3), asked).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.item, []).append((r.id, r.score))
        assert r["rank"] == len(found[r.item])
    assert found == {f"q{i}": ranked for i, t in enumerate(items) if (ranked := _ranked(texts, t))}


def test_search_in_odd_tables(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PASS", 1)
    items = spark.createDataFrame([(None, "a b"), (2, "a"), (2, "a")], "item_id long, text string")
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (6, None), (7, "c")], "doc_id long, text string")
    rows = lexical_search.search(docs, items).collect()
    assert [r.id for r in sorted((r for r in rows if r.item is None), key=lambda r: r["rank"])] == [5, 5, None]
    assert sum(r.item == 2 for r in rows) == 6
    assert lexical_search.search(docs.limit(0), items).count() == 0 and lexical_search.search(docs, items.limit(0)).count() == 0
