"""Operators that compare documents or vectors, against brute force on small built rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cadence.llm import buckets, decontaminate, packing, repeats, simhash, vector_dedup
from cadence.llm.components import components
from cadence.llm.suffix_array import suffix_array

WORDS = [f"w{i}" for i in range(400)]


def _prose(rng, n):
    return " ".join(rng.choice(WORDS, n))


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, key int")


def _lowest(near, ids):
    low = np.array(ids)
    while True:
        new = np.where(near, low[None, :], 1 << 60).min(1)
        if (new == low).all():
            return low.tolist()
        low = new


def test_components_of_paths_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(7, 3), (3, 5), (5, 7), (9, 9), (None, 4)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, **{k: 100 for k in range(100, 130)}, 3: 3, 5: 3, 7: 3}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_array(letters):
    rng = np.random.default_rng(letters)
    for n in [*range(30), 200]:
        text = rng.integers(1, letters + 1, n)
        assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_bit_sliced_distances():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 4).astype(np.uint64)
    values = np.concatenate([[b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 7), replace=False))) for _ in range(n)] for b, n in zip(base, (1, 2, 70, 130))])
    firsts, tile = np.array([0, 1, 3, 73]), np.repeat(range(4), (1, 2, 70, 130))
    i, j = simhash.near_in_tiles(values, firsts, 4)
    near = (np.bitwise_count(values[:, None] ^ values[None]) <= 4) & (tile[:, None] == tile[None])
    assert set(zip(i.tolist(), j.tolist())) == set(zip(*(k.tolist() for k in np.nonzero(np.triu(near, 1)))))


def test_simhash_groups(spark, monkeypatch):
    monkeypatch.setattr(buckets, "TILE_ROWS", 3)  # many tiles even for a few rows
    rng = np.random.default_rng(0)
    long = _prose(rng, 3000)
    copies = [long.replace(f" w{i} ", " changed ", 1) for i in range(12)]
    texts = [None, "", "one two", "ONE  two", _prose(rng, 50), long, *copies, long]

    def plain(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    fps = np.array([plain(t) for t in texts], np.uint64)
    rows = sorted(simhash.simhash_groups(_docs(spark, texts)).collect())
    assert [r.fp % 2**64 for r in rows] == fps.tolist()
    assert [r.component for r in rows] == _lowest(np.bitwise_count(fps[:, None] ^ fps[None]) <= 4, range(len(texts)))
    assert simhash.drop_near_copies(_docs(spark, texts)).count() == len({r.component for r in rows})
    assert simhash.simhash_groups(_docs(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("tile_rows", [3, buckets.TILE_ROWS])
def test_repeated_passages(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(buckets, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(1)
    shared, other = _prose(rng, 80), _prose(rng, 60)
    texts = [None, "", "short", shared, f"{_prose(rng, 30)} {shared} {_prose(rng, 90)} {other}", f"é{shared[5:]} {other[:150]}", "ab" * 400, other[3:] + "ß" + shared[:199], shared, _prose(rng, 5000)]
    texts += [f"{_prose(rng, 20)} {shared[k:]} {_prose(rng, 20)}" for k in range(0, 60, 7)]
    data, seen = [(t or "").encode() for t in texts], {}
    for d, text in enumerate(data):
        for i in range(len(text) - 199):
            seen.setdefault(text[i : i + 200], []).append((d, i))
    gone = [np.zeros(len(t), bool) for t in data]
    for places in seen.values():
        for d, i in places if len(places) > 1 else ():
            gone[d][i : i + 200] = True
    for r in repeats.remove_repeats(_docs(spark, texts)).collect():
        mask, text = gone[r.id], np.frombuffer(data[r.id], np.uint8)
        assert (r.n_removed, bytes(r.kept)) == (mask.sum(), text[~mask].tobytes())
        assert r.n_spans == (np.diff(np.r_[0, mask.astype(int)]) == 1).sum()
    assert repeats.remove_repeats(_docs(spark, texts).limit(0)).count() == 0


def test_equal_passages_are_found_across_batches_and_partitions():
    rng = np.random.default_rng(8)
    names = np.sort(rng.integers(0, 40, 60))
    rows = pa.record_batch({"name": [bytes([n]) for n in names], "key": range(60), "first": [0] * 60, "at": range(60)})
    found, ends = set(), []
    for part in (rows[:1], rows[1:9], rows[9:40], rows[40:]):
        for told in repeats._twins(part.slice(at, 3) for at in range(0, part.num_rows, 3)):
            found |= {r["key"] for r in told.to_pylist() if r["twin"]}
            ends += [r for r in told.to_pylist() if r["name"]]
    found |= {a["key"] for a in ends for b in ends if a["name"] == b["name"] and a["key"] != b["key"]}
    assert len(ends) == 7 and found == {k for k in range(60) if (names == names[k]).sum() > 1}


def test_repeated_rows_are_copies_in_every_tile(spark, monkeypatch):
    monkeypatch.setattr(buckets, "TILE_ROWS", 3)
    rng = np.random.default_rng(6)
    line = _prose(rng, 25)[:90]
    docs = _docs(spark, [f"{_prose(rng, 60)} {line} {_prose(rng, 60)}" for _ in range(12)])
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 1)  # no row sees its neighbour, so all are left to the tiles
    try:
        assert {r.n_removed for r in repeats.remove_repeats(docs).collect()} == {0}
        rows = repeats.remove_repeats(docs.union(docs.where("doc_id < 2"))).collect()
    finally:
        spark.conf.set(batch, before)
    assert sorted(r.id for r in rows if r.n_removed) == [0, 0, 1, 1] and all(r.n_removed in (0, r.n_bytes) for r in rows)


def test_benchmark_items_are_found_despite_edits(spark):
    rng = np.random.default_rng(3)
    items = [" ".join(f"q{rng.integers(300)}" for _ in range(n)) for n in (8, 20, 60, 30)]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate([*items, "", None])], "item_id long, text string")
    edited = items[2].split()
    for k in range(0, 60, 6):
        edited[k] = "new"
    texts = [None, "", _prose(rng, 500), f"{_prose(rng, 50)} {items[0].upper()}! {_prose(rng, 9)}", " ".join(edited), items[1] + " " + items[3], " ".join(items[3].split()[:12])]
    found = sorted((r.id, r.item, r.edits) for r in decontaminate.find_items(_docs(spark, texts), benchmark).collect())
    assert found == [(3, 0, 0), (4, 2, 10), (5, 1, 0), (5, 3, 0)]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(_docs(spark, texts), benchmark).collect()) == [0, 1, 2, 6]
    assert decontaminate.find_items(_docs(spark, texts), benchmark.limit(0)).count() == 0


def _edits(item, words):
    """Fewest word edits between the item and any run of words, by the full table."""
    row = np.arange(len(item) + 1)
    least = len(item)
    for word in words:
        new = np.zeros_like(row)
        for i, other in enumerate(item, 1):
            new[i] = min(row[i - 1] + (word != other), row[i] + 1, new[i - 1] + 1)
        row, least = new, min(least, new[-1])
    return least


@pytest.mark.parametrize("size", [5, 8, 10, 15, 30, 60])
def test_edited_items_of_any_size_are_found(size):
    rng = np.random.default_rng(size)
    items = [_prose(rng, size).split() for _ in range(100)]
    index = decontaminate.ItemIndex([(i, " ".join(item).encode()) for i, item in enumerate(items)])
    texts = []
    for i, item in enumerate(items):
        words = list(item)
        for at in sorted(rng.choice(size, size // 5, replace=False), reverse=True):
            words[at : at + 1] = [[f"new{at}"], [], [f"new{at}", words[at]]][i % 3]
        texts.append([*_prose(rng, 15).split(), *words, *_prose(rng, 15).split()])
    coded = [np.array([*(index.number.get(w.encode(), 0) for w in words), 0]) for words in texts]
    first = np.cumsum([0, *map(len, coded[:-1])])
    found = {(t, i): e for t, i, e in index.found(np.concatenate([*coded, np.zeros(index.steps + 1, np.int64)]), first)}
    assert all(_edits(items[i], texts[t]) <= e <= size // 5 for (t, i), e in found.items())
    assert sum((i, i) in found for i in range(100)) >= 90


def test_cut_items_count_for_the_text_that_holds_them(spark):
    items = [" ".join(f"q{k}x{i}" for i in range(40)) for k in range(2)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["a clean text", items[0].split(" ", 1)[1], "another clean text", " ".join(items[1].split()[7:]), "clean", items[1].split(" ", 1)[1] + " end"]
    docs = _docs(spark, texts).coalesce(1)  # all in one batch, side by side
    assert sorted((r.id, r.item, r.edits) for r in decontaminate.find_items(docs, benchmark).collect()) == [(1, 0, 1), (3, 1, 7), (5, 1, 1)]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [0, 2, 4]


def test_rows_are_dropped_whatever_their_id(spark):
    rng = np.random.default_rng(7)
    item, one, two, three = (_prose(rng, 60) for _ in range(4))
    schema = "doc_id long, text string"
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    docs = spark.createDataFrame([(None, item), (None, one), (1, item), (1, two), (2, None)], schema)
    assert {tuple(r) for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {(None, one), (1, two), (2, None)}
    docs = spark.createDataFrame([(None, one), (5, one), (5, one), (5, two), (7, two), (None, three), (None, three)], schema)
    assert sorted(map(tuple, simhash.drop_near_copies(docs).collect()), key=str) == sorted([(5, one), (5, two), (None, three)], key=str)


def test_fill_comes_closest():
    rng = np.random.default_rng(4)
    for _ in range(50):
        counts, room = {int(x): int(rng.integers(1, 4)) for x in rng.integers(3, 40, 5)}, int(rng.integers(1, 90))
        sums = {0}
        for length, n in counts.items():
            sums |= {s + length * k for s in sums for k in range(n + 1)}
        taken = packing.fill(counts, room)
        assert sum(x * n for x, n in taken.items()) == max(s for s in sums if s <= room) and all(n <= counts[x] for x, n in taken.items())


def test_packed_pieces_round_trip(spark, sf0001):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    exact = Tokenizer.from_file(path)
    texts = [None, "", "Don't <|endoftext|> É\x1cx", "re " * 3000] + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    ids = [np.array([*exact.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]
    rows = packing.pack(packing.token_pieces(_docs(spark, texts), path, 512), 512).collect()
    assert sum(r.length for r in rows) == sum(map(len, ids))
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.offset + r.length <= 512 and r.doc_tokens == len(ids[r.id])
        assert r.ids_crc32 == zlib.crc32(ids[r.id][r.start : r.start + r.length].tobytes())
        ends[r.sequence_id] = r.offset + r.length
    assert len(ends) <= 1.02 * sum(map(len, ids)) / 512 + 1


def test_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(buckets, "TILE_ROWS", 16)
    rng = np.random.default_rng(5)
    centre = rng.normal(size=(12, 32))
    x = np.concatenate([centre[rng.integers(12, size=150)] + 0.2 * rng.normal(size=(150, 32)), centre[:1], centre[:1] * 2, centre[:1]]).astype("float32")
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [None] * 32, 1), (903, [float("nan")] * 32, 1), (904, x[0].tolist(), None), (905, [], 0), (906, [1.0], 0)]
    got = {r.id: (r.n_links, r.component) for r in vector_dedup.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    assert all(got[i] == (0, i) for i, *_ in odd)
    assert sum(got[i][0] for i in range(len(x))) >= 0.98 * (near.sum() - len(x)) and all(got[i][0] <= near[i].sum() - 1 for i in range(len(x)))
    assert np.mean([got[i][1] == c for i, c in enumerate(_lowest(near, range(len(x))))]) > 0.98
