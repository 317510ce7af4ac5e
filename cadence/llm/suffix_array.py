"""Suffix arrays by the difference-cover method, in whole-array operations."""

from __future__ import annotations

import numpy as np


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Names of keys from 1 up in sorted order, and how many there are."""
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, keys[order][1:] != keys[order][:-1]]
    names = np.empty(len(keys), np.int64)
    names[order] = np.cumsum(new)
    return names, int(new.sum())


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of text in sorted order; text holds whole numbers from 1 to below 2**31.

    Triples at positions not divisible by three are sorted and named. If names
    repeat, the suffixes of the string of names are sorted first, in the same
    way. The other suffixes follow from their first character and the rank of
    the next suffix, and their places among the sampled ones from two searches,
    one for each class of sampled positions.
    """
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    t = np.r_[text, 0, 0, 0].astype(np.int64)
    # The last triple of the first class reaches past the end, which keeps the classes apart in the string of names.
    ones, twos = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)
    sampled = np.r_[ones, twos]
    pairs, _ = _ranks(t[sampled] << 31 | t[sampled + 1])
    names, distinct = _ranks(pairs << 31 | t[sampled + 2])
    if distinct < len(sampled):
        order = suffix_array(names)
        names = np.empty(len(sampled), np.int64)
        names[order] = np.arange(1, len(sampled) + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[sampled] = names
    by_rank = np.empty(len(sampled), np.int64)
    by_rank[names - 1] = sampled
    by_rank = by_rank[by_rank < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(t[rest] << 32 | rank[rest + 1], kind="stable")]
    first, second = by_rank[by_rank % 3 == 1], by_rank[by_rank % 3 == 2]
    before = np.searchsorted(t[first] << 32 | rank[first + 1], t[rest] << 32 | rank[rest + 1])
    two = lambda i: _pair_keys(t, rank, i)
    before += _search_pairs(two(second), two(rest))
    return np.insert(by_rank, before, rest)


def _pair_keys(t: np.ndarray, rank: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.stack([t[at] << 31 | t[at + 1], rank[at + 2]])


def _search_pairs(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each column of wanted goes among the sorted columns of known."""
    heads, _ = _ranks(np.r_[known[0], wanted[0]])
    keys = heads << 32 | np.r_[known[1], wanted[1]]
    return np.searchsorted(keys[: known.shape[1]], keys[known.shape[1] :])
