"""Suffix arrays and common prefixes of byte arrays, in whole-array steps."""

from __future__ import annotations

import numpy as np

# Positions that one step of the common-prefix scan handles at a time, each followed for this long.
LANE = 128


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``data`` in byte order, a prefix before what it begins.

    Larsson-Sadakane refinement: suffixes are sorted by their first eight
    bytes, and then only groups that are still tied are sorted again, by the rank of
    the suffix one step further on, while the step doubles.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + n]
    order = np.argsort(key)
    key = key[order]
    heads = np.ones(n, bool)
    heads[1:] = key[1:] != key[:-1]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    step = 8
    while True:
        tied = ~heads
        tied[:-1] |= ~heads[1:]
        slots = np.flatnonzero(tied)
        if not len(slots):
            return order
        places = order[slots]
        further = places + step
        # A suffix that ends before the step comes first, the shorter the earlier.
        ends = further >= n
        next_rank = np.where(ends, n - places, n + 1 + rank[np.where(ends, 0, further)])
        key = rank[places] * (2 * n + 2) + next_rank
        by_key = np.argsort(key)
        key, places = key[by_key], places[by_key]
        order[slots] = places
        new = np.ones(len(slots), bool)
        new[1:] = key[1:] != key[:-1]
        heads[slots] = new
        rank[places] = np.maximum.accumulate(np.where(new, slots, 0))
        step *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Common bytes, up to ``most``, of each position in ``order`` with the one before it.

    Kasai's scan: the position after one with ``h`` common bytes has at least
    ``h - 1``.  The text is cut into lanes that are scanned side by side.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int32)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(most + 1, np.uint8)])
    shared = np.zeros(n, np.int32)
    lanes = np.arange(0, n, LANE)
    height = np.zeros(len(lanes), np.int64)
    for step in range(LANE):
        here = lanes + step
        here = here[here < n]
        height = np.maximum(height[: len(here)] - 1, 0)
        other = before[here]
        height[other < 0] = 0
        growing = np.flatnonzero((other >= 0) & (height < most))
        while len(growing):
            at = height[growing]
            same = padded[here[growing] + at] == padded[other[growing] + at]
            growing = growing[same]
            height[growing] += 1
            growing = growing[height[growing] < most]
        shared[here] = height
    return shared[order]
