"""A hierarchical index of fingerprints in Gray order.

Neighbours in Gray order share most of their bits. Each upper node stands for a run of fingerprints
and keeps the bits that all of them share, as a mask and a pattern. Where the shared bits of two
nodes differ in more places than the radius, no fingerprint below one is near any below the other,
and the whole pair of groups is dropped at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT = 8
PAIRS_AT_ONCE = 1 << 18


@dataclass
class Level:
    pattern: np.ndarray  # bits that all fingerprints of a node share
    mask: np.ndarray  # where they are
    first_key: np.ndarray
    last_key: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def build(codes: np.ndarray, keys: np.ndarray) -> list[Level]:
    """Levels from the fingerprints up to at most ``FANOUT`` nodes; ``codes`` are sorted by key and Gray rank."""
    levels = [Level(codes, np.full(len(codes), ~np.uint64(0)), keys, keys)]
    ones, all_ = codes, codes
    while len(ones) > FANOUT:
        starts = np.arange(0, len(ones), FANOUT)
        ones, all_ = np.bitwise_or.reduceat(ones, starts), np.bitwise_and.reduceat(all_, starts)
        low = levels[-1]
        levels.append(Level(all_, ~(ones ^ all_), low.first_key[starts], low.last_key[np.minimum(starts + FANOUT, len(low.last_key)) - 1]))
    return levels


def _near(level: Level, a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    differing = np.bitwise_count((level.pattern[a] ^ level.pattern[b]) & level.mask[a] & level.mask[b])
    return (differing <= radius) & (level.first_key[b] <= level.last_key[a])


def connect(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair; ``root`` leads from every place to the smallest of its group."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(higher := root[root], root):
            root = higher


def linked_groups(codes: np.ndarray, keys: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that are not alone, each with the first of its group.

    Two fingerprints of the same key link if at most ``radius`` bits differ; groups are what links
    connect. The result has a pair for each fingerprint but the first of a group.
    """
    order = np.lexsort((gray_rank(codes), keys))
    codes, keys = codes[order], keys[order]
    levels, root = build(codes, keys), np.arange(len(codes))
    a, b = np.triu_indices(len(levels[-1].pattern))
    stack = [(len(levels) - 1, a, b)]
    while stack:
        depth, a, b = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            stack += [(depth, a[half:], b[half:]), (depth, a[:half], b[:half])]
            continue
        near = _near(levels[depth], a, b, radius)
        a, b = a[near], b[near]
        if depth == 0:
            same = (a != b) & (keys[a] == keys[b])
            root = connect(root, a[same], b[same])
        elif len(a):
            below, fan = len(levels[depth - 1].pattern), np.arange(FANOUT)
            a, b = np.broadcast_arrays((a[:, None] * FANOUT + fan)[:, :, None], (b[:, None] * FANOUT + fan)[:, None, :])
            a, b = a.ravel(), b.ravel()
            real = (a <= b) & (b < below)
            stack.append((depth - 1, a[real], b[real]))
    member = np.flatnonzero(root != np.arange(len(root)))
    return codes[member], codes[root[member]]
