"""Groups of sets linked by Jaccard similarity, found with a tree of signatures.

A set's signature is a bitmap with one bit per hashed member. Sets, sorted by size,
are the leaves of a tree whose nodes hold the combined (OR) bitmap and the size
range of all sets below. Two sets cannot share more members than their bitmaps
share bits, plus the members that fell on a bit already set. Walking the tree
against itself, this bound and the size ranges rule out whole pairs of nodes. Pairs
that are left are compared exactly. Nodes whose sets are all linked with each other
already are skipped too, so a large group of near copies costs few comparisons.
"""

from __future__ import annotations

import numpy as np

LEAF = 16
FANOUT = 4


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * shared members >= percent * all members of two sorted sets."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


class _Level:
    """Nodes of one height: combined bitmaps, size ranges, most members without a bit of their own, and their rows."""

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, extra: np.ndarray, start: np.ndarray, stop: np.ndarray):
        self.bits, self.low, self.high, self.extra, self.start, self.stop = bits, low, high, extra, start, stop

    def above(self, fanout: int) -> _Level:
        at = np.arange(0, len(self.low), fanout)
        end = np.minimum(at + fanout, len(self.low)) - 1
        return _Level(
            np.bitwise_or.reduceat(self.bits, at), np.minimum.reduceat(self.low, at), np.maximum.reduceat(self.high, at),
            np.maximum.reduceat(self.extra, at), self.start[at], self.stop[end],
        )

    def possible(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which of the node pairs (``a``, ``b``) may hold two similar sets."""
        t = percent / 100
        least = t / (1 + t) * (self.low[a] + self.low[b])
        fits = (self.high[b] >= t * self.low[a]) & (self.high[a] >= t * self.low[b])
        shared = np.zeros(len(a), "i8")
        shared[fits] = np.bitwise_count(self.bits[a[fits]] & self.bits[b[fits]]).sum(1, dtype="i8")
        return fits & (shared + np.minimum(self.extra[a], self.extra[b]) >= least - 1e-9)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A bitmap per set, about twice as many bits as the largest set has members."""
    width = 1 << int(np.clip(max(map(len, sets)) * 2, 256, 65536) - 1).bit_length()
    bits = np.zeros((len(sets), width // 64), "u8")
    for row, members in zip(bits, sets):
        place = (members & np.uint64(width - 1)).astype("i8")
        np.bitwise_or.at(row, place >> 6, np.uint64(1) << (place & 63).astype("u8"))
    return bits


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each sorted set of unsigned 64-bit hashes a group number; sets linked directly or through others share it."""
    group = np.arange(len(sets))
    if len(sets) < 2:
        return group
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    bits = signatures(sets)
    rows = np.arange(len(sets))
    levels = [_Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(1, dtype="i8"), rows, rows + 1)]
    levels.append(levels[0].above(LEAF))
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].above(FANOUT))

    def walk(height: int, a: int, b: int) -> None:
        level = levels[height]
        first = group[level.start[a]]
        if (group[level.start[a] : level.stop[a]] == first).all() and (group[level.start[b] : level.stop[b]] == first).all() and height:
            return
        if height == 0:
            if group[a] != group[b] and similar(sets[a], sets[b], percent):
                group[group == group[b]] = group[a]
            return
        fanout = LEAF if height == 1 else FANOUT
        below = levels[height - 1]
        left = np.arange(a * fanout, min((a + 1) * fanout, len(below.low)))
        right = np.arange(b * fanout, min((b + 1) * fanout, len(below.low)))
        x, y = np.repeat(left, len(right)), np.tile(right, len(left))
        wanted = x < y if height == 1 else x <= y
        x, y = x[wanted], y[wanted]
        keep = below.possible(x, y, percent) | ((x == y) & (height > 1))
        pairs = sorted(zip(x[keep].tolist(), y[keep].tolist()), key=lambda p: p[1] - p[0])
        for i, j in pairs:
            walk(height - 1, i, j)

    walk(len(levels) - 1, 0, 0)
    result = np.empty_like(group)
    result[order] = group
    return result
