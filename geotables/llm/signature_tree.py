"""Find the connected groups among token sets by a traversal of two signature trees at once.

A leaf is a set: a bitmap of its tokens, its size, and how many tokens share a bit with
another.  An inner node combines its children's bitmaps with OR and keeps the ranges of
their sizes.  Two nodes can hold a similar pair only if their sizes are close enough and
the common bits, plus the tokens that share bits, allow the needed overlap.  Pairs of nodes
that cannot, or whose sets are all connected already, are left out with all below them.
What remains at the leaves is compared exactly.
"""

from __future__ import annotations

import numpy as np

BITS = 1024
FAN = 8
PAIRS_AT_ONCE = 1 << 17


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets' intersection is at least ``percent`` hundredths of their union."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]))
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(a) + len(b) - common)


class _Level:
    def __init__(self, bitmaps, least, most, shared, low, high):
        self.bitmaps, self.least, self.most, self.shared, self.low, self.high = bitmaps, least, most, shared, low, high

    def parents(self) -> _Level:
        at = np.arange(0, len(self.least), FAN)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, at), np.minimum.reduceat(self.least, at),
            np.maximum.reduceat(self.most, at), np.maximum.reduceat(self.shared, at),
            np.minimum.reduceat(self.low, at), np.maximum.reduceat(self.high, at),
        )

    def possible(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which pairs of nodes may hold a similar pair that is not connected yet."""
        larger = np.maximum(self.least[a], self.least[b])
        fits = np.minimum(self.most[a], self.most[b]) * 100 >= percent * larger
        fits &= (self.low[a] != self.high[b]) | (self.high[a] != self.low[b])
        a, b, keep = a[fits], b[fits], np.flatnonzero(fits)
        bits = np.bitwise_count(self.bitmaps[a] & self.bitmaps[b]).sum(axis=1, dtype=np.int64)
        overlap = bits + np.minimum(self.shared[a], self.shared[b])
        return keep[overlap * 100 >= percent * larger[fits]]


def connect(sets: list[np.ndarray], labels: np.ndarray, percent: int, seen: np.ndarray | None = None) -> np.ndarray:
    """Labels after joining all groups that a similar pair links; each becomes the smallest of its labels.

    ``labels`` names the groups known before.  Pairs of sets marked in ``seen`` were compared earlier.
    """
    order = np.lexsort((labels, [s[0] for s in sets]))  # similar sets often share their smallest hash
    sets, names = [sets[i] for i in order], np.unique(labels)
    group = np.searchsorted(names, labels[order])
    seen = np.zeros(len(sets), bool) if seen is None else seen[order]
    parent = np.arange(len(names))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def compare(i: int, j: int) -> None:
        a, b = root(group[i]), root(group[j])
        if a != b and not (seen[i] and seen[j]) and similar(sets[i], sets[j], percent):
            parent[max(a, b)] = min(a, b)

    def current() -> np.ndarray:
        return np.array([root(i) for i in range(len(names))])[group]

    for i in range(len(sets) - 1):
        compare(i, i + 1)
    sizes = np.array([len(s) for s in sets])
    spread = np.zeros((len(sets), BITS), bool)
    spread[np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets) % np.uint64(BITS)] = True
    now = current()
    levels = [_Level(np.packbits(spread, axis=1).view(np.uint64), sizes, sizes, sizes - spread.sum(axis=1), now, now)]
    while len(levels[-1].least) > 1:
        levels.append(levels[-1].parents())

    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        depth, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            waiting += [(depth, a[i : i + PAIRS_AT_ONCE], b[i : i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        keep = levels[depth].possible(a, b, percent)
        a, b = a[keep], b[keep]
        if depth == 0:
            for i in range(0, len(a), 1000):
                now = current()
                some = slice(i, i + 1000)
                apart = now[a[some]] != now[b[some]]
                for pair in zip(a[some][apart].tolist(), b[some][apart].tolist()):
                    compare(*pair)
        elif len(a):
            below = len(levels[depth - 1].least)
            a = np.repeat(a * FAN, FAN * FAN) + np.tile(np.repeat(np.arange(FAN), FAN), len(a))
            b = np.repeat(b * FAN, FAN * FAN) + np.tile(np.tile(np.arange(FAN), FAN), len(b))
            real = (a <= b) & (b < below) & ((depth > 1) | (a < b))
            waiting.append((depth - 1, a[real], b[real]))
    out = np.empty_like(labels)
    out[order] = names[current()]
    return out
