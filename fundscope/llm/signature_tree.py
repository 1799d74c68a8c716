"""Find all similar pairs of sets with a tree of signatures.

A signature is a bitmap with a bit for each element. A node of the tree holds the OR of
the bitmaps below it and the range of their set sizes. Two nodes are walked together, and
left out with all below them as soon as the largest overlap that they allow is too small.
"""

from __future__ import annotations

import numpy as np

FAN = 8


def _parents(x: np.ndarray, how: np.ufunc) -> np.ndarray:
    return how.reduceat(x, np.arange(0, len(x), FAN), axis=0)


class SignatureTree:
    """Tree over sets of distinct 64-bit hashes, in the order of their sizes."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(x) for x in sets])
        self.order = np.argsort(sizes, kind="stable")
        words = 1 << max(0, int(np.ceil(np.log2(max(1, sizes.max()) / 16))))
        bits = np.zeros((len(sets), words * 64), bool)
        for row, i in enumerate(self.order):
            bits[row, (sets[i] % np.uint64(words * 64)).astype(int)] = True
        bitmap = np.packbits(bits, axis=1).view(np.uint64)
        low = high = sizes[self.order]
        #: Elements that share a bit with another one of their set: so many more than bits can two sets have in common.
        hidden = high - np.bitwise_count(bitmap).sum(1, dtype=int)
        self.levels = [(bitmap, low, high, hidden)]
        while len(self.levels[-1][0]) > 1:
            bitmap, low, high, hidden = self.levels[-1]
            self.levels.append((_parents(bitmap, np.bitwise_or), _parents(low, np.minimum), _parents(high, np.maximum), _parents(hidden, np.maximum)))

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of sets that may have that Jaccard similarity; none that has it is missing."""
        a = b = np.zeros(1, int)
        for k in reversed(range(len(self.levels))):
            bitmap, low, high, hidden = self.levels[k]
            if k < len(self.levels) - 1:
                step = np.arange(FAN)
                a, b = (np.repeat(a, FAN * FAN) * FAN + np.tile(np.repeat(step, FAN), len(a)), np.repeat(b, FAN * FAN) * FAN + np.tile(step, len(b) * FAN))
                real = (a <= b) & (b < len(bitmap)) if k else (a < b) & (b < len(bitmap))
                a, b = a[real], b[real]
            kept = []
            for i in range(0, len(a), 50_000):
                x, y = a[i : i + 50_000], b[i : i + 50_000]
                common = np.bitwise_count(bitmap[x] & bitmap[y]).sum(1, dtype=int) + np.minimum(hidden[x], hidden[y])
                most = np.minimum(np.minimum(high[x], high[y]), common)
                kept.append(i + np.flatnonzero(100 * most >= percent * (low[x] + low[y] - most)))
            kept = np.concatenate(kept) if kept else np.empty(0, int)
            a, b = a[kept], b[kept]
        return (self.order[a], self.order[b]) if len(self.order) > 1 else (a[:0], b[:0])


def links(sets: list[np.ndarray], group: list[int], percent: int) -> list[tuple[int, int]]:
    """Similar pairs that join all sets which similar pairs can join; sets of one group count as joined."""
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    first: dict[int, int] = {}
    for i, g in enumerate(group):
        parent[i] = first.setdefault(g, i)
    found = []
    for i, j in zip(*(x.tolist() for x in SignatureTree(sets).pairs(percent))):
        a, b = root(i), root(j)
        if a != b:
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                parent[b] = a
                found.append((i, j))
    return found
