"""K2-treap: a compressed quadtree over a sparse grid whose cells know the largest value below them.

Rows are terms and columns are documents. A cell of the tree covers a square of the grid and
keeps four bits for its non-empty quarters, the place of the first of these, and the largest
value in the square. So the best column for a set of rows can be found by looking at ranges
of columns in the order of what they can reach at most.
"""

from __future__ import annotations

import numpy as np

_ONES = np.array([bin(k).count("1") for k in range(16)], np.int64)


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero bit before every bit of numbers below 2**31."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


class Treap:
    """The tree over cells (row, column, value) with values above 0; no cell may repeat."""

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray):
        self.height = max(int(max(row.max(initial=0), column.max(initial=0))).bit_length(), 1)
        code = _spread(row) << np.uint64(1) | _spread(column)
        order = np.argsort(code)
        code, top = code[order], value[order].astype(np.int64)
        levels = [(np.zeros(len(code), np.uint8), np.zeros(len(code), np.int64), top)]
        for _ in range(self.height):
            quarter, code = np.uint8(1) << (code & np.uint64(3)).astype(np.uint8), code >> np.uint64(2)
            begin = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])) if len(code) else np.empty(0, np.int64)
            code = code[begin]
            if len(begin):
                quarter, top = np.bitwise_or.reduceat(quarter, begin), np.maximum.reduceat(top, begin)
            levels.append((quarter[: len(begin)], begin, top))
        levels.reverse()
        below = np.cumsum([len(level[0]) for level in levels])
        self.mask = np.concatenate([level[0] for level in levels])
        self.first = np.concatenate([level[1] + at for level, at in zip(levels, below)])
        self.top = np.concatenate([level[2] for level in levels])

    def _down(self, cell: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The given quarter of each cell, or -1 where it is empty."""
        mask = np.where(cell >= 0, self.mask[cell], 0)
        place = self.first[cell] + _ONES[mask & ((1 << quarter) - 1)]
        return np.where(mask >> quarter & 1, place, -1)

    def best(self, rows: np.ndarray, count: int, least: int = 1, batch: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """The count columns with the largest sums over the rows, as (column, sum), larger sums and then smaller columns first.

        Only sums of at least least count. Ranges of columns wait in a queue with one cell for each row;
        those that can reach most are halved first, a batch at a time.
        """
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.mask) or not len(rows):
            return none
        cell, depth, start = np.zeros((1, len(rows)), np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        most = np.array([self.top[0] * len(rows)])
        found, total = none
        while len(most):
            open_ = most >= least
            cell, depth, start, most = cell[open_], depth[open_], start[open_], most[open_]
            take = np.zeros(len(most), bool)
            take[np.argpartition(-most, batch)[:batch] if len(most) > batch else slice(None)] = True
            now, level, begin = cell[take], depth[take], start[take]
            cell, depth, start, most = cell[~take], depth[~take], start[~take], most[~take]
            low = (rows[None, :] >> (self.height - 1 - level)[:, None] & 1) * 2
            half = np.concatenate([self._down(now, low), self._down(now, low + 1)])
            reach = np.where(half >= 0, self.top[half], 0).sum(axis=1)
            level = np.tile(level + 1, 2)
            begin = np.concatenate([begin, begin + (1 << (self.height - level[: len(begin)]))])
            done = level == self.height
            if (done & (reach >= least)).any():
                own = done & (reach >= least)
                found, total = np.concatenate([found, begin[own]]), np.concatenate([total, reach[own]])
                order = np.lexsort((found, -total))[:count]
                found, total = found[order], total[order]
                if len(found) == count:
                    least = max(least, int(total[-1]))
            more = ~done & (reach >= least)
            cell, depth = np.concatenate([cell, half[more]]), np.concatenate([depth, level[more]])
            start, most = np.concatenate([start, begin[more]]), np.concatenate([most, reach[more]])
        return found, total
