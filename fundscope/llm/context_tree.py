"""Context-tree weighting over bytes.

Each byte is eight binary choices. For every choice there is a tree of contexts: the
bytes before it, the nearest first. A node estimates the next bit by its own counts
(Krichevsky-Trofimov); its weighted estimate mixes that with the one of the next longer
context, by how well each would have coded the training bytes. So all depths count,
each where it helps.

A gram is a byte after its context, as one number: the farthest byte first.
"""

from __future__ import annotations

import numpy as np


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series from x + 6 on."""
    product = np.ones_like(x)
    for k in range(6):
        product *= x + k
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(product)


#: Logarithms of gamma(n + 0.5) and of gamma(n + 1) for the counts n that nearly all nodes have.
_SMALL = np.arange(1 << 16)
_HALF, _WHOLE = log_gamma(_SMALL + 0.5), log_gamma(_SMALL + 1.0)


def _log_kt(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log-probability of a sequence of total bits with so many ones."""
    few = np.minimum(total, len(_SMALL) - 1)
    own = _HALF[np.minimum(ones, few)] + _HALF[np.minimum(total - ones, few)] - _WHOLE[few]
    many = np.flatnonzero(total > few)
    own[many] = log_gamma(ones[many] + 0.5) + log_gamma(total[many] - ones[many] + 0.5) - log_gamma(total[many] + 1.0)
    return own - np.log(np.pi)


def grouped(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the keys, where in it each distinct key begins, and each key's place among the distinct ones."""
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    np.not_equal(key[order[1:]], key[order[:-1]], out=new[1:])
    place = np.empty(len(key), np.int64)
    place[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), place


def suffix(gram: np.ndarray, depth: int) -> np.ndarray:
    """Grams with a context of depth bytes only."""
    return gram & np.uint64((1 << 8 * (depth + 1)) - 1)


def depths(gram: np.ndarray, number: np.ndarray, below: np.ndarray | None, low: int, high: int) -> tuple[list[tuple[np.ndarray, ...]], tuple[np.ndarray, ...]]:
    """Nodes on the way to each gram, from depth high to low, for grams in order that share their nearest low bytes of context or not at all.

    below has for each gram the weighted estimates of the depth under high, one row a bit;
    None if there is none. Gives for each depth the estimates of a 1 (NaN where training has
    seen nothing), how far they count, and each gram's place at the depth above; then the
    grams, numbers and below of the depth above low.
    """
    out = []
    for d in range(high, low - 1, -1):
        one, share, weighted = np.empty((8, len(gram))), np.empty((8, len(gram)), np.float32), np.zeros((8, len(gram)))
        for j in range(8):
            node = gram >> np.uint64(8 - j)
            new = np.ones(len(gram), bool)
            np.not_equal(node[1:], node[:-1], out=new[1:])
            first, of = np.flatnonzero(new), np.cumsum(new) - 1
            total = np.add.reduceat(number, first)
            ones = np.add.reduceat(number * (gram >> np.uint64(7 - j) & np.uint64(1)).astype(np.int64), first)
            own = _log_kt(ones, total)
            mixed = (own if below is None else np.logaddexp(own, np.add.reduceat(below[j], first)) - np.log(2))
            weighted[j, first] = mixed
            one[j] = np.where(total > 0, (ones + 0.5) / (total + 1), np.nan)[of]
            share[j] = np.exp(own - np.log(2) - mixed)[of]
        shorter = suffix(gram, d - 1)
        order, first, place = grouped(shorter)
        out.append((one, share, place))
        gram, number = shorter[order[first]], np.add.reduceat(number[order], first)
        below = np.stack([np.add.reduceat(w[order], first) for w in weighted])
    return out, (gram, number, below)


#: What is known above depth 0, for each bit: the estimate, its part from the depths so far, and how far longer contexts count.
START = np.repeat([0.5, 0.0, 1.0], 8)[:, None]


def estimated(found: list[tuple[np.ndarray, ...]], state: np.ndarray) -> np.ndarray:
    """The state of each gram, one column a gram, at the deepest of the found depths, from that of the depth above them."""
    for one, share, place in reversed(found):
        last, part, rest = np.split(state[:, place], 3)
        seen = ~np.isnan(one)
        state = np.vstack([np.where(seen, part + rest * one, last), np.where(seen, part + rest * share * one, part), np.where(seen, rest * (1 - share), rest)])
    return state


def log10(gram: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Log-probability of the byte of each gram."""
    bit = gram >> np.arange(7, -1, -1).astype(np.uint64)[:, None] & np.uint64(1) == 1
    return np.log10(np.where(bit, state[:8], 1 - state[:8])).sum(0)
