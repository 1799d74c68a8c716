"""Remove passages that have appeared before, found by recompression.

Each round names runs of a repeated token and pairs of neighbours, by hashes that are
the same everywhere, so equal passages get equal symbols inside, whatever surrounds
them. Each window of words is represented by one such symbol that depends on nothing
outside it. Symbols found in more than one place point to the windows that may repeat;
those are then compared as whole.

Texts are held in shards by id. Shards and buckets of symbols exchange packed arrays, in
which a shard names a symbol or window once however often it holds it.

A null text has no words. Rows without an id come after all others; rows that repeat an
id are one after another. Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.packed import answers, packed, sharded, unpacked
from fundscope.llm.text import Words, mix, words

#: Rounds of pairing. Later symbols depend on more words than most windows have.
ROUNDS = 4
_LAST = np.iinfo(np.int64).max


def _paired(code: np.ndarray, text: np.ndarray, begin: np.ndarray, end: np.ndarray, salt: int) -> tuple[np.ndarray, ...]:
    """One round: a symbol of the left half of all names joins a next one of the right half.

    begin and end bound the words that decide a symbol; begin -1 and the like mean that a text's edge did.
    """
    right = mix(code, salt) >> np.uint64(63) == 1
    joins = np.zeros(len(code), bool)
    joins[:-1] = ~right[:-1] & right[1:] & (text[:-1] == text[1:])
    joined = np.zeros(len(code), bool)
    joined[1:] = joins[:-1]
    before, after = begin.copy(), end.copy()
    edge = np.ones(len(code), bool)
    edge[1:] = text[1:] != text[:-1]
    alone = right & ~joined
    before[1:][alone[1:]] = begin[:-1][alone[1:]]
    before[alone & edge] = begin[alone & edge] - 1
    edge = np.append(edge[1:], True)
    alone = ~right & ~joins
    after[:-1][alone[:-1]] = end[1:][alone[:-1]]
    after[alone & edge] = end[alone & edge] + 1
    first = np.flatnonzero(joins)
    with np.errstate(over="ignore"):
        named = code.copy()
        named[first] = mix(code[first] * np.uint64(0x9E3779B97F4A7C15) + code[first + 1], salt + 100)
    after[first] = after[first + 1]
    kept = ~joined
    return named[kept], text[kept], before[kept], after[kept]


def _runs(code: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words with each run of a repeated word as one symbol; its neighbours decide where a run ends."""
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, len(code)))
    return np.where(size > 1, mix(code[start] + size.astype(np.uint64), 99), code[start]), text[start], start - 1, start + size + 1


def representatives(found: Words, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window its symbol, and a number that tells places of that symbol apart."""
    text, places = found.text, np.arange(len(found.hash))
    levels = [(found.hash, places, places + 1)]
    code, owner, begin, end = _runs(found.hash, text)
    for k in range(ROUNDS):
        code, owner, begin, end = _paired(code, owner, begin, end, k)
        levels.append((code, begin, end))
    symbol, place = np.zeros(len(starts), np.uint64), np.full(len(starts), -1)
    for level, (code, begin, end) in reversed(list(enumerate(levels))):
        open_ = np.flatnonzero(place < 0)
        low = np.searchsorted(begin, starts[open_], "left")
        high = np.searchsorted(end, starts[open_] + size, "right")
        some = high > low
        open_, low, high = open_[some], low[some], high[some]
        order = mix(code, 7)
        span = np.frexp((high - low).astype(float))[1] - 1  # two blocks of 2**span symbols cover the range
        best = np.arange(len(code))
        for k in range(int(span.max()) + 1 if len(span) else 0):
            own = span == k
            a, b = best[low[own]], best[high[own] - (1 << k)]
            least = np.where(order[a] <= order[b], a, b)
            symbol[open_[own]], place[open_[own]] = mix(code[least], 50 + level), least * (ROUNDS + 2) + level
            a, b = best[: max(0, len(best) - (1 << k))], best[1 << k :]
            best = np.where(order[a] <= order[b], a, b)
    return symbol, place


class _Shard:
    """Sorted texts of one shard and the windows in them."""

    def __init__(self, rows: pa.Table, size: int):
        self.rows = rows.take(pc.sort_indices(rows, [("doc", "ascending"), ("text", "ascending")]))
        self.ids = pc.fill_null(self.rows.column("doc"), _LAST).to_numpy()
        self.words = words(self.rows.column("text"))
        count = np.maximum(np.diff(self.words.first) - size + 1, 0)
        self.text = np.repeat(np.arange(len(count)), count)
        self.within = np.arange(len(self.text)) - np.repeat(np.cumsum(count) - count, count)
        self.starts = self.within + self.words.first[self.text]

    def windows(self, which: np.ndarray, size: int) -> np.ndarray:
        """Hashes of some of the windows."""
        code, starts = self.words.hash, self.starts[which]
        with np.errstate(over="ignore"):
            total = np.zeros(len(starts), np.uint64)
            for k in range(size):
                total = total * np.uint64(0x9E3779B97F4A7C17) + code[starts + k]
        return mix(total, 3)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """Rows (doc_id, text, n_words, n_removed): each text without the words of windows that also start earlier.

    Earlier means in a smaller id, or before in the same text. Words that stay are joined by one space.
    """
    shards, parts = sharded(docs, doc_id, text)

    def symbols(rows: pa.Table) -> pa.Table:
        own = _Shard(rows, size)
        symbol, place = representatives(own.words, own.starts, size)
        order = np.argsort(symbol, kind="stable")
        symbol, place = symbol[order], place[order]
        first = np.flatnonzero(np.concatenate([[True], symbol[1:] != symbol[:-1]])) if len(symbol) else np.empty(0, int)
        twice = np.maximum.reduceat(place, first) != np.minimum.reduceat(place, first) if len(first) else np.empty(0, bool)
        code = symbol[first]
        return packed((code % np.uint64(parts)).astype(int), parts, rows.column("shard")[0].as_py(), {"code": code, "twice": twice})

    def shared(rows: pa.Table) -> pa.Table:
        code, twice = unpacked(rows, "code", np.uint64), unpacked(rows, "twice", bool)
        _, place, count = np.unique(code, return_inverse=True, return_counts=True)
        return answers(rows, [len(x) // 8 for x in rows.column("code").to_pylist()], code, twice | (count[place] > 1))

    def candidates(rows: pa.Table, replies: pa.Table) -> pa.Table:
        own = _Shard(rows, size) if rows.num_rows else None
        if own is None or not replies.num_rows:
            return packed(np.empty(0, int), parts, 0, {x: np.empty(0, np.int64) for x in ("code", "doc", "start")})
        symbol, _ = representatives(own.words, own.starts, size)
        which = np.flatnonzero(np.isin(symbol, unpacked(replies, "code", np.uint64)))
        code, first = np.unique(own.windows(which, size), return_index=True)
        order = np.argsort(first)
        code, which = code[order], which[first[order]]
        return packed((code % np.uint64(parts)).astype(int), parts, rows.column("shard")[0].as_py(), {"code": code, "doc": own.ids[own.text[which]], "start": own.within[which].astype(np.int32)})

    def later(rows: pa.Table) -> pa.Table:
        code, doc, start = unpacked(rows, "code", np.uint64), unpacked(rows, "doc", np.int64), unpacked(rows, "start", np.int32)
        order = np.lexsort((start, doc, code))
        again = np.zeros(len(code), bool)
        again[order[1:]] = code[order[1:]] == code[order[:-1]]
        return answers(rows, [len(x) // 8 for x in rows.column("code").to_pylist()], code, again)

    def cleaned(rows: pa.Table, replies: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({"doc": pa.array([], pa.int64()), "text": pa.array([], pa.string()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})
        own = _Shard(rows, size)
        code = own.windows(np.arange(len(own.starts)), size)
        again = np.ones(len(code), bool)
        again[np.unique(code, return_index=True)[1]] = False
        again |= np.isin(code, unpacked(replies, "code", np.uint64))
        cover = np.zeros(len(own.words.hash) + 1, np.int64)
        cover[own.starts[again]] += 1
        np.subtract.at(cover, own.starts[again] + size, 1)
        keep = np.cumsum(cover[:-1]) == 0
        first, left = own.words.first, []
        for i, body in enumerate(own.rows.column("text").cast(pa.binary()).to_pylist()):
            left.append(b" ".join(compress((body or b"").split(), keep[first[i] : first[i + 1]].tolist())))
        gone = np.concatenate([[0], np.cumsum(~keep)])
        return pa.table({"doc": own.rows.column("doc"), "text": pa.array(left, pa.binary()).cast(pa.string()), "n_words": pa.array(np.diff(first)), "n_removed": pa.array(gone[first[1:]] - gone[first[:-1]])})

    reply = "shard int, code binary"
    repeated = shards.applyInArrow(symbols, "bucket int, shard int, code binary, twice binary").groupBy("bucket").applyInArrow(shared, reply)
    windows = shards.cogroup(repeated.groupBy("shard")).applyInArrow(candidates, "bucket int, shard int, code binary, doc binary, start binary")
    seen = windows.groupBy("bucket").applyInArrow(later, reply)
    result = shards.cogroup(seen.groupBy("shard")).applyInArrow(cleaned, "doc long, text string, n_words long, n_removed long")
    return result.select(F.col("doc").alias(doc_id), F.col("text").alias(text), "n_words", "n_removed")
