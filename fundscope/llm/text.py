"""Vectorized words of a text column, for functions that run inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Words are hashed to 64 bits, so that tasks on any machine give
the same word the same number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Texts are hashed in slices of about this many bytes, and handled in batches of so many; one longer text is one of its own.
SLICE_BYTES, BATCH_BYTES = 1 << 20, 4 << 20

_BASE = 0x9E3779B97F4A7C17
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    with np.errstate(over="ignore"):
        x = x + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) & _MASK)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(256, dtype=np.uint64), 1) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0][:n], _powers[1][:n]


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after another, and where each begins and ends; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Words of a list of texts. first[i]:first[i+1] are those of text i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """Number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Words of the texts with their hashes; lower changes A-Z to a-z first."""
    data, at = flat(column)
    if lower:
        data = _LOWER[data]
    cuts = _slices(at)
    parts = [_words(data[at[a] : at[b]], at[a : b + 1] - at[a]) for a, b in zip(cuts, cuts[1:])]
    if not parts:
        none = np.empty(0, np.int64)
        return Words(data, none, none, np.zeros(len(at), np.int64), np.empty(0, np.uint64))
    shift = np.cumsum([0, *(len(p[0]) for p in parts)])
    return Words(
        data,
        np.concatenate([p[0] + at[a] for p, a in zip(parts, cuts)]),
        np.concatenate([p[1] + at[a] for p, a in zip(parts, cuts)]),
        np.concatenate([np.zeros(1, np.int64), *(p[2][1:] + s for p, s in zip(parts, shift))]),
        np.concatenate([p[3] for p in parts]),
    )


def _slices(at: np.ndarray) -> list[int]:
    cuts = [0]
    while cuts[-1] < len(at) - 1:
        cuts.append(max(cuts[-1] + 1, int(np.searchsorted(at, at[cuts[-1]] + SLICE_BYTES, "right")) - 1))
    return cuts


def _words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = at[1:-1]
    here = edge[(edge > 0) & (edge < len(data))]
    begins[here] |= inside[here + 1]
    ends[here - 1] |= inside[here]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(len(data) + 1)
    with np.errstate(over="ignore"):
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * power[:-1], out=total[1:])
        code = mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
    return start, end, np.searchsorted(start, at), code


def shingles(found: Words, size: int, whole: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each run of size words; whole: a shorter text is one run."""
    n = np.diff(found.first)
    count = np.maximum(n - size + 1, 0)
    text = np.repeat(np.arange(len(n)), count)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(found.first[:-1], count)
    code = run_hash(found.hash, begin, size)
    short = np.flatnonzero((n > 0) & (n < size)) if whole else np.empty(0, np.int64)
    if len(short):
        own = np.array([run_hash(found.hash, found.first[i : i + 1], int(n[i]))[0] for i in short], np.uint64)
        text, code = np.concatenate([text, short]), np.concatenate([code, own])
    return text, code


def run_hash(code: np.ndarray, begin: np.ndarray, size: int) -> np.ndarray:
    """Hash of the size words from each begin on."""
    with np.errstate(over="ignore"):
        total = np.full(len(begin), size, np.uint64)
        for k in range(size):
            total = total * np.uint64(_BASE) + code[begin + k]
        return mix(total, 2)


def sliced(batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most limit bytes of text, or of one text."""
    for batch in batches:
        at = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False))])
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(at, at[a] + limit, "right")) - 1)
            yield batch.slice(a, b - a)
            a = b


def unused(df: DataFrame, name: str) -> str:
    """A column name that the rows don't have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
