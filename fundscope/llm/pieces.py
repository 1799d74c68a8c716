"""Exact encoding and decoding with a merge-type (BPE) SentencePiece model.

The library's result is the end of a long list of merges. This encoder finds it by
backtracking instead: it takes the longest piece at each position, checks that each
two neighbours would stay apart if their joint text were merged again, and tries a
shorter piece, or steps back, when they would not. A bit for each position remembers
where a continuation has failed, so no position is tried twice.

A null text has no ids, like an empty one. Repeated rows get equal results.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from operator import add

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fundscope.llm.text import sliced, unused

SPACE = "▁"
#: Pairs of pieces whose fit a task remembers; words it remembers twice over, and the longest of them.
PAIRS, WORDS, WORD_CHARS = 400_000, 100_000, 48


class Codec:
    """A model file's pieces with both directions. The file must hold a BPE model with identity normalization."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.piece = [model.id_to_piece(i) for i in ids]
        self.score = [model.get_score(i) for i in ids]
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.id = {self.piece[i]: i for i in plain}
        self.byte = {int(self.piece[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        self.unknown = model.unk_id()
        made = {text: i for text, i in self.id.items() if len(self.merged(text)) == 1}  # merging can produce these
        self.matches = ahocorasick.Automaton()
        self.chars = [len(x) for x in self.piece]
        self.shorter = [-1] * len(self.piece)  # the next shorter piece that begins alike
        for text, i in made.items():
            self.matches.add_word(text, (len(text) - 1, i))
            self.shorter[i] = next((made[text[:k]] for k in range(len(text) - 1, 0, -1) if text[:k] in made), -1)
        self.matches.make_automaton()
        #: Two characters that no piece holds side by side are never merged over.
        self.pairs = {text[k : k + 2] for text in self.id for k in range(len(text) - 1)}
        self.letters = {text for text in self.id if len(text) == 1}
        self.apart = all(SPACE not in text.lstrip(SPACE) for text in self.id)
        surface = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i) else self.piece[i].replace(SPACE, " ").encode() for i in ids]
        for value, i in self.byte.items():
            surface[i] = bytes([value])
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.length = np.array([len(x) for x in surface], np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self._fits: dict[int, int] = {}
        self._known, self._parts = _Memory(self.segment), _Memory(self.backtrack)

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-scored neighbours are merged until none can be."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                i = self.id.get(parts[k] + parts[k + 1])
                if i is not None and (best is None or self.score[i] > best):
                    best, at = self.score[i], k
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, a: int, b: int) -> bool:
        """Whether a and b stay apart when their joint text is merged again."""
        x, y = self.piece[a], self.piece[b]
        return x[-1] + y[0] not in self.pairs or self.merged(x + y) == [x, y]

    def fitting(self, last: int, i: int) -> int:
        """The longest piece, of i and the shorter ones that begin alike, that stays apart from last; -1 if none does."""
        while i >= 0 and last >= 0 and not self.fits(last, i):
            i = self.shorter[i]
        return i

    def backtrack(self, text: str) -> list[int]:
        """Ids of a text, all of whose characters are pieces."""
        size, known, chars, shorter = len(text), self._fits, self.chars, self.shorter
        longest = [-1] * size
        for end, (back, i) in self.matches.iter(text):
            longest[end - back] = i
        open_ = bytearray(b"\1") * (size + 1)
        taken: list[int] = []
        last, at, i = -1, 0, longest[0]
        while True:
            while i >= 0:
                pair = last << 32 | i
                if pair in known:
                    i = known[pair]
                else:
                    if len(known) > PAIRS:
                        known.clear()
                    i = known[pair] = self.fitting(last, i)
                if i < 0 or open_[at + chars[i]]:
                    break
                i = shorter[i]
            if i >= 0:
                taken.append(i)
                at += chars[i]
                if at == size:
                    return taken
                last, i = i, longest[at]
            elif taken:
                open_[at] = 0
                at -= chars[taken[-1]]
                i = shorter[taken.pop()]
                last = taken[-1] if taken else -1
            else:
                raise ValueError(f"no encoding of {text!r}")

    def segment(self, text: str) -> bytes:
        """Ids, as 32-bit numbers, of a piece of text over whose ends nothing merges."""
        if text.lstrip(SPACE).isalpha() and self.letters.issuperset(text):
            return array("i", self.backtrack(text)).tobytes()
        ids: list[int] = []
        cuts = [k for k, pair in enumerate(map(add, text, text[1:]), 1) if pair not in self.pairs]
        for a, b in zip([0, *cuts], [*cuts, len(text)]):
            part = text[a:b]
            if b > a + 1:
                ids += self._parts[part]
            elif part in self.id:
                ids.append(self.id[part])
            else:
                ids += [self.byte.get(x, self.unknown) for x in part.encode()] if self.byte else [self.unknown]
        return array("i", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as 32-bit numbers."""
        if not text:
            return b""
        text = (SPACE + text).replace(" ", SPACE)
        if not self.apart:
            return self.segment(text)
        return b"".join(map(self._known.__getitem__, _SEGMENT.findall(text)))

    def decode(self, ids: np.ndarray, at: np.ndarray) -> pa.Array:
        """Texts of lists of ids; ids[at[i]:at[i+1]] is list i. Bytes that are not UTF-8 become U+FFFD."""
        length = self.length[ids]
        end = np.concatenate([[0], np.cumsum(length)])
        data = self.surface[np.repeat(self.begin[ids] - end[:-1], length) + np.arange(end[-1])]
        offsets = end[at]
        full = np.flatnonzero(np.diff(offsets) > 0)
        lead = offsets[full][data[offsets[full]] == 32]
        data = np.delete(data, lead)
        offsets = offsets - np.searchsorted(lead, offsets, "left")
        raw = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        try:
            return raw.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.as_py().decode("utf-8", "replace") for x in raw], pa.string())


_SEGMENT = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class _Memory(dict):
    """Results by text, worked out when first asked for. Those not asked for again in a while are forgotten."""

    def __init__(self, work: Callable[[str], Sequence]):
        self.work, self.before = work, {}

    def __missing__(self, text: str) -> Sequence:
        ids = self.before.get(text)
        if ids is None:
            ids = self.work(text)
        if len(text) <= WORD_CHARS:
            if len(self) >= WORDS:
                self.before = dict(self)
                self.clear()
            self[text] = ids
        return ids


@lru_cache(2)
def codec(path: str) -> Codec:
    """The model, read once in each Python process."""
    return Codec(path)


def _encoded(column: pa.Array, model: Codec) -> pa.Array:
    ids = [model.encode(x) for x in column.to_pylist()]
    at = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
    values = pa.array(np.frombuffer(b"".join(ids), np.int32))
    return pa.ListArray.from_arrays(pa.array(at), values)


def encode(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the ids of each text as an array, and under the name decoded, if given, the text that they decode to.

    model_file must be readable under that path on every machine.
    """
    ids = unused(docs, ids)
    more = [T.StructField(ids, T.ArrayType(T.IntegerType()))]
    if decoded:
        decoded = unused(docs, decoded)
        more.append(T.StructField(decoded, T.StringType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = codec(model_file)
        for batch in sliced(batches, text, 1 << 20):
            found = [_encoded(batch.column(text), model)]
            if decoded:
                found.append(model.decode(found[0].values.to_numpy(), found[0].offsets.to_numpy()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, ids, *[decoded] * bool(decoded)])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *more]))


def decode(docs: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of each array of ids; null is an empty text, and null ids within it are left out."""
    text = unused(docs, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = codec(model_file)
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                column = pc.fill_null(part.column(ids), pa.scalar([], part.column(ids).type))
                values = column.flatten()
                at = np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy(False))])
                if values.null_count:
                    real = values.is_valid().to_numpy(False)
                    at, values = np.concatenate([[0], np.cumsum(real)])[at], values.drop_null()
                yield pa.RecordBatch.from_arrays([*part.columns, model.decode(values.to_numpy(), at)], [*part.schema.names, text])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(text, T.StringType())]))
