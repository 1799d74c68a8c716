"""Language of a text from piece probabilities, summed over all segmentations of each word.

The pieces are a public tokenizer's vocabulary. For each language a unigram model gives
each piece a probability; a word's probability is the sum over all ways to cut it into
pieces, found by a forward pass. Training repeats expectation and maximization over the
same sums. A word is taken without its non-letters, in lower case, with a mark in front.

A null text, or one without letters, is of the language "und" with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.llm.text import mix, sliced, unused, words

UNKNOWN = "und"
#: A word's letters are taken in blocks of so many at most, so that their probability stays above the smallest number.
BLOCK = 24
#: Parts of a language's documents that are ranked on their own before the whole.
SHARES = 128
#: Probability of a letter that no piece holds.
FLOOR = 1e-7
_MARK = "▁"
_OTHER = regex.compile(r"[^\p{L}]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C17)


class Vocabulary:
    """Pieces by the hash of their characters."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_byte(i)}
        self.pieces = sorted(x for x in pieces if not _OTHER.search(x.lstrip(_MARK)) and x == x.lower())
        self.longest = max(map(len, self.pieces), default=0)
        letters = np.zeros((len(self.pieces), self.longest), np.uint64)
        for i, x in enumerate(self.pieces):
            letters[i, : len(x)] = [ord(c) for c in x]
        sizes = np.array([len(x) for x in self.pieces])
        code = np.zeros(len(self.pieces), np.uint64)
        with np.errstate(over="ignore"):
            for k in range(self.longest):
                code = np.where(k < sizes, code * _FACTOR + mix(letters[:, k]), code)
        self.order = np.argsort(code)
        self.code = code[self.order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[code >> np.uint64(44)] = True

    def find(self, code: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where codes are those of pieces, and which."""
        at = np.nonzero(self.maybe[code >> np.uint64(44)])
        near = np.minimum(np.searchsorted(self.code, code[at]), len(self.code) - 1)
        real = self.code[near] == code[at]
        return (*(x[real] for x in at), self.order[near[real]])


@lru_cache(2)
def vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


def _cut(found: list[str]) -> tuple[list[str], np.ndarray]:
    """Blocks of marked letters, and the word that each comes from."""
    blocks, owner = [], []
    for i, word in enumerate(found):
        letters = _OTHER.sub("", word.lower())
        for a in range(0, len(letters), BLOCK):
            blocks.append((_MARK if not a else "") + letters[a : a + BLOCK])
            owner.append(i)
    return blocks, np.array(owner, np.int64)


def _sums(blocks: list[str], model: np.ndarray, known: Vocabulary, weight: np.ndarray | None = None) -> np.ndarray:
    """Log-probability of each block by language; with weights, expected uses of each piece instead."""
    out = np.zeros((len(blocks), model.shape[1])) if weight is None else np.zeros_like(model)
    order = np.argsort([len(x) for x in blocks], kind="stable")
    for a in range(0, len(order), 20_000):
        own = order[a : a + 20_000]
        size = np.array([len(blocks[i]) for i in own])
        most = int(size.max())
        letters = np.zeros((len(own), most), np.uint64)
        letters[np.arange(most) < size[:, None]] = np.frombuffer("".join(blocks[i] for i in own).encode("utf-32-le"), np.uint32)
        marks, code, steps = mix(letters), np.zeros((len(own), most), np.uint64), {}
        single = np.zeros((len(own), most), bool)
        with np.errstate(over="ignore"):
            for k in range(1, min(known.longest, most) + 1):
                code = code[:, : most - k + 1] * _FACTOR + marks[:, k - 1 :]
                row, at, piece = known.find(code)
                inside = at + k <= size[row]
                row, at, piece = row[inside], at[inside], piece[inside]
                if k == 1:
                    single[row, at] = True
                by = np.argsort(at, kind="stable")
                edges = np.searchsorted(at[by], np.arange(most + 1))
                for j in range(most):
                    if edges[j] < edges[j + 1]:
                        part = by[edges[j] : edges[j + 1]]
                        steps[j, k] = row[part], piece[part]
        forward = np.zeros((most + 1, len(own), model.shape[1]))
        forward[0] = 1
        for j in range(most):
            forward[j + 1] += forward[j] * (~single[:, j] * FLOOR)[:, None]
            for k in range(1, min(known.longest, most - j) + 1):
                if (j, k) in steps:
                    row, piece = steps[j, k]
                    forward[j + k, row] += forward[j, row] * model[piece]
        total = np.maximum(forward[size, np.arange(len(own))], 1e-300)
        if weight is None:
            out[own] = np.log(total)
            continue
        backward = np.zeros_like(forward)
        backward[size, np.arange(len(own))] = weight[own] / total
        for j in reversed(range(most)):
            backward[j] += backward[j + 1] * (~single[:, j] * FLOOR)[:, None]
            for k in range(1, min(known.longest, most - j) + 1):
                if (j, k) in steps:
                    row, piece = steps[j, k]
                    flow = backward[j + k, row] * model[piece]
                    np.add.at(out, piece, forward[j, row] * flow)
                    backward[j, row] += flow
    return out


def train(docs: DataFrame, model_file: str, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
          max_docs: int = 1000, max_words: int = 20_000, rounds: int = 3) -> tuple[list[str], np.ndarray]:
    """Languages and the probability of each piece in each of them.

    The fit takes at most max_docs texts of each language, chosen by a hash of their id,
    and of their words the max_words most frequent ones, so what the driver works on is bounded.
    Rows without text or language are left out.
    """
    labelled = docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang")).where(F.col("lang").isNotNull() & F.col(text).isNotNull() & F.col(doc_id).isNotNull())
    # First within shares of each language, so that the task that ranks a whole language reads at most SHARES * max_docs rows.
    chosen = labelled.withColumn("share", F.pmod(F.hash("id"), F.lit(SHARES)))
    for keys in (["lang", "share"], ["lang"]):
        first = Window.partitionBy(*keys).orderBy(F.xxhash64("id"), "id")
        chosen = chosen.withColumn("n", F.row_number().over(first)).where(F.col("n") <= max_docs).drop("n")
    chosen = chosen.select("id", "lang")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    counts = texts.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''").groupBy("lang", "word").count()
    most = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    rows = counts.withColumn("n", F.row_number().over(most)).where(F.col("n") <= max_words).select("lang", "word", "count").collect()
    known = vocabulary(model_file)
    langs = sorted({r["lang"] for r in rows})
    model = np.full((len(known.pieces), max(1, len(langs))), 1 / len(known.pieces))
    if not rows:
        return langs, model
    found = sorted({r["word"] for r in rows})
    place = {w: i for i, w in enumerate(found)}
    count = np.zeros((len(found), len(langs)))
    for r in rows:
        count[place[r["word"]], langs.index(r["lang"])] = r["count"]
    blocks, owner = _cut(found)
    for _ in range(rounds):
        used = _sums(blocks, model, known, count[owner]) + 0.01
        model = used / used.sum(0)
    return langs, model


def score(column: pa.Array, langs: list[str], model: np.ndarray, known: Vocabulary) -> tuple[list[str], np.ndarray]:
    """Likeliest language of each text and its posterior probability."""
    found = words(column, lower=True)
    _, first, place = np.unique(found.hash, return_index=True, return_inverse=True)
    data = found.data.tobytes()
    blocks, owner = _cut([data[a:b].decode("utf-8", "replace") for a, b in zip(found.start[first], found.end[first])])
    by_word = np.zeros((len(first), model.shape[1] + 1))
    if blocks:
        np.add.at(by_word, owner, np.column_stack([_sums(blocks, model, known), np.ones(len(blocks))]))
    total = np.zeros((len(place) + 1, by_word.shape[1]))
    np.cumsum(by_word[place], axis=0, out=total[1:])
    total = total[found.first[1:]] - total[found.first[:-1]]
    log, letters = total[:, :-1], total[:, -1] > 0.5
    part = np.exp(log - log.max(1, keepdims=True))
    best = log.argmax(1)
    return [langs[k] if ok else UNKNOWN for k, ok in zip(best, letters & bool(langs))], np.where(letters & bool(langs), 1 / part.sum(1), 0.0)


def identify(docs: DataFrame, fitted: tuple[list[str], np.ndarray], model_file: str, text: str = "text") -> DataFrame:
    """Add lang_pred and score to each row."""
    lang, sure = unused(docs, "lang_pred"), unused(docs, "score")
    sent = docs.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, model = sent.value
        for batch in sliced(batches, text):
            found, p = score(batch.column(text), langs, model, vocabulary(model_file))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(p)], [*batch.schema.names, lang, sure])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(lang, T.StringType()), T.StructField(sure, T.DoubleType())]))
