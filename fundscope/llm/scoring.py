"""Score texts by a byte model trained on part of them, next to a plain word model.

The byte model is a context tree. It reads a text as its words in lower case (A-Z only),
each followed by a space, and an end. The word model knows how often each word was seen.
Counts of words and of contexts are exact over all training texts, however many there are.

A null text has no words, only the end. Rows without an id are scored, and those that
repeat an id are scored each by its own text.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.context_tree import START, depths, estimated, grouped, log10, suffix
from fundscope.llm.text import BATCH_BYTES, SLICE_BYTES, Words, mix, unused, words

#: Bytes of context; a gram of at most 7 is one number.
DEPTH = 7
#: Contexts from so many bytes on are in the bucket of their nearest so many.
LOWS = (0, 2, 4)
#: Texts are held in shards of about this many bytes. Larger ones ask less, as grams repeat, but need more memory.
SHARD_BYTES = 12 << 20
#: Log-probabilities of bytes travel as whole multiples of one in so many: likely bytes, which are most, then have small numbers.
STEPS = 1 << 17
#: The end of a text, as a byte and as a word.
END_BYTE, END_WORD = 10, np.uint64(0)


def grams(found: Words, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Gram of each byte of the texts as the model reads them, and where each text begins. Before a text stand ends."""
    read = np.concatenate([[0], np.cumsum(found.end - found.start + 1)])[found.first] + np.arange(len(found.first))
    gram, cuts = np.empty(read[-1], np.uint64), [0]
    while cuts[-1] < len(read) - 1:
        a = cuts[-1]
        cuts.append(max(a + 1, int(np.searchsorted(read, read[a] + SLICE_BYTES, "right")) - 1))
        own = slice(found.first[a], found.first[cuts[-1]])
        part = Words(found.data, found.start[own], found.end[own], found.first[a : cuts[-1] + 1] - found.first[a], found.hash[own])
        gram[read[a] : read[cuts[-1]]] = _grams(part, depth)
    return gram, read


def _grams(found: Words, depth: int) -> np.ndarray:
    size = found.end - found.start + 1
    after = np.cumsum(np.concatenate([[0], size]))
    texts = len(found.first) - 1
    begin = after[found.first] + np.arange(texts + 1)
    at = after[:-1] + found.text + 7 * (found.text + 1)
    data = np.full(begin[-1] + 7 * texts + 7, END_BYTE, np.uint8)
    letter = np.arange(after[-1] - len(size)) - np.repeat(np.cumsum(size - 1) - size + 1, size - 1)
    data[np.repeat(at, size - 1) + letter] = found.data[np.repeat(found.start, size - 1) + letter]
    data[at + size - 1] = 32
    window = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    gram = window[np.arange(begin[-1]) + 7 * np.repeat(np.arange(texts), np.diff(begin))].astype(np.uint64)
    return suffix(gram, depth)


def counted_keys(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often each is there. Sorts the keys in place, as there may be many."""
    key.sort()
    new = np.ones(len(key), bool)
    np.not_equal(key[1:], key[:-1], out=new[1:])
    first = np.flatnonzero(new)
    return key[first], np.diff(np.append(first, len(key)))


def finder(distinct: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the places of keys among the distinct ones, where all of them are.

    A hash of the key is its address in a table; keys whose address another one took are in the next table.
    """
    tables, left = [], np.arange(len(distinct), dtype=np.int32)
    address = lambda key, bits, seed: mix(key, seed) >> np.uint64(64 - bits)
    while len(left):
        bits = len(left).bit_length() + 1
        table, at = np.zeros(1 << bits, np.int32), address(distinct[left], bits, len(tables))
        table[at] = left
        tables.append((bits, table))
        left = left[table[at] != left]

    def find(key: np.ndarray) -> np.ndarray:
        place, rest = np.zeros(len(key), np.int32), np.arange(len(key))
        for seed, (bits, table) in enumerate(tables):
            place[rest] = table[address(key[rest], bits, seed)]
            rest = rest[distinct[place[rest]] != key[rest]]
        return place

    return find


def squeezed(x: np.ndarray) -> bytes:
    """The numbers' bytes, first all first ones, compressed."""
    plain = x.reshape(-1).view(np.uint8).reshape(-1, x.itemsize).T.tobytes()
    return len(plain).to_bytes(8, "little") + pa.compress(plain, "zstd", asbytes=True)


def spread(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    """The numbers of all rows, one row after another."""
    plain = [pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd", asbytes=True) for x in rows.column(name).to_pylist()]
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(x, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0] for x in plain)])


def dealt(code: np.ndarray, parts: int) -> np.ndarray:
    """Buckets of the codes, as the smallest kind of number that holds them, since numpy sorts short ones much faster."""
    return (code % np.uint64(parts)).astype(np.min_scalar_type(parts))


def near(gram: np.ndarray, low: int, parts: int) -> np.ndarray:
    """Buckets of the grams, by their nearest low bytes of context."""
    return dealt(mix(suffix(gram, low) >> np.uint64(8)), parts) if low else np.zeros(len(gram), np.uint8)


def question(shard: int, bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """A row for each bucket with its part of each column."""
    order, first, _ = grouped(bucket)
    edges = np.append(first, len(bucket))
    parts = {n: pa.array([squeezed(x[order[a:b]]) for a, b in zip(edges, edges[1:])], pa.binary()) for n, x in columns.items()}
    return pa.table({"bucket": pa.array(bucket[order[first]].astype(np.int32)), "shard": pa.array(np.full(len(first), shard), pa.int32()), **parts})


def replied(rows: pa.Table, asked: str, answer: np.ndarray) -> pa.Array:
    """The answers to a bucket's questions, a part for each row of 8-byte numbers that it was asked."""
    edges = np.cumsum([0, *(int.from_bytes(x[:8], "little") // 8 for x in rows.column(asked).to_pylist())])
    return pa.array([squeezed(answer[a:b]) for a, b in zip(edges, edges[1:])], pa.binary())


def answered(rows: pa.Table, bucket: np.ndarray, kind: type, width: int = 1) -> np.ndarray:
    """The buckets' answers in the order of what was asked."""
    out = np.empty((len(bucket), width), kind)
    out[np.argsort(bucket, kind="stable")] = spread(rows.sort_by("bucket"), "answer", kind).reshape(-1, width)
    return out


QUESTION, ANSWER = "bucket int, shard int, gram binary, seen binary, below binary", "shard int, bucket int, answer binary"


def byte_scores(questions: DataFrame, depth: int, parts: int) -> DataFrame:
    """For the grams that shards ask for, the log-probabilities of their bytes.

    Contexts are spread over buckets by their nearest bytes, so that all longer ones are in
    the same bucket. The buckets of long contexts ask those of shorter ones in turn, whose
    last has at most 65536 grams. Grams travel with their bytes reversed and in that order:
    those of a bucket then share their first bytes with their neighbours and compress well.
    """
    lows = [k for k in LOWS if k <= depth]
    highs = [*(k - 1 for k in lows[1:]), depth]

    def found(rows: pa.Table, low: int, high: int) -> tuple:
        gram = spread(rows, "gram", np.uint64).byteswap()
        order, first, place = grouped(gram)
        number = np.add.reduceat(spread(rows, "seen", np.int64)[order], first)
        below = spread(rows, "below", np.float64).reshape(-1, 8) if high < depth else None
        if below is not None:
            below = np.stack([np.add.reduceat(below[order, j], first) for j in range(8)])
        gram = gram[order[first]]
        return gram, place, *depths(gram, number, below, low, high)

    def up(k: int) -> Callable[[pa.Table], pa.Table]:
        def ask(rows: pa.Table) -> pa.Table:
            gram, number, below = found(rows, lows[k], highs[k])[3]
            return question(rows.column("bucket")[0].as_py(), near(gram, lows[k - 1], parts), {"gram": gram.byteswap(), "seen": number, "below": below.T})
        return ask

    def down(k: int) -> Callable[..., pa.Table]:
        def answer(rows: pa.Table, replies: pa.Table | None) -> pa.Table:
            gram, place, nodes, above = found(rows, lows[k], highs[k])
            state = estimated(nodes, answered(replies, near(above[0], lows[k - 1], parts), np.float64, 24).T if k else START)
            value = np.rint(log10(gram, state) * -STEPS).astype(np.int32) if highs[k] == depth else state.T
            return pa.table({"shard": rows.column("shard"), "bucket": rows.column("bucket"), "answer": replied(rows, "gram", value[place])})
        return answer

    asks = [questions]
    for k in range(len(lows) - 1, 0, -1):
        asks.insert(0, asks[0].groupBy("bucket").applyInArrow(up(k), QUESTION))
    last = down(0)
    replies = asks[0].groupBy("bucket").applyInArrow(lambda rows: last(rows, None), ANSWER)
    for k in range(1, len(lows)):
        replies = asks[k].groupBy("bucket").cogroup(replies.withColumnRenamed("shard", "to").groupBy("to")).applyInArrow(down(k), ANSWER)
    return replies


def score(docs: DataFrame, learns: Column, doc_id: str = "doc_id", text: str = "text", depth: int = DEPTH) -> DataFrame:
    """Rows (doc_id, learned, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte); learns says which rows train.

    Scores are log10 probabilities; bits_per_byte is the model's code length for each byte that it reads.
    """
    mark = unused(docs, "learns")
    docs = docs.withColumn(mark, F.coalesce(learns, F.lit(False)))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low = max(k for k in LOWS if k <= depth)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    # Texts without an id are told apart by what they say.
    shard = F.pmod(F.xxhash64(doc_id, text), F.lit(size // SHARD_BYTES + 1)).cast("int")
    shards = docs.select(shard.alias("shard"), F.col(doc_id).alias("doc"), F.col(mark).alias("learns"), F.col(text).alias("text")).groupBy("shard")

    def tokens(rows: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Words; all distinct tokens, the end first; the place of each word among them; which rows train."""
        found = words(rows.column("text"), lower=True)
        code, place = np.unique(np.concatenate([[END_WORD], found.hash]), return_inverse=True)
        return found, code, place[1:], rows.column("learns").to_numpy()

    def count(rows: pa.Table) -> pa.Table:
        found, code, place, own = tokens(rows)
        number = np.bincount(place[own[found.text]], minlength=len(code))
        number[0] += own.sum()
        return question(rows.column("shard")[0].as_py(), dealt(code, parts), {"code": code, "number": number})

    def ask(rows: pa.Table) -> pa.Table:
        gram, begin = grams(words(rows.column("text"), lower=True), depth)
        gram.byteswap(inplace=True)
        own = np.repeat(rows.column("learns").to_numpy(), np.diff(begin))
        learned, others = gram[own], gram[~own]
        del gram, own
        learned, number = counted_keys(learned)
        different, _ = counted_keys(np.concatenate([learned, counted_keys(others)[0]]))
        seen = np.zeros(len(different), np.int64)
        seen[np.searchsorted(different, learned)] = number
        return question(rows.column("shard")[0].as_py(), near(different.byteswap(), low, parts), {"gram": different, "seen": seen, "below": np.empty((len(different), 0))})

    def merge(rows: pa.Table) -> pa.Table:
        order, first, place = grouped(spread(rows, "code", np.uint64))
        total = np.add.reduceat(spread(rows, "number", np.int64)[order], first)
        sums = [[int(total.sum()), int((total > 0).sum())], *([0, 0] for _ in range(rows.num_rows - 1))]
        return pa.table({"shard": rows.column("shard"), "bucket": rows.column("bucket"), "answer": replied(rows, "code", total[place]), "tokens": pa.array([x[0] for x in sums], pa.int64()), "different": pa.array([x[1] for x in sums], pa.int64())})

    def judge(rows: pa.Table, replies: pa.Table) -> pa.Table:
        names = ["doc", "learned", "n_tokens", "n_known", "base", "score", "n_bytes"]
        if not rows.num_rows:
            return pa.table([pa.array([], k) for k in (rows.schema.field("doc").type, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64())], names)
        found, code, place, own = tokens(rows)
        about_words = replies.column("words")
        number = answered(replies.filter(about_words), dealt(code, parts), np.int64)[:, 0]
        sums = lambda x, at: (total := np.concatenate([[0], np.cumsum(x)]))[at[1:]] - total[at[:-1]]
        n = np.diff(found.first) + 1
        known = sums(number[place] > 0, found.first) + (number[0] > 0)
        base = sums(np.log10(number[place] + 1), found.first) + np.log10(number[0] + 1)
        gram, begin = grams(found, depth)
        gram.byteswap(inplace=True)
        del found, place
        pieces = [counted_keys(gram[a : a + BATCH_BYTES].copy())[0] for a in range(0, len(gram), BATCH_BYTES)]
        different, _ = counted_keys(np.concatenate(pieces))
        del pieces
        chance = answered(replies.filter(pc.invert(about_words)), near(different.byteswap(), low, parts), np.int32)[:, 0] * np.float32(-1 / STEPS)
        find, value = finder(different), np.empty(len(gram), np.float32)
        for a in range(0, len(gram), SLICE_BYTES):
            value[a : a + SLICE_BYTES] = chance[find(gram[a : a + SLICE_BYTES])]
        return pa.table([rows.column("doc"), pa.array(own), pa.array(n), pa.array(known), pa.array(base), pa.array(np.add.reduceat(value, begin[:-1], dtype=float)), pa.array(np.diff(begin))], names)

    counted = shards.applyInArrow(count, "bucket int, shard int, code binary, number binary").groupBy("bucket").applyInArrow(merge, f"{ANSWER}, tokens long, different long")
    kind = docs.schema[doc_id].dataType.simpleString()
    replies = counted.select("shard", "bucket", "answer", F.lit(True).alias("words")).unionByName(byte_scores(shards.applyInArrow(ask, QUESTION), depth, parts).withColumn("words", F.lit(False)))
    judged = shards.cogroup(replies.groupBy("shard")).applyInArrow(judge, f"doc {kind}, learned boolean, n_tokens long, n_known long, base double, score double, n_bytes long")
    all_tokens, different = (counted.agg(F.sum(c)).scalar() for c in ("tokens", "different"))
    return judged.select(
        F.col("doc").alias(doc_id), "learned", "n_tokens", "n_known", all_tokens.alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(all_tokens + different + 1)).alias("base_score"), "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))
