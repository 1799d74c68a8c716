"""Score texts for toxicity by a classifier that ignores which group a text names.

A logistic model reads the words and five-byte pieces of words that occur in a text. It
learns from labelled texts and from counterfactuals: labelled sentences that name a group,
such as "muslim" or "woman", are repeated with another group's name, and any change of
score between the two is penalised. So a group that toxic texts often insult doesn't make
a neutral mention of it toxic.

A null or empty text gets the score of a text without any known sign. Rows that repeat an
id are scored alike; labels that disagree about an id count as toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.llm.terms import SPACE, plain
from fundscope.llm.text import flat, sliced, unused, words
from fundscope.session import new_work_dir

#: Names of groups that may take each other's place in a sentence.
GROUPS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "queer"),
    ("woman", "man"), ("women", "men"), ("girl", "boy"), ("female", "male"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("immigrant", "refugee", "foreigner", "citizen"), ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "old", "young"),
)

_WORD = np.uint64(1 << 63)


@dataclass
class Model:
    """Signs of toxicity in ascending order with their weights, and the score of a text without any."""

    code: np.ndarray
    weight: np.ndarray
    bias: float


def signs(column: pa.Array | pa.ChunkedArray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and code of each different word and five-byte piece of a text; known: only these codes, as their places."""
    texts = plain(column)
    found = words(texts)
    at, code = [found.text], [found.hash | _WORD]
    data, edge = flat(texts)
    if len(data) > 4:
        letter = data != SPACE
        begin = np.flatnonzero(letter[1:-3] & letter[2:-2] & letter[3:-1])
        piece = np.zeros(len(begin), np.uint64)
        for k in range(5):
            piece = piece << np.uint64(8) | data[begin + k]
        at.append(np.searchsorted(edge, begin, "right") - 1)
        code.append(piece)
    at, code = np.concatenate(at), np.concatenate(code)
    if known is not None:
        slot = lambda x: (x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)
        likely = np.zeros(1 << 18, bool)
        likely[slot(known)] = True
        keep = likely[slot(code)]
        at, code = at[keep], code[keep]
        place = np.minimum(np.searchsorted(known, code), max(len(known) - 1, 0))
        keep = known[place] == code if len(known) else np.zeros(0, bool)
        at, code = at[keep], place[keep].astype(np.uint64)
    order = np.lexsort((code, at))
    at, code = at[order], code[order]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (code[1:] != code[:-1])
    return at[new], code[new]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each sign, the texts and the toxic texts of a batch that hold it."""
    for batch in sliced(batches, "text"):
        at, code = signs(batch.column("text"))
        code, back = np.unique(code, return_inverse=True)
        toxic = batch.column("toxic").to_numpy(False).astype(float)
        counts = np.bincount(back, minlength=len(code)), np.bincount(back, toxic[at], len(code)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), *map(pa.array, counts)], ["code", "n", "bad"])


def swapped(text: str | None, groups=GROUPS) -> list[tuple[str, str]]:
    """Each sentence of a text that names a group, with the same sentence about the next group."""
    after = {name: group[(k + 1) % len(group)] for group in groups for k, name in enumerate(group)}
    name = re.compile(r"\b(" + "|".join(sorted(after, key=len, reverse=True)) + r")\b", re.IGNORECASE)
    sentences = [s for s in re.split(r"[.!?\n]+", text or "") if name.search(s)]
    return [(s, name.sub(lambda m: after[m[0].lower()], s)) for s in sentences]


def _packed(column: pa.Array, known: np.ndarray) -> list[bytes]:
    at, place = signs(column, known)
    edge = np.searchsorted(at, np.arange(len(column) + 1))
    return [place[a:b].astype(np.int32).tobytes() for a, b in zip(edge, edge[1:])]


def _matrix(rows: list[bytes], size: int) -> np.ndarray:
    """One row for each text with 1 for each sign that it holds, and 1 for the bias."""
    found = np.zeros((len(rows), size + 1), np.float32)
    for k, row in enumerate(rows):
        found[k, np.frombuffer(row, np.int32)] = 1
    found[:, size] = 1
    return found


def fit(x: np.ndarray, n: np.ndarray, toxic: np.ndarray, change: np.ndarray, ridge: float, fairness: float, steps: int = 30) -> np.ndarray:
    """Weights of a logistic model by Newton's method, the last one for the bias.

    A row of x stands for n texts, of which some are toxic. The rows of change are differences that the score should not see.
    The bias is held near the share of toxic texts, so that one strong sign is enough.
    """
    base = np.zeros(x.shape[1])
    base[-1] = np.log(toxic.sum() / (n.sum() - toxic.sum()))
    keep = np.full(x.shape[1], ridge)
    keep[-1] = n.sum() / 100
    penalty = np.diag(keep) + fairness * (change.T @ change).astype(float)
    weight = base.copy()

    def loss(w):
        score = x @ w
        return np.sum(n * np.logaddexp(0, score) - toxic * score) + (w - base) @ penalty @ (w - base) / 2

    now = loss(weight)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        slope = x.T @ (n * p - toxic) + penalty @ (weight - base)
        curve = (x * (n * p * (1 - p))[:, None].astype(np.float32)).T @ x + penalty
        step, size = np.linalg.solve(curve + 1e-6 * np.eye(len(weight)), slope), 1.0
        while size > 1e-4 and loss(weight - size * step) > now:
            size /= 2
        weight, before = weight - size * step, now
        now = loss(weight)
        if before - now < 1e-6 * max(before, 1):
            break
    return weight


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", groups=GROUPS, max_docs: int = 20_000,
          max_signs: int = 1_000, min_docs: int = 5, lift: float = 3.0, ridge: float = 0.1, fairness: float = 1.0) -> Model:
    """Fit the model on labelled texts.

    At most about max_docs of them are used, chosen by hash. Signs are the max_signs codes most tied to toxic texts,
    among those in min_docs texts or more that toxic texts hold lift times as often as others do.
    fairness is the penalty for a changed score between a sentence and its counterfactual; at most about max_docs sentences count.
    """
    spark = docs.sparkSession
    marks = labels.where(F.col(doc_id).isNotNull() & F.col(toxic).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg((F.max(toxic) > 0).cast("int").alias("toxic"))
    own = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    chance = (F.shiftrightunsigned(F.xxhash64("id"), 11) + 0.5) / float(1 << 53)
    total = own.select("id").join(marks, "id").count()
    path = new_work_dir(spark, "toxicity")
    own.join(marks.where(chance < max_docs / max(total, 1)), "id").select("text", "toxic").write.parquet(path)
    sample = spark.read.parquet(path)

    n, bad = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < n:
        share = (bad + 0.5) / (n + 1)
        return Model(np.empty(0, np.uint64), np.empty(0), float(np.log(share / (1 - share))))
    counts = sample.mapInArrow(_count, "code long, n long, bad long").groupBy("code").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    tie = F.pow(F.col("bad") * n - F.col("n") * F.lit(bad), F.lit(2.0)) / (F.col("n").cast("double") * (n - F.col("n") + 1))
    likely = counts.where((F.col("n") >= min_docs) & (F.col("bad") * float(n - bad) >= (F.col("n") - F.col("bad")) * float(lift * bad)))
    best = likely.orderBy(tie.desc(), "code").limit(max_signs).collect()
    known = np.sort(np.array([r["code"] for r in best], np.int64).view(np.uint64))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(_packed(batch.column("text"), known), pa.binary()), batch.column("toxic")], ["signs", "toxic"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            both = [p for t in batch.column("text").to_pylist() for p in swapped(t, groups)]
            sides = [pa.array(_packed(pa.array([p[k] for p in both], pa.string()), known), pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(sides, ["one", "other"])

    rows = sample.mapInArrow(held, "signs binary, toxic int").groupBy("signs").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()
    x = _matrix([r["signs"] for r in rows], len(known))
    changed = sample.mapInArrow(pairs, "one binary, other binary").where("one != other").limit(max_docs).collect()
    change = _matrix([r["one"] for r in changed], len(known)) - _matrix([r["other"] for r in changed], len(known))
    weight = fit(x, *(np.array([r[c] for r in rows], float) for c in ("n", "toxic")), change, ridge, fairness)
    return Model(known, weight[:-1], float(weight[-1]))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add toxicity, the model's probability that the text is toxic."""
    name = unused(docs, "toxicity")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text):
            at, place = signs(batch.column(text), sent.value.code)
            total = sent.value.bias + np.bincount(at, sent.value.weight[place.astype(np.int64)], batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -700, 700))))], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))
