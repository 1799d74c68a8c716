"""Choose documents by importance resampling over hashed n-grams.

Two bags of hashed words and word pairs are learned: from target texts, known to be
good, and from all raw texts. A document's weight is the likelihood ratio of the two;
adding Gumbel noise to its logarithm and taking the largest keys samples documents
without replacement in proportion to their weights. The noise comes from the id, so a
rerun chooses the same documents.

A null text has weight 1, like an empty one. Rows that repeat an id are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.llm.text import shingles, sliced, unused, words
from fundscope.session import new_work_dir


def _features(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of each word and each pair of neighbouring words."""
    found = words(column, lower=True)
    text, pair = shingles(found, 2, whole=False)
    return np.concatenate([found.text, text]), (np.concatenate([found.hash, pair]) % np.uint64(size)).astype(np.int64)


def train(docs: DataFrame, good: DataFrame, doc_id: str = "doc_id", text: str = "text", buckets: int = 10_000, max_good: int = 20_000) -> np.ndarray:
    """Log-ratio of each bucket. good has the ids of target texts, of which at most max_good are learned from, chosen by hash."""
    mark = unused(docs, "is_good")
    ids = good.select(F.col(doc_id).alias("good_id")).where("good_id is not null").distinct().orderBy(F.xxhash64("good_id"), "good_id").limit(max_good)
    marked = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(ids), F.col("id") == F.col("good_id"), "left").select("text", F.col("good_id").isNotNull().alias(mark))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, buckets), np.int64)
        for batch in sliced(batches, "text"):
            at, bucket = _features(batch.column("text"), buckets)
            total[0] += np.bincount(bucket, minlength=buckets)
            total[1] += np.bincount(bucket[batch.column(mark).to_numpy(False)[at]], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total[0]), pa.array(total[1])], ["bucket", "raw", "good"])

    rows = marked.mapInArrow(count, "bucket long, raw long, good long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).collect()
    seen = np.ones((2, buckets))
    for r in rows:
        seen[:, r["bucket"]] += (r["raw"], r["good"])
    return np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())


def weigh(docs: DataFrame, ratio: np.ndarray, text: str = "text") -> DataFrame:
    """Add log_weight, the log-likelihood ratio of the text, and n_grams, what it sums over."""
    weight, grams = unused(docs, "log_weight"), unused(docs, "n_grams")
    sent = docs.sparkSession.sparkContext.broadcast(ratio)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text):
            at, bucket = _features(batch.column(text), len(sent.value))
            total = np.bincount(at, sent.value[bucket], batch.num_rows).astype(float)
            count = np.bincount(at, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total), pa.array(count, pa.int64())], [*batch.schema.names, weight, grams])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(weight, T.DoubleType()), T.StructField(grams, T.LongType())]))


def largest(rows: DataFrame, key: str, tie: str, count: int) -> tuple[float, object] | None:
    """The last row (key, tie) among the count largest keys, smaller ties first; only counts by range reach the driver."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    if low is None or count <= 0:
        return None
    left, inside = count, rows
    for _ in range(8):
        width = (high - low) / 1000
        if width <= 0 or low + width == low:
            break
        place = F.least(F.floor((F.col(key) - low) / width), F.lit(999))
        found = sorted(inside.groupBy(place.alias("place")).count().collect(), reverse=True)
        for place_, n in found:
            if n >= left:
                break
            left -= n
        else:
            place_ = found[-1][0]
        inside = inside.where(place == place_)
        low, high = inside.agg(F.min(key), F.max(key)).first()
        if n <= 10_000:
            break
    return tuple(inside.select(key, tie).orderBy(F.desc(key), tie).limit(left).tail(1)[0])


def resample(docs: DataFrame, ratio: np.ndarray, share: float, doc_id: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """Rows (doc_id, log_weight, n_grams, is_chosen): the share of documents that the weights choose. Rows without an id are never chosen."""
    path = new_work_dir(docs.sparkSession, "quality")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(1 << 53)
    weigh(docs.select(doc_id, text), ratio, text).drop(text).withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    known = rows.where(F.col(doc_id).isNotNull())
    last = largest(known, "sample_key", doc_id, round(share * known.count()))
    key = F.col("sample_key")
    chosen = F.lit(False) if last is None else F.col(doc_id).isNotNull() & ((key > last[0]) | (key == last[0]) & (F.col(doc_id) <= last[1]))
    return rows.select(doc_id, "log_weight", "n_grams", chosen.alias("is_chosen"))
