"""Exchange of packed arrays between shards of texts and buckets of hashes.

A shard holds whole texts and sends each bucket one row with all hashes that fall into
it; the bucket answers each shard with one row. So a shuffle carries few rows with long
binary columns, and a hash that many texts share is sent once by each shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def sharded(docs: DataFrame, doc_id: str, text: str) -> tuple[GroupedData, int]:
    """Texts as (shard, doc, text), grouped by shard, and the number of buckets; both grow with the shuffle partitions."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = F.pmod(F.xxhash64(doc_id), F.lit(4 * parts)).cast("int")
    return docs.select(shard.alias("shard"), F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")).groupBy("shard"), parts


def packed(bucket: np.ndarray, buckets: int, shard: int, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each bucket with its part of each column."""
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(edges))
    parts = {n: pa.array([x[order[edges[b] : edges[b + 1]]].tobytes() for b in full], pa.binary()) for n, x in columns.items()}
    return pa.table({"bucket": pa.array(full, pa.int32()), "shard": pa.array(np.full(len(full), shard), pa.int32()), **parts})


def unpacked(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)


def answers(rows: pa.Table, sizes: list[int], code: np.ndarray, chosen: np.ndarray) -> pa.Table:
    """The chosen codes, sent back to the shards that they came from."""
    edges = np.cumsum([0, *sizes])
    parts = [code[a:b][chosen[a:b]].tobytes() for a, b in zip(edges, edges[1:])]
    return pa.table({"shard": rows.column("shard"), "code": pa.array(parts, pa.binary())})
