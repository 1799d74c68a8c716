"""Find the documents that rank highest for short texts by the terms that they share.

A term counts by how rare it is, w = floor(1000 ln((2N+2) / (2df+1))), and by its share of a
document, tf / (tf + length norm), in whole numbers, so every machine gives the same score.
Each task keeps its documents in K2-treaps over (term, document) and asks them for each text
in turn; what it has found so far tells how much a range of documents must reach to be read.

A null text has no terms. Documents without an id count in the statistics but aren't found;
rows that repeat an id are ranked one by one. Texts without an id are left out, and rows that
repeat one are searched as one text with the terms of all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.terms import plain
from fundscope.llm.text import sliced, words
from fundscope.llm.treap import Treap
from fundscope.session import new_work_dir

#: Cells of the grid of ranges and terms that a search may keep at a time.
QUEUE = 1 << 25


@dataclass
class Queries:
    """Texts of a block: terms of the block in ascending order, and for each text its id and the places of its terms."""

    term: np.ndarray
    ids: list
    rows: list[np.ndarray]


def _read(rows: list, ids: str, text: str) -> Queries:
    found = words(plain(pa.array([r[text] for r in rows], pa.string())))
    term, place = np.unique(found.hash, return_inverse=True)
    own: dict = {}
    for k, r in enumerate(rows):
        own.setdefault(r[ids], []).append(place[found.first[k] : found.first[k + 1]])
    return Queries(term, list(own), [np.unique(np.concatenate(p)) for p in own.values()])


def _postings(docs: DataFrame, doc_id: str, text: str, term: np.ndarray) -> DataFrame:
    """For each document its length in terms, and the places and counts of the given terms in it."""
    sent = docs.sparkSession.sparkContext.broadcast(term)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in sliced(batches, "text"):
            found = words(plain(batch.column("text")))
            place = np.minimum(np.searchsorted(known, found.hash), max(len(known) - 1, 0))
            hit = known[place] == found.hash if len(known) else np.zeros(len(place), bool)
            cell, tf = np.unique(found.text[hit] * len(known) + place[hit], return_counts=True)
            at, place = np.divmod(cell, max(len(known), 1))
            edge = np.searchsorted(at, np.arange(batch.num_rows + 1))
            packed = lambda x: pa.array([x[a:b].astype(np.int32).tobytes() for a, b in zip(edge, edge[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(found.first)), packed(place), packed(tf)], ["doc_id", "n", "term", "tf"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, term binary, tf binary")


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column one after another, and how many each row has."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), np.int32).astype(np.int64), np.array([len(p) // 4 for p in parts], np.int64)


def _frequencies(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch.column("term"))[0], minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])

    return run


def _ranked(queries: Queries, weight: np.ndarray, docs: int, length: int, count: int):
    """Search function of a task: the best documents of its rows for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = max((len(r) for r in queries.rows), default=1)
        width = int(min(max(QUEUE // max(longest, 1), 64), 1 << (max(len(queries.term), 256) - 1).bit_length()))
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.rows)
        for rows in _joined(batches, width):
            rows = rows.take(pa.array(np.argsort(rows.column("doc_id").to_numpy(False), kind="stable")))
            ids, n = rows.column("doc_id").to_numpy(False), rows.column("n").to_numpy(False)
            term, each = _unpacked(rows.column("term"))
            tf, column = _unpacked(rows.column("tf"))[0], np.repeat(np.arange(len(ids)), each)
            norm = 50 + (50 * n * docs) // max(length, 1)
            value = weight[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * norm[column]))
            tree = Treap(term[value > 0], column[value > 0], value[value > 0])
            for k, own in enumerate(queries.rows):
                doc, score = best[k]
                found, total = tree.best(own, count, max(int(score[-1]), 1) if len(score) == count else 1)
                doc, score = np.concatenate([doc, ids[found]]), np.concatenate([score, total])
                order = np.lexsort((doc, -score))[:count]
                best[k] = doc[order], score[order]
        text = np.repeat(np.arange(len(best)), [len(d) for d, _ in best])
        doc, score = (np.concatenate([np.empty(0, np.int64), *(b[k] for b in best)]) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(text), pa.array(doc), pa.array(score)], ["query", "doc_id", "score"])

    return run


def _joined(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows in tables of size rows; the last may be shorter."""
    held, n = [], 0
    for batch in batches:
        while batch.num_rows:
            part, batch = batch.slice(0, size - n), batch.slice(size - n)
            held, n = [*held, part], n + part.num_rows
            if n == size:
                yield pa.Table.from_batches(held).combine_chunks()
                held, n = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def rank(docs: DataFrame, items: DataFrame, count: int = 50, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", block: int = 2_000) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the count documents with the highest scores above 0 for each item, smaller ids first among equals.

    Items are searched in blocks of that many against all documents; the ids of documents must be whole numbers.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "search")
    own = items.select(F.col(item_id).alias("item"), F.col(text).alias("text")).where("item is not null")
    blocks = max(math.ceil(own.select("item").distinct().count() / block), 1)
    found = []
    for k in range(blocks):
        queries = _read(own.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).collect(), "item", "text")
        _postings(docs, doc_id, text, queries.term).write.parquet(f"{path}/{k}/postings")
        postings = spark.read.parquet(f"{path}/{k}/postings")
        n, length = postings.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(queries.term), np.int64)
        for r in postings.select("term").mapInArrow(_frequencies(len(df)), "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
            df[r["term"]] = r["df"]
        weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
        known = postings.where("doc_id is not null and length(term) > 0")
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query long, item {items.schema[item_id].dataType.simpleString()}")
        found.append(known.mapInArrow(_ranked(queries, weight, n, length, count), "query long, doc_id long, score long").join(F.broadcast(names), "query"))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(F.col("item").alias(item_id), "rank", "doc_id", "score")
