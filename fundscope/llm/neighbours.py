"""Nearest neighbours by inner product, from a forest of random-projection trees.

Each tree halves the vectors again and again at the median of a random direction. A
query walks all trees at once: one priority queue holds the branches it has not taken,
the likeliest to hold a neighbour first. How many leaves it has to read is measured
against brute force on a sample, so it follows from how much the vectors cluster. The
vectors of these leaves are ranked by their exact inner products on the executors, where
neighbouring leaves of a tree form a block: a query gets one list of its best from each
block, not one from each leaf.

Equal vectors are searched once, as one, and only their smallest ids can be among the
nearest; so copies, however many, cost no more than the rows they are. Vectors that are
null, zero, of an unusual length, or that hold a null or non-finite number take no part,
nor do rows without an id.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.session import new_work_dir

#: Size of a block's vectors as doubles; a task holds one block at a time.
BLOCK_BYTES = 32 << 20

#: What a branch costs (the negative logarithm of its chance), by how many deviations a neighbour is expected inside it.
DEVIATIONS = np.linspace(-12, 12, 4801)
COSTS = -np.log([math.erfc(-x / math.sqrt(2)) / 2 for x in DEVIATIONS])


@dataclass
class Tree:
    """Inner nodes as planes; a child below 0 is leaf number -child-1."""

    normal: np.ndarray
    middle: np.ndarray
    child: np.ndarray
    leaves: int

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        node = np.full(len(vectors), 0 if len(self.normal) else -1)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            side = (np.einsum("ij,ij->i", vectors[inner], self.normal[at]) > self.middle[at]).astype(int)
            node[inner] = self.child[at, side]
        return -node - 1


def grow(sample: np.ndarray, leaf: int, random: np.random.Generator) -> Tree:
    """A tree with about leaf vectors of the sample in each leaf."""
    normals, middles, children, leaves = [], [], [], 0
    waiting = [(np.arange(len(sample)), None)]
    while waiting:
        own, parent = waiting.pop()
        node = None
        if len(own) > leaf:
            for _ in range(5):
                a, b = sample[random.choice(own, 2, replace=False)]
                normal = (a - b) / max(np.linalg.norm(a - b), 1e-12)
                along = sample[own] @ normal
                middle = np.median(along)
                right = along > middle
                if 0.1 < right.mean() < 0.9:
                    node = len(normals)
                    normals.append(normal)
                    middles.append(middle)
                    children.append([0, 0])
                    waiting += [(own[~right], (node, 0)), (own[right], (node, 1))]
                    break
        if node is None:
            leaves += 1
            node = -leaves
        if parent:
            children[parent[0]][parent[1]] = node
    size = sample.shape[1] if sample.ndim == 2 else 0
    return Tree(np.array(normals).reshape(len(normals), size), np.array(middles), np.array(children, int).reshape(len(children), 2), leaves)


@dataclass
class Forest:
    """Trees, and where neighbours lie: along a normal at pull times the place of the query's direction, give or take spread."""

    trees: list[Tree]
    pull: float = 1.0
    spread: float = 1.0

    def __post_init__(self):
        """Numbers planes and leaves over all trees; start holds each tree's first leaf and the number of all."""
        self.start = np.cumsum([0] + [tree.leaves for tree in self.trees])
        first = np.cumsum([0] + [len(tree.normal) for tree in self.trees])
        self.child = np.concatenate([np.where(tree.child < 0, tree.child - leaf, tree.child + plane) for tree, leaf, plane in zip(self.trees, self.start, first)])
        self.roots = [int(plane) if len(tree.normal) else -int(leaf) - 1 for tree, leaf, plane in zip(self.trees, self.start, first)]
        self.levels, level = [], np.array([root for root in self.roots if root >= 0], int)
        while len(level):
            self.levels.append(level)
            level = self.child[level].ravel()
            level = level[level >= 0]
        self.children = self.child.tolist()

    def visit(self, query: np.ndarray, count: int) -> np.ndarray:
        """The count leaves likeliest to hold a neighbour of a query, over all trees, the likeliest first."""
        query = query * (self.pull / np.linalg.norm(query))
        inside = np.concatenate([tree.normal @ query - tree.middle for tree in self.trees]) / self.spread
        step = np.interp([-inside, inside], DEVIATIONS, COSTS)
        way, rest = np.empty_like(step), np.zeros(len(inside) + 1)  # to the cheapest leaf by either side; the last is for leaves
        for level in reversed(self.levels):
            way[:, level] = step[:, level] + rest[np.maximum(self.child[level], -1)].T
            rest[level] = way[:, level].min(axis=0)
        queue = [(float(rest[max(root, -1)]), 0.0, root) for root in self.roots]
        heapq.heapify(queue)
        step, way = step.tolist(), way.tolist()
        found: list[int] = []
        while queue and len(found) < count:
            _, cost, node = heapq.heappop(queue)
            while node >= 0:
                side = int(way[1][node] < way[0][node])
                heapq.heappush(queue, (cost + way[1 - side][node], cost + step[1 - side][node], self.children[node][1 - side]))
                cost, node = cost + step[side][node], self.children[node][side]
            found.append(-node - 1)
        return np.array(found, int)


def fit(trees: list[Tree], ids: np.ndarray, sample: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, near: int, recall: float) -> tuple[Forest, int]:
    """The forest, and how many leaves a query reads to find that share of its near nearest vectors of the sample."""
    near = min(near, len(ids) - 1)
    if near < 1 or not len(queries):
        return Forest(trees), len(trees)
    score = queries @ sample.T
    score[query_ids[:, None] == ids] = -np.inf
    close = np.argpartition(-score, near - 1, axis=1)[:, :near]
    normals = np.concatenate([tree.normal[:16] for tree in trees])
    if not len(normals):
        return Forest(trees), len(trees)
    own = (queries / np.linalg.norm(queries, axis=1, keepdims=True) @ normals.T)[:, None]
    theirs = sample[close] @ normals.T
    pull = float((own * theirs).sum() / max((own**2).sum() * near, 1e-12))
    forest = Forest(trees, pull, max(float(np.sqrt(((theirs - pull * own) ** 2).mean())), 1e-12))

    start = forest.start
    homes = np.stack([start[t] + tree.leaf(sample[close.ravel()]).reshape(close.shape) for t, tree in enumerate(trees)], axis=2)
    leaves = len(trees)
    while leaves < start[-1]:
        leaves = min(2 * leaves, int(start[-1]))
        turn = np.full(start[-1], leaves)
        reached = np.empty(close.shape, int)
        for i, query in enumerate(queries):
            seen = forest.visit(query, leaves)
            turn[seen] = np.arange(len(seen))
            reached[i] = turn[homes[i]].min(axis=1)
            turn[seen] = leaves
        needed = int(np.quantile(reached, recall, method="higher")) + 1
        if needed <= leaves:
            return forest, max(len(trees), needed)
    return forest, leaves


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def usable(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))


def candidates(rows: DataFrame, forest: Broadcast[Forest], leaves: int, count: int, total: int) -> DataFrame:
    """Rows (query, near, score): the count best of each block of leaves that a query reads, for rows (id, vector, asks)."""
    most_leaves = max(tree.leaves for tree in forest.value.trees)
    width = forest.value.trees[0].normal.shape[1]
    block = max(1, BLOCK_BYTES * most_leaves // (8 * max(1, width) * max(1, total)))  # leaves of a block
    blocks = -(-most_leaves // block)  # blocks of a tree

    def block_of(leaf: np.ndarray) -> np.ndarray:
        start = forest.value.start
        tree = np.searchsorted(start, leaf, side="right") - 1
        return tree * blocks + (leaf - start[tree]) // block

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1))
            for t, tree in enumerate(forest.value.trees if len(vectors) else []):
                at = forest.value.start[t] + tree.leaf(vectors)
                one = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1), pa.int32()), pa.array(at, pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(block_of(at), pa.int32()), one, batch.column(0), batch.column(1)], ["block", "leaves", "id", "vector"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 200):
                part = batch.slice(a, 200)
                row, at, read = [], [], []
                for i, query in enumerate(_matrix(part.column(1))):
                    seen = np.sort(forest.value.visit(query, leaves))
                    own, first = np.unique(block_of(seen), return_index=True)
                    row += [i] * len(own)
                    at += own.tolist()
                    read += np.split(seen, first[1:])
                row = pa.array(row, pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(read, pa.list_(pa.int32())), part.column(0).take(row), part.column(1).take(row)], ["block", "leaves", "id", "vector"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, ready = None, [], None
        for batch in batches:
            at, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((at[1:] != at[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(at)] if len(at) else []):
                part = batch.slice(a, b - a)
                if at[a] != now:
                    now, held, ready = at[a], [], None
                if not asks[a]:
                    held.append((part.column(2).flatten().to_numpy(), part.column(3).to_numpy(), _matrix(part.column(4))))
                elif held or ready:
                    if ready is None:
                        leaf, ids, vectors = (np.concatenate(x) for x in zip(*held))
                        order, held = np.lexsort((ids, leaf)), []
                        ready = leaf[order], ids[order], vectors[order]
                    yield best(part, *ready)

    def best(queries: pa.RecordBatch, leaf: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        """The best of each query among the vectors, which come by leaf and id."""
        read, asked, by = queries.column(2), queries.column(3).to_numpy(), _matrix(queries.column(4))
        reader, wanted = read.value_parent_indices().to_numpy(), read.flatten().to_numpy()
        order = np.argsort(wanted, kind="stable")
        reader, wanted = reader[order], wanted[order]
        rows, columns, values = [np.empty(0, int)], [np.empty(0, int)], [np.empty(0)]
        for number in np.unique(wanted):
            a, b = np.searchsorted(leaf, [number, number + 1])
            who = reader[slice(*np.searchsorted(wanted, [number, number + 1]))]
            for c in range(0, len(who) if b > a else 0, 512):
                score = by[who[c : c + 512]] @ vectors[a:b].T
                most = min(count, b - a)
                row, column = np.nonzero(score >= np.partition(score, b - a - most, axis=1)[:, [b - a - most]])
                rows.append(who[c + row])
                columns.append(a + column)
                values.append(score[row, column])
        row, column, value = np.concatenate(rows), np.concatenate(columns), np.concatenate(values)
        order = np.lexsort((ids[column], -value, row))
        row = row[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < count
        row, order = row[kept], order[kept]
        return pa.RecordBatch.from_arrays([pa.array(asked[row], pa.int64()), pa.array(ids[column[order]], pa.int64()), pa.array(value[order], pa.float64())], ["query", "near", "score"])

    cells = f"block int, leaves array<int>, id long, vector {rows.schema['vector'].dataType.simpleString()}"
    index = rows.select("id", "vector").mapInArrow(place, cells).withColumn("asks", F.lit(False))
    asked = rows.where("asks").select("id", "vector").mapInArrow(ask, cells).withColumn("asks", F.lit(True))
    met = index.unionByName(asked).select("block", "asks", "leaves", "id", "vector")
    return met.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(rank, "query long, near long, score double")


def nearest(rows: DataFrame, is_query: Column, count: int, vec_id: str = "vec_id", vector: str = "embedding",
            trees: int = 24, leaf: int = 256, recall: float = 0.94, max_sample: int = 50_000, seed: int = 0) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the count nearest other rows of each query, ties to the smaller id.

    The trees' planes come from at most max_sample vectors, chosen by a hash of their id; every vector is indexed.
    Each query reads as many leaves as 200 of the queries need to find the share recall of their neighbours in that sample.
    """
    spark = rows.sparkSession
    work = new_work_dir(spark, "neighbours")
    clean = rows.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    usual = clean.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    clean = clean.where(F.size("vector") == (usual["size"] if usual else 0))
    same = clean.groupBy("vector").agg(F.min("id").alias("first"), F.bool_or("asks").alias("asks"))
    same.write.parquet(f"{work}/distinct")
    same = spark.read.parquet(f"{work}/distinct")
    clean.join(same.select("vector", "first"), "vector").select("id", "first", "asks").write.parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")

    def some(frame: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
        table = frame.orderBy(F.xxhash64("first"), "first").limit(most).select("first", "vector").toArrow()
        return table.column(0).to_numpy(), _matrix(table.column(1))

    total = same.count()
    ids, sample = some(same, max_sample)
    random = np.random.default_rng(seed)
    per_leaf = max(4, round(leaf * len(sample) / max(1, total)))
    grown = [grow(sample, per_leaf, random) for _ in range(trees)]
    fitted, leaves = fit(grown, ids, sample, *some(same.where("asks"), 200), max(1, round(count * len(sample) / max(1, total))), recall)
    forest = spark.sparkContext.broadcast(fitted)
    pairs = candidates(same.select(F.col("first").cast("long").alias("id"), "vector", "asks"), forest, leaves, count + 1, total)

    def top(frame: DataFrame, key: str, order: list[Column], most: int) -> DataFrame:
        return frame.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= most)

    best = top(pairs.groupBy("query", "near").agg(F.max("score").alias("score")), "query", [F.desc("score"), F.col("near")], count + 1)
    copies = top(members.select("id", "first"), "first", [F.col("id")], count + 1).drop("rank")
    spread = top(best.drop("rank").join(copies, F.col("near") == F.col("first")), "query", [F.desc("score"), F.col("id")], count + 1)
    askers = members.where("asks").select(F.col("id").alias("query_id"), F.col("first").alias("query"))
    found = askers.join(spread.select("query", "id", "score"), "query").where("id != query_id")
    return top(found, "query_id", [F.desc("score"), F.col("id")], count).select(
        "query_id", "rank", F.col("id").alias(vec_id if vec_id not in ("query_id", "rank", "score") else "id"), "score")
