"""The trie of conversation prefixes: which conversations begin alike, and what storing each prefix once saves.

A node is a sequence of turns with which at least one conversation begins; the root is the
empty one. Nodes are known by a 128-bit hash of their turns. Counts over a node's subtree
come from a centroid decomposition, so neither one very common beginning nor one very long
conversation gathers in a task.

Turns are ordered by their number, those without one first, and equal numbers by a hash of
the turn; a null role or text is empty. Turns without a conversation are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.centroids import subtree_sums
from fundscope.session import new_work_dir, small

#: Conversations whose ids are joined to one text at a time.
IDS = 1 << 14
#: A node with more children than this is looked up by broadcast, if these nodes are few.
CROWDED = 1_000


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's nodes from the root down: conv_id, depth, node, its parent, bytes of the last text, is_end."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "one", "two")
    place = F.row_number().over(order)
    run = lambda h: F.bit_xor(F.xxhash64("depth", h)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = turns.withColumn("depth", place).select("conv_id", "turn", "one", "two", "depth", "bytes", F.struct(run("one").alias("a"), run("two").alias("b")).alias("node"))
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    rows = rows.select("conv_id", "depth", "node", F.coalesce(F.lag("node").over(order), root).alias("parent"), "bytes", F.lead("depth").over(order).isNull().alias("is_end"))
    tops = conversations.join(turns.select("conv_id", F.lit(False).alias("is_end")).distinct(), "conv_id", "left")
    none = F.lit(None).cast(rows.schema["parent"].dataType)
    return rows.unionByName(tops.select("conv_id", F.lit(0).alias("depth"), root.alias("node"), none.alias("parent"), F.lit(0).cast("long").alias("bytes"), F.coalesce("is_end", F.lit(True)).alias("is_end")))


def _with_parent(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id. Parents of many nodes are few, so they are broadcast after a check, and the others joined by hash."""
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded, others = (parents.where(w).drop("n_children") for w in (f"n_children > {CROWDED}", f"n_children <= {CROWDED}"))
    crowded = small(crowded)
    rest = nodes.join(crowded, "parent", "left_anti").join(others, "parent", "left")
    return nodes.join(crowded, "parent").unionByName(rest.select(*nodes.columns, "parent_conv_id"), allowMissingColumns=True)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and rows (node, conv_id) that say where each conversation ends.

    Nodes have: node (its hash), conv_id (the smallest of its conversations), depth, parent_conv_id, n_convs, n_children,
    n_leaves (childless nodes in its subtree) and saved_tokens (bytes of text that its subtree saves by storing each node once).
    conversations lists further ids; those without turns end at the root.
    """
    spark, path = turns.sparkSession, new_work_dir(turns.sparkSession, "conversations")
    said = [F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))]
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.xxhash64(F.lit(1), *said).alias("one"), F.xxhash64(F.lit(2), *said).alias("two"),
        F.octet_length(said[1]).cast("long").alias("bytes"))
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(conv_id).alias("conv_id")).where("conv_id is not null"))
    _steps(rows, ids.distinct()).write.parquet(f"{path}/steps")
    steps = spark.read.parquet(f"{path}/steps")

    own = steps.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("bytes").alias("bytes"), F.first("parent").alias("parent"),
        F.min(F.when(F.col("is_end"), F.col("conv_id"))).alias("first_end"))
    own.write.parquet(f"{path}/own")
    own = spark.read.parquet(f"{path}/own")
    born = own.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    own.join(born, "node", "left").fillna(0, ["n_children"]).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")

    # one conversation of each kind, and each node's values on the row of its smallest conversation
    kinds = nodes.where("first_end = conv_id").select("conv_id")
    values = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    paths = steps.select("conv_id", "depth", "node").join(kinds, "conv_id", "left_semi").join(values, ["conv_id", "depth"], "left").fillna(0, ["n_leaves", "saved_tokens"])
    sums = subtree_sums(paths.withColumnRenamed("conv_id", "path"), ["n_leaves", "saved_tokens"])
    found = _with_parent(nodes).join(sums, "node")
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return found.select(*[F.col(c).cast("long") if c == "depth" else F.col(c) for c in columns]), steps.where("is_end").select("node", "conv_id")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, whose pieces follow one another."""
    node, total = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key != node:
                done += [(node, total.hexdigest())] if total else []
                node, total = key, hashlib.sha256(ids.encode())
            else:
                total.update(b"," + ids.encode())
        yield _digests(done, batch.schema)
        schema = batch.schema
    if total:
        yield _digests([(node, total.hexdigest())], schema)


def _digests(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], schema.field("node").type), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    Ids must be whole numbers. A node's ids are joined in pieces and hashed as they pass, so a list of any length takes little memory.
    """
    piece = F.floor(F.col("conv_id") / IDS)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    pieces = ends.groupBy("node", piece.alias("piece")).agg(ids.alias("ids")).repartition("node").sortWithinPartitions("node", "piece")
    return pieces.select("node", "ids").mapInArrow(_digest, "node struct<a: long, b: long>, ends_sha256 string")
