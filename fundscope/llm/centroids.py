"""Sums over all subtrees of a forest in few rounds, however deep or lopsided it is.

The forest is given by paths from the top down. In each round every part of it is split at
its centroid, the lowest node with at least half of the part's steps below or at it. What
lies below the centroid is summed and added to the centroid and the nodes between it and
the part's top; the parts that are left have half the size at most. A part of one path is
summed at once. So there are at most as many rounds as the steps can be halved, and no
subtree is ever gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.session import new_work_dir


def subtree_sums(steps: DataFrame, values: list[str]) -> DataFrame:
    """Rows (node, values) with each value summed over the node and all nodes below it.

    steps has one row (path, depth, node, values) for each node of each path. Where paths share a node, the one
    with the smallest name carries its values and the others have 0.
    """
    spark, work = steps.sparkSession, new_work_dir(steps.sparkSession, "centroids")
    path = Window.partitionBy("path")
    live = steps.select("path", "depth", "node", *values, F.max("depth").over(path).alias("bottom"), F.min_by("node", "depth").over(path).alias("part"))
    live.write.parquet(f"{work}/start")
    live, sums, k = spark.read.parquet(f"{work}/start"), [], 0
    upward = Window.partitionBy("part", "path").orderBy(F.desc("depth"))
    whole = upward.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below, above = F.col("is_through") & (F.col("depth") > F.col("centre.depth")), F.col("is_through") & (F.col("depth") < F.col("centre.depth"))
    while not live.isEmpty():
        parts = live.groupBy("part").agg(F.count("*").alias("steps"), (F.min("path") == F.max("path")).alias("is_path"))
        sizes = live.groupBy("part", "node", "depth").agg(F.sum(F.col("bottom") - F.col("depth") + 1).alias("size"), F.min("path").alias("path"))
        centre = F.min_by(F.struct("node", "depth", "path"), F.struct("size", -F.col("depth")))
        centres = sizes.join(parts, "part").where("2 * size >= steps").groupBy("part", "is_path").agg(centre.alias("centre"))
        live.join(centres, "part").select(
            "*", F.max(F.col("node") == F.col("centre.node")).over(whole).alias("is_through"),
            F.max(F.when(F.col("depth") == F.col("centre.depth") + 1, F.col("node"))).over(whole).alias("next"),
            *[F.sum(v).over(upward.rowsBetween(Window.unboundedPreceding, 0)).alias(f"sum_{v}") for v in values]).write.parquet(f"{work}/{k}")
        split = spark.read.parquet(f"{work}/{k}")
        sums.append(split.where("is_path").select("node", *[F.col(f"sum_{v}").alias(v) for v in values]))
        split = split.where("not is_path")
        totals = split.where("node = centre.node").groupBy("part").agg(*[F.sum(f"sum_{v}").alias(f"total_{v}") for v in values])
        upper = split.where("is_through and path = centre.path and depth <= centre.depth")
        sums.append(upper.join(totals, "part").select("node", *[F.col(f"total_{v}").alias(v) for v in values]))
        rest = split.where("node != centre.node").where(~above | (F.col("path") == F.col("centre.path")))
        live = rest.select("path", "depth", "node", *values, F.when(above, F.col("centre.depth") - 1).otherwise(F.col("bottom")).alias("bottom"),
                           F.when(below, F.col("next")).otherwise(F.col("part")).alias("part"))
        k += 1
    if not sums:
        return steps.select("node", *values)
    return reduce(DataFrame.unionByName, sums).groupBy("node").agg(*[F.sum(v).alias(v) for v in values])
