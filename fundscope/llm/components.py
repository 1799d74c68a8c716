"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.session import new_work_dir


def _to_smallest(links: DataFrame, both: bool) -> DataFrame:
    """Link the neighbours of each node to its smallest one: only larger ones (both directions known), or only smaller ones."""
    if both:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = links.join(least, "a")
    if both:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return joined.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")).select("x.*").where("a != b")


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) of all nodes in links (a, b) but the smallest of each component, which is its name.

    Each round links nodes to smaller ones and is written to the shared folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    work = new_work_dir(spark, "components")
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for k in range(100):
        links.write.parquet(f"{work}/{k}")
        links = spark.read.parquet(f"{work}/{k}")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        links = _to_smallest(_to_smallest(links, True), False).distinct()
    raise RuntimeError("components did not settle")
