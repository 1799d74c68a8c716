"""Find short test items inside long documents.

Texts become sets of five-word shingles, hashed. An item is contained when a document
holds enough of its shingles. The search keeps a MinHash sketch of each item: its
smallest hashes, as many as its size class needs so that a document that holds enough
of the item must hold one of the sketch. Documents that hit a sketch are then checked
against all shingles of the item.

All of it is DataFrame expressions. Words are runs of letters and digits in lower case.
Texts that are null or of fewer than five words hold nothing and are found nowhere.
Rows that repeat an id count as one text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.session import small


def shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """Replace the column body by hashes, the array of its runs of that many words, or NULL if it has fewer.

    The words' hashes are a column of their own, so that they are worked out once for all runs. Take the arrays
    apart with explode_outer: explode adds a filter that Spark moves below that column, where it repeats the work.
    """
    kept = [c for c in texts.columns if c != "body"]
    found = F.filter(F.split(F.lower("body"), r"[^\p{L}\p{N}]+"), lambda x: x != "")
    hashed = texts.select(*kept, F.transform(found, lambda x: F.xxhash64(x)).alias("codes"))
    count = F.size("codes") - words + 1
    runs = F.transform(F.slice("codes", F.lit(1), F.greatest(count, F.lit(0))), lambda x, i: F.xxhash64(x, *(F.get("codes", i + k) for k in range(1, words))))
    return hashed.select(*kept, F.when(count > 0, runs).alias("hashes"))


def contained(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
              words: int = 5, least: float = 0.8) -> DataFrame:
    """Rows (doc_id, item_id, n_shared, n_item) of each item found in a document, by distinct shingles of the item."""
    whole = (shingle_sets(items.select(F.col(item_id).alias("item"), F.col(text).alias("body")).where("item is not null"), words)
             .select("item", F.explode_outer("hashes").alias("hash")).groupBy("item").agg(F.array_sort(F.collect_set("hash")).alias("hashes")))
    sized = whole.withColumn("n_item", F.size("hashes")).withColumn("spare", F.col("n_item") - F.ceil(F.col("n_item") * least - 1e-9))
    sketch = small(sized.select("item", F.explode(F.slice("hashes", F.lit(1), (F.col("spare") + 1).cast("int"))).alias("hash")))
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("body")).where("doc is not null")
    near = shingle_sets(texts, words).select("doc", F.explode_outer("hashes").alias("hash")).join(sketch, "hash").select("doc", "item").distinct()
    hits = near.groupBy("doc").agg(F.collect_set("item").alias("items"))
    full = small(sized.select("item", "n_item", F.explode_outer("hashes").alias("hash")))
    checked = (shingle_sets(texts.join(hits, "doc"), words).select("doc", "items", F.explode_outer("hashes").alias("hash"))
               .join(full, "hash").where(F.array_contains("items", F.col("item"))))
    return (checked.groupBy("doc", "item").agg(F.count_distinct("hash").alias("n_shared"), F.first("n_item").cast("long").alias("n_item"))
            .where(F.col("n_shared") >= F.col("n_item") * least - 1e-9)
            .select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "n_shared", "n_item"))
