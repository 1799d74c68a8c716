"""Group documents whose word n-grams overlap, by exact Jaccard similarity.

MinHash bands only decide which documents meet: two documents that share a band's values
meet in its block. A signature tree in each block then finds the similar pairs, which are
checked on the whole sets. With BANDS bands of ROWS values, a pair of similarity 0.85
meets nowhere with a probability of 2e-8, one of 0.8 with 3e-6.

Documents with equal sets are searched once, as one. A block is cut into tiles, so that
no task holds a large block: first each tile searches its own documents, next to one that
all tiles of the block have. Blocks whose documents are then still in several groups are
searched again: documents outside of the block's largest group meet all tiles.

A text of fewer words than an n-gram is one n-gram. A null text, or one without words, is
similar to nothing. Rows that repeat an id count as one document's copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.components import components
from fundscope.llm.signature_tree import links
from fundscope.llm.text import mix, shingles, sliced, words
from fundscope.session import new_work_dir

BANDS, ROWS = 24, 4
#: Bands of the first search; most similar pairs meet in one of them.
FIRST = 4
#: Documents of a block that one task compares with each other.
TILE = 500
_FACTORS = mix(np.arange(BANDS * ROWS, dtype=np.uint64), 11) | np.uint64(1)


def _sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, and where those of each text begin."""
    text, code = shingles(words(column, lower=True), size)
    order = np.lexsort((code, text))
    text, code = text[order], code[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
    return code[new], np.searchsorted(text[new], np.arange(len(column) + 1))


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Rows (doc, n, high, low, bands): set size, two sums that stand for the whole set, and a number for each band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            code, at = _sets(batch.column("text"), size)
            n, full = np.diff(at), np.flatnonzero(np.diff(at))
            sums = np.zeros((2, len(n)), np.uint64)
            least = np.zeros((len(full), BANDS * ROWS), np.uint64)
            if len(full):
                for k in range(2):
                    sums[k, full] = np.add.reduceat(mix(code, 20 + k), at[full])
                with np.errstate(over="ignore"):
                    for k, factor in enumerate(_FACTORS):
                        least[:, k] = np.minimum.reduceat(code * factor, at[full])
            bands = mix(np.arange(BANDS, dtype=np.uint64), 12)[None, :].repeat(len(full), 0)
            for k in range(ROWS):
                bands = mix(bands ^ least[:, k::ROWS], k)
            offsets = np.concatenate([[0], np.cumsum((n > 0) * BANDS)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(n), *(pa.array(x.view(np.int64)) for x in sums), lists], ["doc", "n", "high", "low", "bands"])

    return docs.mapInArrow(run, "doc long, n long, high long, low long, bands array<long>")


def _whole_sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            code, at = _sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array([code[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())], ["doc", "shingles"])

    return docs.mapInArrow(run, "doc long, shingles binary")


def _search(tiles: DataFrame, sets: DataFrame, percent: int, parts: int) -> DataFrame:
    """Links (a, b) between the documents of each tile; tiles has (key, tile, doc, part)."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("key", "ascending"), ("tile", "ascending"), ("doc", "ascending")])
        key, tile, doc, part = (rows.column(c).to_numpy() for c in ("key", "tile", "doc", "part"))
        cuts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (tile[1:] != tile[:-1]), [True]]))
        found = []
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                own = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")[a:b]]
                found += [(doc[a + i], doc[a + j]) for i, j in links(own, part[a:b].tolist(), percent)]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    group = F.pmod(F.xxhash64("key", "tile"), F.lit(8 * parts)).alias("group")
    return tiles.join(sets, "doc").select(group, "key", "tile", "doc", "part", "shingles").groupBy("group").applyInArrow(run, "a long, b long")


def _tiled(members: DataFrame, blocks: DataFrame, everywhere) -> DataFrame:
    """Deal the members of blocks (key, docs, ...) over tiles; those for which everywhere holds go to all of them."""
    count = F.ceil(F.col("docs") / TILE).cast("int")
    own = F.array(F.pmod(F.xxhash64("doc"), count).cast("int"))
    return members.join(blocks, "key").select("key", F.explode(F.when(everywhere, F.sequence(F.lit(0), count - 1)).otherwise(own)).alias("tile"), "doc", "part")


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id): each document's group is named by its smallest id.

    Groups are all documents that links reach; two documents link when their sets of n-grams have that Jaccard similarity.
    """
    spark = docs.sparkSession
    work, parts = new_work_dir(spark, "ngrams"), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    sketches = stored(_sketches(texts, size), "sketches")
    known = sketches.where("n > 0 and doc is not null")
    firsts = stored(known.groupBy("n", "high", "low").agg(F.min("doc").alias("first")), "firsts")
    single = known.join(firsts.select(F.col("first").alias("doc")), "doc", "left_semi").dropDuplicates(["doc"])
    members = stored(single.select("doc", F.posexplode("bands").alias("band", "key")), "members")
    blocks = stored(members.groupBy("key").agg(F.count("*").alias("docs"), F.min("doc").alias("pivot"), F.min("band").alias("band"), F.sum(F.xxhash64("doc").cast("decimal(38,0)")).alias("who")).where("docs > 1"), "blocks")
    needed = members.join(blocks, "key", "left_semi").select("doc").distinct()
    sets = stored(_whole_sets(texts.join(needed, "doc", "left_semi").dropDuplicates(["doc"]), size), "sets")

    once = lambda rows: rows.groupBy("docs", "who").agg(F.min("key").alias("key"), F.min("pivot").alias("pivot"))
    alone = members.select("key", "doc", F.col("doc").alias("part"))
    found = stored(_search(_tiled(alone, once(blocks.where(F.col("band") < FIRST)), F.col("doc") == F.col("pivot")), sets, percent, parts), "links")
    joined = components(found)

    parted = members.join(once(blocks).select("key"), "key", "left_semi").join(joined, F.col("doc") == F.col("node"), "left").select("key", "doc", F.coalesce("component", "doc").alias("part"))
    by_size = Window.partitionBy("key").orderBy(F.desc("size"), "part")
    largest = (parted.groupBy("key", "part").agg(F.count("*").alias("size"))
               .select("key", "part", F.sum("size").over(Window.partitionBy("key")).alias("docs"), F.count("*").over(Window.partitionBy("key")).alias("kinds"), F.row_number().over(by_size).alias("place"))
               .where("place = 1 and kinds > 1").select("key", "docs", F.col("part").alias("most")))
    more = _search(_tiled(parted, largest, F.col("part") != F.col("most")), sets, percent, parts)
    joined = components(stored(found.unionByName(more).unionByName(joined.select(F.col("node").alias("a"), F.col("component").alias("b"))), "all_links"))

    copies = sketches.join(firsts, ["n", "high", "low"], "left").join(joined, F.col("first") == F.col("node"), "left")
    return copies.select(F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc").alias("component_id"))
