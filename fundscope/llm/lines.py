"""Drop lines that many documents share, with levelled sorted runs of line keys.

A line's key is the line without white space at its ends and with A-Z in lower case.
A key of enough characters that is found in enough documents keeps its lines in one
document only, the one with the largest id. Documents are taken in batches from the
largest ids down: each batch anti-joins the runs, which hold the keys kept so far,
then adds its own keys as a new sorted run. Before a batch is joined, levels with enough
runs are merged into one run of the next level, so a batch meets few runs however many
came before it. Runs are tables in buckets by key, which a join reads without a shuffle.

A null or empty text is one empty line. A row without an id keeps all its lines and
doesn't count as a document; rows that repeat an id are one document. Line ends stay as they are but
for the dropped lines, which go with their line feed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.llm.text import unused
from fundscope.session import new_work_dir

#: A key with more than one in so many of all rows is common.
COMMON = 1000


def key_of(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line's key, or None if the key is too short. bytes.strip and lower touch ASCII only."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


class KeyRuns:
    """Rows with distinct keys in sorted runs; fan_out runs of a level become one of the next."""

    def __init__(self, spark: SparkSession, folder: str, fan_out: int = 4):
        self.spark, self.folder, self.fan_out = spark, folder, fan_out
        self.name = f"key_run_{uuid.uuid4().hex}"
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[int]] = []
        self.written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        self.schema = rows.schema
        (rows.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
         .option("path", f"{self.folder}/run-{self.written}").saveAsTable(f"{self.name}_{self.written}"))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(self.written)
        self.written += 1

    def _merge(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fan_out:
                self.levels[level] = []
                self._write(self._rows(runs), level + 1)

    def _rows(self, runs: list[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*(f"{self.folder}/run-{run}" for run in runs))

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Rows of the batch whose key is in no run."""
        self._merge()
        for run in (run for level in self.levels for run in level):
            batch = batch.join(self.spark.table(f"{self.name}_{run}").select("key").hint("merge"), "key", "left_anti")
        return batch

    def add(self, rows: DataFrame) -> None:
        """Add rows whose keys no run holds yet, as a run of the lowest level."""
        self._write(rows, 0)

    def close(self) -> DataFrame:
        """All rows of the runs, whose tables leave the catalog; their files stay."""
        for run in range(self.written):
            self.spark.sql(f"DROP TABLE {self.name}_{run}")
        return self._rows([run for level in self.levels for run in level])


def _found(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """One row for each document and key of at least min_chars characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for i, body in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                own = {key_of(line, min_chars) for line in (body or b"").split(b"\n")} - {None}
                ids += [i] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(keys, pa.binary())], ["doc", "key"])

    kind = docs.schema[doc_id].dataType
    return docs.select(doc_id, text).where(F.col(doc_id).isNotNull()).mapInArrow(run, T.StructType([T.StructField("doc", kind), T.StructField("key", T.BinaryType())]))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5, batch_rows: int = 10_000) -> DataFrame:
    """Rows (doc, key) of the lines to drop: each shared key but in its largest document.

    Up to batch_rows shared lines are one batch; there is one more each time that they double.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "lines")
    _found(docs, doc_id, text, min_chars).write.parquet(f"{work}/found")
    found = spark.read.parquet(f"{work}/found").distinct()
    found.groupBy("key").agg(F.count("*").alias("docs")).where(F.col("docs") >= min_docs).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    # At most COMMON keys hold so large a share of all rows, so these can be broadcast; in a join by key each would fill a task.
    common = F.broadcast(counts.where(F.col("docs") * COMMON > found.count()).select("key"))
    others = found.join(common, "key", "left_anti").join(counts, "key", "left_semi")
    found.join(common, "key", "left_semi").unionByName(others).write.parquet(f"{work}/shared")
    found = spark.read.parquet(f"{work}/shared")
    batches = 1 + (found.count() // batch_rows).bit_length()
    edges = found.approxQuantile("doc", [k / batches for k in range(1, batches)], 0.01) if batches > 1 else []
    batch = sum((F.when(F.col("doc") <= edge, 1).otherwise(0) for edge in edges), F.lit(0))
    # Written before the joins: else Spark joins every line of a common key, not one a batch.
    found.groupBy(batch.alias("batch"), "key").agg(F.max("doc").alias("doc")).write.partitionBy("batch").parquet(f"{work}/last")
    last = spark.read.schema(T.StructType([*found.select("key", "doc").schema, T.StructField("batch", T.IntegerType())])).parquet(f"{work}/last")
    runs = KeyRuns(spark, f"{work}/runs")
    for k in range(batches):
        runs.add(runs.unseen(last.where(F.col("batch") == k).select("key", "doc")))
    kept = runs.close()
    return found.join(kept, ["key", "doc"], "left_anti").select("doc", "key")


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5, batch_rows: int = 10_000) -> DataFrame:
    """The rows without their repeated lines, with two more columns: n_lines before, and n_dropped."""
    doc, keys, lines, dropped = (unused(docs, x) for x in ("drop_doc", "drop_keys", "n_lines", "n_dropped"))
    drops = repeated_lines(docs, doc_id, text, min_chars, min_docs, batch_rows).groupBy(F.col("doc").alias(doc)).agg(F.collect_set("key").alias(keys))
    joined = docs.join(drops.hint("merge"), F.col(doc_id) == F.col(doc), "left").drop(doc)
    own_names = docs.columns
    names = [*own_names, lines, dropped]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, before, gone = [], [], []
            for body, own in zip(batch.column(text).cast(pa.binary()).to_pylist(), batch.column(keys).to_pylist()):
                parts = (body or b"").split(b"\n")
                drop = set(own or ())
                left = [x for x in parts if key_of(x, min_chars) not in drop] if drop else parts
                bodies.append(b"\n".join(left))
                before.append(len(parts))
                gone.append(len(parts) - len(left))
            columns = {n: batch.column(n) for n in own_names}
            columns |= {text: pa.array(bodies, pa.binary()).cast(pa.string()), lines: pa.array(before, pa.int64()), dropped: pa.array(gone, pa.int64())}
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    return joined.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(lines, T.LongType()), T.StructField(dropped, T.LongType())]))
