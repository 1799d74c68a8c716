"""Prepare a corpus of documents for language-model training, in stages.

    run(spark, tables)

applies all stages to <tables>/documents.parquet. A stage takes the documents that the
one before it kept, and each result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm import decontaminate, language, lines, ngram_join, pieces
from fundscope.llm.queries import tokenizer
from fundscope.session import new_work_dir

MODEL = "piece_bpe_32k.model"
#: Rows that a Python worker gets at a time; texts are long, and each batch is held several times over.
BATCH_ROWS = 1_000


def _with_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in one of the languages that the corpus names; those without letters, or in doubt, go."""
    _with_small_batches(spark)
    model = tokenizer(MODEL)
    found = language.identify(docs, language.train(docs, model), model)
    lang, sure = found.columns[-2:]
    return found.where((F.col(lang) != language.UNKNOWN) & (F.col(sure) >= 0.5)).drop(lang, sure)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that many of them share; n_chars follows the text."""
    _with_small_batches(spark)
    kept = lines.drop_repeated_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.char_length(F.coalesce("text", F.lit(""))).cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates, and one row of each id; rows without an id stay."""
    _with_small_batches(spark)
    groups = ngram_join.similar_groups(docs)
    kept = docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.contained(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with the ids of their pieces, and as text what those decode to."""
    _with_small_batches(spark)
    found = pieces.encode(docs, tokenizer(MODEL), decoded="decoded")
    ids, decoded = found.columns[-2:]
    return found.select(*(F.col(decoded).alias(c) if c == "text" else F.col(c) for c in docs.columns), ids)


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("pieces", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that all stages keep, with their ids."""
    docs, work = spark.read.parquet(f"{tables}/documents.parquet"), new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
