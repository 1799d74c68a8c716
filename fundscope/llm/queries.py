"""Jobs over a folder of input tables: each applies one operator to its whole table.

Operators return texts, spans and arrays of ids; these jobs turn them into counts and
digests, which are easy to store and to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm import decontaminate, language, lines, neighbours, ngram_join, pieces, quality, scoring, search, secrets, substrings, toxicity


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of each document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs)))
    count = lambda k: F.size(F.filter("spans", lambda x: x["kind"] == secrets.KINDS.index(k))).cast("long")
    fixed = F.filter("spans", lambda x: x["kind"] != secrets.KINDS.index("random"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secrets.joined(fixed), 256).alias("base_sha256"), secrets.joined(F.col("spans")).alias("spans"))


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the lines that many documents share, as line counts and a digest of what stays."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Each document encoded to ids and decoded again, as a count and digests."""
    model = tokenizer("piece_bpe_32k.model")
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    both = pieces.encode(docs, model, decoded="decoded")
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _remainder(doc_id: str, parts: int) -> Column:
    """Fold of a document, from the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def language_id(spark: SparkSession, tables: str) -> DataFrame:
    """Language of each document, by a model that learned from four folds of five."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = tokenizer("piece_bpe_32k.model")
    fitted = language.train(docs.where(_remainder("doc_id", 5) != 0), model)
    found = language.identify(docs.drop("lang"), fitted, model)
    return found.select("doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def quality_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's weight and whether it is chosen; as large a share is chosen as labels call good."""
    docs, labels = _table(spark, tables, "documents").select("doc_id", "text"), _table(spark, tables, "labels")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    ratio = quality.train(docs, labels.where("quality = 1"))
    return quality.resample(docs, ratio, 1.0 if share is None else share)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.contained(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one, by inner product."""
    return neighbours.nearest(_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def passage_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the passages of twenty words or more that appeared before, as counts and a digest."""
    kept = substrings.remove_repeats(_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of each document by models that learned from six folds of seven."""
    held_out = _remainder("doc_id", 7) == 2
    found = scoring.score(_table(spark, tables, "documents").select("doc_id", "text"), ~held_out)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 in 100 of their four-word shingles."""
    return ngram_join.similar_groups(_table(spark, tables, "documents"), size=4, percent=85)


def ranked_search(spark: SparkSession, tables: str) -> DataFrame:
    """The fifty documents that rank highest for each benchmark item."""
    return search.rank(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), 50)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each document, by a model that learned from four folds of five."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    held_out = _remainder("doc_id", 5) == 0
    model = toxicity.train(docs.where(~held_out), _table(spark, tables, "labels").select("doc_id", "toxic"))
    score = F.col("toxicity")
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
