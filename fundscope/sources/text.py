"""Delimited text files: the applicant file (GB18030 with Chinese headers) and cleaned copies."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ..operators.credit import COLUMNS, SOURCE_NAMES

# Columns of the applicant file, in its order and under its names.
APPLICANTS = StructType([StructField("row_id", LongType()), *[StructField(f, IntegerType()) for c in COLUMNS for f, own in SOURCE_NAMES.items() if own == c]])


@contextmanager
def all_charsets(spark: SparkSession) -> Iterator[None]:
    """Let Spark read and write any character set that Java knows, also when jobs run, as long as this lasts."""
    key = "spark.sql.legacy.javaCharsets"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def store_applicants(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Read a delivered applicant file once, with its character set and schema, and keep it as Parquet; an empty field is NULL."""
    with all_charsets(spark):
        read_applicants_csv(spark, path, APPLICANTS).write.parquet(target)
    return spark.read.parquet(target)


def read_applicants_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = "gb18030",
                        names: dict[str, str] = SOURCE_NAMES) -> DataFrame:
    """Read the applicant file with its header, character set and a fixed schema.

    Source column names are renamed to ours; ``schema`` lists our names in file order.
    GB18030 needs ``spark.sql.legacy.javaCharsets=true`` in the session.
    """
    raw = (spark.read.option("header", True).option("encoding", encoding)
           .option("enforceSchema", True).schema(schema).csv(path))
    return raw.select(*[F.col(f.name).alias(names.get(f.name, f.name)) for f in schema.fields])


def write_delimited(df: DataFrame, path: str, encoding: str = "utf-8") -> None:
    df.write.mode("overwrite").option("header", True).option("encoding", encoding).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)
