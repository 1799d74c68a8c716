"""Streaming scoring of applicants against fixed history-risk centres, or those of a stored model.

Standardization constants are computed once from the full applicant table and
frozen into the scoring expression. Scored rows are appended to a Parquet
sink; the file sink's commit log and the checkpoint make the output
exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators import credit as cr
from ..operators import segmentation as seg


def stored_model(spark: SparkSession, path: str, applicants: DataFrame) -> seg.StoredModel:
    """The history-risk model in ``path``; only where there is none yet, it is fitted on ``applicants`` and saved."""
    model = seg.load_model(spark, path)
    if model is None:
        seg.save_model(spark, seg.fit(applicants, cr.HISTORY), path)
        model = seg.load_model(spark, path)
    return model


def assign_stream(spark: SparkSession, landing: str, schema: StructType, stats, out_path: str,
                  checkpoint: str, max_files_per_trigger: int | None = None, centres=seg.FIXED_HISTORY_CENTRES) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = cr.complete_rows(reader.parquet(landing), cr.HISTORY)
    scored = seg.nearest_fixed(rows, cr.HISTORY, stats, centres)
    return (scored.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())
