"""Streaming maintenance of the positions table and of results derived from it.

Holding deliveries land as Parquet files in a folder. Each micro-batch is folded
into the keyed positions table (latest ``update_time`` wins, so late, repeated
and out-of-order deliveries are all applied and replays change nothing). The
affected (date, unit_id) groups are then recomputed from the current positions
and replace their stored rows in the result table. No watermark is set: rows
of any lateness are applied.

Progress is recorded in the checkpoint folder; a restarted query continues with
the first unprocessed file. A batch interrupted half-way is replayed in full,
which is safe because every step is an idempotent upsert.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..plans import factors as fac
from ..plans import holdings as ph
from ..plans import industry as pi
from ..sources.keyed_table import KeyedTable, by_month

GROUP = ["date", "unit_id"]


def holding_schema(spark: SparkSession, base: str) -> StructType:
    return spark.read.parquet(f"{base.rstrip('/')}/unit_holdings.parquet").select(*ph.COLUMNS).schema


def read_deliveries(spark: SparkSession, landing: str, schema: StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing).select(*ph.COLUMNS)


def _start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
           name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(availableNow=True).start()


def positions_upsert_stream(spark: SparkSession, landing: str, positions_path: str, checkpoint: str,
                            schema: StructType, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Fold every landed delivery into the positions table; returns the running query."""
    table = ph.positions_table(spark, positions_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch)

    return _start(read_deliveries(spark, landing, schema, max_files_per_trigger), handle, checkpoint)


def _derived_stream(spark, landing, positions_path, result_path, result_key, checkpoint, schema,
                    compute: Callable[[DataFrame], DataFrame], max_files_per_trigger):
    positions = ph.positions_table(spark, positions_path)
    result = KeyedTable(spark, result_path, key=result_key, partitions=by_month())

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        positions.upsert(batch)
        touched = batch.select(*GROUP).distinct().persist()
        current = positions.read_groups(touched)
        result.upsert(compute(current), replace_groups=touched)
        touched.unpersist()
        batch.unpersist()

    return _start(read_deliveries(spark, landing, schema, max_files_per_trigger), handle, checkpoint)


def industry_allocation_stream(spark: SparkSession, base: str, landing: str, positions_path: str,
                               detail_path: str, checkpoint: str, schema: StructType,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the industry detail table current from landed holding deliveries."""
    return _derived_stream(spark, landing, positions_path, detail_path, pi.DETAIL_KEY, checkpoint, schema,
                           lambda current: pi.allocation_from(spark, base, current), max_files_per_trigger)


def style_exposure_stream(spark: SparkSession, base: str, landing: str, positions_path: str,
                          result_path: str, checkpoint: str, schema: StructType,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep fund style exposures current from landed holding deliveries."""
    return _derived_stream(spark, landing, positions_path, result_path, fac.RESULT_KEY, checkpoint, schema,
                           lambda current: fac.barra_frame(spark, base, current=current), max_files_per_trigger)
