"""Holding versions, long weights, validation and position statistics.

Holding rows are delivered with an ``update_time``; a (unit_id, date, stk_code)
key may arrive several times and the latest delivery is current. Resolving
versions is a hash aggregate on the full key, so Spark combines repeats map-side
and no unit, date or stock is gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.scalar import finite

KEY = ["unit_id", "date", "stk_code"]
VALUES = ["amount", "mv", "weight", "update_time"]


def latest_versions(holdings: DataFrame, cutoff=None, key=KEY, version="update_time") -> DataFrame:
    """One row per key: the version with the greatest ``update_time``, columns unchanged.

    With ``cutoff`` only deliveries at or before it count (the table as known then).
    """
    if cutoff is not None:
        # built from text, the cutoff is a wall-clock time whatever the session time zone
        text = cutoff.isoformat(sep=" ") if hasattr(cutoff, "isoformat") else str(cutoff)
        holdings = holdings.where(F.col(version) <= F.lit(text).cast(holdings.schema[version].dataType))
    others = [c for c in holdings.columns if c not in key]
    # one aggregate per column keeps this a hash aggregate, and columns that a job doesn't use leave the scan
    return holdings.groupBy(*key).agg(*[F.max_by(c, version).alias(c) for c in others])


def long_positions(holdings: DataFrame) -> DataFrame:
    """Positions with ``mv > 0`` and a finite, non-null weight: the input of every factor job."""
    return holdings.where((F.col("mv") > 0) & ~F.isnan("mv") & finite("weight").isNotNull())


def long_weights(current: DataFrame) -> DataFrame:
    """Long positions rescaled to sum to 1 per unit and date (NULL when the sum is 0)."""
    longs = long_positions(current)
    total = F.sum("weight").over(Window.partitionBy("unit_id", "date"))
    return longs.select(*KEY, "weight", F.try_divide(F.col("weight"), total).alias("norm_weight"))


def with_reason(current: DataFrame, units: DataFrame, open_days: DataFrame) -> DataFrame:
    """Add the first reason why a fund job cannot trust a row; NULL for trusted rows.

    ``units`` has one column ``unit_id``; ``open_days`` one column ``date``. Both are
    small dimensions joined by broadcast after a size check by the caller.
    """
    known = units.select("unit_id").distinct().withColumn("_known", F.lit(True))
    days = open_days.select("date").distinct().withColumn("_open", F.lit(True))
    bad_value = F.isnan("mv") | F.isnan("weight") | (F.abs("mv") == float("inf")) | (F.abs("weight") == float("inf"))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_unit"))
              .when(F.col("_open").isNull(), F.lit("not_trading_day"))
              .when(F.col("mv").isNull() | F.col("weight").isNull(), F.lit("null_value"))
              .when(bad_value, F.lit("non_finite")))
    return (current.join(known, "unit_id", "left").join(days, "date", "left")
            .select(*current.columns, reason.alias("reason")))


def quarantine(current: DataFrame, units: DataFrame, open_days: DataFrame) -> DataFrame:
    """Rows a fund job cannot trust, each with the first reason that applies."""
    return with_reason(current, units, open_days).where("reason is not null").select(*KEY, "mv", "weight", "reason")


def position_summary(current: DataFrame) -> DataFrame:
    """Daily position totals per unit."""
    return (current.groupBy("unit_id", "date").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.coalesce(F.sum(F.when(F.col("mv") > 0, F.col("mv"))), F.lit(0.0)).alias("long_mv"),
        F.coalesce(F.sum(F.when(F.col("mv") < 0, F.col("mv"))), F.lit(0.0)).alias("short_mv"),
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight_sum"),
        F.count(F.when(F.col("mv").isNull() | F.col("weight").isNull(), 1)).alias("n_null"),
    ))


def holder_counts(current: DataFrame) -> DataFrame:
    """Per stock and day: funds holding it long, their combined mv and the largest weight."""
    longs = current.where((F.col("mv") > 0) & ~F.isnan("mv"))
    # current holdings are unique per (unit_id, date, stk_code): a row count is a unit count
    return longs.groupBy("date", "stk_code").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.sum("mv").alias("total_mv"),
        F.max(F.when(~F.isnan("weight"), F.col("weight"))).alias("max_weight"),
    )


def holder_counts_monthly_approx(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct funds per stock and month (HyperLogLog sketches), exact row counts.

    A sketch holds the few funds of a usual stock as they are, and takes its full size only
    for stocks that thousands of funds hold.
    """
    size = max(4, math.ceil(2 * math.log2(1.04 / rsd)))
    longs = current.where((F.col("mv") > 0) & ~F.isnan("mv"))
    return (longs.withColumn("month", F.trunc("date", "month").cast("date"))
            .groupBy("month", "stk_code").agg(
                F.hll_sketch_estimate(F.hll_sketch_agg("unit_id", size)).alias("n_units_approx"),
                F.count(F.lit(1)).alias("n_rows")))


def delivery_lag(holdings: DataFrame) -> DataFrame:
    """Per position date: rows delivered, rows late by more than one day and the largest lag."""
    lag = F.datediff(F.to_date("update_time"), F.col("date"))
    rows = holdings.select("date", "unit_id", "stk_code", lag.alias("lag_days"))
    per_date = rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("lag_days") > 1, 1)).alias("n_late"),
        F.max("lag_days").cast("int").alias("max_lag"))
    keys = (rows.select("date", "unit_id", "stk_code").distinct()
            .groupBy("date").agg(F.count(F.lit(1)).alias("n_keys")))
    return per_date.join(keys, "date")


def correction_report(holdings: DataFrame) -> DataFrame:
    """Keys delivered in at least two versions, with first and final values."""
    versions = (holdings.groupBy(*KEY, "update_time")
                .agg(F.first("mv").alias("mv"), F.first("weight").alias("weight")))
    v = F.struct("mv", "weight", "update_time")
    return (versions.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min_by(v, F.col("update_time")).alias("f"),
        F.max_by(v, F.col("update_time")).alias("l"))
        .where(F.col("n_versions") >= 2)
        .select(*KEY, "n_versions", F.col("f.mv").alias("first_mv"), F.col("l.mv").alias("final_mv"),
                F.col("f.weight").alias("first_weight"), F.col("l.weight").alias("final_weight"),
                F.col("f.update_time").alias("first_time"), F.col("l.update_time").alias("final_time")))


def portfolio_turnover(current: DataFrame) -> DataFrame:
    """Daily turnover per unit: half the summed absolute change of stock weights since the
    unit's previous holding date (NULL on its first date).

    The previous date comes from a window over distinct (unit, date) pairs, bounded by the
    calendar per unit; today's and the previous date's weights are combined by one
    aggregation keyed by (date, unit_id, stk_code) instead of a full outer join.
    """
    w = F.when(F.col("weight").isNull() | F.isnan("weight"), F.lit(0.0)).otherwise(F.col("weight"))
    pos = current.select("unit_id", "date", "stk_code", w.alias("w"))
    days = pos.select("unit_id", "date").distinct()
    win = Window.partitionBy("unit_id").orderBy("date")
    days = days.select("unit_id", "date", F.lag("date").over(win).alias("prev_date"),
                       F.lead("date").over(win).alias("next_date"))
    d = pos.join(days, ["unit_id", "date"])
    today = d.select("date", "unit_id", "stk_code", F.col("w").alias("cur"), F.lit(0.0).alias("old"),
                     F.lit(1).alias("held"))
    shifted = d.where(F.col("next_date").isNotNull()).select(
        F.col("next_date").alias("date"), "unit_id", "stk_code", F.lit(0.0).alias("cur"), F.col("w").alias("old"),
        F.lit(0).alias("held"))
    per_stock = (today.unionByName(shifted).groupBy("date", "unit_id", "stk_code")
                 .agg(F.sum("cur").alias("cur"), F.sum("old").alias("old"), F.max("held").alias("held")))
    per_unit = per_stock.groupBy("date", "unit_id").agg(
        F.sum("held").cast("bigint").alias("n_positions"),
        (F.sum(F.abs(F.col("cur") - F.col("old"))) / 2.0).alias("_t"))
    first = days.where(F.col("prev_date").isNull()).select("unit_id", "date", F.lit(True).alias("_first"))
    return (per_unit.join(first, ["unit_id", "date"], "left")
            .select("date", "unit_id", "n_positions",
                    F.when(F.col("_first").isNull(), F.col("_t")).alias("turnover")))
