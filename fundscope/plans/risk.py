"""Value at risk of funds by historical simulation: today's positions on each day of the past year.

Panel days are cut into blocks of a year. A group holds one unit's positions of a block, and
of the stocks among them the returns of that block and the one before, which is all that
their scenarios need. Units with very many positions have several groups, each with some of the days.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import finite
from ..session import small
from ..sources.tables import load
from . import common, market

YEAR = 243
#: The loss that is exceeded on so many of a year's days.
WORST = 12
#: Positions in a group, about; one unit's positions of a day stay together.
GROUP_ROWS = 1_000_000
RESULT = "date date, unit_id long, covered_weight double, var95 double, es95 double"


def _returns(rows: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """The stocks, and their returns over two blocks of days; NaN where a stock has no row yet."""
    rows = rows.combine_chunks()
    codes = rows.column("stk_code").combine_chunks().dictionary_encode()
    found = np.full((len(codes.dictionary), 2 * YEAR), np.nan)
    lists = rows.column("rets").combine_chunks()
    values, edges = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    start = rows.column("half").to_numpy() * YEAR + rows.column("first").to_numpy()
    for stock, at, a, b in zip(codes.indices.to_numpy(), start, edges, edges[1:]):
        found[stock, at : at + b - a] = values[a:b]
    return codes.dictionary, found


def _simulated(positions: pa.Table, returns: pa.Table) -> pa.Table:
    out = []
    if positions.num_rows and returns.num_rows:
        stocks, history = _returns(returns)
        positions = positions.select(["date", "day", "unit_id", "stk_code", "weight"]).sort_by([("day", "ascending"), ("stk_code", "ascending")])
        stock = pc.fill_null(pc.index_in(positions.column("stk_code"), stocks), -1).to_numpy()
        day, unit, weight = (positions.column(c).to_numpy() for c in ("day", "unit_id", "weight"))
        own = (stock >= 0) & ~np.isnan(history[stock, YEAR + day])
        np.nan_to_num(history, copy=False)
        stock, day, unit, weight, dates = stock[own], day[own], unit[own], weight[own], positions.column("date").filter(pa.array(own))
        edges = np.flatnonzero(np.concatenate([[True], day[1:] != day[:-1], [True]])) if len(day) else []
        for a, b in zip(edges, edges[1:]):
            scenario = np.sort(weight[a:b] @ history[stock[a:b], day[a] + 1 : day[a] + 1 + YEAR])
            out.append((dates[int(a)].as_py(), int(unit[a]), float(weight[a:b].sum()), -float(scenario[WORST]), -float(scenario[:WORST].mean())))
    kinds = [pa.date32(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
    return pa.table([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], ["date", "unit_id", "covered_weight", "var95", "es95"])


def risk_frame(spark: SparkSession, base: str, units=None) -> DataFrame:
    """Loss of each unit's positions of a day that the past year exceeded on 12 days, and the mean of these losses."""
    returns = market.stock_daily_return(spark, base)
    # one row for each trading day of the markets
    dates = sorted(r["date"] for r in market.quote_rows(spark, base).select("date").distinct().collect())
    if len(dates) <= YEAR:
        return spark.createDataFrame([], RESULT)
    days = F.broadcast(spark.createDataFrame([(d, k // YEAR, k % YEAR) for k, d in enumerate(dates)], "date date, block int, day int"))
    rows = load(spark, base, "unit_holdings", ["date", "unit_id", "stk_code"]).join(days, "date").where("block > 0")
    if units is not None:
        rows = rows.join(small(units.select("unit_id").distinct()), "unit_id", "left_semi")
    # one row for a unit and year
    pieces = small(rows.groupBy("unit_id", "block").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias("pieces")))
    group = ["unit_id", "block", "piece"]
    piece = F.floor(F.col("day") * F.col("pieces") / YEAR).cast("int").alias("piece")
    held = common.current_holdings(spark, base, units=units).select("date", "unit_id", "stk_code", finite("weight").alias("weight"))
    held = held.where("weight is not null").join(days, "date").join(pieces, ["unit_id", "block"])
    held = held.select("date", "day", "stk_code", "weight", "unit_id", "block", piece)
    wanted = rows.join(pieces, ["unit_id", "block"]).select("unit_id", "block", piece, "stk_code").distinct()
    # a stock has a row on every panel day from its first, so its returns of a block are a run of days
    by_block = returns.join(days, "date").groupBy("stk_code", "block").agg(
        F.min("day").alias("first"), F.array_sort(F.collect_list(F.struct("day", F.coalesce(finite("ret"), F.lit(0.0)).alias("ret")))).alias("rows"))
    by_block = by_block.select("stk_code", "block", "first", F.col("rows.ret").alias("rets"))
    # a block's returns serve its own positions as the second half, and those of the next block as the first
    uses = wanted.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("half")).withColumn("of", F.col("block") - 1 + F.col("half"))
    sent = uses.join(by_block.withColumnRenamed("block", "of"), ["stk_code", "of"]).select(*[F.col(c).alias(c) for c in group], "stk_code", "half", "first", "rets")
    held = held.repartition(common.parts_of(spark, base, "unit_holdings"), *group)
    return held.groupBy(*group).cogroup(sent.groupBy(*group)).applyInArrow(_simulated, RESULT)


def unit_value_at_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily 95% value at risk and expected shortfall of each unit."""
    return risk_frame(spark, sf_dir)
