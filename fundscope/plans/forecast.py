"""Forward earnings yield of funds from the analysts' consensus known on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import finite
from ..operators import crosssection as xs
from ..operators import panel as pn
from ..operators.asof import last_known
from ..session import days_between
from ..sources.tables import between, load, months_before
from . import common
from .factors import RESULT_KEY

TABLE = "unit_factor_forecast"


def _both(spark: SparkSession, base: str, name: str, columns: list[str], begin, end) -> DataFrame:
    a, hk = (between(load(spark, base, f"{name}_{m}", ["date", "stk_code", *columns]), begin, end) for m in ("a", "hk"))
    return a.unionByName(hk)


def forward_yields(spark: SparkSession, base: str, begin, end) -> DataFrame:
    """Each stock's forecast profit for the running year over its market value, by what was known on the day.

    Both are carried forward from at most 13 months before begin. In January the forecasts for the new
    year take over, also those made before it began.
    """
    since = months_before(begin, 13)
    values = _both(spark, base, "derivative", ["total_mv"], since, end).select("date", "stk_code", finite("total_mv").alias("mv"))
    panel = pn.forward_fill(values, pn.panel_dates(between(values, begin, end)), ["mv"], end, n_dates=days_between(begin, end))
    panel = panel.withColumn("fiscal_year", F.year("date"))
    made = _both(spark, base, "consensus_forecast", ["fiscal_year", "net_profit"], since, end).withColumn("net_profit", finite("net_profit"))
    key = ["stk_code", "fiscal_year"]
    known = last_known(made, panel, key, ["net_profit"])
    return panel.join(known, [*key, "date"]).select("date", "stk_code", F.try_divide("net_profit", "mv").alias("ep_fwd"))


def forecast_frame(spark: SparkSession, base: str, begin=None, end=None, units=None) -> DataFrame:
    """Weighted forward yield of each unit's long positions that have one, and the share of weight that these make up."""
    begin, end = common.holding_span(spark, base, begin, end)
    longs = common.positions_for_factors(common.current_holdings(spark, base, begin, end, units))
    clipped = xs.winsorize(forward_yields(spark, base, begin, end), ["ep_fwd"]).where("ep_fwd is not null")
    covered = F.when(F.col("ep_fwd").isNotNull(), F.col("weight"))
    sums = longs.join(clipped, ["date", "stk_code"], "left").groupBy("date", "unit_id").agg(
        F.sum(F.col("weight") * F.col("ep_fwd")).alias("x"), F.sum(covered).alias("covered"), F.sum("weight").alias("total"))
    return sums.where("covered is not null").select(
        "date", "unit_id", F.try_divide("x", "covered").alias("ep_fwd"), F.try_divide("covered", "total").alias("coverage"))


def fund_factor_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward earnings yields over the whole holding span, saved by date and unit."""
    return common.save_result(spark, forecast_frame(spark, sf_dir), TABLE, RESULT_KEY)
