"""How well stock factors rank stocks by what they return next."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import finite
from ..operators import panel as pn
from . import factors, market

AHEAD = 20
#: Stocks that a day needs at least for a factor to be judged.
LEAST = 3
FACTORS = [*factors.TECH, *factors.VALUE, "mv", "float_mv", "mv_log", "float_mv_log", "list_years", "list_years_log", *factors.STYLE]


def factor_rows(spark: SparkSession, base: str, ahead: int = AHEAD) -> DataFrame:
    """All factors of each stock quoted on a day, with its return over the next ``ahead`` panel days as future."""
    later = F.lead("adj_close", ahead).over(pn.by_stock())
    prices = market.price_panel(spark, base).withColumn("future", F.try_divide(later, "adj_close") - 1)
    parts = [
        pn.price_factors(prices).where("not filled and future is not null").drop("filled", "adj_close", "ret"),
        pn.turnover_factors(market.share_panel(spark, base)).drop("vol", "shares", "turn"),
        market.stock_value_yields(spark, base), market.stock_size_factors(spark, base), market.stock_listing_years(spark, base),
        market.style_rows(spark, base, dedupe=False)]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    known = [F.max(finite(c)).alias(c) for c in FACTORS]
    return both.groupBy("date", "stk_code").agg(F.max("future").alias("future"), *known).where("future is not null")


def average_rank(x: np.ndarray) -> np.ndarray:
    """Ranks from the smallest value on; equal values share their mean rank."""
    _, place, n = np.unique(x, return_inverse=True, return_counts=True)
    return (np.cumsum(n) - (n - 1) / 2)[place]


def rank_correlation(a: np.ndarray, b: np.ndarray) -> float | None:
    """Linear correlation of the ranks, None where either side is all ties."""
    a, b = (average_rank(x) - (len(x) + 1) / 2 for x in (a, b))
    size = np.sqrt((a @ a) * (b @ b))
    return float(a @ b / size) if size > 0 else None


def _judged(rows: pa.Table) -> pa.Table:
    """One day's correlation for each factor with enough stocks; a day has as many rows as there are listed stocks."""
    future, found = rows.column("future").to_numpy(), []
    for name in FACTORS:
        known = rows.column(name).is_valid().to_numpy()
        if known.sum() >= LEAST:
            found.append((name, int(known.sum()), rank_correlation(rows.column(name).to_numpy()[known].astype(float), future[known])))
    name, n, ic = zip(*found) if found else ((), (), ())
    return pa.table({"date": pa.array([rows.column("date")[0].as_py()] * len(found), pa.date32()), "factor": pa.array(name, pa.string()),
                     "n_stocks": pa.array(n, pa.int64()), "ic": pa.array(ic, pa.float64())})


def stock_factor_ic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily rank correlation of each factor with the return over the next 20 panel days."""
    rows = factor_rows(spark, sf_dir).select("date", *[F.round(c, 8).alias(c) for c in ("future", *FACTORS)])
    days = rows.groupBy("date").applyInArrow(_judged, "date date, factor string, n_stocks long, ic double")
    return days.withColumn("ic", F.round("ic", 9))
