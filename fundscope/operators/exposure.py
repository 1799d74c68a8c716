"""Position-weighted portfolio exposures per (date, unit_id).

Holdings are joined to the stock panel on (date, stk_code) and aggregated by
(date, unit_id) with partial aggregation, so every fund, large index fund
included, is split across many tasks on the join and combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def portfolio_exposure(longs: DataFrame, panel: DataFrame, factors: list[str],
                       fill: float | None = 0.0) -> DataFrame:
    """Sum(w * x) / Sum(w) per factor over the unit's holdings with a non-null x.

    Each factor has its own denominator: a stock with no value is dropped and the
    rest rescaled to 100%. A (date, unit) row is kept when any factor has a value;
    remaining NULLs become ``fill`` (``None`` keeps them).
    """
    j = longs.select("date", "stk_code", "unit_id", "weight").join(panel, ["date", "stk_code"])
    aggs = []
    for f in factors:
        x, w = F.col(f), F.col("weight")
        aggs.append(F.sum(F.when(x.isNotNull(), w * x)).alias(f"_n_{f}"))
        aggs.append(F.sum(F.when(x.isNotNull(), w)).alias(f"_d_{f}"))
    g = j.groupBy("date", "unit_id").agg(*aggs)
    expo = [F.try_divide(F.col(f"_n_{f}"), F.col(f"_d_{f}")).alias(f) for f in factors]
    out = g.select("date", "unit_id", *expo)
    out = out.where(F.greatest(*[F.col(f).isNotNull() for f in factors]) if len(factors) > 1
                    else F.col(factors[0]).isNotNull())
    if fill is not None:
        out = out.fillna(fill, subset=factors)
    return out


def style_exposure(positions: DataFrame, styles: DataFrame, fields: list[str],
                   require: str = "size") -> DataFrame:
    """Exposure to ready-made style factors with one shared denominator per (date, unit).

    Holdings without a style row, or whose ``require`` field is NULL, are dropped.
    A NULL field adds 0 to its numerator while its weight stays in the shared
    denominator; a NULL weight adds to neither. No clipping, no filling.
    """
    s = styles.where(F.col(require).isNotNull())
    j = positions.select("date", "stk_code", "unit_id", "weight").join(s, ["date", "stk_code"])
    w = F.col("weight")
    aggs = [F.sum(w).alias("_den")]
    aggs += [F.sum(w * F.coalesce(F.col(f), F.lit(0.0))).alias(f"_n_{f}") for f in fields]
    g = j.groupBy("date", "unit_id").agg(*aggs)
    return g.select("date", "unit_id",
                    *[F.try_divide(F.coalesce(F.col(f"_n_{f}"), F.lit(0.0)), F.col("_den")).alias(f)
                      for f in fields])
