"""Factor rankings against pandas, from the single factor queries."""

import numpy as np
import pandas as pd
import pytest

from fundscope.plans import market, signals

from .compare import assert_same


def plain_correlations(spark, base):
    price = market.ah_close_panel(spark, base).toPandas().sort_values(["stk_code", "date"])
    later = price.groupby("stk_code").adj_close.shift(-20)
    price["future"] = (later / price.adj_close.where(price.adj_close != 0) - 1).round(8)
    rows = price[~price.filled & price.future.notna()][["date", "stk_code", "future"]]
    styles = market.style_rows(spark, base)
    tables = [q(spark, base) for q in (market.stock_tech_panel, market.stock_value_yields, market.stock_size_factors, market.stock_listing_years)]
    for t in (*tables, styles):
        rows = rows.merge(t.toPandas(), on=["date", "stk_code"], how="left")
    out = []
    for day, g in rows.groupby("date"):
        for f in signals.FACTORS:
            x = g[f].astype(float).replace([np.inf, -np.inf], np.nan).round(8)
            own = g[x.notna()]
            if len(own) >= 3:
                a, b = x.dropna().rank(), own.future.rank()
                ic = np.corrcoef(a, b)[0, 1] if a.nunique() > 1 and b.nunique() > 1 else np.nan
                out.append((day, f, len(own), ic))
    return pd.DataFrame(out, columns=["date", "factor", "n_stocks", "ic"])


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_rank_correlations(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    found = signals.stock_factor_ic(spark, base)
    # values are ranked as rounded, so a last digit that differs between two ways of summing may swap neighbours
    assert_same(found, plain_correlations(spark, base), ["date", "factor"], rtol=1e-6, atol=2e-3)


def test_ties_share_their_rank():
    assert signals.average_rank(np.array([3.0, 1, 3, 2])).tolist() == [3.5, 1, 3.5, 2]
    assert signals.rank_correlation(np.array([1.0, 2, 3]), np.array([5.0, 5, 5])) is None
    up = signals.rank_correlation(np.array([1.0, 2, 3, 3]), np.array([1.0, 4, 2, 9]))
    assert up == pytest.approx(-signals.rank_correlation(-np.array([1.0, 2, 3, 3]), np.array([1.0, 4, 2, 9])))
