"""Value at risk against a plain version that holds all returns as one matrix."""

import numpy as np
import pandas as pd
import pytest

from fundscope.plans import market, risk

from . import brute_force_factors as brute
from .compare import assert_same


def plain_risk(spark, base):
    returns = market.stock_daily_return(spark, base).toPandas()
    listed = returns.groupby("stk_code").date.min()
    wide = returns.pivot(index="date", columns="stk_code", values="ret").sort_index().astype(float).replace([np.inf, -np.inf], np.nan).fillna(0)
    place, out = {d: k for k, d in enumerate(wide.index)}, []
    held = brute.current(base)
    held = held[np.isfinite(held.weight.astype(float)) & held.date.isin(wide.index) & (held.stk_code.map(listed) <= held.date)]
    for (day, unit), g in held.groupby(["date", "unit_id"]):
        k = place[day]
        if k >= 243:
            scenario = np.sort(wide.iloc[k - 242 : k + 1][g.stk_code].to_numpy() @ g.weight.to_numpy())
            out.append((day, unit, g.weight.sum(), -scenario[12], -scenario[:12].mean()))
    return pd.DataFrame(out, columns=["date", "unit_id", "covered_weight", "var95", "es95"])


@pytest.mark.parametrize("folder,rows", [("sf0.01", risk.GROUP_ROWS), ("odd", 500)])
def test_value_at_risk(spark, data_root, monkeypatch, folder, rows):
    monkeypatch.setattr(risk, "GROUP_ROWS", rows)
    base = f"{data_root}/{folder}"
    found = risk.unit_value_at_risk(spark, base)
    assert_same(found, plain_risk(spark, base), ["date", "unit_id"], rtol=1e-8, atol=1e-10)
    assert found.where("es95 < var95 - 1e-12").isEmpty()
