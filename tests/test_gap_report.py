"""Quote gap report against a day-by-day pandas count."""

import pandas as pd
import pytest

from fundscope.plans import market

from .compare import assert_same


def brute_force(base):
    q = pd.concat([pd.read_parquet(f"{base}/quote_a.parquet"), pd.read_parquet(f"{base}/quote_hk.parquet")])
    q = q[["stk_code", "date"]].drop_duplicates()
    basic = pd.read_parquet(f"{base}/stock_basic.parquet")[["stk_code", "exchange"]]
    cal = pd.read_parquet(f"{base}/trade_calendar.parquet")
    rows = []
    for stk, g in q.merge(basic, on="stk_code").groupby("stk_code"):
        ex = g.exchange.iloc[0]
        first, last = g.date.min(), g.date.max()
        quoted = set(g.date)
        days = sorted(cal[(cal.exchange == ex) & cal.is_open & (cal.cal_date >= first) & (cal.cal_date <= last)].cal_date)
        missing = [d not in quoted for d in days]
        longest = run = 0
        for m in missing:
            run = run + 1 if m else 0
            longest = max(longest, run)
        rows.append((stk, first, last, len(quoted), sum(missing), longest))
    return pd.DataFrame(rows, columns=["stk_code", "first_date", "last_date", "n_quoted", "missing_days", "longest_gap"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gap_report(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(market.quote_gap_report(spark, base), brute_force(base), ["stk_code"])
