"""Approximate queries within their stated error."""

import pytest

from fundscope.operators import holdings as hold
from fundscope.plans import holdings, market

from .compare import duck

CURRENT = holdings.HOLDINGS_CURRENT_UPSERT_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_holder_counts_within_five_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = holdings.stock_holder_counts_approx(spark, base).toPandas()
    exact = duck(base, f"""
        SELECT CAST(date_trunc('month', date) AS DATE) AS month, stk_code, COUNT(DISTINCT unit_id) AS n,
               COUNT(*) AS n_rows
        FROM ({CURRENT}) WHERE mv > 0 GROUP BY 1, 2""")
    got["month"] = got["month"].astype(str)
    exact["month"] = exact["month"].astype(str).str[:10]
    m = got.merge(exact, on=["month", "stk_code"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["n_rows_x"] == m["n_rows_y"]).all()
    assert ((m["n_units_approx"] - m["n"]).abs() <= 0.05 * m["n"]).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bounds_are_rank_close_to_exact_medians(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = market.cross_section_bounds_approx(spark, base).toPandas()
    got = got.set_index(got["date"].astype(str))
    vals = duck(base, """SELECT DISTINCT ON (date, stk_code) date, stk_code, pe_ttm FROM derivative_a""")
    vals = vals[vals.pe_ttm.notna() & ~vals.pe_ttm.isin([float("inf"), float("-inf")])]
    vals["date"] = vals["date"].astype(str).str[:10]
    assert set(got.index) == set(vals["date"])
    for d, g in vals.groupby("date"):
        x = g.pe_ttm.sort_values().to_numpy()
        n = len(x)
        r = got.loc[d]
        assert r.n == n
        tol = max(1, 0.01 * n)
        true_rank = (n + 1) / 2
        lo = (x < r["median"]).sum() + 1
        hi = (x <= r["median"]).sum()
        assert lo - tol <= true_rank <= hi + tol
        assert r.lower == pytest.approx(r["median"] - 3 * 1.4826 * r.mad)


def test_hundreds_of_holders_are_counted_exactly(spark):
    held = spark.range(40_000).selectExpr("id % 1000 as unit_id", "date '2023-05-02' as date", "cast(id div 1000 as string) as stk_code", "1D as mv")
    found = hold.holder_counts_monthly_approx(held).collect()
    assert len(found) == 40 and {(r.n_units_approx, r.n_rows) for r in found} == {(1000, 1000)}
