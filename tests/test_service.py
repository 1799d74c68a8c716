"""Job dispatch by code for a user's units, and range reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundscope.plans import common, factors, holdings, industry, refresh, service
from fundscope.sources.keyed_table import KeyedTable


def stored_table(spark, store, name):
    return KeyedTable(spark, f"{store}/{name}", key=[]).read()


def test_dispatch_allocation_for_user_units(spark, sf, tmp_path):
    store = str(tmp_path / "store")
    status = service.dispatch(spark, sf, store, "allocation.update_industry_analysis", "u_alpha",
                              "20230101", "20230331").collect()
    assert {r.table_name for r in status} == {industry.DETAIL_TABLE, industry.CR_TABLE}
    assert all(r.success for r in status)
    units = {r.unit_id for r in common.units_of_user(spark, sf, "u_alpha").collect()}
    stored = stored_table(spark, store, industry.DETAIL_TABLE)
    assert {r.unit_id for r in stored.select("unit_id").distinct().collect()} <= units
    dates = stored.agg(F.min("date"), F.max("date")).first()
    assert dates[0] >= dt.date(2023, 1, 1) and dates[1] <= dt.date(2023, 3, 31)


def test_dispatch_load_code_and_unknown_code(spark, sf, tmp_path):
    store = str(tmp_path / "store")
    ok = service.dispatch(spark, sf, store, "rawdata_stock.update_barra", "u_alpha", "20230101", "20230131").first()
    assert ok.success and ok.rows_in_range > 0
    bad = service.dispatch(spark, sf, store, "no.such_job", "u_alpha").first()
    assert not bad.success and bad.message == "unknown factor_code"
    gap = service.dispatch(spark, sf, store, service.UNSUPPORTED[0], "u_alpha").first()
    assert not gap.success
    dividends = service.dispatch(spark, sf, store, "rawdata_stock.update_dividend_a", "u_alpha").first()
    assert dividends.success and dividends.rows_in_range > 0


@pytest.mark.parametrize("code", service.FACTOR_CODES)
def test_dispatch_factor_codes(spark, sf, tmp_path, code):
    kind, span = service.FACTOR_CODES[code], ("20230201", "20230228")
    status = service.dispatch(spark, sf, str(tmp_path), code, "u_alpha", *span).first()
    units = common.units_of_user(spark, sf, "u_alpha")
    expected = factors.FRAMES[kind](spark, sf, *span, units)
    stored = stored_table(spark, str(tmp_path), factors.TABLES[kind])
    assert status.rows_in_range == stored.count() > 0
    rounded = lambda df: sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.select(*expected.columns).collect())
    assert rounded(stored) == rounded(expected)


def test_user_without_units_gets_a_status(spark, sf, tmp_path):
    assert [r.rows_in_range for r in service.dispatch(spark, sf, str(tmp_path), "allocation.update_industry_analysis", "nobody").collect()] == [0, 0]


def test_holdings_refresh_leaves_other_units(spark, sf, tmp_path):
    store = str(tmp_path)
    refresh.holdings_refresh_for_user(spark, sf, "u_alpha", "20230101", "20230131", store)
    table = holdings.positions_table(spark, f"{store}/unit_holdings_current")
    units = {r.unit_id for r in common.units_of_user(spark, sf, "u_alpha").collect()}
    first = set(map(tuple, table.read().collect()))
    other = next(r.user_code for r in spark.read.parquet(f"{sf}/asset_units.parquet").collect() if r.user_code != "u_alpha")
    refresh.holdings_refresh_for_user(spark, sf, other, "20230101", "20230131", store)
    again = set(map(tuple, table.read().collect()))
    assert first and {r[0] for r in first} <= units and first == {r for r in again if r[0] in units}


def test_style_drift(spark, sf):
    found = factors.unit_style_drift(spark, sf).toPandas().sort_values(["unit_id", "factor", "date"])
    before = found.groupby(["unit_id", "factor"]).exposure.shift()
    assert before.equals(found.prev_exposure) and ((found.exposure - before).round(9) - found.change).abs().max() < 1e-8
    assert (found.flagged == (found.change.abs() > 0.5)).all() and set(found.factor) == set(factors.STYLE)


def test_rerun_replaces_only_the_range(spark, sf, tmp_path):
    store = str(tmp_path / "store")
    lo, hi = dt.date(2023, 1, 1), dt.date(2023, 3, 31)
    industry.run_allocation(spark, sf, store, lo, hi)
    before = stored_table(spark, store, industry.DETAIL_TABLE).where(F.col("date") < dt.date(2023, 3, 1))
    before_rows = sorted(map(tuple, before.collect()))
    service.rerun(spark, sf, store, dt.date(2023, 3, 1), hi)
    after = stored_table(spark, store, industry.DETAIL_TABLE)
    assert sorted(map(tuple, after.where(F.col("date") < dt.date(2023, 3, 1)).collect())) == before_rows
    fresh = industry.allocation_frame(spark, sf, dt.date(2023, 3, 1), hi)
    rounded = lambda df: sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.select(*fresh.columns).collect())
    assert rounded(after.where(F.col("date") >= dt.date(2023, 3, 1))) == rounded(fresh)


def test_rerun_works_out_holdings_once(spark, sf, tmp_path, monkeypatch):
    calls, original = [], common.current_holdings
    monkeypatch.setattr(common, "current_holdings", lambda *a, **k: calls.append(1) or original(*a, **k))
    service.rerun(spark, sf, str(tmp_path), dt.date(2023, 3, 1), dt.date(2023, 3, 31))
    assert len(calls) == 1
