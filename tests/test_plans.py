"""Physical plans of every batch query: no Python UDFs, no Cartesian or nested-loop joins,
no window without a partition key."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fundscope.plans import common, credit, factors, forecast, holdings, income, industry, market, returns

QUERIES = [
    industry.allocation_frame, industry.concentration_frame, industry.industry_concentration_first_ties,
    industry.industry_allocation_for_user, industry.industry_weight_change, industry.unit_industry_exposure_asof,
    industry.industry_membership_intervals, industry.industry_unmapped_codes,
    holdings.unit_long_weights, holdings.holdings_as_of, holdings.holdings_wide_export, holdings.unit_position_summary,
    holdings.stock_holder_counts, holdings.stock_holder_counts_approx, holdings.holdings_delivery_lag,
    holdings.holdings_correction_report, holdings.unit_turnover,
    credit.credit_clean_chained, credit.credit_rule_report, credit.credit_standardize, credit.credit_feature_groups,
    credit.credit_segment_assign_fixed,
    factors.barra_frame, factors.unit_style_drift, factors.unit_exposure_raw, factors.barra_coverage,
    factors.basic_frame, factors.value_frame, factors.tech_frame,
    market.ah_close_panel, market.stock_daily_return, market.stock_momentum, market.stock_volatility,
    market.stock_turnover, market.stock_distance_1y, market.stock_value_yields, market.stock_size_factors,
    market.stock_listing_years, market.cross_section_winsorize, market.cross_section_bounds_approx,
    returns.unit_return_by_industry, returns.unit_active_return, income.unit_dividend_income, forecast.forecast_frame,
    market.stock_tech_panel, market.quote_gap_report, market.valuation_nonfinite_report,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_shape(spark, sf, query):
    plan = plan_text(query(spark, sf))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    assert not unpartitioned(plan), "unpartitioned window"


def unpartitioned(plan: str) -> bool:
    """Whether a window's definition begins with its order or frame instead of a partition key."""
    return bool(re.search(r"windowspecdefinition\((specifiedwindowframe|[^,()]* (ASC|DESC))", plan))


def test_unpartitioned_window_is_noticed(spark):
    rows = spark.range(3).withColumn("k", F.col("id") % 2)
    window = lambda w: plan_text(rows.withColumn("n", F.row_number().over(w)))
    assert unpartitioned(window(Window.orderBy("id"))) and not unpartitioned(window(Window.partitionBy("k").orderBy("id")))


@pytest.mark.parametrize("kind", ["basic", "value", "tech"])
def test_holdings_are_read_once_and_hashed(spark, sf, kind):
    plan = plan_text(factors.FRAMES[kind](spark, sf, "20230101", "20230331"))
    assert plan.count("unit_holdings.parquet") == 1 and "amount" not in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("query", [market.stock_volatility, market.stock_turnover])
def test_rolling_windows_sort_a_panel_once(spark, sf, query):
    assert plan_text(query(spark, sf)).count("Sort [") == 1


def test_partitions_follow_the_holdings(spark, sf, monkeypatch):
    rows = spark.read.parquet(f"{sf}/unit_holdings.parquet").count()
    monkeypatch.setattr(common, "PART_ROWS", rows // 20)
    assert common.current_holdings(spark, sf).select(F.spark_partition_id().alias("p")).agg(F.max("p")).first()[0] >= 15
