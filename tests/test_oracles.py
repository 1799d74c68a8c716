"""Each query against equivalent SQL run by DuckDB over the same tables."""

import pytest

from fundscope.plans import credit, factors, holdings, income, industry, market, refresh, returns

from .compare import assert_same, duck

CASES = [
    (industry.industry_allocation, industry.INDUSTRY_ALLOCATION_SQL, ["date", "unit_id", "ind_level", "ind_name"]),
    (industry.industry_concentration, industry.INDUSTRY_CONCENTRATION_SQL, ["date", "unit_id", "ind_level"]),
    (industry.industry_concentration_first_ties, industry.INDUSTRY_CONCENTRATION_FIRST_TIES_SQL,
     ["date", "unit_id", "ind_level"]),
    (industry.industry_allocation_for_user, industry.INDUSTRY_ALLOCATION_FOR_USER_SQL,
     ["date", "unit_id", "ind_level", "ind_name"]),
    (industry.industry_weight_change, industry.INDUSTRY_WEIGHT_CHANGE_SQL, ["date", "unit_id", "ind_level", "ind_name"]),
    (industry.unit_industry_exposure_asof, industry.UNIT_INDUSTRY_EXPOSURE_ASOF_SQL, ["unit_id", "date", "stk_code"]),
    (industry.industry_membership_intervals, industry.MEMBERSHIP_INTERVALS_SQL, ["stk_code", "valid_from"]),
    (industry.industry_unmapped_codes, industry.INDUSTRY_UNMAPPED_CODES_SQL, ["ind_level", "code"]),
    (holdings.holdings_current_upsert, holdings.HOLDINGS_CURRENT_UPSERT_SQL, ["unit_id", "date", "stk_code"]),
    (holdings.holdings_as_of, holdings.HOLDINGS_AS_OF_SQL, ["unit_id", "date", "stk_code"]),
    (holdings.unit_long_weights, holdings.UNIT_LONG_WEIGHTS_SQL, ["unit_id", "date", "stk_code"]),
    (holdings.holdings_quarantine, holdings.HOLDINGS_QUARANTINE_SQL, ["unit_id", "date", "stk_code"]),
    (holdings.unit_position_summary, holdings.UNIT_POSITION_SUMMARY_SQL, ["unit_id", "date"]),
    (holdings.stock_holder_counts, holdings.STOCK_HOLDER_COUNTS_SQL, ["date", "stk_code"]),
    (holdings.holdings_delivery_lag, holdings.HOLDINGS_DELIVERY_LAG_SQL, ["date"]),
    (holdings.holdings_correction_report, holdings.HOLDINGS_CORRECTION_REPORT_SQL, ["unit_id", "date", "stk_code"]),
    (holdings.unit_turnover, holdings.UNIT_TURNOVER_SQL, ["date", "unit_id"]),
    (returns.unit_return_by_industry, returns.UNIT_RETURN_BY_INDUSTRY_SQL, ["date", "unit_id", "ind_name"]),
    (returns.unit_active_return, returns.UNIT_ACTIVE_RETURN_SQL, ["date", "unit_id", "ind_name"]),
    (income.unit_dividend_income, income.UNIT_DIVIDEND_INCOME_SQL, ["unit_id", "market", "stk_code", "report_period"]),
    (refresh.holdings_refresh_for_user, refresh.HOLDINGS_REFRESH_FOR_USER_SQL, ["unit_id", "date", "stk_code"]),
    (refresh.dividend_refresh, refresh.DIVIDEND_REFRESH_SQL, ["market", "stk_code", "report_period"]),
    (refresh.forecast_refresh, refresh.FORECAST_REFRESH_SQL, ["market", "date", "stk_code", "fiscal_year"]),
    (credit.credit_clean_rule1, credit.CREDIT_CLEAN_RULE1_SQL, ["row_id"]),
    (credit.credit_clean_rule2, credit.CREDIT_CLEAN_RULE2_SQL, ["row_id"]),
    (credit.credit_clean_rule3, credit.CREDIT_CLEAN_RULE3_SQL, ["row_id"]),
    (credit.credit_clean_chained, credit.CREDIT_CLEAN_CHAINED_SQL, ["row_id"]),
    (credit.credit_rule_report, credit.CREDIT_RULE_REPORT_SQL, ["rule"]),
    (credit.credit_standardize, credit.CREDIT_STANDARDIZE_SQL, ["row_id"]),
    (credit.credit_segment_assign_fixed, credit.CREDIT_SEGMENT_ASSIGN_FIXED_SQL, ["row_id"]),
    (factors.fund_factor_barra, factors.FUND_FACTOR_BARRA_SQL, ["date", "unit_id"]),
    (factors.unit_exposure_raw, factors.UNIT_EXPOSURE_RAW_SQL, ["date", "unit_id"]),
    (factors.barra_coverage, factors.BARRA_COVERAGE_SQL, ["date", "unit_id"]),
    (market.quote_refresh, market.QUOTE_REFRESH_SQL, ["date", "stk_code"]),
    (market.valuation_refresh, market.VALUATION_REFRESH_SQL, ["date", "stk_code"]),
    (market.barra_refresh, market.BARRA_REFRESH_SQL, ["date", "stk_code"]),
    (market.trading_days, market.TRADING_DAYS_SQL, ["date"]),
    (market.listing_dates, market.LISTING_DATES_SQL, ["stk_code"]),
    (market.unit_list_for_user, market.UNIT_LIST_FOR_USER_SQL, ["unit_id"]),
    (market.stock_listing_years, market.STOCK_LISTING_YEARS_SQL, ["date", "stk_code"]),
    (market.valuation_nonfinite_report, market.VALUATION_NONFINITE_REPORT_SQL, ["date", "market", "column"]),
    (market.ah_close_panel, market.AH_CLOSE_PANEL_SQL, ["date", "stk_code"]),
    (market.stock_daily_return, market.STOCK_DAILY_RETURN_SQL, ["date", "stk_code"]),
    (market.stock_momentum, market.STOCK_MOMENTUM_SQL, ["date", "stk_code"]),
    (market.stock_distance_1y, market.STOCK_DISTANCE_1Y_SQL, ["date", "stk_code"]),
    (market.stock_volatility, market.STOCK_VOLATILITY_SQL, ["date", "stk_code"]),
    (market.stock_turnover, market.STOCK_TURNOVER_SQL, ["date", "stk_code"]),
    (market.stock_value_yields, market.STOCK_VALUE_YIELDS_SQL, ["date", "stk_code"]),
    (market.stock_size_factors, market.STOCK_SIZE_FACTORS_SQL, ["date", "stk_code"]),
    (market.cross_section_winsorize, market.CROSS_SECTION_WINSORIZE_SQL, ["date", "stk_code"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, data_root, folder, query, sql, key):
    base = f"{data_root}/{folder}"
    assert_same(query(spark, base), duck(base, sql), key, rtol=1e-9)
