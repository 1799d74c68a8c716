"""Loads of delivered source rows into keyed tables, ahead of the jobs that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import holdings as hold
from ..session import new_work_dir, small
from ..sources.keyed_table import KeyedTable
from ..sources.tables import between, load
from . import common
from . import holdings as ph

DIVIDEND_KEY = ["market", "stk_code", "report_period"]
FORECAST_KEY = ["market", "date", "stk_code", "fiscal_year"]


def refresh_holdings(spark: SparkSession, base: str, store: str, user_code: str, begin=None, end=None) -> DataFrame:
    """Load the stock positions of a user's units dated in the range, and save totals per unit and date beside them.

    Returns the stored positions of these units and dates; all others stay as they were.
    """
    units = common.units_of_user(spark, base, user_code).select("unit_id").distinct()
    rows = between(load(spark, base, "unit_holdings", ph.COLUMNS), begin, end).join(small(units), "unit_id", "left_semi")
    stored = ph.upsert_positions(spark, rows, f"{store}/unit_holdings_current")
    own = between(stored, begin, end).join(small(units), "unit_id", "left_semi").select(*ph.COLUMNS)
    common.save_result(spark, hold.position_summary(own), "unit_position_totals", ["date", "unit_id"], store)
    return own


def holdings_refresh_for_user(spark: SparkSession, sf_dir: str, user_code: str = "u_alpha", begin=None, end=None, store: str | None = None) -> DataFrame:
    return refresh_holdings(spark, sf_dir, store or new_work_dir(spark, "holdings"), user_code, begin, end)


def _markets(spark: SparkSession, base: str, name: str, begin, end, date: str) -> DataFrame:
    """Rows of both markets' tables in the range; a column that one lacks is NULL there."""
    a, hk = (between(load(spark, base, f"{name}_{m}"), begin, end, date).withColumn("market", F.lit(m.upper())) for m in ("a", "hk"))
    return a.unionByName(hk, allowMissingColumns=True)


def last_announcements(spark: SparkSession, base: str, begin=None, end=None) -> DataFrame:
    """Dividends of both markets as their latest announcement in the range states them."""
    rows = _markets(spark, base, "dividend", begin, end, "announce_date")
    terms = F.max_by(F.struct("progress", "ex_date", "pay_date", "cash_ps"), "announce_date")
    return rows.groupBy(*DIVIDEND_KEY).agg(terms.alias("terms")).select(*DIVIDEND_KEY, "terms.*")


def dividend_refresh(spark: SparkSession, sf_dir: str, begin=None, end=None, store: str | None = None) -> DataFrame:
    """Dividend announcements of both markets; per stock and report period the latest announcement stays."""
    rows = _markets(spark, sf_dir, "dividend", begin, end, "announce_date")
    columns = [*DIVIDEND_KEY, "announce_date", "progress", "ex_date", "pay_date", "cash_ps", "bonus_ps"]
    year = {"part_year": F.year("report_period")}
    table = KeyedTable(spark, f"{store or new_work_dir(spark, 'market')}/dividend", DIVIDEND_KEY, year, "announce_date")
    table.upsert(rows.select(*columns))
    return table.read_columns(columns)


def forecast_refresh(spark: SparkSession, sf_dir: str, begin=None, end=None, store: str | None = None) -> DataFrame:
    """Consensus forecasts of both markets, one row per snapshot, stock and fiscal year."""
    rows = _markets(spark, sf_dir, "consensus_forecast", begin, end, "date").dropDuplicates(FORECAST_KEY)
    return common.save_result(spark, rows.select(*FORECAST_KEY, "n_analysts", "eps", "net_profit"), "consensus_forecast", FORECAST_KEY, store)


DIVIDEND_REFRESH_SQL = """
WITH r AS (SELECT 'A' AS market, stk_code, report_period, announce_date, progress, ex_date, pay_date, cash_ps, bonus_ps FROM dividend_a
           UNION SELECT 'HK', stk_code, report_period, announce_date, progress, ex_date, pay_date, cash_ps, NULL FROM dividend_hk)
SELECT * FROM r QUALIFY announce_date = max(announce_date) OVER (PARTITION BY market, stk_code, report_period)
"""

FORECAST_REFRESH_SQL = """
SELECT 'A' AS market, date, stk_code, fiscal_year, n_analysts, eps, net_profit FROM consensus_forecast_a
UNION SELECT 'HK', date, stk_code, fiscal_year, n_analysts, eps, net_profit FROM consensus_forecast_hk
"""

HOLDINGS_REFRESH_FOR_USER_SQL = """
SELECT DISTINCT unit_id, date, stk_code, amount, mv, weight, update_time FROM unit_holdings
WHERE unit_id IN (SELECT l_asset_id FROM asset_units WHERE user_code = 'u_alpha')
QUALIFY update_time = max(update_time) OVER (PARTITION BY unit_id, date, stk_code)
"""
