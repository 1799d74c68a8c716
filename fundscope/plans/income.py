"""Cash dividends that funds are entitled to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalar import not_nan
from ..session import small
from ..sources.tables import load
from . import common, refresh
from .holdings import HOLDINGS_CURRENT_UPSERT_SQL


def day_before(spark: SparkSession, base: str, exchange: str = "SSE") -> DataFrame:
    """For each calendar day, the exchange's last open day before it."""
    days = load(spark, base, "trade_calendar", ["cal_date", "exchange", "is_open"]).where(F.col("exchange") == exchange)
    earlier = Window.partitionBy("exchange").orderBy("cal_date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("cal_date", F.last(F.when(F.col("is_open"), F.col("cal_date")), ignorenulls=True).over(earlier).alias("open_date"))


def paying_dividends(spark: SparkSession, base: str) -> DataFrame:
    """Dividends that their last announcement calls implemented, with the last day on which a holder earns them."""
    final = refresh.last_announcements(spark, base).where("progress = 'implemented' and ex_date is not null")
    final = final.withColumn("cash_ps", not_nan("cash_ps")).where("cash_ps is not null")
    days = small(day_before(spark, base)).where("open_date is not null")
    return final.join(days.select(F.col("cal_date").alias("ex_date"), F.col("open_date").alias("held_date")), "ex_date")


def income_frame(spark: SparkSession, base: str, units=None) -> DataFrame:
    held = common.current_holdings(spark, base, units=units).where((F.col("amount") > 0) & ~F.isnan("amount"))
    held = held.select("unit_id", "stk_code", F.col("date").alias("held_date"), "amount")
    due = small(paying_dividends(spark, base))
    return held.join(due, ["stk_code", "held_date"]).select(
        "unit_id", "market", "stk_code", "report_period", "held_date", "ex_date", "pay_date", "amount", (F.col("amount") * F.col("cash_ps")).alias("cash"))


def unit_dividend_income(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cash dividends of the shares that each unit held at the close before the ex-date, untaxed, in the stock's currency."""
    return income_frame(spark, sf_dir)


UNIT_DIVIDEND_INCOME_SQL = f"""
WITH h AS ({HOLDINGS_CURRENT_UPSERT_SQL}),
a AS ({refresh.DIVIDEND_REFRESH_SQL}),
p AS (SELECT a.*, (SELECT MAX(cal_date) FROM trade_calendar WHERE exchange = 'SSE' AND is_open AND cal_date < a.ex_date) AS held_date
      FROM a WHERE progress = 'implemented' AND cash_ps IS NOT NULL AND ex_date <= (SELECT MAX(cal_date) FROM trade_calendar))
SELECT h.unit_id, p.market, p.stk_code, p.report_period, p.held_date, p.ex_date, p.pay_date, h.amount, h.amount * p.cash_ps AS cash
FROM p JOIN h ON h.stk_code = p.stk_code AND h.date = p.held_date WHERE h.amount > 0
"""
