"""Scans of the input tables: whole dimensions, date ranges and unit lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Input tables of the fund and credit jobs, stored as ``<base>/<name>.parquet``.
TABLES = (
    "trade_calendar", "industry_code", "asset_units", "stock_basic", "industry_member",
    "quote_a", "quote_hk", "derivative_a", "derivative_hk", "barra_cne5",
    "unit_holdings", "cardholder_risk",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str, columns=None) -> DataFrame:
    """Scan a whole table, keeping ``columns`` if given (pruned at the Parquet scan)."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def as_date(value) -> dt.date | None:
    """Accept ``YYYYMMDD`` strings, ISO strings, dates and datetimes."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return dt.datetime.strptime(text, "%Y%m%d").date()
    return dt.date.fromisoformat(text)


def between(df: DataFrame, begin=None, end=None, column: str = "date") -> DataFrame:
    """Keep rows dated in ``[begin, end]``, both ends inclusive; ``None`` leaves a side open."""
    begin, end = as_date(begin), as_date(end)
    if begin is not None:
        df = df.where(F.col(column) >= F.lit(begin))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end))
    return df


def months_before(day, months: int) -> dt.date:
    """``day`` minus whole months, the day clamped to the end of a shorter month."""
    day = as_date(day)
    m = day.year * 12 + day.month - 1 - months
    year, month = divmod(m, 12)
    month += 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def days_before(day, days: int) -> dt.date:
    return as_date(day) - dt.timedelta(days=days)
