"""Keep stored fund factors right when quotes and valuations are corrected later.

A corrected value reaches the days up to the stock's next value, which its gap was filled
from; for technical factors also the 243 panel days after these, whose windows hold it.
Clipping compares all stocks of a day, so a reached day is worked out anew for all funds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalar import not_nan
from ..operators.panel import ANNUALIZE
from ..sources.keyed_table import KeyedTable
from ..sources.tables import between, load
from . import common, factors

# Columns of each source table that a factor table is filled from.
SOURCES = {
    "basic": {"derivative_a": ["total_mv", "float_mv"], "derivative_hk": ["total_mv"]},
    "value": {"derivative_a": ["pe_ttm", "pb_lf", "ps_ttm"], "derivative_hk": ["pe_ttm", "pb", "ps_ttm"]},
    "tech": {"quote_a": ["adj_close", "vol"], "quote_hk": ["adj_close", "vol"], "derivative_a": ["free_share"], "derivative_hk": ["float_share"]},
}


def reach(rows: DataFrame, changed: DataFrame, columns: list[str]) -> dict[dt.date, dt.date | None]:
    """For each day with changed (date, stk_code) keys, the first day by which all their stocks have a later value in every column.

    None where some stock has none. There is one entry for a day at most, whatever the number of stocks.
    """
    later = Window.partitionBy("stk_code").orderBy("date", "is_changed").rowsBetween(1, Window.unboundedFollowing)
    own = rows.select("date", "stk_code", *[not_nan(c).isNotNull().alias(c) for c in columns], F.lit(False).alias("is_changed"))
    keys = changed.select("date", "stk_code", F.lit(True).alias("is_changed")).distinct()
    ends = [F.min(F.when(F.col(c), F.col("date"))).over(later).alias(c) for c in columns]
    last = own.unionByName(keys, allowMissingColumns=True).select("date", "is_changed", *ends).where("is_changed")
    open_ = F.greatest(*[F.col(c).isNull().cast("int") for c in columns], F.lit(0))
    found = last.groupBy("date").agg(F.max(open_).alias("open"), F.max(F.greatest(*columns, F.col("date"))).alias("until")).collect()
    return {r["date"]: None if r["open"] else r["until"] for r in found}


def changed_days(spark: SparkSession, base: str, kind: str, corrected: dict[str, DataFrame], begin, end) -> list[dt.date]:
    """Days from begin to end on which corrected rows can change a factor table that was filled for that range.

    ``corrected`` has rows with the (date, stk_code) keys of the rows that were corrected, by table; the tables in ``base`` hold them already.
    """
    since, spans, days = factors.lookback(kind, begin), [], None
    for table, columns in SOURCES[kind].items():
        rows = between(load(spark, base, table, ["date", "stk_code", *columns]), since, end)
        days = rows.select("date") if days is None else days.unionByName(rows.select("date"))
        if table in corrected:
            spans += reach(rows, between(corrected[table], since, end), columns).items()
    if not spans:
        return []
    # the days of a range are few
    panel = sorted(r["date"] for r in days.unionByName(common.open_days(spark, base, "SSE", since, end)).distinct().collect())
    hit = {k for k, day in enumerate(panel) for first, until in spans if first <= day and (until is None or day < until)}
    if kind == "tech":
        hit = {j for k in hit for j in range(k, min(k + ANNUALIZE + 1, len(panel)))}
    return [panel[k] for k in sorted(hit) if panel[k] >= begin]


def recompute(spark: SparkSession, base: str, store: str, corrected: dict[str, DataFrame], begin=None, end=None,
              current: DataFrame | None = None) -> dict[str, list[dt.date]]:
    """Bring the basic, value and technical tables, filled for [begin, end], up to date after corrections; returns the days of each.

    Only months with such days are written, and market data is loaded from the same day as when the tables were
    filled, so the result equals a full run. Running it twice changes nothing. ``current`` are the current holdings,
    if the caller has them.
    """
    begin, end = common.holding_span(spark, base, begin, end)
    if current is None:
        current = common.stored_holdings(spark, base, begin, end)
    done = {}
    for kind in SOURCES:
        done[kind] = days = changed_days(spark, base, kind, corrected, begin, end)
        if days:
            dates = F.broadcast(spark.createDataFrame([(d,) for d in days], "date date"))
            rows = factors.FRAMES[kind](spark, base, days[0], days[-1], current=between(current, days[0], days[-1]), since=factors.lookback(kind, begin))
            table = KeyedTable(spark, f"{store}/{factors.TABLES[kind]}", key=factors.RESULT_KEY)
            table.upsert(rows.join(dates, "date", "left_semi"), dates)
    return done
