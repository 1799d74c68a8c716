"""Service entry points: run a job named by its code for a user's units, and reruns.

The job codes are those of the update service. Each factor and
allocation job writes its keyed result tables; each data-load code copies a
source range into its keyed table. A run reports one status row per table
written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import industry as ind
from ..session import new_work_dir
from ..sources.keyed_table import KeyedTable
from ..sources.tables import as_date, between, load, months_before
from . import common
from . import factors as fac
from . import industry as pi
from . import refresh

STATUS_SCHEMA = ("factor_code string, table_name string, user_code string, begin_date date, end_date date, "
                 "n_units bigint, rows_in_range bigint, success boolean, message string")

# Job codes of the update service, grouped by kind.
FACTOR_CODES = {
    "factor.update_factor_basic": "basic",
    "factor.update_factor_tech": "tech",
    "factor.update_factor_value": "value",
    "factor.update_factor_barra_cne5": "barra",
}
ALLOCATION_CODES = ("allocation.update_industry_analysis",)
LOAD_CODES = {
    "rawdata_basic.update_calender": ("trade_calendar", ["cal_date", "exchange"], "cal_date"),
    "rawdata_basic.update_stock_description": ("stock_basic", ["stk_code"], None),
    "rawdata_stock.update_quote_a": ("quote_a", ["date", "stk_code"], "date"),
    "rawdata_stock.update_derivative_a": ("derivative_a", ["date", "stk_code"], "date"),
    "rawdata_stock.update_quote_hk": ("quote_hk", ["date", "stk_code"], "date"),
    "rawdata_stock.update_derivative_hk": ("derivative_hk", ["date", "stk_code"], "date"),
    "rawdata_stock.update_industry": ("industry_member", ["stk_code", "effective_date", "ind1", "ind2"],
                                      "effective_date"),
    "rawdata_stock.update_barra": ("barra_cne5", ["date", "stk_code"], "date"),
}
REFRESH_CODES = {
    "rawdata_stock.update_consensus_forecast_a": (refresh.forecast_refresh, "consensus_forecast", "A", "date"),
    "rawdata_stock.update_consensus_forecast_hk": (refresh.forecast_refresh, "consensus_forecast", "HK", "date"),
    "rawdata_stock.update_dividend_a": (refresh.dividend_refresh, "dividend", "A", "announce_date"),
    "rawdata_stock.update_dividend_hk": (refresh.dividend_refresh, "dividend", "HK", "announce_date"),
}
# A code that the service lists without a job behind it.
UNSUPPORTED = ("allocation.update_position_analysis",)


def _status(spark, code, table, user, begin, end, n_units, df, ok=True, message="done") -> DataFrame:
    rows = 0 if df is None else df.count()
    return spark.createDataFrame([(code, table, user, as_date(begin), as_date(end), n_units, rows, ok, message)],
                                 STATUS_SCHEMA)


def _in_range(df: DataFrame, begin, end, column="date") -> DataFrame:
    return between(df, begin, end, column) if column in df.columns else df


def dispatch(spark: SparkSession, base: str, store: str, factor_code: str, user_code: str,
             begin=None, end=None) -> DataFrame:
    """Run the job named by ``factor_code`` over ``[begin, end]`` for all units of ``user_code``."""
    units = common.units_of_user(spark, base, user_code).select("unit_id")
    n_units = units.count()
    if factor_code in FACTOR_CODES:
        kind = FACTOR_CODES[factor_code]
        begin, end = common.holding_span(spark, base, begin, end)
        df = fac.FRAMES[kind](spark, base, begin, end, units)
        out = common.save_result(spark, df, fac.TABLES[kind], fac.RESULT_KEY, store=store)
        return _status(spark, factor_code, fac.TABLES[kind], user_code, begin, end, n_units,
                       _in_range(out, begin, end).join(units, "unit_id", "left_semi"))
    if factor_code in ALLOCATION_CODES:
        begin, end = common.holding_span(spark, base, begin, end)
        saved = pi.run_allocation(spark, base, store, begin, end, units)
        detail, top = (_status(spark, factor_code, table, user_code, begin, end, n_units, rows)
                       for table, rows in zip((pi.DETAIL_TABLE, pi.CR_TABLE), saved))
        return detail.unionByName(top)
    if factor_code in LOAD_CODES:
        table, key, date_col = LOAD_CODES[factor_code]
        rows = load(spark, base, table)
        if date_col:
            rows = between(rows, begin, end, date_col)
        rows = rows.dropDuplicates(key)
        parts = {"part_month": F.date_format(F.col(date_col), "yyyy-MM")} if date_col else {}
        t = KeyedTable(spark, f"{store}/{table}", key=key, partitions=parts)
        t.upsert(rows)
        return _status(spark, factor_code, table, user_code, begin, end, n_units,
                       _in_range(t.read(), begin, end, date_col or "date"))
    if factor_code in REFRESH_CODES:
        job, table, market, date_col = REFRESH_CODES[factor_code]
        rows = job(spark, base, begin, end, store).where(F.col("market") == market)
        return _status(spark, factor_code, table, user_code, begin, end, n_units, _in_range(rows, begin, end, date_col))
    message = "no job for this code" if factor_code in UNSUPPORTED else "unknown factor_code"
    return _status(spark, factor_code, None, user_code, begin, end, n_units, None, False, message)


def rerun(spark: SparkSession, base: str, store: str, begin, end, units: DataFrame | None = None,
          current: DataFrame | None = None) -> DataFrame:
    """Recompute the four factor tables and both industry tables for ``[begin, end]``.

    Stored rows dated in the range (of the given units, or all) are replaced by the
    recomputed ones, so rows that no longer arise disappear; rows outside the range
    stay as they were. ``current`` are the current holdings, if the caller has them.
    """
    begin, end = as_date(begin), as_date(end)
    current = common.stored_holdings(spark, base, begin, end, units) if current is None else between(current, begin, end)
    scope = None if units is None else units.select("unit_id").distinct()
    jobs: dict[str, tuple[Callable[[], DataFrame], list[str]]] = {
        fac.TABLES[k]: ((lambda k=k: fac.FRAMES[k](spark, base, begin, end, units, current)), fac.RESULT_KEY)
        for k in ("basic", "tech", "value", "barra")}

    def stored_detail() -> DataFrame:
        rows = between(KeyedTable(spark, f"{store}/{pi.DETAIL_TABLE}", key=pi.DETAIL_KEY).read(), begin, end)
        return rows if scope is None else rows.join(scope, "unit_id", "left_semi")

    # the concentration job reads the detail that the job before it has saved
    jobs[pi.DETAIL_TABLE] = ((lambda: pi.allocation_from(spark, base, current)), pi.DETAIL_KEY)
    jobs[pi.CR_TABLE] = ((lambda: ind.concentration(stored_detail())), pi.CR_KEY)
    status = []
    for table, (make, key) in jobs.items():
        t = KeyedTable(spark, f"{store}/{table}", key=key)
        t.replace_range(make(), begin, end, scope=scope)
        status.append(_status(spark, "rerun", table, None, begin, end, None, between(t.read(), begin, end)))
    out = status[0]
    for s in status[1:]:
        out = out.unionByName(s)
    return out


def factor_update_dispatch(spark: SparkSession, sf_dir: str,
                           factor_code: str = "allocation.update_industry_analysis",
                           user_code: str = "u_alpha") -> DataFrame:
    """Run one job code for a user's units over the whole holding span; one status row per table."""
    return dispatch(spark, sf_dir, new_work_dir(spark, "service"), factor_code, user_code)


def fund_factor_rerun(spark: SparkSession, sf_dir: str, months: int = 3) -> DataFrame:
    """Rerun the last ``months`` of the holding span over tables first computed for the whole span."""
    store = new_work_dir(spark, "service")
    lo, hi = common.holding_span(spark, sf_dir)
    current = common.stored_holdings(spark, sf_dir, lo, hi)
    for kind in ("basic", "tech", "value", "barra"):
        fac.run_factor(spark, sf_dir, store, kind, lo, hi, current=current)
    pi.run_allocation(spark, sf_dir, store, lo, hi, current=current)
    return rerun(spark, sf_dir, store, max(lo, months_before(hi, months)), hi, current=current)
