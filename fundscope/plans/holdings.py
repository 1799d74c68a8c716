"""Positions table jobs: keyed upsert of deliveries, point-in-time views and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import holdings as hold
from ..session import new_work_dir, small
from ..sources.keyed_table import KeyedTable, by_month, with_bucket
from ..sources.tables import load
from . import common

POSITIONS_KEY = hold.KEY
COLUMNS = ["unit_id", "date", "stk_code", "amount", "mv", "weight", "update_time"]
DEFAULT_CUTOFF = dt.datetime(2023, 6, 30, 18, 0, 0)


def positions_table(spark: SparkSession, path: str, buckets: int = 4) -> KeyedTable:
    """The keyed positions table: latest ``update_time`` wins per (unit_id, date, stk_code).

    Partitioned by month and a hash bucket of the unit, so a late or corrected row
    rewrites one month of one bucket of units.
    """
    return KeyedTable(spark, path, key=POSITIONS_KEY, partitions=with_bucket(by_month(), "unit_id", buckets),
                      version_col="update_time")


def upsert_positions(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    table = positions_table(spark, path)
    table.upsert(rows.select(*COLUMNS))
    return table.read_columns(COLUMNS)


def holdings_current_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fold every delivered row into a fresh positions table and return it."""
    path = f"{new_work_dir(spark, 'positions')}/unit_holdings_current"
    return upsert_positions(spark, load(spark, sf_dir, "unit_holdings", COLUMNS), path)


def holdings_as_of(spark: SparkSession, sf_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The positions table as known at ``cutoff`` (deliveries after it ignored)."""
    return hold.latest_versions(load(spark, sf_dir, "unit_holdings", COLUMNS), cutoff=cutoff)


def _dimensions(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Known units and open days, the tables that holdings are checked against."""
    units = small(load(spark, base, "asset_units", ["l_asset_id"]).select(F.col("l_asset_id").alias("unit_id")))
    return units, small(common.open_days(spark, base, "SSE"))


def quarantine_frame(spark: SparkSession, base: str, current: DataFrame) -> DataFrame:
    return hold.quarantine(current, *_dimensions(spark, base))


def checked_holdings(spark: SparkSession, base: str, current: DataFrame) -> DataFrame:
    """Current holdings with the reason why a fund job must not use them, NULL where it may."""
    return hold.with_reason(current, *_dimensions(spark, base))


def holdings_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantined current holdings with their reason, written to a quarantine table."""
    q = quarantine_frame(spark, sf_dir, common.current_holdings(spark, sf_dir))
    return common.save_result(spark, q, "unit_holdings_quarantine", POSITIONS_KEY)


def unit_long_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hold.long_weights(common.current_holdings(spark, sf_dir))


def unit_position_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hold.position_summary(common.current_holdings(spark, sf_dir))


def stock_holder_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hold.holder_counts(common.current_holdings(spark, sf_dir))


def stock_holder_counts_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hold.holder_counts_monthly_approx(common.current_holdings(spark, sf_dir))


def holdings_delivery_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hold.delivery_lag(load(spark, sf_dir, "unit_holdings", ["unit_id", "date", "stk_code", "update_time"]))


def holdings_correction_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hold.correction_report(load(spark, sf_dir, "unit_holdings", COLUMNS))


def holdings_wide_export(spark: SparkSession, sf_dir: str, unit_id: int | None = None) -> DataFrame:
    """Date x stock weight matrix of each unit for desk tools: one row per unit and date, with a map
    from stock code to weight. Missing weights are left out; any number of stocks fits."""
    cur = common.current_holdings(spark, sf_dir).where(F.col("weight").isNotNull())
    if unit_id is not None:
        cur = cur.where(F.col("unit_id") == F.lit(unit_id))
    cells = F.array_sort(F.collect_list(F.struct("stk_code", "weight")))
    return cur.groupBy("unit_id", "date").agg(F.map_from_entries(cells).alias("weights"))


# -- equivalent SQL (DuckDB, over the input tables as views) --------------------------------

HOLDINGS_CURRENT_UPSERT_SQL = """
SELECT unit_id, date, stk_code, amount, mv, weight, update_time FROM unit_holdings
QUALIFY ROW_NUMBER() OVER (PARTITION BY unit_id, date, stk_code ORDER BY update_time DESC) = 1
"""

HOLDINGS_AS_OF_SQL = """
SELECT unit_id, date, stk_code, amount, mv, weight, update_time FROM unit_holdings
WHERE update_time <= TIMESTAMP '2023-06-30 18:00:00'
QUALIFY ROW_NUMBER() OVER (PARTITION BY unit_id, date, stk_code ORDER BY update_time DESC) = 1
"""

UNIT_LONG_WEIGHTS_SQL = f"""
WITH h AS ({HOLDINGS_CURRENT_UPSERT_SQL}),
l AS (SELECT * FROM h WHERE mv > 0 AND NOT (CAST(mv AS VARCHAR) ILIKE '%nan') AND weight IS NOT NULL AND NOT (CAST(weight AS VARCHAR) ILIKE '%nan')
                        AND NOT (CAST(weight AS VARCHAR) ILIKE '%inf'))
SELECT unit_id, date, stk_code, weight,
       CASE WHEN SUM(weight) OVER (PARTITION BY unit_id, date) = 0 THEN NULL
            ELSE weight / SUM(weight) OVER (PARTITION BY unit_id, date) END AS norm_weight
FROM l
"""

HOLDINGS_QUARANTINE_SQL = f"""
WITH h AS ({HOLDINGS_CURRENT_UPSERT_SQL}),
r AS (SELECT h.*, CASE
        WHEN unit_id NOT IN (SELECT l_asset_id FROM asset_units) THEN 'unknown_unit'
        WHEN date NOT IN (SELECT cal_date FROM trade_calendar WHERE exchange = 'SSE' AND is_open) THEN 'not_trading_day'
        WHEN mv IS NULL OR weight IS NULL THEN 'null_value'
        WHEN (CAST(mv AS VARCHAR) ILIKE '%nan') OR (CAST(weight AS VARCHAR) ILIKE '%nan') OR (CAST(mv AS VARCHAR) ILIKE '%inf') OR (CAST(weight AS VARCHAR) ILIKE '%inf') THEN 'non_finite' END AS reason FROM h)
SELECT unit_id, date, stk_code, mv, weight, reason FROM r WHERE reason IS NOT NULL
"""

UNIT_POSITION_SUMMARY_SQL = f"""
WITH h AS ({HOLDINGS_CURRENT_UPSERT_SQL})
SELECT unit_id, date, COUNT(*) AS n_positions,
       COALESCE(SUM(CASE WHEN mv > 0 THEN mv END), 0.0) AS long_mv,
       COALESCE(SUM(CASE WHEN mv < 0 THEN mv END), 0.0) AS short_mv,
       COALESCE(SUM(weight), 0.0) AS weight_sum,
       COUNT(*) FILTER (WHERE mv IS NULL OR weight IS NULL) AS n_null
FROM h GROUP BY unit_id, date
"""

STOCK_HOLDER_COUNTS_SQL = f"""
WITH h AS ({HOLDINGS_CURRENT_UPSERT_SQL})
SELECT date, stk_code, COUNT(DISTINCT unit_id) AS n_units, SUM(mv) AS total_mv,
       MAX(CASE WHEN (CAST(weight AS VARCHAR) ILIKE '%nan') THEN NULL ELSE weight END) AS max_weight
FROM h WHERE mv > 0 AND NOT (CAST(mv AS VARCHAR) ILIKE '%nan') GROUP BY date, stk_code
"""

HOLDINGS_DELIVERY_LAG_SQL = """
WITH r AS (SELECT date, unit_id, stk_code, CAST(date_diff('day', date, CAST(update_time AS DATE)) AS INTEGER) AS lag_days
           FROM unit_holdings)
SELECT date, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE lag_days > 1) AS n_late, MAX(lag_days) AS max_lag,
       COUNT(DISTINCT (unit_id, stk_code)) AS n_keys
FROM r GROUP BY date
"""

HOLDINGS_CORRECTION_REPORT_SQL = """
WITH v AS (SELECT DISTINCT unit_id, date, stk_code, update_time, mv, weight FROM unit_holdings),
f AS (SELECT * FROM v QUALIFY ROW_NUMBER() OVER (PARTITION BY unit_id, date, stk_code ORDER BY update_time) = 1),
l AS (SELECT * FROM v QUALIFY ROW_NUMBER() OVER (PARTITION BY unit_id, date, stk_code ORDER BY update_time DESC) = 1),
n AS (SELECT unit_id, date, stk_code, COUNT(*) AS n_versions FROM v GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2)
SELECT n.unit_id, n.date, n.stk_code, n.n_versions, f.mv AS first_mv, l.mv AS final_mv,
       f.weight AS first_weight, l.weight AS final_weight, f.update_time AS first_time, l.update_time AS final_time
FROM n JOIN f USING (unit_id, date, stk_code) JOIN l USING (unit_id, date, stk_code)
"""


def unit_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily portfolio turnover of every unit from its current holdings."""
    return hold.portfolio_turnover(common.current_holdings(spark, sf_dir))


UNIT_TURNOVER_SQL = f"""
WITH h AS ({HOLDINGS_CURRENT_UPSERT_SQL}),
p AS (SELECT unit_id, date, stk_code,
             CASE WHEN weight IS NULL OR (CAST(weight AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE weight END AS w FROM h),
d AS (SELECT unit_id, date, LAG(date) OVER (PARTITION BY unit_id ORDER BY date) AS prev_date
      FROM (SELECT DISTINCT unit_id, date FROM p)),
pairs AS (SELECT d.unit_id, d.date, d.prev_date, x.stk_code FROM d JOIN p x
          ON x.unit_id = d.unit_id AND (x.date = d.date OR x.date = d.prev_date)),
k AS (SELECT DISTINCT unit_id, date, prev_date, stk_code FROM pairs)
SELECT k.date, k.unit_id, COUNT(c.stk_code) AS n_positions,
       CASE WHEN k.prev_date IS NULL THEN NULL
            ELSE SUM(abs(COALESCE(c.w, 0.0) - COALESCE(o.w, 0.0))) / 2.0 END AS turnover
FROM k LEFT JOIN p c ON c.unit_id = k.unit_id AND c.date = k.date AND c.stk_code = k.stk_code
LEFT JOIN p o ON o.unit_id = k.unit_id AND o.date = k.prev_date AND o.stk_code = k.stk_code
GROUP BY k.date, k.unit_id, k.prev_date
"""
