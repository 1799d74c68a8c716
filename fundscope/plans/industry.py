"""Industry allocation jobs: detail weights, concentration, changes and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import industry as ind
from ..sources.tables import between, load
from . import common

DETAIL_TABLE = "unit_allocation_ind_detail"
DETAIL_KEY = ["date", "unit_id", "ind_name", "ind_level"]
CR_TABLE = "unit_allocation_ind_cr"
CR_KEY = ["date", "unit_id", "ind_level"]


def allocation_from(spark: SparkSession, base: str, current: DataFrame) -> DataFrame:
    """Industry detail rows of the given current holdings."""
    mapped = ind.attach_membership(current, common.intervals(spark, base), how="inner")
    return ind.industry_weights(mapped, common.industry_names(spark, base))


def allocation_frame(spark: SparkSession, base: str, begin=None, end=None, units=None) -> DataFrame:
    """Each unit's daily weight per level-1 and level-2 industry (all holdings, shorts included)."""
    return allocation_from(spark, base, common.current_holdings(spark, base, begin, end, units))


def concentration_frame(spark: SparkSession, base: str, begin=None, end=None, units=None,
                        ties: str = "average") -> DataFrame:
    return ind.concentration(allocation_frame(spark, base, begin, end, units), ties=ties)


def run_allocation(spark: SparkSession, base: str, store: str, begin=None, end=None, units=None,
                   current: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Compute the detail and concentration tables for a range and save both; returns the stored rows of
    the range and units. An industry that a fund has left since an earlier run goes."""
    group = ["date", "unit_id"]
    own = lambda df: between(df if units is None else df.join(units.select("unit_id").distinct(), "unit_id", "left_semi"), begin, end)
    if current is None:
        current = common.current_holdings(spark, base, begin, end, units)
    detail = own(common.save_result(spark, allocation_from(spark, base, current), DETAIL_TABLE, DETAIL_KEY, store, group))
    return detail, own(common.save_result(spark, ind.concentration(detail), CR_TABLE, CR_KEY, store, group))


# -- queries over a table folder ------------------------------------------------------------

def industry_allocation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Industry detail over the whole span, upserted into the detail result table."""
    return common.save_result(spark, allocation_frame(spark, sf_dir), DETAIL_TABLE, DETAIL_KEY)


def industry_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top-1/3/5 industry concentration with average-rank ties, upserted into its table."""
    return common.save_result(spark, concentration_frame(spark, sf_dir), CR_TABLE, CR_KEY)


def industry_concentration_first_ties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top-1/3/5 concentration with ties broken by industry name."""
    return concentration_frame(spark, sf_dir, ties="first")


def industry_weight_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ind.weight_change(allocation_frame(spark, sf_dir))


def industry_membership_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return common.intervals(spark, sf_dir)


def unit_industry_exposure_asof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every current holding with the industries valid on its date (NULL when none)."""
    cur = common.current_holdings(spark, sf_dir).select("unit_id", "date", "stk_code", "weight")
    mapped = ind.attach_membership(cur, common.intervals(spark, sf_dir), how="left")
    names = common.industry_names(spark, sf_dir)
    mapped = ind.name_codes(mapped, names, "ind1", "ind1_name")
    mapped = ind.name_codes(mapped, names, "ind2", "ind2_name")
    return mapped.select("unit_id", "date", "stk_code", "weight", "ind1", "ind2", "ind1_name", "ind2_name")


def industry_unmapped_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    member = load(spark, sf_dir, "industry_member", ["stk_code", "ind1", "ind2"])
    return ind.unmapped_codes(member, load(spark, sf_dir, "industry_code", ["ind_code"]))


def industry_allocation_for_user(spark: SparkSession, sf_dir: str, user_code: str = "u_alpha") -> DataFrame:
    """Industry detail for the units on one user's unit list, closed units included."""
    units = common.units_of_user(spark, sf_dir, user_code)
    return allocation_frame(spark, sf_dir, units=units)


# -- equivalent SQL (DuckDB, over the input tables as views) --------------------------------

# Current version of every holding: the row with the greatest update_time per key.
CURRENT_HOLDINGS_SQL = """
SELECT * FROM unit_holdings
QUALIFY ROW_NUMBER() OVER (PARTITION BY unit_id, date, stk_code ORDER BY update_time DESC) = 1
"""

MEMBERSHIP_INTERVALS_SQL = """
SELECT stk_code, ind1, ind2, effective_date AS valid_from,
       LEAD(effective_date) OVER (PARTITION BY stk_code ORDER BY effective_date) AS valid_to
FROM (SELECT DISTINCT stk_code, ind1, ind2, effective_date FROM industry_member)
QUALIFY ROW_NUMBER() OVER (PARTITION BY stk_code, effective_date ORDER BY ind1 DESC, ind2 DESC) = 1
"""

INDUSTRY_ALLOCATION_SQL = f"""
WITH h AS ({CURRENT_HOLDINGS_SQL}),
iv AS ({MEMBERSHIP_INTERVALS_SQL}),
hm AS (SELECT h.date, h.unit_id, h.weight, iv.ind1, iv.ind2 FROM h JOIN iv
       ON h.stk_code = iv.stk_code AND h.date >= iv.valid_from AND (iv.valid_to IS NULL OR h.date < iv.valid_to)),
lv AS (SELECT date, unit_id, 1 AS ind_level, ind1 AS code, weight FROM hm
       UNION ALL SELECT date, unit_id, 2 AS ind_level, ind2 AS code, weight FROM hm)
SELECT lv.date, lv.unit_id, COALESCE(c.ind_name, lv.code) AS ind_name,
       SUM(CASE WHEN lv.weight IS NULL OR (CAST(lv.weight AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE lv.weight END)
         AS weight_ind,
       CAST(lv.ind_level AS INTEGER) AS ind_level
FROM lv LEFT JOIN industry_code c ON c.ind_code = lv.code
WHERE lv.code IS NOT NULL
GROUP BY lv.date, lv.unit_id, COALESCE(c.ind_name, lv.code), lv.ind_level
"""

INDUSTRY_CONCENTRATION_SQL = f"""
WITH d AS ({INDUSTRY_ALLOCATION_SQL}),
r AS (SELECT *, RANK() OVER (PARTITION BY date, unit_id, ind_level ORDER BY ROUND(weight_ind, 12) DESC)
               + (COUNT(*) OVER (PARTITION BY date, unit_id, ind_level, ROUND(weight_ind, 12)) - 1) / 2.0 AS rk
      FROM d)
SELECT date, unit_id, ind_level,
       COALESCE(SUM(CASE WHEN rk <= 1 THEN weight_ind END), 0.0) AS cr1,
       COALESCE(SUM(CASE WHEN rk <= 3 THEN weight_ind END), 0.0) AS cr3,
       COALESCE(SUM(CASE WHEN rk <= 5 THEN weight_ind END), 0.0) AS cr5
FROM r GROUP BY date, unit_id, ind_level
"""

INDUSTRY_CONCENTRATION_FIRST_TIES_SQL = f"""
WITH d AS ({INDUSTRY_ALLOCATION_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY date, unit_id, ind_level
                                   ORDER BY ROUND(weight_ind, 12) DESC, ind_name ASC) AS rk FROM d)
SELECT date, unit_id, ind_level,
       SUM(CASE WHEN rk <= 1 THEN weight_ind ELSE 0.0 END) AS cr1,
       SUM(CASE WHEN rk <= 3 THEN weight_ind ELSE 0.0 END) AS cr3,
       SUM(CASE WHEN rk <= 5 THEN weight_ind ELSE 0.0 END) AS cr5
FROM r GROUP BY date, unit_id, ind_level
"""

INDUSTRY_ALLOCATION_FOR_USER_SQL = f"""
SELECT d.* FROM ({INDUSTRY_ALLOCATION_SQL}) d
WHERE d.unit_id IN (SELECT l_asset_id FROM asset_units WHERE user_code = 'u_alpha')
"""

INDUSTRY_WEIGHT_CHANGE_SQL = f"""
WITH d AS ({INDUSTRY_ALLOCATION_SQL}),
days AS (SELECT unit_id, ind_level, date,
                LAG(date) OVER (PARTITION BY unit_id, ind_level ORDER BY date) AS prev_date
         FROM (SELECT DISTINCT unit_id, ind_level, date FROM d)),
pairs AS (SELECT DISTINCT days.date, days.unit_id, days.ind_level, days.prev_date, x.ind_name
          FROM days JOIN d x ON x.unit_id = days.unit_id AND x.ind_level = days.ind_level
                            AND (x.date = days.date OR x.date = days.prev_date))
SELECT p.date, p.unit_id, p.ind_level, p.ind_name, COALESCE(c.weight_ind, 0.0) AS weight_ind,
       CASE WHEN p.prev_date IS NULL THEN NULL ELSE COALESCE(o.weight_ind, 0.0) END AS prev_weight,
       CASE WHEN p.prev_date IS NULL THEN NULL ELSE COALESCE(c.weight_ind, 0.0) - COALESCE(o.weight_ind, 0.0) END
         AS change
FROM pairs p
LEFT JOIN d c ON c.date = p.date AND c.unit_id = p.unit_id AND c.ind_level = p.ind_level AND c.ind_name = p.ind_name
LEFT JOIN d o ON o.date = p.prev_date AND o.unit_id = p.unit_id AND o.ind_level = p.ind_level
             AND o.ind_name = p.ind_name
"""

UNIT_INDUSTRY_EXPOSURE_ASOF_SQL = f"""
WITH h AS ({CURRENT_HOLDINGS_SQL}), iv AS ({MEMBERSHIP_INTERVALS_SQL})
SELECT h.unit_id, h.date, h.stk_code, h.weight, iv.ind1, iv.ind2,
       COALESCE(c1.ind_name, iv.ind1) AS ind1_name, COALESCE(c2.ind_name, iv.ind2) AS ind2_name
FROM h LEFT JOIN iv ON h.stk_code = iv.stk_code AND h.date >= iv.valid_from
                   AND (iv.valid_to IS NULL OR h.date < iv.valid_to)
LEFT JOIN industry_code c1 ON c1.ind_code = iv.ind1
LEFT JOIN industry_code c2 ON c2.ind_code = iv.ind2
"""

INDUSTRY_UNMAPPED_CODES_SQL = """
WITH m AS (SELECT DISTINCT stk_code, ind1, ind2 FROM industry_member),
s AS (SELECT 1 AS ind_level, ind1 AS code, stk_code FROM m UNION ALL SELECT 2, ind2, stk_code FROM m)
SELECT CAST(ind_level AS INTEGER) AS ind_level, code, COUNT(DISTINCT stk_code) AS n_stocks FROM s
WHERE code IS NOT NULL AND code NOT IN (SELECT ind_code FROM industry_code)
GROUP BY 1, 2
"""
