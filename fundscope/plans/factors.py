"""Fund factor exposure jobs: basic, technical, value and style factors.

Every job runs all units in one plan:

1. resolve the current version of each holding in the date range;
2. build the merged A-share/Hong Kong stock panel over a lookback so that
   forward fills and rolling windows are complete at the range start;
3. restrict the panel to the range, turn infinities into NULL and clip each
   date's cross-section twice (whole market, held or not);
4. weight each factor by position over the unit's long holdings that have a
   value, each factor with its own denominator.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalar import finite, not_nan, reciprocal, safe_log
from ..operators import crosssection as xs
from ..operators import exposure as ex
from ..sources.tables import between, days_before, months_before
from . import common
from . import market as mk

BASIC = ["mv", "float_mv", "mv_log", "float_mv_log", "list_years", "list_years_log"]
VALUE = ["ep_ttm", "bp_lf", "sp_ttm"]
TECH = mk.TECH_FACTORS
STYLE = mk.STYLE_FIELDS

RESULT_KEY = ["date", "unit_id"]
TABLES = {"basic": "unit_factor_basic", "tech": "unit_factor_tech", "value": "unit_factor_value",
          "barra": "unit_factor_barra_cne5"}


def _exposure(current: DataFrame, panel: DataFrame, factors: list[str], begin, end) -> DataFrame:
    """Exposures from a panel that may hold a stock's factors of a date in several rows."""
    longs = common.positions_for_factors(current)
    # clipping needs a day's rows together, so bring them together once
    panel = between(panel, begin, end).repartition("date").groupBy("date", "stk_code").agg(*[F.max(finite(f)).alias(f) for f in factors])
    clipped = xs.winsorize(panel, factors)
    return ex.portfolio_exposure(longs, clipped, factors).select("date", "unit_id", *factors)


def lookback(kind: str, begin):
    """First day that a job over a range from begin on loads market data from."""
    return days_before(begin, 14) if kind == "basic" else months_before(begin, 13)


def basic_frame(spark: SparkSession, base: str, begin=None, end=None, units=None, current: DataFrame | None = None, since=None) -> DataFrame:
    """Market value, float value, listing age and their logs; 14-day fill lookback.

    Like the other frames, it can be given the current holdings, and an earlier day to load market data from.
    """
    begin, end = common.holding_span(spark, base, begin, end)
    if current is None:
        current = common.current_holdings(spark, base, begin, end, units)
    val = mk.valuation_panel(spark, base, since or lookback("basic", begin), end)
    null = F.lit(None).cast("double")
    size = val.select("date", "stk_code", "mv", "float_mv", safe_log("mv").alias("mv_log"),
                      safe_log("float_mv").alias("float_mv_log"), null.alias("list_years"),
                      null.alias("list_years_log"))
    age = mk.listing_panel(spark, base, begin, end).select(
        "date", "stk_code", null.alias("mv"), null.alias("float_mv"), null.alias("mv_log"),
        null.alias("float_mv_log"), "list_years", "list_years_log")
    return _exposure(current, size.unionByName(age), BASIC, begin, end)


def value_frame(spark: SparkSession, base: str, begin=None, end=None, units=None, current: DataFrame | None = None, since=None) -> DataFrame:
    """Earnings, book and sales yields; 13-month fill lookback."""
    begin, end = common.holding_span(spark, base, begin, end)
    if current is None:
        current = common.current_holdings(spark, base, begin, end, units)
    val = mk.valuation_panel(spark, base, since or lookback("value", begin), end)
    panel = val.select("date", "stk_code", reciprocal("pe_ttm").alias("ep_ttm"),
                       reciprocal("pb_lf").alias("bp_lf"), reciprocal("ps_ttm").alias("sp_ttm"))
    return _exposure(current, panel, VALUE, begin, end)


def tech_frame(spark: SparkSession, base: str, begin=None, end=None, units=None, current: DataFrame | None = None, since=None) -> DataFrame:
    """Distance from the one-year high, momentum, volatility and turnover at six horizons;
    13-month lookback."""
    begin, end = common.holding_span(spark, base, begin, end)
    if current is None:
        current = common.current_holdings(spark, base, begin, end, units)
    prices, turns = mk.tech_panels(spark, base, since or lookback("tech", begin), end)
    null = F.lit(None).cast("double")
    p_cols = [c for c in TECH if not c.startswith("turn")]
    t_cols = [c for c in TECH if c.startswith("turn")]
    panel = (prices.select("date", "stk_code", *p_cols, *[null.alias(c) for c in t_cols])
             .unionByName(turns.select("date", "stk_code", *[null.alias(c) for c in p_cols], *t_cols)))
    return _exposure(current, panel, TECH, begin, end)


def barra_frame(spark: SparkSession, base: str, begin=None, end=None, units=None,
                current: DataFrame | None = None) -> DataFrame:
    """Exposure to the ten ready-made style factors; no lookback, clipping or filling."""
    if current is None:
        current = common.current_holdings(spark, base, begin, end, units)
    positions = (current.where((F.col("mv") > 0) & ~F.isnan("mv"))
                 .select("unit_id", "date", "stk_code", not_nan("weight").alias("weight")))
    styles = mk.style_rows(spark, base, begin, end, dedupe=False)
    return ex.style_exposure(positions, styles, STYLE)


FRAMES = {"basic": basic_frame, "tech": tech_frame, "value": value_frame, "barra": barra_frame}


def side_by_side(*tables: DataFrame) -> DataFrame:
    """One row for each date and unit of any table, with the columns of all; those of a table without the row are NULL."""
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return both.groupBy(*RESULT_KEY).agg(*[F.first(c, ignorenulls=True).alias(c) for c in both.columns if c not in RESULT_KEY])


def run_factor(spark: SparkSession, base: str, store: str, kind: str, begin=None, end=None, units=None, current: DataFrame | None = None):
    """Compute one factor table for a range and upsert it by (date, unit_id)."""
    df = FRAMES[kind](spark, base, begin, end, units, current)
    return common.save_result(spark, df, TABLES[kind], RESULT_KEY, store=store)


# -- queries over a table folder ------------------------------------------------------------

def fund_factor_basic(spark: SparkSession, sf_dir: str) -> DataFrame:
    return common.save_result(spark, basic_frame(spark, sf_dir), TABLES["basic"], RESULT_KEY)


def fund_factor_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    return common.save_result(spark, value_frame(spark, sf_dir), TABLES["value"], RESULT_KEY)


def fund_factor_tech(spark: SparkSession, sf_dir: str) -> DataFrame:
    return common.save_result(spark, tech_frame(spark, sf_dir), TABLES["tech"], RESULT_KEY)


def fund_factor_barra(spark: SparkSession, sf_dir: str) -> DataFrame:
    return common.save_result(spark, barra_frame(spark, sf_dir), TABLES["barra"], RESULT_KEY)


def unit_style_drift(spark: SparkSession, sf_dir: str, threshold: float = 0.5) -> DataFrame:
    """Change of each unit's style exposures since its previous date; larger ones than the threshold are flagged."""
    rows = barra_frame(spark, sf_dir).unpivot(["date", "unit_id"], STYLE, "factor", "exposure")
    before = F.lag("exposure").over(Window.partitionBy("unit_id", "factor").orderBy("date"))
    change = F.round(F.col("exposure") - F.col("prev_exposure"), 9)
    return (rows.withColumn("prev_exposure", before).withColumn("change", change)
            .withColumn("flagged", F.coalesce(F.abs("change") > threshold, F.lit(False))))


def unit_exposure_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Same-day position-weighted total market value: no fill, no clipping."""
    longs = common.positions_for_factors(common.current_holdings(spark, sf_dir))
    mv = (common.market_rows(spark, sf_dir, "derivative_a", {"total_mv": "total_mv"})
          .select("date", "stk_code", finite("total_mv").alias("total_mv"))
          .where(F.col("total_mv").isNotNull()))
    j = longs.join(mv, ["date", "stk_code"])
    g = j.groupBy("date", "unit_id").agg(F.sum(F.col("weight") * F.col("total_mv")).alias("_n"),
                                         F.sum("weight").alias("_d"), F.count(F.lit(1)).alias("n_used"))
    return g.select("date", "unit_id", F.try_divide("_n", "_d").alias("exposure"), "n_used")


def barra_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each unit's long weight that has a usable style row."""
    cur = common.current_holdings(spark, sf_dir)
    pos = cur.where((F.col("mv") > 0) & ~F.isnan("mv") & not_nan("weight").isNotNull())
    styles = (mk.style_rows(spark, sf_dir, dedupe=False).where(F.col("size").isNotNull())
              .select("date", "stk_code", F.lit(True).alias("_cov")))
    j = pos.join(styles, ["date", "stk_code"], "left")
    cov = F.col("_cov").isNotNull()
    g = j.groupBy("date", "unit_id").agg(
        F.sum("weight").alias("total_weight"),
        F.coalesce(F.sum(F.when(cov, F.col("weight"))), F.lit(0.0)).alias("covered_weight"),
        F.count(F.lit(1)).alias("n_positions"), F.count(F.when(cov, 1)).alias("n_covered"))
    return g.select("date", "unit_id", "total_weight", "covered_weight",
                    F.try_divide("covered_weight", "total_weight").alias("coverage"), "n_positions", "n_covered")


# -- equivalent SQL (DuckDB, over the input tables as views) --------------------------------

_CURRENT = """SELECT * FROM unit_holdings
QUALIFY ROW_NUMBER() OVER (PARTITION BY unit_id, date, stk_code ORDER BY update_time DESC) = 1"""

FUND_FACTOR_BARRA_SQL = f"""
WITH h AS ({_CURRENT}),
b AS (SELECT DISTINCT * FROM barra_cne5),
j AS (SELECT h.date, h.unit_id, CASE WHEN (CAST(h.weight AS VARCHAR) ILIKE '%nan') THEN NULL ELSE h.weight END AS w, b.*
      FROM h JOIN b ON b.date = h.date AND b.stk_code = h.stk_code
      WHERE h.mv > 0 AND NOT (CAST(h.mv AS VARCHAR) ILIKE '%nan') AND b.size IS NOT NULL)
SELECT date, unit_id, {", ".join(f"CASE WHEN SUM(w) = 0 THEN NULL ELSE COALESCE(SUM(w * COALESCE({f}, 0.0)), 0.0) / SUM(w) END AS {f}" for f in STYLE)}
FROM j GROUP BY date, unit_id
"""

UNIT_EXPOSURE_RAW_SQL = f"""
WITH h AS ({_CURRENT}),
d AS (SELECT DISTINCT date, stk_code, total_mv FROM derivative_a),
j AS (SELECT h.date, h.unit_id, h.weight, d.total_mv FROM h JOIN d ON d.date = h.date AND d.stk_code = h.stk_code
      WHERE h.mv > 0 AND NOT (CAST(h.mv AS VARCHAR) ILIKE '%nan') AND h.weight IS NOT NULL AND NOT (CAST(h.weight AS VARCHAR) ILIKE '%nan') AND NOT (CAST(h.weight AS VARCHAR) ILIKE '%inf')
        AND d.total_mv IS NOT NULL AND NOT (CAST(d.total_mv AS VARCHAR) ILIKE '%nan') AND NOT (CAST(d.total_mv AS VARCHAR) ILIKE '%inf'))
SELECT date, unit_id, CASE WHEN SUM(weight) = 0 THEN NULL ELSE SUM(weight * total_mv) / SUM(weight) END AS exposure,
       COUNT(*) AS n_used
FROM j GROUP BY date, unit_id
"""

BARRA_COVERAGE_SQL = f"""
WITH h AS ({_CURRENT}),
p AS (SELECT * FROM h WHERE mv > 0 AND NOT (CAST(mv AS VARCHAR) ILIKE '%nan') AND weight IS NOT NULL AND NOT (CAST(weight AS VARCHAR) ILIKE '%nan')),
s AS (SELECT DISTINCT date, stk_code FROM barra_cne5 WHERE size IS NOT NULL),
j AS (SELECT p.*, s.stk_code IS NOT NULL AS cov FROM p LEFT JOIN s ON s.date = p.date AND s.stk_code = p.stk_code)
SELECT date, unit_id, SUM(weight) AS total_weight,
       COALESCE(SUM(CASE WHEN cov THEN weight END), 0.0) AS covered_weight,
       CASE WHEN SUM(weight) = 0 THEN NULL ELSE COALESCE(SUM(CASE WHEN cov THEN weight END), 0.0) / SUM(weight) END
         AS coverage,
       COUNT(*) AS n_positions, COUNT(*) FILTER (WHERE cov) AS n_covered
FROM j GROUP BY date, unit_id
"""
