"""Stock-level market panels and the data loads that feed the fund jobs.

Both markets are merged into one long panel; Hong Kong stocks use total value
as float value, float shares as free shares and ``pb`` as ``pb_lf``. No
currency conversion is applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.scalar import finite, listing_years, reciprocal, safe_log
from ..operators import crosssection as xs
from ..operators import panel as pn
from ..session import days_between, small
from ..sources.keyed_table import KeyedTable
from ..sources.tables import as_date, between, load
from . import common

STYLE_FIELDS = ["beta", "momentum", "size", "earnyild", "resvol", "growth", "btop", "leverage",
                "liquidty", "sizenl"]
TECH_FACTORS = ["distance_1y"] + [f"{p}{t}" for t in pn.HORIZONS for p in ("mom", "std", "turn")]


def _span(frames: list[DataFrame], begin, end) -> tuple[dt.date, dt.date]:
    """The panel's first and last dates: the given range, or the data's where open."""
    begin, end = as_date(begin), as_date(end)
    if begin is None or end is None:
        d = frames[0].select("date")
        for f in frames[1:]:
            d = d.unionByName(f.select("date"))
        row = d.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        begin, end = begin or row["lo"], end or row["hi"]
    return begin, end


def _fill(obs, frames, values, begin, end, **kw):
    lo, hi = _span(frames, begin, end)
    return pn.forward_fill(obs, pn.panel_dates(*frames), values, hi, n_dates=days_between(lo, hi), **kw)


def price_panel(spark: SparkSession, base: str, begin=None, end=None) -> DataFrame:
    """Filled adjusted prices of both markets on every date of either quote table."""
    qa = common.market_rows(spark, base, "quote_a", {"adj_close": "adj_close"}, begin, end, dedupe=False)
    qh = common.market_rows(spark, base, "quote_hk", {"adj_close": "adj_close"}, begin, end, dedupe=False)
    return _fill(qa.unionByName(qh), [qa, qh], ["adj_close"], begin, end,
                 start_on=F.col("adj_close").isNotNull(), source_flag="filled")


def share_panel(spark: SparkSession, base: str, begin=None, end=None) -> DataFrame:
    """Filled volume and free shares (HK: float shares) on every date of the four tables."""
    null = F.lit(None).cast("double")
    qa = common.market_rows(spark, base, "quote_a", {"vol": "vol"}, begin, end, dedupe=False).withColumn("shares", null)
    qh = common.market_rows(spark, base, "quote_hk", {"vol": "vol"}, begin, end, dedupe=False).withColumn("shares", null)
    da = common.market_rows(spark, base, "derivative_a", {"shares": "free_share"}, begin, end, dedupe=False)
    dh = common.market_rows(spark, base, "derivative_hk", {"shares": "float_share"}, begin, end, dedupe=False)
    da, dh = (d.select("date", "stk_code", null.alias("vol"), "shares") for d in (da, dh))
    obs = qa.unionByName(qh).unionByName(da).unionByName(dh)
    return _fill(obs, [qa, qh, da, dh], ["vol", "shares"], begin, end,
                 start_on=F.col("vol").isNotNull() | F.col("shares").isNotNull())


def valuation_panel(spark: SparkSession, base: str, begin=None, end=None) -> DataFrame:
    """Filled total value, float value (HK: total value), PE, PB (HK: pb) and PS."""
    da = common.market_rows(spark, base, "derivative_a",
                            {"mv": "total_mv", "float_mv": "float_mv", "pe_ttm": "pe_ttm",
                             "pb_lf": "pb_lf", "ps_ttm": "ps_ttm"}, begin, end, dedupe=False)
    dh = common.market_rows(spark, base, "derivative_hk",
                            {"mv": "total_mv", "float_mv": "total_mv", "pe_ttm": "pe_ttm",
                             "pb_lf": "pb", "ps_ttm": "ps_ttm"}, begin, end, dedupe=False)
    return _fill(da.unionByName(dh), [da, dh], ["mv", "float_mv", "pe_ttm", "pb_lf", "ps_ttm"], begin, end)


def tech_panels(spark: SparkSession, base: str, begin=None, end=None) -> tuple[DataFrame, DataFrame]:
    """Price factors (on quote dates) and turnover factors (on the four tables' dates)."""
    prices = pn.price_factors(price_panel(spark, base, begin, end).drop("filled")).drop("ret", "adj_close")
    turns = pn.turnover_factors(share_panel(spark, base, begin, end)).drop("vol", "shares", "turn")
    return prices, turns


def listing_panel(spark: SparkSession, base: str, begin=None, end=None) -> DataFrame:
    """Years since listing of every stock with a listing date on every open SSE day."""
    days = common.open_days(spark, base, "SSE", begin, end)
    lo, hi = as_date(begin), as_date(end)
    if lo is None or hi is None:
        row = days.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        lo, hi = lo or row["lo"], hi or row["hi"]
    stocks = load(spark, base, "stock_basic", ["stk_code", "list_date"]).where(F.col("list_date").isNotNull())
    grid = (stocks.select("stk_code", "list_date", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date"))
            .join(small(days, known_rows=days_between(lo, hi)), "date"))
    ly = listing_years("date", "list_date")
    return grid.select("date", "stk_code", ly.alias("list_years"), safe_log(ly).alias("list_years_log"))


# -- stock-level queries -------------------------------------------------------------------

def ah_close_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    return price_panel(spark, sf_dir).select("date", "stk_code", "adj_close", "filled")


def stock_daily_return(spark: SparkSession, sf_dir: str) -> DataFrame:
    p = price_panel(spark, sf_dir)
    return p.select("date", "stk_code", pn.daily_return().alias("ret"))


def stock_momentum(spark: SparkSession, sf_dir: str) -> DataFrame:
    p = price_panel(spark, sf_dir)
    return p.select("date", "stk_code", *[pn.momentum(t).alias(f"mom{t}") for t in pn.HORIZONS])


def stock_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    f = pn.price_factors(price_panel(spark, sf_dir).drop("filled"), mom=False, distance=False)
    return f.select("date", "stk_code", *[f"std{t}" for t in pn.HORIZONS])


def stock_distance_1y(spark: SparkSession, sf_dir: str) -> DataFrame:
    p = price_panel(spark, sf_dir)
    return p.select("date", "stk_code", pn.distance_from_high(pn.ANNUALIZE).alias("distance_1y"))


def stock_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = pn.turnover_factors(share_panel(spark, sf_dir))
    return t.select("date", "stk_code", *[f"turn{t}" for t in pn.HORIZONS])


def stock_tech_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All nineteen technical factors per stock and day (union of both panels, one row per key)."""
    prices, turns = tech_panels(spark, sf_dir)
    null = F.lit(None).cast("double")
    p_cols = [c for c in TECH_FACTORS if not c.startswith("turn")]
    t_cols = [c for c in TECH_FACTORS if c.startswith("turn")]
    both = (prices.select("date", "stk_code", *p_cols, *[null.alias(c) for c in t_cols])
            .unionByName(turns.select("date", "stk_code", *[null.alias(c) for c in p_cols], *t_cols)))
    return (both.groupBy("stk_code", "date").agg(*[F.first(c, ignorenulls=True).alias(c) for c in TECH_FACTORS])
            .select("date", "stk_code", *TECH_FACTORS))


def stock_value_yields(spark: SparkSession, sf_dir: str) -> DataFrame:
    v = valuation_panel(spark, sf_dir)
    return v.select("date", "stk_code", reciprocal("pe_ttm").alias("ep_ttm"), reciprocal("pb_lf").alias("bp_lf"),
                    reciprocal("ps_ttm").alias("sp_ttm"))


def stock_size_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    v = valuation_panel(spark, sf_dir)
    return v.select("date", "stk_code", "mv", "float_mv", safe_log("mv").alias("mv_log"),
                    safe_log("float_mv").alias("float_mv_log"))


def stock_listing_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    return listing_panel(spark, sf_dir)


def _pe(spark, base):
    d = load(spark, base, "derivative_a", ["date", "stk_code", "pe_ttm"]).dropDuplicates(["date", "stk_code"])
    return d.select("date", "stk_code", finite("pe_ttm").alias("pe_ttm"))


def cross_section_winsorize(spark: SparkSession, sf_dir: str) -> DataFrame:
    pe = _pe(spark, sf_dir).withColumn("pe_clipped", F.col("pe_ttm"))
    return xs.winsorize(pe, ["pe_clipped"]).select("date", "stk_code", "pe_ttm", "pe_clipped")


def cross_section_bounds_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    pe = _pe(spark, sf_dir).where(F.col("pe_ttm").isNotNull())
    return xs.robust_bounds_approx(pe, "pe_ttm")


# -- dimension and load queries ------------------------------------------------------------

def trading_days_between(spark: SparkSession, base: str, exchange: str = "SSE", begin=None, end=None):
    return common.open_days(spark, base, exchange, begin, end)


def trading_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trading_days_between(spark, sf_dir)


def listing_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = load(spark, sf_dir, "stock_basic", ["stk_code", "market", "list_date", "stk_name"])
    name = F.regexp_replace("stk_name", r"(?U)^\s+|\s+$", "")
    return s.where(F.col("list_date").isNotNull()).select("stk_code", "market", "list_date",
                                                          name.alias("stk_name"))


def unit_list_for_user(spark: SparkSession, sf_dir: str, user_code: str = "u_alpha") -> DataFrame:
    return common.units_of_user(spark, sf_dir, user_code)


def quote_rows(spark: SparkSession, base: str, begin=None, end=None) -> DataFrame:
    cols = ["date", "stk_code", "close", "adj_close", "vol", "amount"]
    parts = []
    for table, market in (("quote_a", "A"), ("quote_hk", "HK")):
        q = between(load(spark, base, table, cols), begin, end).dropDuplicates(["date", "stk_code"])
        parts.append(q.select("date", "stk_code", F.lit(market).alias("market"), *cols[2:]))
    return parts[0].unionByName(parts[1])


def valuation_rows(spark: SparkSession, base: str, begin=None, end=None) -> DataFrame:
    null = F.lit(None).cast("double")
    a = between(load(spark, base, "derivative_a"), begin, end).dropDuplicates(["date", "stk_code"])
    h = between(load(spark, base, "derivative_hk"), begin, end).dropDuplicates(["date", "stk_code"])
    a = a.select("date", "stk_code", F.lit("A").alias("market"), "total_mv", "float_mv", "free_share",
                 null.alias("float_share"), "pe_ttm", F.col("pb_lf").alias("pb"), "ps_ttm")
    h = h.select("date", "stk_code", F.lit("HK").alias("market"), "total_mv", null.alias("float_mv"),
                 null.alias("free_share"), "float_share", "pe_ttm", "pb", "ps_ttm")
    return a.unionByName(h)


def style_rows(spark: SparkSession, base: str, begin=None, end=None, dedupe: bool = True) -> DataFrame:
    """Style exposures in range. The style table holds one row per (date, stk_code); with
    ``dedupe=False`` that is relied on, so later filters (``size IS NOT NULL``) reach the scan."""
    b = between(load(spark, base, "barra_cne5", ["date", "stk_code", *STYLE_FIELDS]), begin, end)
    return b.dropDuplicates(["date", "stk_code"]) if dedupe else b


def refresh(spark: SparkSession, rows: DataFrame, table_path: str, key=("date", "stk_code")) -> DataFrame:
    """Copy a source range into a keyed table: rows in the range replace stored ones by key."""
    t = KeyedTable(spark, table_path, key=list(key))
    t.upsert(rows)
    return t.read_columns(rows.columns)


def quote_refresh(spark: SparkSession, sf_dir: str, begin=None, end=None, store=None) -> DataFrame:
    root = store or common.new_work_dir(spark, "market")
    return refresh(spark, quote_rows(spark, sf_dir, begin, end), f"{root}/quote")


def valuation_refresh(spark: SparkSession, sf_dir: str, begin=None, end=None, store=None) -> DataFrame:
    root = store or common.new_work_dir(spark, "market")
    return refresh(spark, valuation_rows(spark, sf_dir, begin, end), f"{root}/valuation")


def barra_refresh(spark: SparkSession, sf_dir: str, begin=None, end=None, store=None) -> DataFrame:
    root = store or common.new_work_dir(spark, "market")
    return refresh(spark, style_rows(spark, sf_dir, begin, end), f"{root}/barra_cne5")


def quote_gap_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stock: quoted days, open days without a quote and the longest such run."""
    q = quote_rows(spark, sf_dir).select("stk_code", "date")
    basic = small(load(spark, sf_dir, "stock_basic", ["stk_code", "exchange"]))
    cal = load(spark, sf_dir, "trade_calendar", ["cal_date", "exchange", "is_open"])
    wc = Window.partitionBy("exchange").orderBy("cal_date").rowsBetween(Window.unboundedPreceding, 0)
    cal = cal.select(F.col("cal_date").alias("date"), "exchange", "is_open",
                     F.sum(F.col("is_open").cast("int")).over(wc).alias("cum"))
    rows = q.join(basic, "stk_code").join(small(cal), ["exchange", "date"], "left")
    rows = rows.withColumn("is_open", F.coalesce("is_open", F.lit(False)))
    ws = Window.partitionBy("stk_code").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("prev", F.last(F.when(F.col("is_open"), F.col("cum")), ignorenulls=True).over(ws))
    opened = F.col("is_open")
    g = rows.groupBy("stk_code").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_quoted"),
        F.count(F.when(opened, 1)).alias("m"),
        F.min(F.when(opened, F.col("cum"))).alias("c1"), F.max(F.when(opened, F.col("cum"))).alias("cm"),
        F.max(F.when(opened & F.col("prev").isNotNull(), F.col("cum") - F.col("prev") - 1)).alias("inner"),
        (F.min_by(F.col("cum") - F.col("is_open").cast("int"), F.col("date")) + 1).alias("lo"),
        F.max_by(F.col("cum"), F.col("date")).alias("hi"))
    span = F.greatest(F.col("hi") - F.col("lo") + 1, F.lit(0))
    longest = F.greatest(F.coalesce(F.col("c1") - F.col("lo"), span), F.coalesce(F.col("inner"), F.lit(0)),
                         F.coalesce(F.col("hi") - F.col("cm"), F.lit(0)), F.lit(0))
    return g.select("stk_code", "first_date", "last_date", "n_quoted",
                    (span - F.col("m")).cast("bigint").alias("missing_days"),
                    longest.cast("bigint").alias("longest_gap"))


def valuation_nonfinite_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day, market and ratio: NULL, NaN and infinite counts where any is present."""
    specs = (("derivative_a", "A", ["pe_ttm", "pb_lf", "ps_ttm"]), ("derivative_hk", "HK", ["pe_ttm", "pb", "ps_ttm"]))
    out = None
    for table, market, cols in specs:
        d = load(spark, sf_dir, table).dropDuplicates(["date", "stk_code"])
        inf = float("inf")
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for c in cols:
            x = F.col(c)
            aggs += [F.count(F.when(x.isNull(), 1)).alias(f"{c}__null"),
                     F.count(F.when(F.isnan(x), 1)).alias(f"{c}__nan"),
                     F.count(F.when(x == F.lit(inf), 1)).alias(f"{c}__pos"),
                     F.count(F.when(x == F.lit(-inf), 1)).alias(f"{c}__neg")]
        g = d.groupBy("date").agg(*aggs)
        stacked = g.select("date", "n_rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__nan").alias("n_nan"),
                     F.col(f"{c}__pos").alias("n_pos_inf"), F.col(f"{c}__neg").alias("n_neg_inf"))
            for c in cols])).alias("s"))
        part = stacked.select("date", F.lit(market).alias("market"), "s.column", "s.n_null", "s.n_nan",
                              "s.n_pos_inf", "s.n_neg_inf", "n_rows")
        out = part if out is None else out.unionByName(part)
    return out.where((F.col("n_null") + F.col("n_nan") + F.col("n_pos_inf") + F.col("n_neg_inf")) > 0)


# -- equivalent SQL (DuckDB, over the input tables as views) --------------------------------

QUOTE_REFRESH_SQL = """
SELECT DISTINCT ON (date, stk_code) * FROM (
  SELECT date, stk_code, 'A' AS market, close, adj_close, vol, amount FROM quote_a
  UNION ALL SELECT date, stk_code, 'HK' AS market, close, adj_close, vol, amount FROM quote_hk)
"""

VALUATION_REFRESH_SQL = """
SELECT DISTINCT ON (date, stk_code) * FROM (
  SELECT date, stk_code, 'A' AS market, total_mv, float_mv, free_share, CAST(NULL AS DOUBLE) AS float_share,
         pe_ttm, pb_lf AS pb, ps_ttm FROM derivative_a
  UNION ALL SELECT date, stk_code, 'HK', total_mv, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), float_share,
         pe_ttm, pb, ps_ttm FROM derivative_hk)
"""

BARRA_REFRESH_SQL = f"SELECT DISTINCT ON (date, stk_code) date, stk_code, {', '.join(STYLE_FIELDS)} FROM barra_cne5"

TRADING_DAYS_SQL = "SELECT DISTINCT cal_date AS date FROM trade_calendar WHERE exchange = 'SSE' AND is_open"

LISTING_DATES_SQL = """
SELECT stk_code, market, list_date, regexp_replace(stk_name, '^\\s+|\\s+$', '', 'g') AS stk_name
FROM stock_basic WHERE list_date IS NOT NULL
"""

UNIT_LIST_FOR_USER_SQL = """
SELECT l_asset_id AS unit_id, unit_name, unit_type, status FROM asset_units WHERE user_code = 'u_alpha'
"""

STOCK_LISTING_YEARS_SQL = """
WITH d AS (SELECT DISTINCT cal_date AS date FROM trade_calendar WHERE exchange = 'SSE' AND is_open),
g AS (SELECT d.date, s.stk_code, date_diff('day', s.list_date, d.date) / 365.25 AS ly
      FROM stock_basic s, d WHERE s.list_date IS NOT NULL)
SELECT date, stk_code, ly AS list_years, CASE WHEN ly > 0 THEN ln(ly) END AS list_years_log FROM g
"""

VALUATION_NONFINITE_REPORT_SQL = """
WITH a AS (SELECT DISTINCT ON (date, stk_code) * FROM derivative_a),
h AS (SELECT DISTINCT ON (date, stk_code) * FROM derivative_hk),
s AS (SELECT date, 'A' AS market, 'pe_ttm' AS "column", pe_ttm AS v FROM a
      UNION ALL SELECT date, 'A', 'pb_lf', pb_lf FROM a UNION ALL SELECT date, 'A', 'ps_ttm', ps_ttm FROM a
      UNION ALL SELECT date, 'HK', 'pe_ttm', pe_ttm FROM h UNION ALL SELECT date, 'HK', 'pb', pb FROM h
      UNION ALL SELECT date, 'HK', 'ps_ttm', ps_ttm FROM h),
c AS (SELECT date, market, "column", COUNT(*) FILTER (WHERE v IS NULL) AS n_null,
             COUNT(*) FILTER (WHERE (CAST(v AS VARCHAR) ILIKE '%nan')) AS n_nan, COUNT(*) FILTER (WHERE v = 'inf'::DOUBLE) AS n_pos_inf,
             COUNT(*) FILTER (WHERE v = '-inf'::DOUBLE) AS n_neg_inf, COUNT(*) AS n_rows
      FROM s GROUP BY 1, 2, 3)
SELECT * FROM c WHERE n_null + n_nan + n_pos_inf + n_neg_inf > 0
"""

# The filled adjusted-price panel of both markets; later queries build on it.
_PRICE_PANEL = """
q AS (SELECT DISTINCT ON (date, stk_code) date, stk_code, CASE WHEN (CAST(adj_close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE adj_close END AS p
      FROM (SELECT date, stk_code, adj_close FROM quote_a UNION ALL SELECT date, stk_code, adj_close FROM quote_hk)),
dates AS (SELECT DISTINCT date FROM q),
f AS (SELECT stk_code, MIN(date) AS first_date FROM q WHERE p IS NOT NULL GROUP BY 1),
g AS (SELECT f.stk_code, dates.date FROM f JOIN dates ON dates.date >= f.first_date),
panel AS (SELECT g.date, g.stk_code, q.p IS NULL AS filled,
                 LAST_VALUE(q.p IGNORE NULLS) OVER (PARTITION BY g.stk_code ORDER BY g.date
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS adj_close
          FROM g LEFT JOIN q ON q.date = g.date AND q.stk_code = g.stk_code)"""

AH_CLOSE_PANEL_SQL = f"WITH {_PRICE_PANEL} SELECT date, stk_code, adj_close, filled FROM panel"

STOCK_DAILY_RETURN_SQL = f"""WITH {_PRICE_PANEL}
SELECT date, stk_code,
       adj_close / NULLIF(LAG(adj_close) OVER (PARTITION BY stk_code ORDER BY date), 0) - 1 AS ret FROM panel"""

STOCK_MOMENTUM_SQL = f"""WITH {_PRICE_PANEL}
SELECT date, stk_code, {", ".join(
    f"adj_close / NULLIF(LAG(adj_close, {t}) OVER (PARTITION BY stk_code ORDER BY date), 0) - 1 AS mom{t}"
    for t in pn.HORIZONS)} FROM panel"""

STOCK_DISTANCE_1Y_SQL = f"""WITH {_PRICE_PANEL}
SELECT date, stk_code, adj_close / MAX(adj_close) OVER (PARTITION BY stk_code ORDER BY date
                                                        ROWS BETWEEN 242 PRECEDING AND CURRENT ROW) - 1 AS distance_1y
FROM panel"""

STOCK_VOLATILITY_SQL = f"""WITH {_PRICE_PANEL},
r AS (SELECT date, stk_code,
             adj_close / NULLIF(LAG(adj_close) OVER (PARTITION BY stk_code ORDER BY date), 0) - 1 AS ret FROM panel)
SELECT date, stk_code, {", ".join(
    f"CASE WHEN COUNT(ret) OVER (PARTITION BY stk_code ORDER BY date ROWS BETWEEN {t - 1} PRECEDING AND CURRENT ROW)"
    f" = {t} THEN STDDEV_SAMP(ret) OVER (PARTITION BY stk_code ORDER BY date ROWS BETWEEN {t - 1} PRECEDING AND "
    f"CURRENT ROW) * sqrt(243) END AS std{t}" for t in pn.HORIZONS)} FROM r"""

STOCK_TURNOVER_SQL = f"""
WITH q AS (SELECT DISTINCT ON (date, stk_code) date, stk_code, CASE WHEN (CAST(vol AS VARCHAR) ILIKE '%nan') THEN NULL ELSE vol END AS v
           FROM (SELECT date, stk_code, vol FROM quote_a UNION ALL SELECT date, stk_code, vol FROM quote_hk)),
s AS (SELECT DISTINCT ON (date, stk_code) date, stk_code, CASE WHEN (CAST(sh AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sh END AS f
      FROM (SELECT date, stk_code, free_share AS sh FROM derivative_a
            UNION ALL SELECT date, stk_code, float_share FROM derivative_hk)),
dates AS (SELECT date FROM q UNION SELECT date FROM s),
o AS (SELECT stk_code, date, v, NULL::DOUBLE AS f FROM q UNION ALL SELECT stk_code, date, NULL::DOUBLE, f FROM s),
fd AS (SELECT stk_code, MIN(date) AS first_date FROM o WHERE v IS NOT NULL OR f IS NOT NULL GROUP BY 1),
g AS (SELECT fd.stk_code, dates.date FROM fd JOIN dates ON dates.date >= fd.first_date),
j AS (SELECT g.date, g.stk_code, q.v, s.f FROM g LEFT JOIN q ON q.date = g.date AND q.stk_code = g.stk_code
      LEFT JOIN s ON s.date = g.date AND s.stk_code = g.stk_code),
w AS (SELECT date, stk_code,
             LAST_VALUE(v IGNORE NULLS) OVER (PARTITION BY stk_code ORDER BY date ROWS UNBOUNDED PRECEDING) AS v,
             LAST_VALUE(f IGNORE NULLS) OVER (PARTITION BY stk_code ORDER BY date ROWS UNBOUNDED PRECEDING) AS f
      FROM j),
t AS (SELECT date, stk_code, v / NULLIF(f, 0) AS t FROM w)
SELECT date, stk_code, {", ".join(
    f"CASE WHEN COUNT(t) OVER (PARTITION BY stk_code ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    f" = {n} THEN AVG(t) OVER (PARTITION BY stk_code ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    f" END AS turn{n}" for n in pn.HORIZONS)} FROM t"""

# The filled valuation panel of both markets (HK float value is its total value, HK pb is pb_lf).
_VALUATION_PANEL = """
d AS (SELECT DISTINCT ON (date, stk_code) * FROM (
        SELECT date, stk_code, total_mv AS mv, float_mv, pe_ttm AS pe, pb_lf AS pb, ps_ttm AS ps FROM derivative_a
        UNION ALL SELECT date, stk_code, total_mv, total_mv, pe_ttm, pb, ps_ttm FROM derivative_hk)),
n AS (SELECT date, stk_code, CASE WHEN (CAST(mv AS VARCHAR) ILIKE '%nan') THEN NULL ELSE mv END AS mv,
             CASE WHEN (CAST(float_mv AS VARCHAR) ILIKE '%nan') THEN NULL ELSE float_mv END AS float_mv,
             CASE WHEN (CAST(pe AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pe END AS pe, CASE WHEN (CAST(pb AS VARCHAR) ILIKE '%nan') THEN NULL ELSE pb END AS pb,
             CASE WHEN (CAST(ps AS VARCHAR) ILIKE '%nan') THEN NULL ELSE ps END AS ps FROM d),
dates AS (SELECT DISTINCT date FROM n),
fd AS (SELECT stk_code, MIN(date) AS first_date FROM n GROUP BY 1),
g AS (SELECT fd.stk_code, dates.date FROM fd JOIN dates ON dates.date >= fd.first_date),
panel AS (SELECT g.date, g.stk_code, """ + ", ".join(
    f"LAST_VALUE(n.{c} IGNORE NULLS) OVER (PARTITION BY g.stk_code ORDER BY g.date ROWS UNBOUNDED PRECEDING) AS {c}"
    for c in ("mv", "float_mv", "pe", "pb", "ps")) + """
          FROM g LEFT JOIN n ON n.date = g.date AND n.stk_code = g.stk_code)"""


def _recip_sql(c: str) -> str:
    return f"CASE WHEN isinf({c}) THEN 0.0 WHEN {c} = 0 THEN NULL ELSE 1.0 / {c} END"


STOCK_VALUE_YIELDS_SQL = (f"WITH {_VALUATION_PANEL} SELECT date, stk_code, {_recip_sql('pe')} AS ep_ttm, "
                          f"{_recip_sql('pb')} AS bp_lf, {_recip_sql('ps')} AS sp_ttm FROM panel")

STOCK_SIZE_FACTORS_SQL = (f"WITH {_VALUATION_PANEL} SELECT date, stk_code, mv, float_mv, "
                          "CASE WHEN mv > 0 THEN ln(mv) END AS mv_log, "
                          "CASE WHEN float_mv > 0 THEN ln(float_mv) END AS float_mv_log FROM panel")

CROSS_SECTION_WINSORIZE_SQL = """
WITH x AS (SELECT DISTINCT ON (date, stk_code) date, stk_code,
                  CASE WHEN (CAST(pe_ttm AS VARCHAR) ILIKE '%nan') OR (CAST(pe_ttm AS VARCHAR) ILIKE '%inf') THEN NULL ELSE pe_ttm END AS pe FROM derivative_a),
m AS (SELECT date, median(pe) AS m FROM x GROUP BY 1),
d AS (SELECT x.date, median(abs(x.pe - m.m)) AS mad FROM x JOIN m USING (date) GROUP BY 1),
p AS (SELECT x.*, CASE WHEN d.mad > 0 AND x.pe < m.m - 3 * 1.4826 * d.mad THEN m.m - 3 * 1.4826 * d.mad
                       WHEN d.mad > 0 AND x.pe > m.m + 3 * 1.4826 * d.mad THEN m.m + 3 * 1.4826 * d.mad
                       ELSE x.pe END AS y
      FROM x JOIN m USING (date) JOIN d USING (date)),
s AS (SELECT date, avg(y) AS a, stddev_samp(y) AS sd FROM p GROUP BY 1)
SELECT date, stk_code, pe AS pe_ttm,
       CASE WHEN sd > 0 AND y < a - 3 * sd THEN a - 3 * sd WHEN sd > 0 AND y > a + 3 * sd THEN a + 3 * sd ELSE y END
         AS pe_clipped
FROM p JOIN s USING (date)
"""
