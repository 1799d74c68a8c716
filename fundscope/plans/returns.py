"""What positions earned from one trading day of a fund to its next: by industry, and against an index fund."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalar import finite, not_nan
from ..operators import industry as ind
from ..operators.panel import forward_fill
from ..session import scalar, small
from ..sources.tables import between, load
from . import common
from .holdings import HOLDINGS_CURRENT_UPSERT_SQL
from .industry import MEMBERSHIP_INTERVALS_SQL

INDEX_FUND = 10000000
UNCLASSIFIED = "unclassified"


def next_days(spark: SparkSession, base: str, begin=None, end=None, units=None) -> DataFrame:
    """Each unit's trading days but the last, as prev_date, with its next such day as date."""
    days = small(common.open_days(spark, base, "SSE", begin, end))
    own = between(load(spark, base, "unit_holdings", ["unit_id", "date"]), begin, end)
    if units is not None:
        own = own.join(small(units.select("unit_id").distinct()), "unit_id", "left_semi")
    own = own.distinct().join(days, "date", "left_semi").select("unit_id", F.col("date").alias("prev_date"))
    return own.withColumn("date", F.lead("prev_date").over(Window.partitionBy("unit_id").orderBy("prev_date"))).where("date is not null")


def weights(current: DataFrame) -> DataFrame:
    return current.select("unit_id", F.col("date").alias("prev_date"), "stk_code", not_nan("weight").alias("weight")).where("weight is not null")


def price_changes(spark: SparkSession, base: str, pairs: DataFrame) -> DataFrame:
    """ret, each stock's price change over each of the distinct (prev_date, date) pairs; none from a missing price or one of 0."""
    quotes = [common.market_rows(spark, base, t, {"price": "adj_close"}, dedupe=False) for t in ("quote_a", "quote_hk")]
    quotes = quotes[0].unionByName(quotes[1])
    days = pairs.select("date").union(pairs.select("prev_date")).distinct()
    last = scalar(days, F.max("date"))
    prices = forward_fill(quotes, days, ["price"], last or dt.date.min, start_on=F.col("price").isNotNull(),
                          parts=common.parts_of(spark, base, "quote_a", "quote_hk"))
    first = prices.where("price != 0").select("stk_code", F.col("date").alias("prev_date"), F.col("price").alias("first"))
    return (first.join(small(pairs), "prev_date").join(prices, ["stk_code", "date"])
            .select("stk_code", "prev_date", "date", (F.col("price") / F.col("first") - 1).alias("ret")))


def with_return(spark: SparkSession, base: str, positions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ret, the price change from prev_date to date; positions without a price on prev_date, or one of 0, go.

    The change is worked out once for a stock, not for each unit that holds it. ``pairs`` has the positions' (prev_date, date) pairs.
    """
    key = ["stk_code", "prev_date", "date"]
    return positions.repartition(common.parts_of(spark, base, "unit_holdings"), *key).join(price_changes(spark, base, pairs), key)


def with_industry(spark: SparkSession, base: str, positions: DataFrame) -> DataFrame:
    """Add ind_name, the level-1 industry valid on prev_date."""
    dated = positions.withColumnRenamed("date", "until").withColumnRenamed("prev_date", "date")
    mapped = ind.attach_membership(dated, common.intervals(spark, base), how="left").drop("ind2")
    named = ind.name_codes(mapped, common.industry_names(spark, base), "ind1", "ind_name")
    named = named.withColumnRenamed("date", "prev_date").withColumnRenamed("until", "date")
    return named.withColumn("ind_name", F.coalesce("ind_name", F.lit(UNCLASSIFIED)))


def return_frame(spark: SparkSession, base: str, begin=None, end=None, units=None) -> DataFrame:
    days = next_days(spark, base, begin, end, units)
    held = weights(common.current_holdings(spark, base, begin, end, units)).join(days, ["unit_id", "prev_date"])
    earned = with_industry(spark, base, with_return(spark, base, held, days.select("prev_date", "date").distinct()))
    return (earned.groupBy("date", "unit_id", "ind_name", "prev_date")
            .agg(F.sum("weight").alias("start_weight"), F.sum(F.col("weight") * F.col("ret")).alias("contribution"))
            .select("date", "unit_id", "ind_name", "prev_date", "start_weight", "contribution"))


def active_frame(spark: SparkSession, base: str, benchmark: int = INDEX_FUND) -> DataFrame:
    """Each unit's return over the benchmark's by industry: from the weight given to it, and from the stocks chosen in it.

    Both portfolios are rescaled to 100%. The benchmark's positions of a day are held as long as the unit's own.
    """
    span, days = ["date", "prev_date"], next_days(spark, base).where(F.col("unit_id") != benchmark)
    held = weights(common.current_holdings(spark, base)).where(finite("weight").isNotNull() & (F.col("weight") > 0))
    # the same (day, next day) pairs serve all units; there are few more of them than trading days
    pairs = days.select(*span).distinct()
    index = pairs.select(F.lit(benchmark).cast("bigint").alias("unit_id"), "prev_date", "date")
    both = held.join(days.unionByName(index), ["unit_id", "prev_date"])
    earned = with_industry(spark, base, with_return(spark, base, both, pairs))
    # all rows of a portfolio meet once, so that its sums and its list of industries need no further exchange
    earned = earned.select(*span, "unit_id", "ind_name", "weight", "ret").repartition(common.parts_of(spark, base, "unit_holdings"), *span, "unit_id")
    sums = earned.groupBy(*span, "unit_id", "ind_name").agg(F.sum("weight").alias("w"), F.sum(F.col("weight") * F.col("ret")).alias("c"))
    held = sums.groupBy(*span, "unit_id").agg(F.sum("w").alias("total"), F.map_from_entries(F.collect_list(F.struct("ind_name", F.struct("w", "c")))).alias("held"))
    share = lambda m, total: F.transform_values(m, lambda _, x: F.struct((x["w"] / total).alias("w"), (x["c"] / total).alias("c")))
    held = held.select(*span, "unit_id", share(F.col("held"), F.col("total")).alias("held"))
    whole = F.aggregate(F.map_values("held"), F.lit(0.0), lambda s, x: s + x["c"])
    index = held.where(F.col("unit_id") == benchmark).select(*span, F.col("held").alias("index"), whole.alias("whole"))

    def compared(name):
        own, other = F.col("held")[name], F.col("index")[name]
        values = {"W": own["w"], "C": own["c"], "v": other["w"], "b": other["c"]}
        return F.struct(name.alias("ind_name"), *[F.coalesce(x, F.lit(0.0)).alias(k) for k, x in values.items()])

    both = held.where(F.col("unit_id") != benchmark).join(small(index, known_rows=pairs.count()), span)
    names = F.array_union(F.map_keys("held"), F.map_keys("index"))
    rows = both.select(*span, "unit_id", "whole", F.explode(F.transform(names, compared)).alias("x")).select(*span, "unit_id", "whole", "x.*")
    rows = rows.withColumn("rate", F.when(F.col("v") != 0, F.col("b") / F.col("v")).otherwise(F.col("whole")))
    return rows.select("date", "unit_id", "ind_name", "prev_date", F.col("W").alias("fund_weight"), F.col("v").alias("bench_weight"),
                       F.round((F.col("W") - F.col("v")) * (F.col("rate") - F.col("whole")), 9).alias("allocation"),
                       F.round(F.col("C") - F.col("W") * F.col("rate"), 9).alias("selection"))


def unit_return_by_industry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each unit's daily return by industry, earned by the positions of its previous trading day."""
    return return_frame(spark, sf_dir)


def unit_active_return(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each unit's return over the index fund's, by industry and cause."""
    return active_frame(spark, sf_dir)


# -- equivalent SQL (DuckDB, over the input tables as views) --------------------------------

_EARNED = f"""
h AS ({HOLDINGS_CURRENT_UPSERT_SQL}),
o AS (SELECT * FROM h WHERE date IN (SELECT cal_date FROM trade_calendar WHERE exchange = 'SSE' AND is_open)),
d AS (SELECT unit_id, date AS prev_date, LEAD(date) OVER (PARTITION BY unit_id ORDER BY date) AS date FROM (SELECT DISTINCT unit_id, date FROM o)),
q AS (SELECT DISTINCT stk_code, date, adj_close AS p FROM (SELECT * FROM quote_a UNION ALL SELECT * FROM quote_hk)
      WHERE adj_close IS NOT NULL AND NOT (CAST(adj_close AS VARCHAR) ILIKE '%nan')),
iv AS ({MEMBERSHIP_INTERVALS_SQL})"""

UNIT_RETURN_BY_INDUSTRY_SQL = f"""
WITH {_EARNED},
x AS (SELECT o.unit_id, o.stk_code, o.weight, d.prev_date, d.date FROM o JOIN d ON d.unit_id = o.unit_id AND d.prev_date = o.date
      WHERE d.date IS NOT NULL AND o.weight IS NOT NULL),
f AS (SELECT x.*, q.p AS p0 FROM x ASOF JOIN q ON x.stk_code = q.stk_code AND x.prev_date >= q.date),
r AS (SELECT f.*, q.p / f.p0 - 1 AS r FROM (SELECT * FROM f WHERE p0 <> 0) f ASOF JOIN q ON f.stk_code = q.stk_code AND f.date >= q.date)
SELECT r.date, r.unit_id, COALESCE(c.ind_name, iv.ind1, '{UNCLASSIFIED}') AS ind_name, r.prev_date, SUM(r.weight) AS start_weight,
       SUM(r.weight * r.r) AS contribution
FROM r LEFT JOIN iv ON iv.stk_code = r.stk_code AND r.prev_date >= iv.valid_from AND (iv.valid_to IS NULL OR r.prev_date < iv.valid_to)
LEFT JOIN industry_code c ON c.ind_code = iv.ind1
GROUP BY 1, 2, 3, 4
"""

UNIT_ACTIVE_RETURN_SQL = f"""
WITH {_EARNED},
l AS (SELECT * FROM o WHERE weight > 0 AND isfinite(weight)),
u AS (SELECT d.unit_id AS fund, d.prev_date, d.date FROM d WHERE d.date IS NOT NULL AND d.unit_id <> {INDEX_FUND}),
x AS (SELECT u.*, l.unit_id = u.fund AS own, l.stk_code, l.weight FROM u JOIN l ON l.date = u.prev_date AND l.unit_id IN (u.fund, {INDEX_FUND})),
f AS (SELECT x.*, q.p AS p0 FROM x ASOF JOIN q ON x.stk_code = q.stk_code AND x.prev_date >= q.date),
r AS (SELECT f.*, q.p / f.p0 - 1 AS r FROM (SELECT * FROM f WHERE p0 <> 0) f ASOF JOIN q ON f.stk_code = q.stk_code AND f.date >= q.date),
n AS (SELECT r.*, COALESCE(c.ind_name, iv.ind1, '{UNCLASSIFIED}') AS ind_name,
             weight / SUM(weight) OVER (PARTITION BY fund, date, own) AS w,
             COUNT(*) FILTER (WHERE own) OVER (PARTITION BY fund, date) AS n1, COUNT(*) FILTER (WHERE NOT own) OVER (PARTITION BY fund, date) AS n2
      FROM r LEFT JOIN iv ON iv.stk_code = r.stk_code AND r.prev_date >= iv.valid_from AND (iv.valid_to IS NULL OR r.prev_date < iv.valid_to)
      LEFT JOIN industry_code c ON c.ind_code = iv.ind1),
g AS (SELECT date, fund, ind_name, prev_date, SUM(CASE WHEN own THEN w ELSE 0 END) AS wf, SUM(CASE WHEN own THEN 0 ELSE w END) AS wb,
             SUM(CASE WHEN own THEN w * r ELSE 0 END) AS cf, SUM(CASE WHEN own THEN 0 ELSE w * r END) AS cb
      FROM n WHERE n1 > 0 AND n2 > 0 GROUP BY 1, 2, 3, 4),
b AS (SELECT *, SUM(cb) OVER (PARTITION BY fund, date) AS b FROM g),
k AS (SELECT *, CASE WHEN wb = 0 THEN b ELSE cb / wb END AS rate FROM b)
SELECT date, fund AS unit_id, ind_name, prev_date, wf AS fund_weight, wb AS bench_weight, ROUND((wf - wb) * (rate - b), 9) AS allocation,
       ROUND(cf - wf * rate, 9) AS selection FROM k
"""
