"""Dense date x stock panels, forward filling and rolling factors.

Panels are long tables ``(date, stk_code, ...)``. A stock gets a row on every
panel date from its first observation to the end of the range, which gives
rolling windows exact "T panel dates" semantics: every window below counts rows
within one stock, and each stock's history is bounded by the calendar, so no
task ever holds more than one stock-history per key.

The grid is generated per stock with ``sequence`` and matched to the (small,
broadcast) set of panel dates, then unioned with the observations; one window
sorted by (stock, date) fills every column at once. No cross join is planned.

Rolling means and deviations cut a stock's rows into blocks of T. A window of T rows
is the end of one block and the start of the next, so it is the sum of two running
sums: O(rows) instead of O(rows x T), and no value outside a window can touch it.
The sums of all horizons are worked out in one vectorized pass over the rows as the
panel's windows leave them, sorted by stock and date, so no horizon sorts them again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from ..session import small

HORIZONS = (20, 40, 60, 90, 120, 243)
ANNUALIZE = 243
KEY = ["date", "stk_code"]



def by_stock():
    return Window.partitionBy("stk_code").orderBy("date")


def panel_dates(*frames: DataFrame) -> DataFrame:
    """Distinct dates of the given frames: the rows a rolling window counts."""
    dates = None
    for f in frames:
        d = f.select("date")
        dates = d if dates is None else dates.unionByName(d)
    return dates.distinct()


def forward_fill(obs: DataFrame, dates: DataFrame, values: list[str], end: dt.date,
                 start_on: Column | None = None, source_flag: str | None = None,
                 n_dates: int | None = None, parts: int | None = None) -> DataFrame:
    """Fill ``values`` of ``obs`` (one row per date and stock) forward over panel dates.

    Each stock's rows run from its first observation (or first row meeting
    ``start_on``) through ``end``, on every date of ``dates``. A value is the last
    non-null one dated on or before the row's date. ``source_flag`` names an extra
    boolean column that is true where the first value column was carried forward.
    ``n_dates`` bounds the number of panel dates (the days of the range), which
    proves the date set small enough to broadcast. ``parts`` is the number of partitions
    that the stocks are dealt over, by default the session's.
    """
    starts = obs if start_on is None else obs.where(start_on)
    first = starts.groupBy("stk_code").agg(F.min("date").alias("_first"))
    grid = (first.where(F.col("_first") <= F.lit(end))
            .select("stk_code", F.explode(F.sequence(F.col("_first"), F.lit(end))).alias("date"))
            .join(small(dates, known_rows=n_dates), "date"))
    types = {f.name: f.dataType for f in obs.schema.fields}
    grid_rows = grid.select("stk_code", "date", *[F.lit(None).cast(types[v]).alias(v) for v in values],
                            F.lit(1).alias("_g"))
    obs_rows = obs.select("stk_code", "date", *values, F.lit(0).alias("_g"))
    both = obs_rows.unionByName(grid_rows)
    if parts:
        both = both.repartition(parts, "stk_code")
    w = Window.partitionBy("stk_code").orderBy("date", "_g").rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)
    cols = [F.last(v, ignorenulls=True).over(w).alias(v) for v in values]
    if source_flag:
        seen = F.last(F.when(F.col(values[0]).isNotNull(), F.col("date")), ignorenulls=True).over(w)
        cols.append(seen.alias("_seen"))
    filled = both.select("date", "stk_code", "_g", *cols).where(F.col("_g") == 1).drop("_g")
    if source_flag:
        filled = filled.withColumn(source_flag, F.col("_seen").isNull() | (F.col("_seen") != F.col("date"))
                                   ).drop("_seen")
    return filled


def daily_return(price: str = "adj_close") -> Column:
    """p(d) / p(previous panel date) - 1; NULL when either is NULL or the previous is 0."""
    return F.try_divide(F.col(price), F.lag(price, 1).over(by_stock())) - F.lit(1.0)


def momentum(t: int, price: str = "adj_close") -> Column:
    return F.try_divide(F.col(price), F.lag(price, t).over(by_stock())) - F.lit(1.0)


def distance_from_high(t: int = 243, price: str = "adj_close") -> Column:
    frame = by_stock().rowsBetween(-(t - 1), Window.currentRow)
    return F.try_divide(F.col(price), F.max(price).over(frame)) - F.lit(1.0)


def window_sums(x: np.ndarray, t: int) -> np.ndarray:
    """Sum of the last ``t`` values at each place; 0 at the first t - 1."""
    total = np.zeros(len(x))
    if len(x) < t:
        return total
    blocks = np.concatenate([x, np.zeros(-len(x) % t)]).reshape(-1, t)
    start, end = np.cumsum(blocks, axis=1).ravel(), np.cumsum(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = np.arange(t - 1, len(x))
    total[at] = start[at] + np.where(at % t == t - 1, 0.0, end[at - t + 1])
    return total


def _whole_stocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables that never part a stock's rows; ``_row`` is 0 where a stock begins."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        first = np.flatnonzero(rows.column("_row").to_numpy() == 0)
        last = int(first[-1]) if len(first) else 0
        if last:
            yield rows.slice(0, last)
        held = rows.slice(last)
    if held is not None and held.num_rows:
        yield held


def with_sums(df: DataFrame, x: str, horizons, squares: bool = False) -> DataFrame:
    """Add for each horizon T the count and sum (and sum of squares) of ``x`` over the last T rows of a stock."""
    terms = ["n", "s1", "s2"] if squares else ["n", "s1"]
    names = [f"_{k}_{x}_{t}" for t in horizons for k in terms]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_stocks(batches):
            value = rows.column(x).to_numpy().astype(float)
            known = rows.column(x).is_valid().to_numpy()
            value = np.where(known, value, 0.0)
            parts = dict(zip(terms, (known.astype(float), value, value * value)))
            first = np.append(np.flatnonzero(rows.column("_row").to_numpy() == 0), rows.num_rows)
            for t in horizons:
                for k in terms:
                    sums = np.concatenate([window_sums(parts[k][a:b], t) for a, b in zip(first, first[1:])])
                    rows = rows.append_column(f"_{k}_{x}_{t}", pa.array(sums))
            yield from rows.drop_columns(["_row"]).combine_chunks().to_batches()

    # the row number makes Spark bring each stock's rows together, by date, unless they are so already
    numbered = df.withColumn("_row", F.row_number().over(by_stock()) - 1)
    return numbered.mapInArrow(run, T.StructType([*df.schema.fields, *[T.StructField(n, T.DoubleType()) for n in names]]))


def rolling_mean(x: str, t: int) -> Column:
    """Mean of ``x`` over the last ``t`` rows; NULL unless all ``t`` values are present."""
    return F.when(F.col(f"_n_{x}_{t}") == t, F.col(f"_s1_{x}_{t}") / F.lit(float(t)))


def rolling_std(x: str, t: int, scale: float = 1.0) -> Column:
    """Sample deviation of ``x`` over the last ``t`` rows times ``scale``; NULL unless all present."""
    s1, s2 = F.col(f"_s1_{x}_{t}"), F.col(f"_s2_{x}_{t}")
    var = (s2 - s1 * s1 / F.lit(float(t))) / F.lit(float(t - 1))
    return F.when(F.col(f"_n_{x}_{t}") == t, F.sqrt(F.greatest(var, F.lit(0.0))) * F.lit(scale))


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def price_factors(prices: DataFrame, horizons=HORIZONS, mom=True, std=True, distance=True) -> DataFrame:
    """Return, momentum, volatility and distance from the one-year high on a filled price panel.

    ``prices`` has ``date, stk_code, adj_close`` with one dense row per panel date.
    """
    df = prices.withColumn("ret", daily_return())
    if distance:
        df = df.withColumn("distance_1y", distance_from_high(ANNUALIZE))
    if mom:
        df = df.select("*", *[momentum(t).alias(f"mom{t}") for t in horizons])
    if std:
        df = with_sums(df, "ret", horizons, squares=True)
        df = df.select("*", *[rolling_std("ret", t, ANNUALIZE ** 0.5).alias(f"std{t}") for t in horizons])
    return drop_helpers(df)


def turnover_factors(panel: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Mean turnover ``vol / free shares`` over each horizon on a filled panel with ``vol, shares``."""
    df = panel.withColumn("turn", F.try_divide(F.col("vol"), F.col("shares")))
    df = with_sums(df, "turn", horizons)
    cols = [rolling_mean("turn", t).alias(f"turn{t}") for t in horizons]
    return drop_helpers(df.select("*", *cols))
