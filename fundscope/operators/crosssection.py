"""Per-date cross-sectional clipping of stock factors.

Pass one clips each value to median +- 3 x 1.4826 x MAD, pass two clips the
result to mean +- 3 sample deviations; a pass whose spread is 0 or NULL leaves
values unchanged and NULL stays NULL. All statistics are window aggregates over
``partitionBy(date)``: the panel is shuffled once by date and every factor and
both passes run in the same stage. A date's cross-section is bounded by the
number of listed securities, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

MAD_SCALE = 1.4826
N_MAD = 3.0
N_STD = 3.0


def _clip(x: Column, lo: Column, hi: Column, spread: Column) -> Column:
    clipped = F.when(x < lo, lo).when(x > hi, hi).otherwise(x)
    return F.when(spread.isNotNull() & (spread > 0), clipped).otherwise(x)


def winsorize(df: DataFrame, columns: list[str], by: str = "date", n_mad: float = N_MAD,
              mad_scale: float = MAD_SCALE, n_std: float = N_STD) -> DataFrame:
    """Clip ``columns`` twice within each ``by`` group; other columns pass through."""
    w = Window.partitionBy(by)
    med = df.select("*", *[F.median(c).over(w).alias(f"_m_{c}") for c in columns])
    mad = med.select("*", *[F.median(F.abs(F.col(c) - F.col(f"_m_{c}"))).over(w).alias(f"_d_{c}")
                            for c in columns])
    first = []
    for c in columns:
        m, d = F.col(f"_m_{c}"), F.col(f"_d_{c}")
        half = F.lit(n_mad * mad_scale) * d
        first.append(_clip(F.col(c), m - half, m + half, d).alias(f"_p_{c}"))
    p1 = mad.select("*", *first)
    stats = p1.select("*", *[F.avg(f"_p_{c}").over(w).alias(f"_a_{c}") for c in columns],
                      *[F.stddev_samp(f"_p_{c}").over(w).alias(f"_s_{c}") for c in columns])
    out = []
    for c in columns:
        a, s = F.col(f"_a_{c}"), F.col(f"_s_{c}")
        out.append(_clip(F.col(f"_p_{c}"), a - F.lit(n_std) * s, a + F.lit(n_std) * s, s).alias(c))
    keep = [c for c in df.columns if c not in columns]
    return stats.select(*keep, *out)


def robust_bounds_approx(df: DataFrame, column: str, by: str = "date", accuracy: int = 10_000,
                         n_mad: float = N_MAD, mad_scale: float = MAD_SCALE) -> DataFrame:
    """Approximate per-date median and MAD (rank error about 1/accuracy of n) with exact counts.

    Two aggregations with partial (map-side) sketches; the per-date medians are
    joined back by broadcast, being one row per date.
    """
    x = F.col(column)
    first = df.groupBy(by).agg(F.count(x).alias("n"),
                               F.percentile_approx(x, 0.5, accuracy).alias("median"))
    first = first.where(F.col("n") > 0)
    dev = (df.join(F.broadcast(first.select(by, "median")), by)
           .groupBy(by).agg(F.percentile_approx(F.abs(x - F.col("median")), 0.5, accuracy).alias("mad")))
    half = F.lit(n_mad * mad_scale) * F.col("mad")
    return (first.join(dev, by)
            .select(by, "n", "median", "mad", (F.col("median") - half).alias("lower"),
                    (F.col("median") + half).alias("upper")))
