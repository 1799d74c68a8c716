"""Column expressions for missing values, logs, reciprocals and listing age.

Spark runs in ANSI mode: division by zero raises, ``NaN > 0`` is true and NaN
poisons sums. These helpers turn every such case into NULL explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_nan(c) -> Column:
    """NaN becomes NULL; other values, infinities included, stay."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def finite(c) -> Column:
    """NaN and +-infinity become NULL."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def safe_log(c) -> Column:
    """Natural log; NULL for values <= 0, NaN or NULL."""
    c = col(c)
    return F.when(~F.isnan(c) & (c > 0), F.ln(c))


def reciprocal(c) -> Column:
    """1 / x for valuation ratios: infinity gives 0, zero or NULL gives NULL, negatives stay."""
    c = col(c)
    return (F.when(F.isnan(c), F.lit(None).cast("double"))
            .when(F.abs(c) == F.lit(INF), F.lit(0.0))
            .otherwise(F.try_divide(F.lit(1.0), c)))


def listing_years(day, list_date) -> Column:
    """Days since listing divided by 365.25; negative before listing."""
    return F.datediff(col(day), col(list_date)).cast("double") / F.lit(365.25)


def zero_if_missing(c) -> Column:
    """NULL and NaN add nothing to a sum."""
    c = col(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)
