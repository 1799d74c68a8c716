"""Values as known on given days, looked up for just the days that are asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known(facts: DataFrame, wanted: DataFrame, by: list[str], values: list[str]) -> DataFrame:
    """The last non-null values of ``facts`` dated on or before the date of each distinct (by, date) row of ``wanted``.

    Facts and requests are sorted together once by (by, date), so no panel of all days is built.
    A key's rows are its facts and at most one request for each date.
    """
    keys = [*by, "date"]
    asked = wanted.select(*keys, F.lit(True).alias("_asked")).distinct()
    both = facts.select(*keys, *values).unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy(*by).orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.select(*keys, "_asked", *[F.last(v, ignorenulls=True).over(so_far).alias(v) for v in values]).where("_asked").drop("_asked")
