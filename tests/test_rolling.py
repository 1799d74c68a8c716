"""Rolling windows over values that running differences would never forget."""

import datetime as dt
import math
import statistics

import pytest

from fundscope.operators.panel import rolling_mean, rolling_std, with_sums

T = 20


@pytest.mark.parametrize("odd", [1e6, math.inf, None])
def test_only_windows_that_hold_a_value_feel_it(spark, odd):
    values = [math.sin(k) / 50 for k in range(200)]
    values[45] = odd
    rows = [(dt.date(2023, 1, 1) + dt.timedelta(k), "A", v) for k, v in enumerate(values)]
    frame = with_sums(spark.createDataFrame(rows, "date date, stk_code string, x double"), "x", [T], squares=True)
    found = frame.select("date", rolling_std("x", T).alias("s"), rolling_mean("x", T).alias("m")).orderBy("date").collect()
    for k, r in enumerate(found):
        window = values[max(0, k - T + 1) : k + 1]
        if len(window) < T or None in window:
            assert r["s"] is None and r["m"] is None
        elif math.inf not in window:
            assert math.isclose(r["s"], statistics.stdev(window), rel_tol=1e-9) and math.isclose(r["m"], statistics.fmean(window), rel_tol=1e-9, abs_tol=1e-15)
