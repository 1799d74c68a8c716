"""Small hand-worked cases for the operators (inputs built here, including NULLs and ties)."""

import datetime as dt
import math

import pytest

from fundscope.functions.scalar import listing_years, reciprocal, safe_log
from fundscope.operators import credit as cr
from fundscope.operators import crosssection as xs
from fundscope.operators import exposure as ex
from fundscope.operators import industry as ind
from fundscope.operators import panel as pn
from fundscope.sources.keyed_table import KeyedTable
from fundscope.sources.tables import months_before

D = dt.date(2024, 1, 2)


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def detail(spark, weights):
    rows = [(D, 1, f"ind{i}", w, 1) for i, w in enumerate(weights)]
    return spark.createDataFrame(rows, "date date, unit_id bigint, ind_name string, weight_ind double, ind_level int")


@pytest.mark.parametrize("weights,expected", [
    ([.4, .3, .2, .1], (.4, .9, 1.0)),
    ([.4, .4, .2], (0.0, 1.0, 1.0)),
    ([.375, .1875, .1875, .1875, .0625], (.375, .9375, 1.0)),
    ([.5, .25, .125, .125], (.5, .75, 1.0)),
])
def test_concentration_average_ties(spark, weights, expected):
    r = ind.concentration(detail(spark, weights)).first()
    assert all(approx(g, e) for g, e in zip((r.cr1, r.cr3, r.cr5), expected))


def test_concentration_first_ties_covers_exactly_k(spark):
    r = ind.concentration(detail(spark, [.4, .4, .2]), ties="first").first()
    assert (r.cr1, r.cr3, r.cr5) == pytest.approx((.4, 1.0, 1.0))


def test_rule3_null_keeps_row(spark):
    df = spark.createDataFrame([(1, 5, 1), (2, 5, 2), (3, None, 1)], "row_id bigint, frequency int, card_spend int")
    kept = [r.row_id for r in cr.drop_matching(df, cr.RULES["rule3"]).collect()]
    assert sorted(kept) == [2, 3]


def test_zscore_population_and_constant(spark):
    df = spark.createDataFrame([(1, 1, 7), (2, 2, 7), (3, 3, 7)], "row_id bigint, a int, b int")
    z = {r.row_id: r for r in cr.standardize(df, ["a", "b"]).collect()}
    assert [round(z[i].z_a, 6) for i in (1, 2, 3)] == [-1.224745, 0.0, 1.224745]
    assert [z[i].z_b for i in (1, 2, 3)] == [0.0, 0.0, 0.0]


def test_exposure_drops_missing_factor_and_rescales(spark):
    longs = spark.createDataFrame([(1, D, "a", .5), (1, D, "b", .3), (1, D, "c", .2)],
                                  "unit_id bigint, date date, stk_code string, weight double")
    panel = spark.createDataFrame([(D, "a", 10.0), (D, "b", None), (D, "c", 20.0)], "date date, stk_code string, f double")
    assert approx(ex.portfolio_exposure(longs, panel, ["f"]).first().f, 12.857143)


def test_style_exposure_shared_denominator(spark):
    pos = spark.createDataFrame([(1, D, "a", .5), (1, D, "b", .3), (1, D, "c", .2)],
                                "unit_id bigint, date date, stk_code string, weight double")
    sty = spark.createDataFrame([(D, "a", 1.0, 1.0), (D, "b", 2.0, None), (D, "c", None, 5.0)],
                                "date date, stk_code string, size double, beta double")
    r = ex.style_exposure(pos, sty, ["size", "beta"]).first()
    assert approx(r.size, 1.375) and approx(r.beta, .625)


def price_rows(spark):
    days = [dt.date(2024, 1, d) for d in (2, 3, 4, 5)]
    obs = spark.createDataFrame([(days[0], "s", 10.0), (days[1], "s", 12.0), (days[3], "s", 9.0)],
                                "date date, stk_code string, adj_close double")
    dates = spark.createDataFrame([(d,) for d in days], "date date")
    return pn.forward_fill(obs, dates, ["adj_close"], days[-1], source_flag="filled")


def test_fill_return_distance_momentum_volatility(spark):
    p = price_rows(spark)
    rows = p.orderBy("date").collect()
    assert [r.adj_close for r in rows] == [10.0, 12.0, 12.0, 9.0]
    assert [r.filled for r in rows] == [False, False, True, False]
    f = pn.price_factors(p.drop("filled"), horizons=(2,)).orderBy("date").collect()
    assert all(approx(a, b) for a, b in zip([r.ret for r in f], [None, .2, 0.0, -.25]))
    assert all(approx(a, b) for a, b in zip([r.distance_1y for r in f], [0.0, 0.0, 0.0, -.25]))
    assert all(approx(a, b) for a, b in zip([r.mom2 for r in f], [None, None, .2, -.25]))
    assert all(approx(a, b) for a, b in zip([r.std2 for r in f], [None, None, 2.204541, 2.755676]))


def test_mad_clip_keeps_null(spark):
    df = spark.createDataFrame([(D, str(i), v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0, None])],
                               "date date, stk_code string, x double")
    got = [r.x for r in xs.winsorize(df, ["x"]).orderBy("stk_code").collect()]
    assert all(approx(a, b, 1e-4) for a, b in zip(got, [1, 2, 3, 4, 7.4478, None]))


def test_listing_years_and_log(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2020, 1, 1)), (dt.date(2020, 1, 1), dt.date(2020, 1, 1))],
                               "d date, l date")
    rows = df.select(listing_years("d", "l").alias("y"), safe_log(listing_years("d", "l")).alias("g")).collect()
    assert approx(rows[0].y, 4.0) and approx(rows[0].g, 1.386294)
    assert rows[1].y == 0.0 and rows[1].g is None


def test_reciprocal(spark):
    df = spark.createDataFrame([(20.0,), (-10.0,), (0.0,), (None,), (float("inf"),), (float("nan"),)], "x double")
    assert [r.y for r in df.select(reciprocal("x").alias("y")).collect()] == [.05, -.1, None, None, 0.0, None]


def test_lookback_clamps_to_month_end():
    assert months_before(dt.date(2024, 3, 31), 13) == dt.date(2023, 2, 28)


def test_upsert_new_rows_win_and_rerun_is_idempotent(spark, tmp_path):
    t = KeyedTable(spark, str(tmp_path / "t"), key=["date", "unit_id"])
    schema = "date date, unit_id string, v int"
    t.upsert(spark.createDataFrame([(D, "U0", 1), (D, "U1", 1)], schema))
    for _ in range(2):
        t.upsert(spark.createDataFrame([(D, "U0", 9)], schema))
    assert sorted(map(tuple, t.read_columns(["date", "unit_id", "v"]).collect())) == [(D, "U0", 9), (D, "U1", 1)]


def test_versioned_upsert_never_takes_an_older_row(spark, tmp_path):
    t = KeyedTable(spark, str(tmp_path / "p"), key=["date", "k"], version_col="ts")
    schema = "date date, k string, v int, ts int"
    t.upsert(spark.createDataFrame([(D, "a", 2, 20)], schema))
    t.upsert(spark.createDataFrame([(D, "a", 1, 10), (D, "b", 5, 1), (D, "b", 6, 2)], schema))
    assert sorted(map(tuple, t.read_columns(["date", "k", "v", "ts"]).collect())) == [(D, "a", 2, 20), (D, "b", 6, 2)]


def test_replace_groups_removes_vanished_rows(spark, tmp_path):
    t = KeyedTable(spark, str(tmp_path / "g"), key=["date", "unit_id", "name"])
    schema = "date date, unit_id int, name string, w double"
    t.upsert(spark.createDataFrame([(D, 1, "x", 1.0), (D, 1, "y", 2.0), (D, 2, "x", 3.0)], schema))
    groups = spark.createDataFrame([(D, 1)], "date date, unit_id int")
    t.upsert(spark.createDataFrame([(D, 1, "x", 5.0)], schema), replace_groups=groups)
    assert sorted(map(tuple, t.read_columns(["date", "unit_id", "name", "w"]).collect())) == \
        [(D, 1, "x", 5.0), (D, 2, "x", 3.0)]


def test_range_replace_leaves_outside_rows(spark, tmp_path):
    t = KeyedTable(spark, str(tmp_path / "r"), key=["date", "unit_id"])
    schema = "date date, unit_id int, v int"
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 3, 4)
    t.upsert(spark.createDataFrame([(d1, 1, 1), (d2, 1, 1), (d2, 2, 1)], schema))
    t.replace_range(spark.createDataFrame([(d2, 1, 7)], schema), d2, d2)
    assert sorted(map(tuple, t.read_columns(["date", "unit_id", "v"]).collect())) == [(d1, 1, 1), (d2, 1, 7)]
