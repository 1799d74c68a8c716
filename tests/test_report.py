"""The daily report equals each job run alone on trusted holdings, and the forward yields a plain version."""

import os

import pytest
from pyspark.sql import functions as F

from fundscope.operators.asof import last_known
from fundscope.plans import common, factors, forecast, holdings, industry, report
from fundscope.sources.keyed_table import KeyedTable

from . import brute_force_factors as brute
from .compare import assert_same

RANGE = ("20230601", "20230831")


@pytest.fixture(scope="module")
def trusted_only(spark, data_root, tmp_path_factory):
    """The odd tables, with the trusted holdings alone."""
    base, folder = f"{data_root}/odd", tmp_path_factory.mktemp("trusted")
    for name in os.listdir(base):
        if name != "unit_holdings.parquet":
            os.symlink(f"{base}/{name}", folder / name)
    current = common.current_holdings(spark, base)
    bad = holdings.quarantine_frame(spark, base, current)
    current.join(bad, holdings.POSITIONS_KEY, "left_anti").write.parquet(str(folder / "unit_holdings.parquet"))
    return str(folder)


def test_report_equals_each_job_on_trusted_holdings(spark, data_root, trusted_only, tmp_path):
    base, store = f"{data_root}/odd", str(tmp_path)
    found = report.run_report(spark, base, store, *RANGE).toPandas()
    again = report.run_report(spark, base, store, *RANGE)
    assert_same(again, found, ["date", "unit_id"])
    current = common.current_holdings(spark, base, *RANGE)
    bad = KeyedTable(spark, f"{store}/{report.QUARANTINE}", holdings.POSITIONS_KEY).read()
    assert found.n_trusted.sum() + found.n_quarantined.sum() == current.count() and found.n_quarantined.sum() == bad.count() > 0
    jobs = {k: make(spark, trusted_only, *RANGE) for k, make in factors.FRAMES.items()}
    jobs["top"] = industry.concentration_frame(spark, trusted_only, *RANGE).where("ind_level = 1").drop("ind_level")
    for job in jobs.values():
        columns = [c for c in job.columns if c not in factors.RESULT_KEY]
        own = again.select("date", "unit_id", *columns).where(F.coalesce(*columns).isNotNull())
        assert_same(own, job.select(*own.columns).where(F.coalesce(*columns).isNotNull()).toPandas(), ["date", "unit_id"], rtol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forward_yields(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(forecast.fund_factor_forecast(spark, base), brute.forecast_job(base), ["date", "unit_id"], rtol=1e-8)


def test_last_known_values(spark):
    facts = spark.createDataFrame([("a", "2023-01-02", 1.0), ("a", "2023-01-05", None), ("a", "2023-01-06", 3.0), ("b", "2023-01-01", 9.0)], "k string, date string, x double")
    wanted = spark.createDataFrame([("a", "2023-01-01"), ("a", "2023-01-02"), ("a", "2023-01-05"), ("a", "2023-01-05"), ("a", "2023-01-09"), ("c", "2023-01-09")], "k string, date string")
    found = {tuple(r) for r in last_known(facts, wanted, ["k"], ["x"]).collect()}
    assert found == {("a", "2023-01-01", None), ("a", "2023-01-02", 1.0), ("a", "2023-01-05", 1.0), ("a", "2023-01-09", 3.0), ("c", "2023-01-09", None)}
