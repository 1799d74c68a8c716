"""One daily table of each fund's exposures and concentration, from holdings that passed validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import industry as ind
from ..session import new_work_dir
from ..sources.keyed_table import KeyedTable
from ..sources.tables import between
from . import common, factors
from .holdings import POSITIONS_KEY, checked_holdings
from .industry import allocation_from

TABLE, QUARANTINE = "unit_daily_report", "unit_holdings_quarantine"
COLUMNS = ["date", "unit_id", "n_trusted", "n_quarantined", *factors.BASIC, *factors.TECH, *factors.VALUE, *factors.STYLE, "cr1", "cr3", "cr5"]


def report_frame(spark: SparkSession, base: str, checked: DataFrame, begin, end) -> DataFrame:
    """All jobs' results over the trusted rows of ``checked``, with the number of rows of either kind."""
    trusted = checked.where("reason is null").drop("reason")
    counts = checked.groupBy("date", "unit_id").agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("n_trusted"), F.count("reason").alias("n_quarantined"))
    jobs = [make(spark, base, begin, end, current=trusted) for make in factors.FRAMES.values()]
    top = ind.concentration(allocation_from(spark, base, trusted)).where("ind_level = 1").drop("ind_level")
    return factors.side_by_side(counts, *jobs, top).select(*COLUMNS)


def run_report(spark: SparkSession, base: str, store: str, begin=None, end=None) -> DataFrame:
    """Check the current holdings of a range once, save the untrusted ones with their reasons and the report of the others.

    Both tables hold exactly this run's rows for the range, so a second run changes nothing. Returns the report's rows of the range.
    """
    begin, end = common.holding_span(spark, base, begin, end)
    path = new_work_dir(spark, "checked-holdings")
    checked_holdings(spark, base, common.current_holdings(spark, base, begin, end)).write.parquet(path)
    checked = spark.read.parquet(path)
    untrusted = checked.where("reason is not null").select(*POSITIONS_KEY, "mv", "weight", "reason")
    KeyedTable(spark, f"{store}/{QUARANTINE}", key=POSITIONS_KEY).replace_range(untrusted, begin, end)
    report = KeyedTable(spark, f"{store}/{TABLE}", key=factors.RESULT_KEY)
    report.replace_range(report_frame(spark, base, checked, begin, end), begin, end)
    return between(report.read_columns(COLUMNS), begin, end)


def fund_daily_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return run_report(spark, sf_dir, new_work_dir(spark, "report"))
