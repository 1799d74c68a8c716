"""Shared inputs of the jobs: current holdings, membership, panels and result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import not_nan
from ..operators import holdings as hold
from ..operators import industry as ind
from ..session import new_work_dir, small
from ..sources.keyed_table import KeyedTable
from ..sources.tables import as_date, between, load

#: Rows in a partition of a large table, about.
PART_ROWS = 200_000


def holding_span(spark: SparkSession, base: str, begin=None, end=None):
    """Resolve a job's date range; open ends default to the first and last holding dates."""
    begin, end = as_date(begin), as_date(end)
    if begin is None or end is None:
        row = load(spark, base, "unit_holdings", ["date"]).agg(F.min("date").alias("lo"),
                                                               F.max("date").alias("hi")).first()
        begin = begin or row["lo"]
        end = end or row["hi"]
    return begin, end


def parts_of(spark: SparkSession, base: str, *tables: str) -> int:
    """Number of partitions that hold about PART_ROWS rows of the tables each, so that no task grows with them."""
    return max(1, -(-sum(load(spark, base, t).count() for t in tables) // PART_ROWS))


def current_holdings(spark: SparkSession, base: str, begin=None, end=None, units: DataFrame | None = None,
                     cutoff=None) -> DataFrame:
    """Latest version of every holding dated in ``[begin, end]`` (filter pushed to the scan).

    The rows of a unit and day are in one partition; there are at most as many as listed securities.
    """
    h = between(load(spark, base, "unit_holdings"), begin, end)
    if units is not None:
        h = h.join(small(units.select("unit_id").distinct()), "unit_id", "left_semi")
    return hold.latest_versions(h.repartition(parts_of(spark, base, "unit_holdings"), "unit_id", "date"), cutoff=cutoff)


def stored_holdings(spark: SparkSession, base: str, begin=None, end=None, units: DataFrame | None = None) -> DataFrame:
    """Current holdings with what fund jobs use, worked out once and written down for several jobs."""
    path = new_work_dir(spark, "holdings")
    current_holdings(spark, base, begin, end, units).select("unit_id", "date", "stk_code", "mv", "weight").write.parquet(path)
    return spark.read.parquet(path)


def intervals(spark: SparkSession, base: str) -> DataFrame:
    """Membership validity intervals, marked for broadcast when the membership table is small
    (the intervals have at most as many rows)."""
    member = load(spark, base, "industry_member", ["stk_code", "ind1", "ind2", "effective_date"])
    return small(ind.membership_intervals(member), known_rows=member.count())


def industry_names(spark: SparkSession, base: str) -> DataFrame:
    codes = load(spark, base, "industry_code", ["ind_code", "ind_name"])
    return small(ind.code_names(codes), known_rows=codes.count())


def open_days(spark: SparkSession, base: str, exchange: str = "SSE", begin=None, end=None) -> DataFrame:
    cal = load(spark, base, "trade_calendar", ["cal_date", "exchange", "is_open"])
    cal = cal.where((F.col("exchange") == F.lit(exchange)) & F.col("is_open"))
    return between(cal.select(F.col("cal_date").alias("date")), begin, end, "date").distinct()


def units_of_user(spark: SparkSession, base: str, user_code: str) -> DataFrame:
    u = load(spark, base, "asset_units", ["l_asset_id", "unit_name", "unit_type", "user_code", "status"])
    return (u.where(F.col("user_code") == F.lit(user_code))
            .select(F.col("l_asset_id").alias("unit_id"), "unit_name", "unit_type", "status"))


def positions_for_factors(current: DataFrame) -> DataFrame:
    """Long positions (mv > 0, finite weight) with the columns factor jobs use."""
    return hold.long_positions(current).select("unit_id", "date", "stk_code", "weight")


def market_rows(spark: SparkSession, base: str, table: str, columns: dict, begin=None, end=None,
                dedupe: bool = True) -> DataFrame:
    """Rows of a market table in range, NaN read as NULL; ``columns`` maps output names to
    source columns.

    Rows equal in (date, stk_code) are exact repeats. ``dedupe`` keeps one of them, which
    joins and counts need; a forward fill does not, since a repeat carries the same values.
    """
    src = list(dict.fromkeys(["date", "stk_code", *columns.values()]))
    df = between(load(spark, base, table, src), begin, end)
    if dedupe:
        df = df.dropDuplicates(["date", "stk_code"])
    return df.select("date", "stk_code", *[not_nan(s).alias(o) for o, s in columns.items()])


def save_result(spark: SparkSession, df: DataFrame, name: str, key: list[str],
                store: str | None = None, replace_groups: list[str] | None = None) -> DataFrame:
    """Upsert ``df`` into the keyed result table ``name`` and return the stored table.

    With ``replace_groups`` the new rows replace all stored rows of their groups.

    ``store`` is the folder of result tables; by default a fresh folder under the
    session's shared folder.
    """
    root = store or new_work_dir(spark, "results")
    table = KeyedTable(spark, f"{root}/{name}", key=key)
    table.upsert(df, replace_groups)
    return table.read_columns(df.columns)
