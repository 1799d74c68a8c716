"""Industry membership, allocation and concentration.

Membership is a small dimension (a few rows per security). It is turned into
validity intervals and broadcast to the holdings (callers mark the dimension
frames with ``session.small`` after proving their size), so holdings are never
shuffled by stock, whose hot large caps would skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.scalar import zero_if_missing
from ..session import small

LEVELS = (1, 2)
CR_KS = (1, 3, 5)


def membership_intervals(member: DataFrame) -> DataFrame:
    """One row per (stk_code, effective_date): codes valid from that date until the next one.

    Exact repeats count once; on a same-date conflict the greatest (ind1, ind2) wins.
    """
    # one exchange by stock serves both the de-duplication and the window
    per_day = (member.repartition("stk_code").groupBy("stk_code", "effective_date")
               .agg(F.max(F.struct("ind1", "ind2")).alias("c")))
    w = Window.partitionBy("stk_code").orderBy("effective_date")
    return per_day.select(
        "stk_code", F.col("c.ind1").alias("ind1"), F.col("c.ind2").alias("ind2"),
        F.col("effective_date").alias("valid_from"),
        F.lead("effective_date").over(w).alias("valid_to"))


def attach_membership(holdings: DataFrame, intervals: DataFrame, how: str = "left") -> DataFrame:
    """Add ``ind1``, ``ind2`` valid on each holding's date (as-of lookup)."""
    iv = intervals.alias("iv")
    h = holdings.alias("h")
    cond = ((F.col("h.stk_code") == F.col("iv.stk_code"))
            & (F.col("h.date") >= F.col("iv.valid_from"))
            & (F.col("iv.valid_to").isNull() | (F.col("h.date") < F.col("iv.valid_to"))))
    return h.join(iv, cond, how).select("h.*", F.col("iv.ind1"), F.col("iv.ind2"))


def code_names(codes: DataFrame) -> DataFrame:
    return codes.select(F.col("ind_code").alias("code"), F.col("ind_name").alias("name"))


def name_codes(df: DataFrame, names: DataFrame, code_col: str, name_col: str) -> DataFrame:
    """Map a code column to its industry name; an unknown code keeps the code as its name."""
    n = names.select(F.col("code").alias(code_col), F.col("name").alias(f"_{name_col}"))
    joined = df.join(n, code_col, "left")
    return joined.withColumn(name_col, F.coalesce(F.col(f"_{name_col}"), F.col(code_col))).drop(f"_{name_col}")


def industry_weights(mapped: DataFrame, names: DataFrame) -> DataFrame:
    """Sum of weight per (date, unit_id, ind_level, ind_name) over holdings with an industry.

    NULL and NaN weights add 0. Codes of both levels are stacked, named by
    broadcast lookup and summed in one aggregation (codes sharing a name add up).
    """
    stacked = mapped.select(
        "date", "unit_id", zero_if_missing("weight").alias("w"),
        F.explode(F.array(
            F.struct(F.lit(1).alias("ind_level"), F.col("ind1").alias("code")),
            F.struct(F.lit(2).alias("ind_level"), F.col("ind2").alias("code")))).alias("lv"))
    stacked = stacked.select("date", "unit_id", "w", "lv.ind_level", "lv.code").where(F.col("code").isNotNull())
    named = stacked.join(names, "code", "left").withColumn("ind_name", F.coalesce("name", "code"))
    return (named.groupBy("date", "unit_id", "ind_level", "ind_name")
            .agg(F.sum("w").alias("weight_ind"))
            .select("date", "unit_id", "ind_name", "weight_ind", F.col("ind_level").cast("int")))


def concentration(detail: DataFrame, ks=CR_KS, ties: str = "average", digits: int = 12) -> DataFrame:
    """CRk per (date, unit_id, ind_level): weight of the industries ranked within the top k.

    ``ties='average'`` ranks tied weights by the mean of their positions (two tied at
    the top both rank 1.5, so CR1 is 0). ``ties='first'`` breaks ties by name so CRk
    covers exactly min(k, n) industries. Weights are compared rounded to ``digits``.
    """
    group = ["date", "unit_id", "ind_level"]
    r = F.round("weight_ind", digits)
    ranked = detail.withColumn("_r", r)
    if ties == "average":
        w = Window.partitionBy(*group).orderBy(F.col("_r").desc())
        n_tied = F.count(F.lit(1)).over(Window.partitionBy(*group, "_r"))
        ranked = ranked.withColumn("_rank", F.rank().over(w) + (n_tied - 1) / 2.0)
    elif ties == "first":
        w = Window.partitionBy(*group).orderBy(F.col("_r").desc(), F.col("ind_name").asc())
        ranked = ranked.withColumn("_rank", F.row_number().over(w).cast("double"))
    else:
        raise ValueError(f"ties must be 'average' or 'first', not {ties!r}")
    aggs = [F.coalesce(F.sum(F.when(F.col("_rank") <= k, F.col("weight_ind"))), F.lit(0.0)).alias(f"cr{k}")
            for k in ks]
    return ranked.groupBy(*group).agg(*aggs).select("date", "unit_id", F.col("ind_level").cast("int"),
                                                    *[f"cr{k}" for k in ks])


def weight_change(detail: DataFrame) -> DataFrame:
    """Day-over-day change of each unit's industry weights at each level.

    The previous date comes from a window over the distinct (unit, level, date)
    triples, which is bounded by the calendar per unit, so a large fund never
    lands in one task. Today's rows and yesterday's rows shifted to today are then
    combined by one aggregation rather than a full outer join.
    """
    days = detail.select("unit_id", "ind_level", "date").distinct()
    w = Window.partitionBy("unit_id", "ind_level").orderBy("date")
    days = days.select("unit_id", "ind_level", "date",
                       F.lag("date").over(w).alias("prev_date"),
                       F.lead("date").over(w).alias("next_date"))
    d = detail.join(days, ["unit_id", "ind_level", "date"])
    today = d.select("date", "unit_id", "ind_level", "ind_name",
                     F.col("weight_ind").alias("w"), F.lit(None).cast("double").alias("pw"),
                     F.col("prev_date").isNull().alias("first"))
    shifted = d.where(F.col("next_date").isNotNull()).select(
        F.col("next_date").alias("date"), "unit_id", "ind_level", "ind_name",
        F.lit(None).cast("double").alias("w"), F.col("weight_ind").alias("pw"), F.lit(False).alias("first"))
    g = today.unionByName(shifted).groupBy("date", "unit_id", "ind_level", "ind_name").agg(
        F.coalesce(F.sum("w"), F.lit(0.0)).alias("weight_ind"),
        F.coalesce(F.sum("pw"), F.lit(0.0)).alias("_pw"),
        F.max("first").alias("_first"))
    prev = F.when(~F.col("_first"), F.col("_pw"))
    return g.select("date", "unit_id", F.col("ind_level").cast("int"), "ind_name", "weight_ind",
                    prev.alias("prev_weight"), (F.col("weight_ind") - prev).alias("change"))


def unmapped_codes(member: DataFrame, codes: DataFrame) -> DataFrame:
    """Membership codes missing from the code table, with the number of stocks using each."""
    stacked = member.select("stk_code", F.explode(F.array(
        F.struct(F.lit(1).alias("ind_level"), F.col("ind1").alias("code")),
        F.struct(F.lit(2).alias("ind_level"), F.col("ind2").alias("code")))).alias("lv"))
    stacked = stacked.select("stk_code", "lv.ind_level", "lv.code").where(F.col("code").isNotNull())
    known = small(codes.select(F.col("ind_code").alias("code")).distinct())
    return (stacked.join(known, "code", "left_anti")
            .groupBy(F.col("ind_level").cast("int").alias("ind_level"), "code")
            .agg(F.countDistinct("stk_code").alias("n_stocks")))
