"""Credit-card applicant cleaning rules, standardization and feature groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY = ["flawed_account", "overdue", "bad_debt", "forced_stop", "bounced_check", "refused_record"]
ECONOMIC = ["loan_balance", "personal_income", "personal_expense", "family_income", "card_spend"]
INCOME = ["occupation", "age", "housing"]
GROUPS = {"history": HISTORY, "economic": ECONOMIC, "income": INCOME}
FEATURES = HISTORY + ECONOMIC + INCOME
COLUMNS = ["row_id"] + FEATURES + ["frequency"]

# The three cleaning rules: a row is dropped when every listed column equals its code.
RULES = {
    "rule1": {"overdue": 1, "bad_debt": 1, "forced_stop": 1, "bounced_check": 1,
              "refused_record": 1, "flawed_account": 2},
    "rule2": {"bad_debt": 1, "forced_stop": 1, "bounced_check": 1, "refused_record": 2},
    "rule3": {"frequency": 5, "card_spend": 1},
}

# Column names of the GB18030 applicant file, mapped to ours.
SOURCE_NAMES = {
    "瑕疵户": "flawed_account", "逾期": "overdue", "呆账": "bad_debt", "强制停卡记录": "forced_stop",
    "退票": "bounced_check", "拒往记录": "refused_record", "借款余额": "loan_balance",
    "个人月收入": "personal_income", "个人月开销": "personal_expense", "家庭月收入": "family_income",
    "月刷卡额": "card_spend", "职业": "occupation", "年龄": "age", "住家": "housing", "频率": "frequency",
}


def matches(rule: dict[str, int]) -> Column:
    """True when every equality of the rule holds; a NULL in any tested column gives false."""
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in rule.items()])
    return F.coalesce(cond, F.lit(False))


def drop_matching(df: DataFrame, *rules: dict[str, int]) -> DataFrame:
    """Rows kept by every rule, columns unchanged (each rule judged on the raw row)."""
    cond = reduce(lambda a, b: a | b, [matches(r) for r in rules])
    return df.where(~cond)


def rule_report(df: DataFrame) -> DataFrame:
    """Rows in, dropped and kept for each rule and for all rules together, in one scan."""
    conds = {name: matches(r) for name, r in RULES.items()}
    conds["all"] = reduce(lambda a, b: a | b, list(conds.values()))
    g = df.agg(F.count(F.lit(1)).alias("rows_in"),
               *[F.count(F.when(c, 1)).alias(n) for n, c in conds.items()])
    stacked = g.select("rows_in", F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).alias("rows_dropped")) for n in conds])).alias("r"))
    return stacked.select("r.rule", "rows_in", "r.rows_dropped",
                          (F.col("rows_in") - F.col("r.rows_dropped")).alias("rows_kept"))


def moments(df: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of every feature over its non-null values.

    One global aggregate with partial sums per task; only the 2 x n scalars reach
    the driver, as a fitted scaler's parameters would.
    """
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"mu_{c}") for c in features],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"sd_{c}") for c in features]).first()
    return {c: (row[f"mu_{c}"], row[f"sd_{c}"]) for c in features}


def zscore(c: str, mu: float | None, sd: float | None) -> Column:
    """(x - mean) / population deviation; 0 when the deviation is 0, NULL for NULL x."""
    x = F.col(c).cast("double")
    if mu is None or sd is None:
        return F.lit(None).cast("double")
    if sd == 0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mu)) / F.lit(sd)


def standardize(df: DataFrame, features: list[str], prefix: str = "z_", keep=("row_id",),
                stats: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Standardize ``features``; statistics come from ``df`` unless given."""
    stats = stats or moments(df, features)
    return df.select(*keep, *[zscore(c, *stats[c]).alias(prefix + c) for c in features])


def complete_rows(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows with no NULL among ``features`` (the rows a segmentation clusters)."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in features]))


def feature_group(df: DataFrame, name: str, features: list[str]) -> DataFrame:
    """Standardized feature vector of one group over its complete rows."""
    z = standardize(complete_rows(df, features), features)
    return z.select(F.lit(name).alias("feature_group"), "row_id",
                    F.array(*[F.col("z_" + c) for c in features]).alias("features"))


def feature_groups(df: DataFrame) -> DataFrame:
    parts = [feature_group(df, n, cols) for n, cols in GROUPS.items()]
    return reduce(DataFrame.unionByName, parts)
