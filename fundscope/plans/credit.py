"""Credit-card applicant jobs: cleaning copies, standardization and k-means segments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import credit as cr
from ..operators import segmentation as seg
from ..session import new_work_dir, small
from ..sources import text
from ..sources.keyed_table import KeyedTable
from ..sources.tables import load


def applicants(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "cardholder_risk", cr.COLUMNS)


def clean_copy(spark: SparkSession, df: DataFrame, name: str, *rules, out_dir: str | None = None) -> DataFrame:
    """Drop rows matching any rule, write the copy as delimited text with a header, row id
    first, and return the written copy."""
    kept = cr.drop_matching(df, *rules).select(*cr.COLUMNS)
    path = f"{out_dir or new_work_dir(spark, 'credit')}/{name}"
    text.write_delimited(kept, path)
    return text.read_delimited(spark, path, kept.schema)


def credit_clean_rule1(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_copy(spark, applicants(spark, sf_dir), "credit1", cr.RULES["rule1"])


def credit_clean_rule2(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_copy(spark, applicants(spark, sf_dir), "credit2", cr.RULES["rule2"])


def credit_clean_rule3(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_copy(spark, applicants(spark, sf_dir), "credit3", cr.RULES["rule3"])


def credit_clean_chained(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cr.drop_matching(applicants(spark, sf_dir), *cr.RULES.values()).select(*cr.COLUMNS)


def credit_rule_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cr.rule_report(applicants(spark, sf_dir))


def credit_standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cr.standardize(applicants(spark, sf_dir), cr.FEATURES)


def credit_feature_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cr.feature_groups(applicants(spark, sf_dir))


def segment(spark: SparkSession, base: str, group: str):
    df = applicants(spark, base)
    model = seg.fit(df, cr.GROUPS[group])
    return df, model


def _labels(spark, sf_dir, group):
    df, model = segment(spark, sf_dir, group)
    return seg.assign(df, model).select("row_id", "cluster")


def credit_segment_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _labels(spark, sf_dir, "history")


def credit_segment_economic(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _labels(spark, sf_dir, "economic")


def credit_segment_income(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _labels(spark, sf_dir, "income")


def _all_groups(spark, sf_dir):
    df = applicants(spark, sf_dir)
    for group, features in cr.GROUPS.items():
        model = seg.fit(df, features)
        yield group, seg.assign(df, model), model


def credit_segment_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    parts = [seg.member_centres(labelled, model, group) for group, labelled, model in _all_groups(spark, sf_dir)]
    return reduce(DataFrame.unionByName, parts)


def credit_segment_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    parts = [labelled.groupBy(F.lit(group).alias("feature_group"), "cluster").agg(F.count(F.lit(1)).alias("n"))
             for group, labelled, _ in _all_groups(spark, sf_dir)]
    return reduce(DataFrame.unionByName, parts).orderBy("feature_group", F.desc("n"), "cluster")


def credit_segment_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    df, model = segment(spark, sf_dir, "history")
    labelled = seg.assign(df, model)
    return labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                           *[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in cr.HISTORY])


def segment_file(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Segment the applicants of a delivered file three ways, after the bad records are dropped.

    Returns each cleaned applicant's cluster in every group, NULL where one of the group's features is missing.
    The typed file, the cleaned copy, and the models' centres and sizes are saved in ``store``.
    """
    cleaned = clean_copy(spark, text.store_applicants(spark, path, f"{store}/applicants"), "cleaned", *cr.RULES.values(), out_dir=store)
    centres, sizes, labelled = [], [], cleaned
    for group, features in cr.GROUPS.items():
        model = seg.fit(cleaned, features)
        own = seg.assign(cleaned, model)
        centres.append(seg.member_centres(own, model, group))
        sizes.append(own.groupBy(F.lit(group).alias("feature_group"), "cluster").agg(F.count(F.lit(1)).alias("n")))
        labelled = labelled.join(small(model.points.withColumnRenamed("cluster", f"{group}_cluster")), features, "left")
    for name, parts, key in (("segment_centres", centres, ["feature_group", "cluster", "feature"]), ("segment_sizes", sizes, ["feature_group", "cluster"])):
        KeyedTable(spark, f"{store}/{name}", key=key, partitions={}).upsert(reduce(DataFrame.unionByName, parts), ["feature_group"])
    return labelled.select("row_id", *[f"{group}_cluster" for group in cr.GROUPS])


def history_stats(df: DataFrame):
    return cr.moments(cr.complete_rows(df, cr.HISTORY), cr.HISTORY)


def credit_segment_assign_fixed(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = applicants(spark, sf_dir)
    rows = cr.complete_rows(df, cr.HISTORY)
    return seg.nearest_fixed(rows, cr.HISTORY, history_stats(df))


# -- equivalent SQL (DuckDB, over the input tables as views) --------------------------------

_COLS = ", ".join(cr.COLUMNS)
RULE1_SQL = ("(overdue = 1 AND bad_debt = 1 AND forced_stop = 1 AND bounced_check = 1 AND refused_record = 1 "
             "AND flawed_account = 2)")
RULE2_SQL = "(bad_debt = 1 AND forced_stop = 1 AND bounced_check = 1 AND refused_record = 2)"
RULE3_SQL = "(frequency = 5 AND card_spend = 1)"

CREDIT_CLEAN_RULE1_SQL = f"SELECT {_COLS} FROM cardholder_risk WHERE NOT COALESCE({RULE1_SQL}, FALSE)"
CREDIT_CLEAN_RULE2_SQL = f"SELECT {_COLS} FROM cardholder_risk WHERE NOT COALESCE({RULE2_SQL}, FALSE)"
CREDIT_CLEAN_RULE3_SQL = f"SELECT {_COLS} FROM cardholder_risk WHERE NOT COALESCE({RULE3_SQL}, FALSE)"
CREDIT_CLEAN_CHAINED_SQL = (f"SELECT {_COLS} FROM cardholder_risk WHERE NOT COALESCE({RULE1_SQL}, FALSE) "
                            f"AND NOT COALESCE({RULE2_SQL}, FALSE) AND NOT COALESCE({RULE3_SQL}, FALSE)")
CREDIT_RULE_REPORT_SQL = f"""
WITH f AS (SELECT COALESCE({RULE1_SQL}, FALSE) AS r1, COALESCE({RULE2_SQL}, FALSE) AS r2,
                  COALESCE({RULE3_SQL}, FALSE) AS r3 FROM cardholder_risk),
c AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE r1) AS d1, COUNT(*) FILTER (WHERE r2) AS d2,
             COUNT(*) FILTER (WHERE r3) AS d3, COUNT(*) FILTER (WHERE r1 OR r2 OR r3) AS da FROM f)
SELECT 'rule1' AS rule, n AS rows_in, d1 AS rows_dropped, n - d1 AS rows_kept FROM c
UNION ALL SELECT 'rule2', n, d2, n - d2 FROM c
UNION ALL SELECT 'rule3', n, d3, n - d3 FROM c
UNION ALL SELECT 'all', n, da, n - da FROM c
"""
CREDIT_STANDARDIZE_SQL = "SELECT row_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS z_{c}" for c in cr.FEATURES
) + " FROM cardholder_risk"

_H = cr.HISTORY
_Z = ", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in _H)
_D = ", ".join("sqrt(" + " + ".join(f"pow({c} - ({v}), 2)" for c, v in zip(_H, ctr)) + f") AS d{i}"
               for i, ctr in enumerate(seg.FIXED_HISTORY_CENTRES))
CREDIT_SEGMENT_ASSIGN_FIXED_SQL = f"""
WITH k AS (SELECT * FROM cardholder_risk WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _H)}),
z AS (SELECT row_id, {_Z} FROM k),
d AS (SELECT row_id, {_D} FROM z),
m AS (SELECT *, least(d0, d1, d2, d3, d4) AS dm FROM d)
SELECT row_id, CAST(CASE WHEN d0 = dm THEN 0 WHEN d1 = dm THEN 1 WHEN d2 = dm THEN 2 WHEN d3 = dm THEN 3 ELSE 4 END
                    AS INTEGER) AS cluster, dm AS distance FROM m
"""
