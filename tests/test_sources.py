"""Applicant file round trip (GB18030, Chinese headers) and scan pushdown."""

from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from fundscope.operators import credit as cr
from fundscope.plans import common
from fundscope.sources import text
from fundscope.sources.tables import load


def test_gb18030_applicant_file_round_trip(spark, sf, tmp_path):
    df = load(spark, sf, "cardholder_risk", cr.COLUMNS).orderBy("row_id")
    source = {v: k for k, v in cr.SOURCE_NAMES.items()}
    raw = df.toPandas().astype({c: "Int64" for c in cr.COLUMNS}).rename(columns=source)
    path = tmp_path / "credit_card.csv"
    raw.to_csv(path, index=False, encoding="gb18030")
    schema = StructType([StructField("row_id", LongType())] +
                        [StructField(source[c], IntegerType()) for c in cr.COLUMNS[1:]])
    back = text.read_applicants_csv(spark, str(path), schema)
    assert back.columns == cr.COLUMNS
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_date_range_reaches_the_scan(spark, sf):
    plan = common.current_holdings(spark, sf, "20230101", "20230131")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2023-01-01)" in plan
