"""What a keyed table shows after writes that empty it, fail or repeat a key."""

import datetime as dt

import pytest

from fundscope.plans import holdings
from fundscope.session import shared_dir
from fundscope.sources.keyed_table import KeyedTable

JAN, MAR = dt.date(2024, 1, 2), dt.date(2024, 3, 4)
SCHEMA = "date date, unit_id int, v int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "t"), key=["date", "unit_id"])


def rows(table):
    return sorted(map(tuple, table.read_columns(["date", "unit_id", "v"]).collect()))


def test_emptied_part_is_gone(spark, table):
    table.upsert(spark.createDataFrame([(JAN, 1, 1), (MAR, 1, 1)], SCHEMA))
    none = spark.createDataFrame([], SCHEMA)
    table.upsert(none, replace_groups=spark.createDataFrame([(JAN, 1)], "date date, unit_id int"))
    assert rows(table) == [(MAR, 1, 1)]
    table.replace_range(none, MAR, MAR)
    assert rows(table) == []


def test_empty_result_reads_back(spark, table):
    table.upsert(spark.createDataFrame([], SCHEMA))
    assert table.exists() and rows(table) == []
    table.upsert(spark.createDataFrame([(None, 1, 5)], SCHEMA))
    assert table.read().count() == 1


def test_stop_before_publishing_loses_nothing(spark, table, monkeypatch):
    table.upsert(spark.createDataFrame([(JAN, 1, 1), (JAN, 2, 1)], SCHEMA))
    with monkeypatch.context() as m:
        m.setattr(KeyedTable, "_publish", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.upsert(spark.createDataFrame([(JAN, 1, 9)], SCHEMA))
    again = KeyedTable(spark, table.path, key=table.key)
    assert rows(again) == [(JAN, 1, 1), (JAN, 2, 1)]
    again.upsert(spark.createDataFrame([(JAN, 1, 9)], SCHEMA))
    assert rows(again) == [(JAN, 1, 9), (JAN, 2, 1)]


def test_repeated_key_is_an_error(spark, table):
    with pytest.raises(ValueError, match="repeat the key"):
        table.upsert(spark.createDataFrame([(JAN, 1, 1), (JAN, 1, 2)], SCHEMA))
    assert not table.exists()


def test_wide_export_takes_any_number_of_stocks(spark, tmp_path):
    stamp = dt.datetime(2024, 1, 3)
    held = [(1, JAN, f"S{k:05d}", 1.0, 1.0, k / 7, stamp) for k in range(10_500)] + [(2, JAN, "S00001", 1.0, 1.0, None, stamp)]
    schema = "unit_id long, date date, stk_code string, amount double, mv double, weight double, update_time timestamp_ntz"
    spark.createDataFrame(held, schema).write.parquet(str(tmp_path / "unit_holdings.parquet"))
    found = holdings.holdings_wide_export(spark, str(tmp_path)).collect()
    assert len(found) == 1 and found[0]["weights"] == {k: w for _, _, k, _, _, w, _ in held[:-1]}


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Session)
