"""Streaming upserts over a feed built in the test, with a stop and restart."""

import datetime as dt


from fundscope.plans import holdings as ph
from fundscope.streaming import positions as sp

SCHEMA = "unit_id bigint, date date, stk_code string, amount double, mv double, weight double, update_time timestamp_ntz"
D1, D2 = dt.date(2023, 1, 3), dt.date(2023, 1, 4)


def ts(day, hour):
    return dt.datetime(2023, 1, day, hour)


# Deliveries in arrival order, made up for the test: a correction, an exact repeat,
# a late row for an earlier date, and a null weight.
BATCHES = [
    [(1, D1, "A", 10.0, 100.0, 0.5, ts(3, 18)), (1, D1, "B", 5.0, 50.0, 0.25, ts(3, 18))],
    [(1, D1, "A", 12.0, 120.0, 0.6, ts(4, 9)), (1, D1, "A", 12.0, 120.0, 0.6, ts(4, 9))],
    [(2, D2, "A", 1.0, 10.0, None, ts(5, 18)), (1, D1, "C", 1.0, 1.0, 0.1, ts(20, 8))],
]


def test_positions_stream_restart_matches_batch(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "positions"), str(tmp_path / "ckpt")
    schema = spark.createDataFrame([], SCHEMA).schema
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/b={i}")
        if i != 1:  # two files land before the second start: stop, then restart later
            sp.positions_upsert_stream(spark, f"{landing}/*", table, ckpt, schema).awaitTermination()
    got = sorted(map(tuple, ph.positions_table(spark, table).read_columns(ph.COLUMNS).collect()))
    assert got == [(1, D1, "A", 12.0, 120.0, 0.6, ts(4, 9)), (1, D1, "B", 5.0, 50.0, 0.25, ts(3, 18)),
                   (1, D1, "C", 1.0, 1.0, 0.1, ts(20, 8)), (2, D2, "A", 1.0, 10.0, None, ts(5, 18))]
    # replaying every file into the same table changes nothing
    again = str(tmp_path / "ckpt2")
    sp.positions_upsert_stream(spark, f"{landing}/*", table, again, schema, None).awaitTermination()
    assert sorted(map(tuple, ph.positions_table(spark, table).read_columns(ph.COLUMNS).collect())) == got
