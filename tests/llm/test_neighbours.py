import math

import numpy as np
from pyspark.sql import functions as F

from fundscope.llm import neighbours
from fundscope.llm.neighbours import nearest


def brute(rows, queries, count):
    ok = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v) and len(v) == 4}
    return {(q, k): i for q in ok if q in queries for k, i in enumerate(sorted(ok.keys() - {q}, key=lambda i: (-float(ok[i] @ ok[q]), i))[:count], 1)}


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(120)] + [(200 + i, [1.0, 0.0, 2.0, 0.0]) for i in range(40)]
    rows += [(300, None), (305, [0.0] * 4), (310, [math.nan, 1.0, 1.0, 1.0]), (315, [math.inf, 1.0, 1.0, 1.0]), (320, [None, 1.0, 1.0, 1.0]), (325, [1.0]), (None, [1.0] * 4)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    found = nearest(frame, F.col("vec_id") % 5 == 0, 6).collect()
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in found} == brute(rows, range(0, 400, 5), 6)
    assert nearest(frame.where("false"), F.lit(True), 6).count() == 0


def test_recall_on_clusters(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(20, 24))
    vectors = centre[rng.integers(0, 20, 4000)] + rng.normal(size=(4000, 24)) * 0.5
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest(frame, F.col("vec_id") % 50 == 0, 10, leaf=64).collect()
    hits = 0
    for q in range(0, 4000, 50):
        near = np.argsort(-(vectors @ vectors[q]))
        hits += len({int(i) for i in near[near != q][:10]} & {r["vec_id"] for r in found if r["query_id"] == q})
    assert hits >= 0.9 * 800


def test_rows_ranked_follow_the_table(spark, monkeypatch):
    """Vectors without any clusters, which need the most leaves: five times as many make about five times the rows."""
    made, candidates = [], neighbours.candidates
    monkeypatch.setattr(neighbours, "candidates", lambda *given: made.append(candidates(*given)) or made[-1])
    vectors = np.random.default_rng(3).normal(size=(10000, 16))
    for size in (2000, 10000):
        frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors[:size])], "vec_id long, embedding array<double>")
        found = nearest(frame, F.col("vec_id") % 20 == 0, 10, leaf=64).collect()
        score = vectors[:size:20] @ vectors[:size].T
        score[np.arange(size // 20), np.arange(0, size, 20)] = -np.inf
        near = {(20 * q, int(i)) for q, best in enumerate(np.argsort(-score, axis=1)[:, :10]) for i in best}
        assert len(near & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(near)
    assert made[1].count() < 7 * made[0].count()


def test_blocks_do_not_change_what_is_found(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(1500, 8))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    search = lambda: {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest(frame, F.col("vec_id") % 20 == 0, 5, leaf=32).collect()}
    whole = search()
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 5000)
    assert len(whole) == 375 and search() == whole
