"""K-means segmentation of applicants on standardized code features.

The features are small integer codes, so the rows collapse to a bounded set of
distinct points. K-means is fit on those points weighted by their counts, which
gives the same centres and cost as a fit on every row, at a size set by the code
space instead of the number of applicants. Seeding is greedy k-means++ (weighted
draws done as one aggregate each) and every Lloyd step is one aggregation by
nearest centre, so only the k centres ever reach the driver. All seeded starts
share the same jobs (their centres travel as one constant) and the lowest cost
wins; clusters are then numbered by the lexicographic order of their centres,
and labels are joined back to the rows.

Where the distinct points are few enough to be sent to every task, each start runs
as a whole in a task of its own instead, which takes one job for all of them.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import small
from .credit import complete_rows, moments, zscore

K = 5
SEED = 123
N_STARTS = 30
MAX_ITER = 300
# Distinct points that may be sent to every task.
MAX_SENT_POINTS = 200_000

# Fixed history-risk centres in standardized units, one per cluster index 0..4.
FIXED_HISTORY_CENTRES = [
    (0, 0, 0, 0, 0, 0),
    (1, 1, 1, 1, 1, 1),
    (-1, -1, -1, -1, -1, -1),
    (1, -1, 1, -1, 1, -1),
    (-1, 1, -1, 1, -1, 1),
]


@dataclass
class Segmentation:
    features: list[str]
    stats: dict[str, tuple[float, float]]
    centres: list[list[float]]      # numbered 0..k-1 in lexicographic order
    points: DataFrame               # distinct codes -> cluster
    cost: float


MODEL = "features array<string>, means array<double>, deviations array<double>, centres array<array<double>>"


@dataclass
class StoredModel:
    """What scoring needs of a segmentation."""

    features: list[str]
    stats: dict[str, tuple[float, float]]
    centres: list[list[float]]


def save_model(spark: SparkSession, seg: Segmentation, path: str) -> None:
    """Append the model to its folder as one file, so it is there whole or not at all."""
    means, deviations = zip(*(seg.stats[c] for c in seg.features))
    spark.createDataFrame([(seg.features, means, deviations, seg.centres)], MODEL).coalesce(1).write.mode("append").parquet(path)


def load_model(spark: SparkSession, path: str) -> StoredModel | None:
    """The stored model, or None before one was saved."""
    try:
        row = spark.read.schema(MODEL).parquet(path).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row and StoredModel(row["features"], dict(zip(row["features"], zip(row["means"], row["deviations"]))), row["centres"])


def _point(n: int) -> Column:
    return F.array(*[F.col(f"_z{i}") for i in range(n)])


def _constant(value, type_ddl: str) -> Column:
    """A nested list as one constant column value, parsed from text: the plan stays small
    and identical from one iteration to the next, whatever the values."""
    return F.from_json(F.lit(json.dumps(value)), type_ddl)


def _sq_dists(n: int, centre_sets) -> Column:
    """Squared distances from the row's point to every centre of every start (starts x centres)."""
    pt = _point(n)
    sets = _constant(centre_sets, "array<array<array<double>>>")
    return F.transform(sets, lambda cs: F.transform(cs, lambda c: F.aggregate(
        F.zip_with(c, pt, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)))


def _nearest_all(n: int, centre_sets) -> Column:
    """Per start: (squared distance, index) of the nearest centre, lowest index on ties."""
    return F.transform(_sq_dists(n, centre_sets), lambda d: F.struct(
        F.array_min(d).alias("d"), (F.array_position(d, F.array_min(d)) - 1).cast("int").alias("i")))


def _uniform(features, j: Column, seed: int) -> Column:
    """A uniform number in (0, 1) from the point's codes, the draw index and the seed:
    reproducible whatever the partitioning."""
    h = F.pmod(F.xxhash64(*[F.col(f) for f in features], j, F.lit(seed)), F.lit(1 << 53))
    return (h.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def _draw(points: DataFrame, features, n: int, m: int, weight_of, seed: int) -> list[list[float] | None]:
    """``m`` weighted draws of one point each, in a single aggregation.

    Draw j gives each row the key ln(u) / weight_of(j); the row with the largest key is
    a draw proportional to the weight, so no ordering or cumulative sum is needed.
    """
    keys = F.transform(F.sequence(F.lit(0), F.lit(m - 1)), lambda j: F.when(
        weight_of(j) > 0, F.ln(_uniform(features, j, seed)) / weight_of(j)))
    rows = (points.select(_point(n).alias("_pt"), F.posexplode(keys).alias("_j", "_k"))
            .groupBy("_j").agg(F.max_by("_pt", "_k").alias("c")).collect())
    got = {r["_j"]: r["c"] for r in rows}
    return [None if got.get(j) is None else list(map(float, got[j])) for j in range(m)]


def _seed(points: DataFrame, features, n: int, k: int, starts: int, seed: int, trials: int):
    """Greedy k-means++ seeding for all starts at once: each new centre of a start is the
    best of ``trials`` draws weighted by squared distance to that start's centres."""
    w = F.col("w")
    sets = [[c] for c in _draw(points, features, n, starts, lambda j: w, seed)]
    step = 0
    while len(sets[0]) < k:
        step += 1
        nearest = _nearest_all(n, sets)
        # materialized once: the draws and potentials below read it many times
        cur = points.select("*", nearest.alias("_near")).persist()
        cands = _draw(cur, features, n, starts * trials,
                      lambda j: w * F.element_at(F.col("_near"), F.floor(j / trials).cast("int") + 1)["d"],
                      seed + 7919 * step)
        grid = [[c if c is not None else sets[s][0] for c in cands[s * trials:(s + 1) * trials]] for s in range(starts)]
        # potential of every candidate: each row yields starts x trials terms once, summed by position
        cd = _sq_dists(n, grid)
        terms = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(starts - 1)), lambda s: F.transform(
            cd[s], lambda x: F.col("w") * F.least(F.col("_near")[s]["d"], x))))
        sums = (cur.select(F.posexplode(terms).alias("_p", "_v")).groupBy("_p").agg(F.sum("_v").alias("v"))
                .collect())
        pot = {r["_p"]: r["v"] for r in sums}
        cur.unpersist()
        for s in range(starts):
            best = min(range(trials), key=lambda t: (pot[s * trials + t], t))
            sets[s].append(grid[s][best])
    return sets


def _moved(new, old, tol: float = 1e-12) -> bool:
    """Whether any centre moved by more than ``tol`` in any coordinate (sums over several
    partitions may differ in the last bits from one pass to the next)."""
    return any(abs(a - b) > tol * max(1.0, abs(b)) for cn, co in zip(new, old) for a, b in zip(cn, co))


def _lloyd(points: DataFrame, n: int, sets, max_iter: int):
    """Lloyd iterations for all starts at once: assign every point to its start's nearest
    centre and move each centre to its members' weighted mean, one aggregation per step.
    Only starts whose centres still move are recomputed; an emptied centre stays put."""
    sets = [[list(c) for c in cs] for cs in sets]
    active = list(range(len(sets)))
    for _ in range(max_iter):
        if not active:
            break
        labels = points.select("w", *[f"_z{i}" for i in range(n)],
                               F.posexplode(_nearest_all(n, [sets[a] for a in active])).alias("_s", "_n"))
        rows = (labels.groupBy("_s", F.col("_n.i").alias("_c"))
                .agg(F.sum("w").alias("_w"), *[F.sum(F.col("w") * F.col(f"_z{i}")).alias(f"_m{i}") for i in range(n)])
                .collect())
        new = {a: [list(c) for c in sets[a]] for a in active}
        for r in rows:
            new[active[r["_s"]]][r["_c"]] = [r[f"_m{i}"] / r["_w"] for i in range(n)]
        moved = [a for a in active if _moved(new[a], sets[a])]
        for a in active:
            sets[a] = new[a]
        active = moved
    costs = (points.select("w", F.posexplode(_nearest_all(n, sets)).alias("_s", "_n"))
             .groupBy("_s").agg(F.sum(F.col("w") * F.col("_n.d")).alias("cost")).collect())
    return sets, {r["_s"]: float(r["cost"]) for r in costs}


def _square_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1), 0)


def best_of_start(x: np.ndarray, w: np.ndarray, k: int, rng: np.random.Generator, max_iter: int) -> tuple[float, np.ndarray]:
    """Cost and centres of k-means on weighted points from one greedy k-means++ seeding."""
    centres = x[rng.choice(len(x), 1, p=w / w.sum())]
    near = _square_distances(x, centres)[:, 0]
    while len(centres) < k:
        mass = w * near
        drawn = x[rng.choice(len(x), 2 + int(math.log(k)), p=mass / mass.sum())] if mass.sum() > 0 else centres[:1]
        options = np.minimum(near[:, None], _square_distances(x, drawn))
        best = int(np.argmin(w @ options))
        centres, near = np.vstack([centres, drawn[best]]), options[:, best]
    for _ in range(max_iter):
        own = _square_distances(x, centres).argmin(axis=1)
        mass = np.bincount(own, w, k)
        sums = np.stack([np.bincount(own, w * column, k) for column in x.T], axis=1)
        moved = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1e-300)[:, None], centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return float(w @ _square_distances(x, centres).min(axis=1)), centres


def _starts_in_tasks(points: DataFrame, features: list[str], k: int, starts: int, seed: int, max_iter: int) -> list[tuple[float, int, list]]:
    """(cost, start, centres) of every start; the points must be few."""
    rows = np.array(sorted(tuple(r) for r in points.select(*[f"_z{i}" for i in range(len(features))], "w").collect()), float)
    if not len(rows):
        raise ValueError("there are no complete rows to segment")
    sent = points.sparkSession.sparkContext.broadcast(rows)

    def run(batches):
        x, w = sent.value[:, :-1], sent.value[:, -1]
        for batch in batches:
            ids = batch.column("id").to_pylist()
            found = [best_of_start(x, w, k, np.random.default_rng([seed, i]), max_iter) for i in ids]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.float64()), pa.array(ids, pa.int64()),
                                              pa.array([f[1].tolist() for f in found], pa.list_(pa.list_(pa.float64())))], ["cost", "id", "centres"])

    tasks = points.sparkSession.range(0, starts, 1, starts)
    return [(r["cost"], r["id"], r["centres"]) for r in tasks.mapInArrow(run, "cost double, id long, centres array<array<double>>").collect()]


def fit(df: DataFrame, features: list[str], k: int = K, seed: int = SEED, n_starts: int = N_STARTS,
        max_iter: int = MAX_ITER, solver: str = "auto") -> Segmentation:
    """Fit k-means on the complete rows of ``df`` over standardized ``features``.

    ``solver='tasks'`` runs each start in a task of its own, over at most MAX_SENT_POINTS
    distinct points; ``'auto'`` does so where they are few enough, and else takes 'lloyd'.
    ``solver='lloyd'`` seeds with greedy k-means++ and runs Lloyd iterations as Spark
    aggregations; ``solver='mllib'`` uses MLlib's k-means|| instead. Either way the
    best of ``n_starts`` seeded starts (lowest within-cluster squared distance) wins.
    """
    rows = complete_rows(df, features)
    stats = moments(rows, features)
    z = [zscore(c, *stats[c]).alias(f"_z{i}") for i, c in enumerate(features)]
    # distinct points, bounded by the code space rather than the number of applicants
    points = (rows.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("w"))
              .select(*features, "w", *z).persist())
    if solver == "auto":
        solver = "tasks" if points.limit(MAX_SENT_POINTS + 1).count() <= MAX_SENT_POINTS else "lloyd"
    if solver == "tasks":
        results = _starts_in_tasks(points, features, k, n_starts, seed, max_iter)
    elif solver == "lloyd":
        n = len(features)
        sets, costs = _lloyd(points, n, _seed(points, features, n, k, n_starts, seed, 2 + int(math.log(k))), max_iter)
        results = [(costs[i], i, sets[i]) for i in range(n_starts)]
    elif solver == "mllib":
        vec = points.withColumn("features", array_to_vector(F.array(*[f"_z{i}" for i in range(len(features))])))

        def one(s):
            km = KMeans(k=k, seed=s, maxIter=max_iter, tol=0.0, weightCol="w", featuresCol="features")
            model = km.fit(vec)
            return model.summary.trainingCost, s, [list(map(float, c)) for c in model.clusterCenters()]

        with ThreadPoolExecutor(max_workers=n_starts) as pool:
            results = list(pool.map(one, [seed + i for i in range(n_starts)]))
    else:
        raise ValueError(f"unknown solver {solver!r}")
    cost, _, raw = min(results, key=lambda r: (r[0], r[1]))
    order = sorted(range(len(raw)), key=lambda i: [round(v, 9) for v in raw[i]])
    centres = [raw[i] for i in order]
    labelled = points.select(*features, _nearest_all(len(features), [centres])[0]["i"].alias("cluster")).persist()
    labelled.count()
    points.unpersist()
    return Segmentation(features, stats, centres, labelled, cost)


def assign(df: DataFrame, seg: Segmentation) -> DataFrame:
    """Cluster label of every complete row (lookup of its codes among the fitted points)."""
    rows = complete_rows(df, seg.features)
    return rows.join(small(seg.points), seg.features).select("row_id", "cluster", *seg.features)


def member_centres(labelled: DataFrame, seg: Segmentation, group: str) -> DataFrame:
    """Centre coordinates as means of the members' standardized features."""
    z = labelled.select("cluster", *[zscore(c, *seg.stats[c]).alias(c) for c in seg.features])
    means = z.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in seg.features])
    stacked = means.select("cluster", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("center")) for c in seg.features])).alias("f"))
    return stacked.select(F.lit(group).alias("feature_group"), F.col("cluster").cast("int"),
                          "f.feature", "f.center")


def nearest_fixed(df: DataFrame, features: list[str], stats, centres=FIXED_HISTORY_CENTRES) -> DataFrame:
    """Nearest of fixed centres (lowest index on ties) and its Euclidean distance."""
    z = {c: zscore(c, *stats[c]) for c in features}
    scored = df.select("row_id", *[z[c].alias(c) for c in features])
    cands = []
    for i, centre in enumerate(centres):
        d2 = sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(features, centre)), F.lit(0.0))
        cands.append(F.struct(F.sqrt(d2).alias("d"), F.lit(i).alias("i")))
    best = F.array_min(F.array(*cands))
    return scored.select("row_id", best["i"].cast("int").alias("cluster"), best["d"].alias("distance"))
