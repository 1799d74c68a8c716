"""K-means segments: fixed point, numbering, sizes, and recovery of separated groups."""

import numpy as np
import pytest

from fundscope.operators import credit as cr
from fundscope.operators import segmentation as seg
from fundscope.plans import credit as pc


def labelled_points(spark, sf, group):
    df = pc.applicants(spark, sf)
    model = seg.fit(df, cr.GROUPS[group])
    lab = seg.assign(df, model).toPandas()
    feats = cr.GROUPS[group]
    z = np.column_stack([(lab[c] - model.stats[c][0]) / model.stats[c][1] if model.stats[c][1] else 0 * lab[c]
                         for c in feats])
    return df, model, lab, z


@pytest.mark.parametrize("group", ["history", "economic", "income"])
def test_labels_are_a_kmeans_fixed_point(spark, sf, group):
    df, model, lab, z = labelled_points(spark, sf, group)
    k = lab.cluster.to_numpy()
    centres = np.array([z[k == c].mean(axis=0) for c in sorted(set(k))])
    ids = sorted(set(k))
    d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(k)), [ids.index(c) for c in k]]
    assert (own <= d.min(axis=1) + 1e-9).all()
    rounded = [[round(v, 9) for v in c] for c in centres]
    assert rounded == sorted(rounded)
    assert len(lab) == cr.complete_rows(df, cr.GROUPS[group]).count()
    assert set(k) <= set(range(5))


def test_sizes_sum_to_complete_rows(spark, sf):
    sizes = pc.credit_segment_sizes(spark, sf).toPandas()
    df = pc.applicants(spark, sf)
    for group, feats in cr.GROUPS.items():
        assert sizes[sizes.feature_group == group].n.sum() == cr.complete_rows(df, feats).count()


def test_separated_groups_are_recovered(spark):
    rng = np.random.default_rng(7)
    rows, truth = [], {}
    centres = [(1, 1), (1, 9), (9, 1), (9, 9), (5, 5)]
    rid = 0
    for g, (a, b) in enumerate(centres):
        for _ in range(40):
            rows.append((rid, int(a + rng.integers(0, 2)), int(b + rng.integers(0, 2))))
            truth[rid] = g
            rid += 1
    df = spark.createDataFrame(rows, "row_id bigint, x int, y int")
    model = seg.fit(df, ["x", "y"])
    lab = {r.row_id: r.cluster for r in seg.assign(df, model).collect()}
    mapping = {}
    for r, g in truth.items():
        mapping.setdefault(g, set()).add(lab[r])
    assert all(len(v) == 1 for v in mapping.values()) and len({next(iter(v)) for v in mapping.values()}) == 5


def test_fixed_centres_lowest_index_on_ties(spark):
    stats = {c: (0.0, 1.0) for c in cr.HISTORY}
    df = spark.createDataFrame([(1, 0, 0, 0, 0, 0, 0), (2, 1, 1, 1, 1, 1, 1), (3, 1, 0, 1, 0, 1, 0)],
                               "row_id bigint, " + ", ".join(f"{c} int" for c in cr.HISTORY))
    got = {r.row_id: (r.cluster, round(r.distance, 6)) for r in seg.nearest_fixed(df, cr.HISTORY, stats).collect()}
    assert got[1] == (0, 0.0) and got[2] == (1, 0.0)
    # (1,0,1,0,1,0) is at distance sqrt(3) from c0, c1 and c3: the lowest index wins
    assert got[3] == (0, round(3 ** 0.5, 6))


def kmeans_pp_cost(x, w, k, seed, iters=300):
    """Weighted Lloyd iterations from a k-means++ start (brute force over the distinct points)."""
    rng = np.random.default_rng(seed)
    centres = [x[rng.choice(len(x), p=w / w.sum())]]
    for _ in range(1, k):
        d = np.min(((x[:, None, :] - np.array(centres)[None]) ** 2).sum(2), axis=1) * w
        centres.append(x[rng.choice(len(x), p=d / d.sum())] if d.sum() > 0 else x[rng.integers(len(x))])
    c = np.array(centres)
    for _ in range(iters):
        lab = ((x[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
        new = np.array([np.average(x[lab == j], axis=0, weights=w[lab == j]) if (lab == j).any() else c[j]
                        for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return float((((x[:, None, :] - c[None]) ** 2).sum(2).min(1) * w).sum())


@pytest.mark.parametrize("group", ["history", "economic", "income"])
def test_cost_within_one_percent_of_best_kmeans_pp(spark, sf, group):
    df = pc.applicants(spark, sf)
    model = seg.fit(df, cr.GROUPS[group])
    pts = cr.complete_rows(df, cr.GROUPS[group]).groupBy(*cr.GROUPS[group]).count().toPandas()
    feats = cr.GROUPS[group]
    x = np.column_stack([(pts[c] - model.stats[c][0]) / model.stats[c][1] if model.stats[c][1] else 0.0 * pts[c]
                         for c in feats]).astype(float)
    w = pts["count"].to_numpy(float)
    best = min(kmeans_pp_cost(x, w, 5, 123 + s) for s in range(10))
    assert model.cost <= best * 1.01
