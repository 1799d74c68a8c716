"""Segmentation that begins with the delivered applicant file, and its stored model."""

import numpy as np
import pytest

from fundscope.operators import credit as cr
from fundscope.operators import segmentation as seg
from fundscope.plans import credit
from fundscope.sources.keyed_table import KeyedTable
from fundscope.streaming.scoring import stored_model

from .test_segmentation import kmeans_pp_cost


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def segmented(request, spark, data_root, tmp_path_factory):
    """Cleaned applicants with their clusters, and the folder of saved tables."""
    folder = tmp_path_factory.mktemp("applicants")
    table = credit.applicants(spark, f"{data_root}/{request.param}")
    own = {c: name for name, c in cr.SOURCE_NAMES.items()}
    table.toPandas().astype({c: "Int64" for c in cr.COLUMNS}).rename(columns=own).to_csv(folder / "file.csv", index=False, encoding="gb18030")
    before = spark.conf.get("spark.sql.legacy.javaCharsets")
    spark.conf.set("spark.sql.legacy.javaCharsets", "false")
    found = credit.segment_file(spark, str(folder / "file.csv"), str(folder / "store")).toPandas()
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"
    spark.conf.set("spark.sql.legacy.javaCharsets", before)
    clean = cr.drop_matching(table, *cr.RULES.values()).toPandas()
    assert len(found) == len(clean)
    return clean.merge(found, on="row_id"), str(folder / "store")


@pytest.mark.parametrize("group", list(cr.GROUPS))
def test_clusters_of_cleaned_applicants(spark, segmented, group):
    rows, store = segmented
    features, name = cr.GROUPS[group], f"{group}_cluster"
    whole = rows[features].notna().all(axis=1)
    assert (rows[name].notna() == whole).all()
    x, label = rows.loc[whole, features].to_numpy(float), rows.loc[whole, name].to_numpy(int)
    z = (x - x.mean(0)) / np.where(x.std(0) == 0, 1, x.std(0))
    centres = np.stack([z[label == k].mean(0) for k in range(5)])
    distance = ((z[:, None] - centres) ** 2).sum(2)
    assert (distance[np.arange(len(z)), label] <= distance.min(1) + 1e-9).all()
    assert centres.round(9).tolist() == sorted(centres.round(9).tolist())
    points, n = np.unique(z, axis=0, return_counts=True)
    assert distance.min(1).sum() <= 1.01 * min(kmeans_pp_cost(points, n.astype(float), 5, 123 + s) for s in range(10))
    sizes = KeyedTable(spark, f"{store}/segment_sizes", ["feature_group", "cluster"], {}).read().where(f"feature_group = '{group}'").collect()
    assert {r["cluster"]: r["n"] for r in sizes} == dict(zip(*np.unique(label, return_counts=True)))
    saved = KeyedTable(spark, f"{store}/segment_centres", ["feature_group", "cluster", "feature"], {}).read().where(f"feature_group = '{group}'").collect()
    assert np.allclose(sorted(r["center"] for r in saved), sorted(centres.ravel()))


def test_both_ways_of_fitting_agree(spark, sf):
    rows = credit.applicants(spark, sf)
    one, other = (seg.fit(rows, cr.ECONOMIC, solver=s, n_starts=10) for s in ("tasks", "lloyd"))
    assert one.cost == pytest.approx(other.cost, rel=0.01)


def test_stored_model_is_not_fitted_again(spark, sf, tmp_path):
    rows = credit.applicants(spark, sf)
    first = stored_model(spark, str(tmp_path / "model"), rows)
    assert stored_model(spark, str(tmp_path / "model"), rows.where("false")) == first and len(first.centres) == 5
