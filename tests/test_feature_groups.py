"""Feature vectors of the three groups against a pandas computation."""

import numpy as np
import pandas as pd
import pytest

from fundscope.operators import credit as cr
from fundscope.plans import credit as pc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_groups(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = pc.credit_feature_groups(spark, base).toPandas()
    raw = pd.read_parquet(f"{base}/cardholder_risk.parquet")
    for group, feats in cr.GROUPS.items():
        kept = raw.dropna(subset=feats)
        z = pd.DataFrame({"row_id": kept.row_id})
        for c in feats:
            x = kept[c].astype(float)
            sd = x.std(ddof=0)
            z[c] = 0.0 if sd == 0 else (x - x.mean()) / sd
        g = got[got.feature_group == group].set_index("row_id").sort_index()
        z = z.set_index("row_id").sort_index()
        assert list(g.index) == list(z.index)
        assert np.allclose(np.vstack(g.features.to_numpy()), z[feats].to_numpy(), rtol=1e-9, atol=1e-12)
