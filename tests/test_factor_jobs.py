"""Fund factor jobs against brute-force pandas versions on the test tables."""

import pytest

from fundscope.plans import factors

from . import brute_force_factors as ref
from .compare import assert_same

JOBS = [
    (factors.value_frame, ref.value_job),
    (factors.basic_frame, ref.basic_job),
    (factors.tech_frame, ref.tech_job),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,brute", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_factor_job_matches_brute_force(spark, data_root, folder, job, brute):
    base = f"{data_root}/{folder}"
    got = job(spark, base)
    expected = brute(base)[got.columns]
    assert_same(got, expected, ["date", "unit_id"], rtol=1e-6, atol=1e-9)
