"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year"):
            out[c] = pd.to_datetime(s)
        elif str(s.dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rtol: float = 1e-9, atol: float = 1e-12):
    got = _norm(spark_df.toPandas())
    exp = _norm(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"rows: got {len(got)}, expected {len(exp)}"
    got = got.sort_values(key, kind="mergesort").reset_index(drop=True)
    exp = exp.sort_values(key, kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], exp[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            x, y = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True) | (np.isnan(x) & np.isnan(y))
            bad = np.where(~ok)[0]
            assert len(bad) == 0, f"{c}: {len(bad)} differ, e.g. {got.iloc[bad[:3]].to_dict('records')} vs " \
                                  f"{exp.iloc[bad[:3]].to_dict('records')}"
        else:
            ga = a.astype(object).where(a.notna(), None).tolist()
            eb = b.astype(object).where(b.notna(), None).tolist()
            diff = [i for i, (p, q) in enumerate(zip(ga, eb)) if not (p == q or (p is None and q is None))]
            assert not diff, f"{c}: {len(diff)} differ, e.g. {[(ga[i], eb[i]) for i in diff[:3]]}"
