"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object and out[c].map(lambda v: isinstance(v, datetime.date)).any():
            out[c] = pd.to_datetime(out[c])
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rtol: float = 1e-9,
                        atol: float = 1e-9) -> None:
    actual, expected = _normal(actual), _normal(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(key, kind="mergesort").reset_index(drop=True)
    e = expected.sort_values(key, kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=atol) | both_nan
            assert close.all(), f"column {c} differs at rows {np.flatnonzero(~close)[:5]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if not (p == q or (p is None and q is None))]
            assert not bad, f"column {c} differs at rows {bad[:5]}: {[(xs[i], ys[i]) for i in bad[:3]]}"
