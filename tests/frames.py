"""Order-insensitive DataFrame comparison used by the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or pd.isna(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.date, np.datetime64)):
        return pd.Timestamp(v).isoformat()
    return v


def assert_frames_match(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-8) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    float_cols = [c for c in cols if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(expected[c])]
    key_cols = [c for c in cols if c not in float_cols]

    def prep(df):
        df = df.copy()
        for c in key_cols:
            df[c] = df[c].map(_norm).astype(str)
        return df.sort_values(key_cols + float_cols, na_position="first").reset_index(drop=True)

    g, e = prep(got), prep(expected)
    for c in key_cols:
        bad = g[c] != e[c]
        assert not bad.any(), f"{c}: {g.loc[bad, c].head(3).tolist()} vs {e.loc[bad, c].head(3).tolist()}"
    for c in float_cols:
        a = pd.to_numeric(g[c], errors="coerce").to_numpy(float)
        b = pd.to_numeric(e[c], errors="coerce").to_numpy(float)
        same = (np.isnan(a) & np.isnan(b)) | np.isclose(a, b, rtol=rtol, atol=atol)
        assert same.all(), f"{c}: {a[~same][:3]} vs {b[~same][:3]}"
