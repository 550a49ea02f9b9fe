"""Multiset comparison of two result frames with a small relative tolerance on floats."""

import math

import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].astype("datetime64[us]")
        elif s.dtype == object:
            df[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
    return df


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    key = df.copy()
    for c in key.columns:
        if key[c].dtype.kind == "f":
            key[c] = key[c].round(6)
    order = key.astype(str).sort_values(list(key.columns)).index
    return df.loc[order].reset_index(drop=True)


def diff(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6):
    """None when equal as multisets, else a short description of the first difference."""
    if list(got.columns) != list(want.columns):
        return f"columns {list(got.columns)} != {list(want.columns)}"
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    a, b = _sorted(_norm(got)), _sorted(_norm(want))
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xv = pd.to_numeric(x, errors="coerce").astype(float)
            yv = pd.to_numeric(y, errors="coerce").astype(float)
            bad = ~(((xv - yv).abs() <= rel * (1 + yv.abs())) | (xv.isna() & yv.isna()))
        else:
            bad = ~((x.astype(str) == y.astype(str)) | (x.isna() & y.isna()))
        if bad.any():
            i = bad.idxmax()
            return f"column {c}: {x[i]!r} != {y[i]!r} ({int(bad.sum())} rows differ)"
    return None
