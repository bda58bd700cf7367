"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df, columns) -> list[tuple]:
    """Normalised rows of a Spark DataFrame or pandas frame, sorted."""
    if isinstance(df, pd.DataFrame):
        records = df[columns].astype(object).where(df[columns].notna(), None).itertuples(index=False)
        data = [tuple(_norm(v) for v in r) for r in records]
    elif isinstance(df, list):
        data = [tuple(_norm(r[c]) for c in columns) for r in df]
    else:
        data = [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]
    return sorted(data, key=repr)


def assert_same(actual, expected, columns):
    got, want = rows_of(actual, columns), rows_of(expected, columns)
    missing = [r for r in want if r not in set(got)]
    extra = [r for r in got if r not in set(want)]
    assert not missing and not extra and len(got) == len(want), (
        f"{len(got)} rows vs {len(want)} expected; missing {missing[:3]} extra {extra[:3]}")
