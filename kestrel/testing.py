"""Helpers to compare a Spark result with the same result computed independently (e.g. DuckDB SQL)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, np.ndarray):
        return [_norm(v) for v in value.tolist()]
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.ndarray, list, tuple)):
        return [_norm(v) for v in value]
    if isinstance(value, np.generic):
        return value.item()
    if isinstance(value, (pd.Timestamp,)):
        return value.to_pydatetime()
    return value


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        if not (isinstance(a, list) and isinstance(b, list)) or len(a) != len(b):
            return False
        return all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def frames_match(left: pd.DataFrame, right: pd.DataFrame, key: list[str] | None = None,
                 rel: float = 1e-6, abs_tol: float = 1e-9) -> list[str]:
    """Differences between two result tables, matched by ``key`` (or by full sort); empty when equal."""
    problems = []
    if sorted(left.columns) != sorted(right.columns):
        return [f"columns differ: {sorted(left.columns)} vs {sorted(right.columns)}"]
    if len(left) != len(right):
        problems.append(f"row count {len(left)} vs {len(right)}")
        return problems
    cols = list(left.columns)
    lrows = [[_norm(v) for v in row] for row in left[cols].itertuples(index=False)]
    rrows = [[_norm(v) for v in row] for row in right[cols].itertuples(index=False)]
    order = [cols.index(k) for k in (key or cols)]

    def sort_key(row):
        return tuple((row[i] is None, str(row[i]) if isinstance(row[i], list) else row[i]) for i in order)

    lrows.sort(key=sort_key)
    rrows.sort(key=sort_key)
    for a, b in zip(lrows, rrows):
        for i, c in enumerate(cols):
            if not _close(a[i], b[i], rel, abs_tol):
                problems.append(f"{c}: {a[i]!r} vs {b[i]!r} (row key {[a[j] for j in order]})")
                if len(problems) > 10:
                    return problems
    return problems
