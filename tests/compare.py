"""Compare a Spark result with rows from DuckDB or hand-written expectations."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[dict]:
    """Spark DataFrame or pandas frame -> list of normalised dicts."""
    if hasattr(df, "toPandas"):
        records = [r.asDict(recursive=True) for r in df.collect()]
    else:
        records = df.to_dict("records")
    return [{k: _norm(v) for k, v in r.items()} for r in records]


def assert_same_rows(actual, expected, key: Sequence[str], rel: float = 1e-5, abs_: float = 1e-6,
                     columns: Sequence[str] | None = None):
    got, want = rows_of(actual), rows_of(expected)
    cols = list(columns) if columns else list(want[0].keys()) if want else []

    def k(r):
        return tuple((x is None, x) for x in (r[c] for c in key))

    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_by = {k(r): r for r in got}
    assert len(got_by) == len(got), "duplicate keys in result"
    bad = []
    for w in want:
        g = got_by.get(k(w))
        if g is None:
            bad.append(("missing", w))
            continue
        for c in cols:
            if not _same(g.get(c), w.get(c), rel, abs_):
                bad.append((c, g.get(c), w.get(c), {x: w[x] for x in key}))
    assert not bad, f"{len(bad)} differences, first: {bad[:5]}"
