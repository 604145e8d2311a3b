"""Test helpers: the table folders, a DuckDB runner and frame comparison."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, pd.Timestamp) and getattr(v, "ndim", 0) > 0:
        return _norm_value(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp) and v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def spark_rows(df) -> pd.DataFrame:
    rows = [r.asDict(recursive=True) for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns)


def assert_frames_match(got, expected: pd.DataFrame, key: list[str] | None = None, tol: float = 1e-9) -> None:
    """Compare a Spark result with a pandas frame as multisets of rows, doubles within ``tol``."""
    g = spark_rows(got) if not isinstance(got, pd.DataFrame) else got
    assert list(g.columns) == list(expected.columns), (list(g.columns), list(expected.columns))
    assert len(g) == len(expected), (len(g), len(expected))
    cols = list(g.columns)
    sort_cols = key or cols

    def prep(frame):
        recs = [tuple(_norm_value(v) for v in row) for row in frame.itertuples(index=False, name=None)]
        idx = [cols.index(c) for c in sort_cols]

        def sort_key(r):
            return tuple((x is None, str(type(x)), x if x is not None else 0) for x in (r[i] for i in idx))

        return sorted(recs, key=sort_key)

    for a, b in zip(prep(g), prep(expected)):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, tol), (c, x, y, a, b)
