"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "frame_messages", "detector_runs", "model_labels", "class_dim", "source_dim",
    "detection_facts", "summary_history", "image_files",
]


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.copy()
    for col in frame.columns:
        series = frame[col]
        if isinstance(series.dtype, pd.DatetimeTZDtype):
            frame[col] = series.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(frame[col]):
            frame[col] = frame[col].astype("datetime64[us]")
    return frame


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a) and not isinstance(b, float)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float) or isinstance(b, float):
        if b is None or a is None:
            return False
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _rows(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False):
        row = []
        for v in rec:
            if v is pd.NaT or (not isinstance(v, (str, bytes, float)) and pd.isna(v) is True):
                v = None
            elif isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            elif hasattr(v, "item"):
                v = v.item()
            row.append(v)
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (str(v) if not isinstance(v, float) or not math.isnan(v) else "nan")) for v in row)


def assert_same_rows(spark_df, root: str, sql: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame and the SQL return the same multiset of rows."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(duckdb_frame(root, sql))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    got_rows, want_rows = _rows(got), _rows(want)
    if not ordered:
        got_rows, want_rows = sorted(got_rows, key=_key), sorted(want_rows, key=_key)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    for g, w in zip(got_rows, want_rows):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
    return len(got_rows)
