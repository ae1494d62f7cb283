"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb

TABLES = [
    "car_specs", "image_rows", "class_names", "trial_settings", "step_losses", "val_checks", "model_scores",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _naive(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    a, b = _naive(a), _naive(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (bytes, bytearray, memoryview)):
        return bytes(a) == bytes(b)
    return a == b


def assert_matches(df, sql: str, data_dir: str, key: list[str] | None = None, rel=1e-6, abs_tol=1e-6):
    """Spark rows equal DuckDB rows, as multisets, floats within tolerance."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    if key:
        idx = [cols.index(k) for k in key]
        g = sorted(got, key=lambda r: _key([r[i] for i in idx]))
        e = sorted(expected, key=lambda r: _key([r[i] for i in idx]))
    else:
        g = sorted(got, key=lambda r: _key([_norm(v) for v in r]))
        e = sorted(expected, key=lambda r: _key([_norm(v) for v in r]))
    for a, b in zip(g, e):
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)), (a, b)
