"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["rentals_dev", "rentals_test", "rental_drops"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else x) for x in row)


def rows_close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def compare(spark_rows, duck_rows, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Return None when equal as multisets (floats within tolerance), else a message."""
    if len(spark_rows) != len(duck_rows):
        return f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}"
    sa = sorted((tuple(_norm(v, 6) for v in r) for r in spark_rows), key=_key)
    sb = sorted((tuple(_norm(v, 6) for v in r) for r in duck_rows), key=_key)
    fa = sorted([tuple(r) for r in spark_rows], key=lambda r: _key(tuple(_norm(v, 6) for v in r)))
    fb = sorted([tuple(r) for r in duck_rows], key=lambda r: _key(tuple(_norm(v, 6) for v in r)))
    bad = 0
    first = None
    for x, y in zip(fa, fb):
        if len(x) != len(y) or not all(rows_close(p, q, rel, abs_tol) for p, q in zip(x, y)):
            bad += 1
            first = first or (x, y)
    if bad:
        return f"{bad} rows differ; first: spark={first[0]} duckdb={first[1]}"
    return None
