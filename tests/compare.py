"""Comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

TABLES = ["bronze_txn", "txn_messages", "default_events", "pd_scores", "model_coefficients", "process_calendar"]


def duckdb_result(source_dir: str, sql: str) -> pa.Table:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = Path(source_dir) / f"{t}.parquet"
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Decimal):
        return float(v)
    return v


def _rows(table: pa.Table, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in zip(*(table[c].to_pylist() for c in cols))]


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, 0.0, ""))
        elif isinstance(x, (bool, int, float)):
            out.append((1, round(float(x), 6), ""))
        else:
            out.append((2, 0.0, str(x)))
    return tuple(out)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def compare(got: pa.Table, want: pa.Table, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between two results as unordered multisets of rows (empty when equal); NaN differs from NULL."""
    problems = []
    cols = got.column_names
    missing = [c for c in cols if c not in want.column_names]
    if missing or len(cols) != len(want.column_names):
        return [f"columns differ: {cols} vs {want.column_names}"]
    a = sorted(_rows(got, cols), key=_key)
    b = sorted(_rows(want, cols), key=_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, rb)):
            problems.append(f"row differs:\n  spark  {ra}\n  duckdb {rb}")
            if len(problems) > 5:
                break
    return problems
