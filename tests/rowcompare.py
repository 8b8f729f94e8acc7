"""Multiset comparison of query results with a tolerance for floating point."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ("station_log", "devices", "inverter_history", "inverter_store", "inverter_today",
          "telemetry", "limit_loss")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table as a view under its own name."""
    con = duckdb.connect()
    for name in TABLES:
        if not os.path.exists(f"{folder}/{name}.parquet"):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (2, f"{value:.6g}")
    if isinstance(value, bool):
        return (3, str(value))
    if isinstance(value, (int,)):
        return (2, f"{float(value):.6g}")
    if isinstance(value, (date, datetime)):
        return (4, value.isoformat())
    return (5, str(value))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they match."""
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    got_sorted = sorted(got, key=lambda r: tuple(_key(v) for v in r))
    want_sorted = sorted(want, key=lambda r: tuple(_key(v) for v in r))
    for g, w in zip(got_sorted, want_sorted):
        if len(g) != len(w) or not all(_same(a, b, rel) for a, b in zip(g, w)):
            problems.append(f"got {g}\n   want {w}")
            if len(problems) >= limit:
                break
    return problems
