"""Comparing a Spark result with a DuckDB result as unordered row sets."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb
import pandas as pd

TABLES = ["sensor_logs", "vibration_readings", "equipment", "sites", "feature_target", "maintenance_events"]


def duckdb_result(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the tables of ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v.asDict().values())
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in records]


def _key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 5):.5f}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_rows: list, spark_cols: list[str], duck: tuple[list[str], list[tuple]],
            tol: float = 1e-6) -> str | None:
    """None when the row sets match (floats within ``tol``), else a message."""
    duck_cols, duck_rows = duck
    if list(duck_cols) != list(spark_cols):
        return f"columns differ: spark {spark_cols} vs duckdb {list(duck_cols)}"
    left = sorted(_rows([tuple(r) for r in spark_rows]), key=_key)
    right = sorted(_rows(duck_rows), key=_key)
    if len(left) != len(right):
        return f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b, tol)]
    if bad:
        return f"{len(bad)} rows differ, first: spark {bad[0][0]} vs duckdb {bad[0][1]}"
    return None
