"""Helpers that compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("scan_runs", "stage_docs", "role_docs", "status_docs", "item_page_docs", "operation_docs",
          "operation_detail_docs", "commit_docs", "commit_change_docs", "workspace_item_docs", "repo_item_docs",
          "inventory", "violations")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if hasattr(v, "is_integer"):  # Decimal
        return ("num", float(f"{float(v):.9g}"))
    return ("val", v)


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def differences(df, con, sql: str, limit: int = 5) -> str:
    """'' when equal as multisets of rows (same columns), else a short report."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    only_s = list((s_rows - d_rows).elements())
    only_d = list((d_rows - s_rows).elements())
    if not only_s and not only_d:
        return ""
    return (f"{sum(s_rows.values())} vs {sum(d_rows.values())} rows; only in spark ({len(only_s)}): "
            f"{only_s[:limit]}; only in sql ({len(only_d)}): {only_d[:limit]}")
