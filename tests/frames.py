"""Helpers for tests: DuckDB views over a table folder and tolerant frame comparison."""

from __future__ import annotations

import json
import math
import os
from datetime import date, datetime

import duckdb

TABLES = ["accounts", "statements", "feature_updates", "online_records", "loan_requests",
          "score_log", "model_weights", "orders", "customer", "events"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime):
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, str) and v.startswith("{"):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (2, round(float(v), 6))
                 if isinstance(v, (int, float)) else (1, str(v)) for v in row)


def _close(a, b, rel=1e-7, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, str) and isinstance(b, str) and a != b:
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except ValueError:
            return False
    return a == b


def compare_rows(got_cols, got_rows, want_cols, want_rows, rel=1e-7) -> list[str]:
    """Differences between two row sets compared as multisets (empty when equal)."""
    if sorted(got_cols) != sorted(want_cols):
        return [f"columns differ: {list(got_cols)} vs {list(want_cols)}"]
    order = [list(want_cols).index(c) for c in got_cols]
    a = sorted((tuple(_norm(x) for x in r) for r in got_rows), key=_key)
    b = sorted((tuple(_norm(r[i]) for i in order) for r in want_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"row differs: {ra} vs {rb}")
            if len(problems) > 5:
                break
    return problems


def rows_into(df, node: str) -> str:
    """Schema of the rows that enter the uppermost ``node`` of the optimized plan (of a join, its left side)."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != node:
        plan = plan.children().head()
    return plan.children().head().schema().simpleString()


def compare_query(df, con, sql: str, rel=1e-7) -> list[str]:
    """Run a Spark DataFrame and a DuckDB statement and compare their rows."""
    got = df.collect()
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = res.fetchall()
    return compare_rows(df.columns, [tuple(r) for r in got], want_cols, want, rel)
