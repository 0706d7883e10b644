"""Result comparison helpers: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["asset_register", "asset_sites", "inspections", "work_orders", "cost_ledger", "suburb_exposure"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if v is None:
        return ("z", "")
    return ("s", str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return a == b


def diff_rows(spark_rows, duck, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between two row lists (as multisets, or in order)."""
    left = [tuple(norm(v) for v in r) for r in spark_rows]
    right = [tuple(norm(v) for v in r) for r in duck]
    if len(left) != len(right):
        return [f"row count {len(left)} (spark) != {len(right)} (duckdb)"]
    if not ordered:
        left, right = sorted(left), sorted(right)
    out = []
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            out.append(f"row {i}: spark={a} duckdb={b}")
            if len(out) >= limit:
                break
    return out
