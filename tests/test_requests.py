"""Waiting times, overdue alerts and incidents against plain Python, with late rows, repeats and a restart."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from kerbside import jobs
from kerbside.sources.schemas import ALL_SCHEMAS
from kerbside.streaming import jobs as streams

AS_OF = dt.date(2026, 3, 24)


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    clean = jobs.clean(spark, odd_dir)
    first = {}
    requests = jobs.requests(spark, odd_dir).collect()
    for r in requests:
        if r.work_order_id and r.raised_date:
            first[r.work_order_id] = min(r.raised_date, first.get(r.work_order_id, r.raised_date))
    return clean, requests, first


def reached(values: list[int], share: float) -> int | None:
    return sorted(values)[math.ceil(share * len(values)) - 1] if values else None


def test_backlog_age(spark, odd_dir, tables):
    clean, requests, first = tables
    types = {r.asset_id: r.asset_type for r in clean.assets.collect()}
    orders = clean.work_orders.collect()
    known, ages = {o.work_order_id for o in orders}, defaultdict(list)
    for o in orders:
        if o.status in ("Open", "In Progress"):
            ages[types.get(o.asset_id), o.status].append(first.get(o.work_order_id))
    for r in requests:
        if r.work_order_id not in known:
            ages[types.get(r.asset_id), "No order"].append(r.raised_date)
    expected = set()
    for key, found in ages.items():
        days = [(AS_OF - d).days for d in found if d]
        expected.add((*key, len(found), len(found) - len(days), reached(days, 0.5), max(days, default=None)))
    assert {tuple(r) for r in jobs.work_backlog_age(spark, odd_dir).collect()} == expected


def test_turnaround(spark, odd_dir, tables):
    clean, _, first = tables
    groups = defaultdict(list)
    for o in clean.work_orders.where("status = 'Completed'").collect():
        raised = first.get(o.work_order_id)
        groups[o.maintenance_type, o.priority].append((o.work_date - raised).days if raised and o.work_date else None)
    expected = set()
    for key, found in groups.items():
        days = [d for d in found if d is not None and d >= 0]
        late = sum(d is not None and d < 0 for d in found)
        expected.add((*key, len(found), len(days), late, reached(days, 0.5), reached(days, 0.9)))
    assert {tuple(r) for r in jobs.work_order_turnaround(spark, odd_dir).collect()} == expected


def deliver(spark, folder: str, table: str, rows: list[dict]) -> None:
    schema = ALL_SCHEMAS[table]
    made = [tuple({"exported_at": dt.datetime(2026, 1, 1), **row}.get(f) for f in schema.names) for row in rows]
    spark.createDataFrame(made, schema).coalesce(1).write.mode("append").parquet(folder)


def test_overdue_alerts_appear_clear_and_split(spark, tmp_path):
    """Made-up inspections: one asset long overdue, one inspected on its last day, one whose late row splits a spell."""
    seen = lambda a, *days: [{"inspection_id": f"{a}{d}", "asset_id": a, "inspection_date": d} for d in days]
    args = (spark, f"{tmp_path}/in", f"{tmp_path}/days", f"{tmp_path}/checkpoint")
    deliver(spark, args[1], "inspections", [*seen("A", "2020-01-01", "2023-01-01"), *seen("B", "2025-03-23"), *seen("C", "2024-01-01"),
                                            *seen("D", "soon"), *seen(" ", "2020-01-01"), *seen("B", "2025-03-23")])
    streams.run_inspection_days(*args)
    day = dt.date.fromisoformat
    alerts = lambda: {(r.asset_id, r.last_inspection_date): tuple(r)[2:] for r in streams.overdue_alerts(spark, args[2]).collect()}
    spell = (day("2021-01-01"), day("2023-01-01"), 730)
    still = {("B", day("2025-03-23")): (AS_OF, None, 0), ("C", day("2024-01-01")): (day("2025-01-01"), None, 447)}
    assert alerts() == {("A", day("2020-01-01")): spell, ("A", day("2023-01-01")): (day("2024-01-02"), None, 812), **still}
    deliver(spark, args[1], "inspections", [*seen("A", "2021-01-01", "2024-01-02", "2026-03-25"), *seen("C", "2025-12-31")])
    streams.run_inspection_days(*args)
    assert alerts() == {
        ("A", day("2021-01-01")): (day("2022-01-02"), day("2023-01-01"), 364), ("B", day("2025-03-23")): (AS_OF, None, 0),
        ("A", day("2024-01-02")): (day("2025-01-02"), None, 446), ("C", day("2024-01-01")): (day("2025-01-01"), day("2025-12-31"), 364)}


def test_a_late_request_joins_two_incidents(spark, tmp_path):
    """Made-up requests 20 days apart, and one between them that comes later."""
    ask = lambda i, a, d, order=None: {"request_id": i, "asset_id": a, "raised_date": d, "work_order_id": order}
    args = (spark, f"{tmp_path}/in", f"{tmp_path}/requests", f"{tmp_path}/checkpoint")
    deliver(spark, args[1], "work_requests", [ask(1, "A", "2025-01-01", "W1"), ask(2, "A", "2025-01-21", "W2"), ask(2, "A", "2025-01-21", "W2"),
                                              ask(3, "B", "2025-01-01", " "), ask(4, "B", None), ask(5, " ", "2025-01-01")])
    streams.run_request_incidents(*args)
    day = dt.date.fromisoformat
    first, last = day("2025-01-01"), day("2025-01-21")
    found = lambda: {tuple(r) for r in streams.request_incidents(spark, args[2]).collect()}
    assert found() == {("A", first, first, 1, 1), ("A", last, last, 1, 1), ("B", first, first, 1, 0)}
    deliver(spark, args[1], "work_requests", [ask(6, "A", "2025-01-15", "W1"), ask(1, "A", "2025-01-01", "W1")])
    streams.run_request_incidents(*args)
    assert found() == {("A", first, last, 3, 2), ("B", first, first, 1, 0)}
