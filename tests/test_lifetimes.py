"""Condition forecasts and survival on a few made-up assets, worked out by hand, and on whole tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from kerbside import jobs
from kerbside.operators import lifetimes, profiling
from kerbside.plans.record_versions import spend_by_record_version

from .small_tables import small_clean, small_extracts


def inspected(asset: str, *days: tuple[str, float | None]) -> list[dict]:
    return [{"inspection_id": f"{asset}{i}", "asset_id": asset, "inspection_date": day, "condition_score": score}
            for i, (day, score) in enumerate(days)]


def roads(*assets: str) -> list[dict]:
    return [{"asset_id": a, "asset_type": "Road Segment", "status": "Active"} for a in assets]


def test_state_forecast_by_hand(spark):
    """Made-up moves: of three years in good condition one ends in fair; fair always turns poor; poor stays."""
    clean = small_clean(spark, asset_register=roads("A", "B", "C"), inspections=[
        *inspected("A", ("2021-05-01", 5.0), ("2021-06-01", 4.0), ("2021-06-01", 3.9), ("2022-01-01", 3.8), ("2023-01-01", 4.1)),
        *inspected("B", ("2023-01-01", 3.6), ("2024-01-01", 3.0), ("2025-01-01", 2.0), ("2026-01-01", 5.0)),
        *inspected("C", ("2018-01-01", 1.0), ("2019-01-01", 5.0), ("2020-01-01", None)),
        *inspected("unregistered", ("2021-01-01", 1.0))])
    got = defaultdict(dict)
    for r in lifetimes.condition_state_forecast(clean, last_year=2027).collect():
        got[r.forecast_year][r.condition_state] = r.expected_assets
    none = {"Excellent": 1.0, "Critical": 0.0}
    assert got[2025] == {**none, "Good": 1.0, "Fair": 0.0, "Poor": 1.0}
    assert got[2026] == pytest.approx({**none, "Good": 2 / 3, "Fair": 1 / 3, "Poor": 1.0})
    assert got[2027] == pytest.approx({**none, "Good": 4 / 9, "Fair": 2 / 9, "Poor": 4 / 3})


def test_state_forecast_keeps_every_type_whole(spark, odd_dir):
    totals = defaultdict(lambda: defaultdict(float))
    rows = jobs.condition_state_forecast(spark, odd_dir).collect()
    for r in rows:
        totals[r.asset_type][r.forecast_year] += r.expected_assets
    assert len(rows) == len(totals) * 11 * 5
    for years in totals.values():
        assert len(years) == 11 and list(years.values()) == pytest.approx([round(years[2025])] * 11)


def test_survival_by_hand(spark):
    """Made-up life table of five assets in fair condition: poor after 100 and 400 days, lost after 200, 400 and 0 days."""
    day = lambda n: (dt.date(2020, 1, 1) + dt.timedelta(n)).isoformat()
    clean = small_clean(spark, asset_register=roads("A", "B", "C", "D", "E", "F", "G"), inspections=[
        *inspected("A", (day(0), 3.0), (day(100), 2.4), (day(900), 5.0)), *inspected("B", (day(5), 3.4), (day(205), 2.5)),
        *inspected("C", (day(0), 3.0), (day(0), 4.0), (day(400), 1.0)), *inspected("D", (day(0), 2.5), (day(400), 3.0)),
        *inspected("E", (day(0), 3.0), (day(50), 0.0)), *inspected("F", (day(0), 2.0), (day(9), 5.0)),
        *inspected("G", (day(0), 5.0), (day(4000), 1.0))])
    got = {(r.start_state, r.years): tuple(r)[3:] for r in lifetimes.time_to_poor_condition(clean).collect()}
    assert len(got) == 14
    assert got["Fair", 1] == (5, 1, pytest.approx(3 / 4))  # E is lost on its first day, before A turns
    assert got["Fair", 2] == got["Fair", 7] == (5, 2, pytest.approx(3 / 4 * 1 / 2))
    assert got["Excellent", 7] == (1, 0, 1.0)


def test_profile_by_hand(spark):
    """Made-up rows with every kind of fault."""
    x = small_extracts(
        spark,
        asset_register=[{"asset_id": " ", "install_date": " 2020-02-30 ", "criticality": "high", "expected_life_years": 0},
                        {"asset_id": "A", "install_date": "2020-02-28", "criticality": " High ", "expected_life_years": 5}],
        inspections=[{"condition_score": s, "defect_count": n} for s, n in ((1.0, 0), (float("nan"), -1), (5.1, None), (None, 3))])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in profiling.extract_quality_report(x).collect()}
    assert len(got) == 10 + 8 + 9 + 11 + 9
    assert got["asset_register", "asset_id"] == (2, 1, 0)
    assert got["asset_register", "install_date"] == got["asset_register", "criticality"] == (2, 0, 1)
    assert got["asset_register", "expected_life_years"] == (2, 0, 1) and got["asset_register", "status"] == (2, 2, 0)
    assert got["inspections", "condition_score"] == (4, 1, 2) and got["inspections", "defect_count"] == (4, 1, 1)
    assert got["cost_ledger", "amount_aud"] == (0, 0, 0)


def test_spend_meets_the_record_in_force(spark):
    """Made-up asset: active, then retired at noon of 10 March; costs before, on and after these days."""
    at = lambda d, h=0: dt.datetime(2025, 3, d, h)
    x = small_extracts(
        spark,
        asset_register=[{"asset_id": "A", "status": s, "updated_at": t} for s, t in (
            ("Active ", at(5)), ("DISPOSED", at(10, 9)), ("retired", at(10, 12)), ("retired", at(10, 12)))],
        cost_ledger=[{"cost_id": f"C{i}", "asset_id": a, "cost_date": d, "cost_type": "Capital", "amount_aud": n} for i, (a, d, n) in
                     enumerate([("A", "2025-03-04", Decimal(1)), ("A", "2025-03-05", Decimal(2)), ("A", "2025-03-09", None),
                                ("A", "2025-03-10", Decimal(4)), ("A", "2025-07-01", Decimal(-8)), ("B", "2025-03-10", Decimal(16)),
                                ("A", "soon", Decimal(32))])])
    clean = small_clean(spark)
    clean = type(clean)(**{**vars(clean), "costs": jobs.C.clean_costs(x.cost_ledger)})
    got = {tuple(r) for r in spend_by_record_version(clean, x.asset_register).collect()}
    assert got == {("FY2025", "Capital", None, 2, 2, Decimal("17.00")), ("FY2025", "Capital", "active", 2, 1, Decimal("2.00")),
                   ("FY2025", "Capital", "retired", 1, 1, Decimal("4.00")), ("FY2026", "Capital", "retired", 1, 1, Decimal("-8.00"))}


def test_every_dated_cost_counts_once(spark, odd_dir):
    rows = jobs.spend_by_record_version(spark, odd_dir).collect()
    assert sum(r.cost_rows for r in rows) == jobs.clean_costs(spark, odd_dir).where("cost_date is not null").count()
