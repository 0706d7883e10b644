"""Rollups, reports and rules on a few made-up assets, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kerbside.operators import outcomes, reports, rollups, rules, trends
from kerbside.operators.cleaning import clean_all
from kerbside.sources.extracts import Extracts
from kerbside.sources.schemas import SCHEMAS

from .small_tables import small_clean

AT = dt.datetime(2026, 1, 1)
LATER = dt.datetime(2026, 2, 1)
D = Decimal


@pytest.fixture(scope="module")
def clean(spark):
    """Three made-up assets: a bridge with work and costs, a road with one cost, a type without uplift."""
    rows = {
        "asset_register": [
            ("B1", "Old bridge", "Bridge", "1976-03-24", 60, D("1000.00"), "Critical", "Roads", "Active", AT),
            (" R1 ", "Road", "Road Segment", "2024-03-24", 40, D("200.00"), "Medium", "Roads", "Active", AT),
            ("P1", "Pier", "Jetty", "n/a", 0, None, "High", None, "Active", AT),
        ],
        "asset_sites": [("L1", "B1", "Hill", "W1", "P1", -27.0, 153.0, "High"),
                        ("L2", "R1", "Hill", "W1", "P1", -27.0, 153.0, "severe")],
        "inspections": [
            ("I1", "B1", "2025-06-30", 2.5, "Poor", 3, "High", "A", AT),
            ("I2", "B1", "2025-07-01", 2.4, "Poor", 4, "High", "A", AT),
            ("I2", "B1", "2025-07-01", 2.4, "Poor", 4, "High", "A", AT),
            ("I3", "R1", "2022-02-01", None, "Good", 0, "Low", "A", AT),
            ("I4", "R1", "2025-02-01", 4.5, "Excellent", 0, "Low", "A", AT),
        ],
        "work_orders": [
            ("W1", "B1", "2025-08-01", "Emergency Repair", "High", "Planned", "Open", None, "No", "Deck", AT),
            ("W1", "B1", "2025-08-01", "Emergency Repair", "High", "UNPLANNED", "Completed", D("10.0"), "Yes", "Deck", LATER),
            ("W2", "P1", "2025-08-02", "Routine Servicing", "Low", "Planned", "Completed", D("16.0"), "No", "Rail", AT),
            ("W3", "P1", "2025-08-03", "Painting", "Low", "Planned", "Completed", D("2.0"), "No", "Rail", AT),
            ("W4", "R1", "2025-08-04", "Minor Renewal", "Low", "Planned", "Open", None, "No", "Seal", AT),
        ],
        "cost_ledger": [
            ("C1", "B1", "2025-08-05", "Operational", D("100.00"), "Operating Budget", "W1", "FY2026", AT),
            ("C1", "B1", "2025-08-05", "Operational", D("100.00"), "Operating Budget", "W1", "FY2026", AT),
            ("C2", "B1", "2025-09-05", "Capital Planned", D("500.00"), "Renewal Program", " ", "FY2026", AT),
            ("C3", "R1", "2026-07-01", "Capital", D("40.00"), "Operating Budget", "W4", "FY2027", AT),
        ],
        "suburb_exposure": [("Hill", "W1", "P1", 0.5, True)],
    }
    return clean_all(Extracts(**{name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}))


def test_cost_rollup(clean):
    got = {r.asset_id: r for r in rollups.cost_rollup(clean.costs).collect()}
    assert (got["B1"].total_cost_aud, got["B1"].maintenance_spend_aud) == (D("600.00"), D("100.00"))
    assert (got["B1"].operational_cost_aud, got["B1"].capital_pipeline_aud) == (D("100.00"), D("500.00"))
    assert (got["R1"].capital_cost_aud, got["R1"].capital_pipeline_aud) == (D("40.00"), D("0.00"))


def test_spend_rollup_credits_unplanned_orders(clean):
    got = {r.asset_id: r for r in rollups.spend_rollup(clean).collect()}
    assert (got["B1"].total_spend_aud, got["B1"].reactive_spend_aud) == (D("600.00"), D("100.00"))
    assert got["R1"].reactive_spend_aud == 0


def test_asset_base_and_kpis(clean):
    base = rollups.asset_base(clean)
    got = {r.asset_id: r for r in base.collect()}
    assert set(got) == {"B1", "R1", "P1"}
    assert float(got["B1"].latest_condition_score) == 2.4 and got["B1"].age_years == 50.0
    assert got["B1"].life_consumed_pct == 83.3 and got["R1"].flood_risk_zone == "Low"
    assert got["P1"].life_consumed_pct is None and got["P1"].total_cost_aud == 0
    assert (got["B1"].reactive_work_orders, got["B1"].reactive_cost_aud) == (1, D("100.00"))
    kpis = reports.kpi_summary(base).collect()
    assert len(kpis) == 9 and [float(v) for v in (kpis[0][1], kpis[1][1], kpis[3][1])] == [3, 1200, 1]


def test_cost_estimate_edges(clean):
    got = {r.work_order_id: r for r in rules.work_cost_estimate(clean).collect()}
    assert got["W1"].estimated_cost_aud == D("6110.88") and got["W1"].contractor_needed
    # An asset type without an uplift keeps the plain cost; 16 hours are not above the contractor limit.
    assert got["W2"].estimated_cost_aud == D("2340.00") and not got["W2"].contractor_needed
    assert got["W3"].estimated_cost_aud is None and got["W4"].estimated_cost_aud is None


def test_a_type_with_later_spend_only_keeps_its_months(clean):
    got = trends.rolling_12m_spend(clean).where("asset_type = 'Road Segment'").collect()
    assert len(got) == 66 and all(r.month_aud == 0 and r.trailing_12m_aud == 0 for r in got)


def test_condition_change_keeps_types_without_an_average(clean):
    got = {r.asset_type: r for r in trends.condition_change(reports.annual_condition_trend(clean)).collect()}
    assert set(got) == {"Road Segment"}
    assert got["Road Segment"].start_avg is None and got["Road Segment"].change is None


def test_cost_rollup_reads_only_its_columns(spark, small_dir):
    from kerbside import jobs

    plan = jobs.cost_rollup(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for unused in ("funding_source", "fiscal_year", "cost_date"):
        assert unused not in plan


def test_inspection_intervals(clean):
    got = {r.asset_type: tuple(r)[1:] for r in trends.inspection_interval_stats(clean).collect()}
    assert got == {"Bridge": (1, 1, 1, 1), "Road Segment": (1, 1, 1096, 1096)}


def test_asset_valuation(clean):
    """The bridge is 49.3 of 60 years old at the end of FY2025; the pier has no date, value or life."""
    got = {(r.fiscal_year, r.asset_type): r for r in outcomes.asset_valuation_report(clean).collect()}
    assert len(got) == 12
    bridge, road, pier = (got["FY2025", kind] for kind in ("Bridge", "Road Segment", "Jetty"))
    assert bridge.gross_value_aud == D("1000.00") and bridge.renewal_ratio_pct == 0
    assert bridge.written_down_aud == pytest.approx(1000 * (1 - 17995 / 365.25 / 60))
    assert bridge.depreciation_aud == pytest.approx(1000 * 365 / 365.25 / 60)
    assert (road.valued_assets, got["FY2023", "Road Segment"].valued_assets) == (1, 0)
    assert (pier.valued_assets, pier.unvalued_assets, pier.renewal_ratio_pct) == (0, 1, None)


def texts(df) -> list[tuple]:
    """Rows as text, in the order of the report; NULL stays None."""
    return [tuple(None if v is None else str(v) for v in row) for row in df.collect()]


def test_kpi_reports_in_full(clean):
    """Costs linked to an order are 100 (unplanned) and 40; one of three assets is poor and past 80% of its life."""
    values = ["3", "1200.00", "3.45", "1", "33.33", "140.00", "71.43", "1", "500.00"]
    assert [r[1] for r in texts(reports.kpi_summary(rollups.asset_base(clean)))] == values
    wide = reports.portfolio_kpis(clean)
    assert dict(zip(wide.columns, texts(wide)[0], strict=True)) == {
        "total_assets": "3", "total_replacement_value_aud": "1200.00", "average_condition_score": "3.45",
        "poor_critical_assets": "1", "poor_critical_share_pct": "33.33", "assets_past_80pct_life": "1",
        "total_maintenance_spend_aud": "140.00", "reactive_maintenance_share_pct": "71.43",
        "planned_capital_pipeline_aud": "500.00"}


def test_type_and_suburb_reports(clean):
    base = rollups.asset_base(clean)
    by_type = [("Bridge", "1", "2.4", "1", "100.00", "100.00", "500.00"), ("Jetty", "1", None, "0", "0.00", "0.00", "0.00"),
               ("Road Segment", "1", "4.5", "0", "40.00", "0.00", "0.00")]
    assert sorted(texts(reports.asset_type_summary(base))) == by_type == sorted(texts(reports.asset_type_kpis(clean)))
    assert texts(reports.suburb_risk_summary(base)) == [
        ("Hill", "2", "3.45", "1", "1", "140.00", "100.00", "500.00"), (None, "1", None, "0", "0", "0.00", "0.00", "0.00")]
    assert sorted(texts(trends.backlog_vs_capital(reports.asset_type_summary(base)))) == [
        ("Bridge", "1", "500.00", "1", "1", "High-value capital program"), ("Jetty", "0", "0.00", "2", "2", "Service backlog program"),
        ("Road Segment", "0", "0.00", "2", "2", "Service backlog program")]


def test_spend_cube_has_every_subtotal(clean):
    """The pier has no site, so it counts in the totals and under an unknown suburb."""
    got = {(r.all_suburbs, r.all_types, r.suburb, r.asset_type): (r.base_rows, r.total_cost_aud)
           for r in trends.spend_cube(rollups.asset_base(clean)).collect()}
    assert got == {
        (True, True, None, None): (3, D("640.00")), (False, True, "Hill", None): (2, D("640.00")), (False, True, None, None): (1, D("0.00")),
        (True, False, None, "Bridge"): (1, D("600.00")), (True, False, None, "Road Segment"): (1, D("40.00")),
        (True, False, None, "Jetty"): (1, D("0.00")), (False, False, "Hill", "Bridge"): (1, D("600.00")),
        (False, False, "Hill", "Road Segment"): (1, D("40.00")), (False, False, None, "Jetty"): (1, D("0.00"))}


def test_analyst_tables_count_planned_capital(clean):
    costs = {r.asset_id: tuple(r)[1:] for r in rollups.analyst_cost_rollup(clean.costs).collect()}
    assert costs == {"B1": (D("600.00"), D("100.00"), D("100.00"), D("500.00")), "R1": (D("40.00"), D("40.00"), D("0.00"), D("40.00"))}
    got = rollups.analyst_asset_table(clean).select(
        "asset_id", "condition_score", "work_order_count", "reactive_work_order_count", "last_work_date", "capital_cost_aud")
    assert texts(got) == [("P1", None, "2", "0", "2025-08-03", "0.00"), ("B1", "2.4", "1", "1", "2025-08-01", "500.00"),
                          ("R1", "4.5", "1", "0", "2025-08-04", "40.00")]


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up base rows on and beside each threshold of the renewal rules."""
    rows = [
        # id, type, score, criticality, flood zone, age, life, life consumed, recent unplanned cost, value
        ("OLD", "Bridge", "1.9", "Critical", "High", 66.0, 60, 110.0, "0", "1000"),
        ("POOR", "Footpath", "2.0", "High", "Moderate", 20.0, 40, 50.0, "50", "1000"),
        ("EDGE", "Footpath", "2.2", "High", "Low", 20.0, 40, 100.0, "0", "1000"),
        ("KEY", "Drainage Line", "2.6", "Critical", "Low", 0.0, 40, 0.0, "20000", "100000"),
        ("COSTLY", "Park Facility", "2.5", "High", "Low", 0.0, 40, 0.0, "20000.01", "100000"),
        ("FREE", "Park Facility", "5.0", "High", "Low", 0.0, 0, None, "0", "0"),
    ]
    return spark.createDataFrame(rows, "asset_id string, asset_type string, s string, criticality string, flood_risk_zone string, "
                                       "age_years double, expected_life_years int, life_consumed_pct double, r string, v string").selectExpr(
        "*", "date_sub(date'2026-03-24', cast(age_years * 365.25 as int)) install_date", "cast(s as decimal(3,1)) latest_condition_score", "cast(r as decimal(38,2)) reactive_cost_24m_aud",
        "cast(v as decimal(18,2)) replacement_value_aud")


def by_id(df, column: str) -> dict:
    return {r.asset_id: r[column] for r in df.collect()}


def test_priority_and_recommendation_thresholds(rated):
    """Condition 24 a point, criticality 18, 11 or 6, flood 12, 6 or 1, age an eighth up to 100% and 18 beyond, cost 140 times its share."""
    assert by_id(reports.priority_score(rated), "priority_score") == pytest.approx({
        "OLD": 3.1 * 24 + 18 + 12 + 18, "POOR": 3 * 24 + 11 + 6 + 6.25 + 7, "EDGE": 2.8 * 24 + 11 + 1 + 12.5,
        "KEY": 2.4 * 24 + 18 + 1 + 28, "COSTLY": 2.5 * 24 + 11 + 1 + 28, "FREE": None}, abs=0.006)
    labels = {r.asset_id: r.recommendation.split()[0] for r in reports.renewal_recommendation(rated).collect()}
    assert labels == {"OLD": "Immediate", "POOR": "Prioritise", "EDGE": "Prioritise", "KEY": "Monitor", "COSTLY": "Review", "FREE": "Monitor"}


def test_priority_register_order(clean):
    got = reports.renewal_priority_register(rollups.asset_base(clean)).select("asset_id", "priority_score", "recommendation").collect()
    assert [r.asset_id for r in got] == ["B1", "R1", "P1"]
    assert [r.priority_score for r in got] == pytest.approx([116.81, 19.63, None])


def test_condition_model_and_outlook(rated):
    """5.1 less 3.8 for a whole life and the penalties, from 1 to 5; the workload grows below a score of 3.4."""
    assert by_id(rules.modelled_condition(rated), "expected_score") == {
        "OLD": 1.0, "POOR": 2.6, "EDGE": 2.9, "KEY": 4.6, "COSTLY": 4.8, "FREE": None}
    outlook = rules.maintenance_outlook(rated)
    assert by_id(outlook, "workload_factor") == pytest.approx({
        "OLD": 1.45 + 0.825, "POOR": 0.95 + 0.77, "EDGE": 0.95 + 0.66, "KEY": 1.15 + 0.44, "COSTLY": 0.85 + 0.495, "FREE": 0.85})
    assert by_id(outlook, "reactive_probability") == pytest.approx({
        "OLD": 0.418, "POOR": 0.4, "EDGE": 0.364, "KEY": 0.292, "COSTLY": 0.31, "FREE": 0.18})


def test_renewal_candidates_thresholds(rated):
    """Certain up to 2.2; critical assets also up to 2.6; estimates of 22, 40 and 58% of the value."""
    assert by_id(rules.renewal_candidates(rated), "likelihood") == {"OLD": 1.0, "POOR": 1.0, "EDGE": 1.0, "KEY": 0.55}
    key = rules.renewal_candidates(rated).where("asset_id = 'KEY'").first()
    assert (key.estimate_low_aud, key.estimate_mid_aud, key.estimate_high_aud) == (D("22000.00"), D("40000.00"), D("58000.00"))


def test_suburb_flood_risk(spark):
    """Made-up assets: places are ordered by assets at high risk, then by unplanned cost, then by name."""
    assets = {  # suburb, flood zone, score, recorded risk, unplanned cost
        "A": ("Hill", "High", 2.0, "High", 5), "B": ("Hill", "High", 2.5, "Critical", 0), "C": ("Bay", "Low", 4.0, "high", 7),
        "D": ("Ash", "Low", 5.0, "Low", 7), "E": ("Hill", "Low", None, "Moderate", 0), "F": (None, "Low", 1.0, "High", 99)}
    sited = {a: v for a, v in assets.items() if v[0]}
    small = small_clean(
        spark, asset_register=[{"asset_id": a} for a in [*assets, "never inspected"]],
        asset_sites=[{"location_id": f"L{a}", "asset_id": a, "suburb": v[0], "flood_risk_zone": v[1]} for a, v in sited.items()],
        inspections=[{"inspection_id": f"I{a}", "asset_id": a, "inspection_date": "2025-01-01", "condition_score": v[2], "risk_rating": v[3]}
                     for a, v in assets.items()],
        work_orders=[{"work_order_id": f"W{a}", "asset_id": a, "work_date": "2025-01-02", "planned_unplanned": "Unplanned"} for a in assets],
        cost_ledger=[{"cost_id": f"C{a}", "asset_id": a, "linked_work_order_id": f"W{a}", "amount_aud": D(v[4])} for a, v in assets.items()])
    assert texts(reports.suburb_flood_risk(small)) == [
        ("Hill", "High", "2", "2.25", "2", "5.00"), ("Ash", "Low", "1", "5.0", "0", "7.00"), ("Bay", "Low", "1", "4.0", "0", "7.00"),
        ("Hill", "Low", "1", None, "0", "0.00")]
