"""Every query that has reference SQL returns the same rows as that SQL.

The Spark jobs and the DuckDB statements are written independently; they
run over the same extracts, at a mid-size scale and over the odd copy with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from kerbside import jobs
from kerbside.operators import cleaning_sql as CS
from kerbside.operators import outcomes_sql as OS
from kerbside.operators import reports_sql as PS
from kerbside.operators import rollups_sql as RS
from kerbside.operators import rules_sql as LS
from kerbside.operators import trends_sql as TS

from .compare import diff_rows, duck_rows

CASES = {
    "clean_assets": CS.CLEAN_ASSETS_SQL,
    "clean_sites": CS.CLEAN_SITES_SQL,
    "clean_inspections": CS.CLEAN_INSPECTIONS_SQL,
    "clean_work_orders": CS.CLEAN_WORK_ORDERS_SQL,
    "clean_costs": CS.CLEAN_COSTS_SQL,
    "cleaning_row_counts": CS.CLEANING_ROW_COUNTS_SQL,
    "latest_condition": RS.LATEST_CONDITION_SQL,
    "maintenance_rollup": RS.MAINTENANCE_ROLLUP_SQL,
    "reactive_rollup": RS.REACTIVE_ROLLUP_SQL,
    "recent_reactive_rollup": RS.RECENT_REACTIVE_ROLLUP_SQL,
    "asset_lifecycle": RS.ASSET_LIFECYCLE_SQL,
    "monthly_work_cost": RS.MONTHLY_WORK_COST_SQL,
    "monthly_maintenance_trend": PS.MONTHLY_MAINTENANCE_TREND_SQL,
    "monthly_spend_trend": PS.MONTHLY_SPEND_TREND_SQL,
    "annual_condition_trend": PS.ANNUAL_CONDITION_TREND_SQL,
    "fiscal_year_label": LS.FISCAL_YEAR_LABEL_SQL,
    "condition_state_label": LS.CONDITION_STATE_LABEL_SQL,
    "risk_rating_label": LS.RISK_RATING_LABEL_SQL,
    "flood_zone_estimate": LS.FLOOD_ZONE_ESTIMATE_SQL,
    "asset_criticality_rule": LS.ASSET_CRITICALITY_RULE_SQL,
    "condition_state_audit": LS.CONDITION_STATE_AUDIT_SQL,
    "risk_rating_audit": LS.RISK_RATING_AUDIT_SQL,
    "flood_zone_audit": LS.FLOOD_ZONE_AUDIT_SQL,
    "criticality_audit": LS.CRITICALITY_AUDIT_SQL,
    "fiscal_year_audit": LS.FISCAL_YEAR_AUDIT_SQL,
    "condition_forecast": LS.CONDITION_FORECAST_SQL,
    "work_cost_estimate": LS.WORK_COST_ESTIMATE_SQL,
    "post_work_costs": LS.POST_WORK_COSTS_SQL,
    "cost_estimate_variance": LS.COST_ESTIMATE_VARIANCE_SQL,
    "key_violations": LS.KEY_VIOLATIONS_SQL,
    "site_coverage_gaps": LS.SITE_COVERAGE_GAPS_SQL,
    "cost_order_reconciliation": LS.COST_ORDER_RECONCILIATION_SQL,
    "extract_arrival_lag": LS.EXTRACT_ARRIVAL_LAG_SQL,
    "fiscal_year_spend": TS.FISCAL_YEAR_SPEND_SQL,
    "annual_condition_snapshot": TS.ANNUAL_CONDITION_SNAPSHOT_SQL,
    "asset_condition_history": TS.ASSET_CONDITION_HISTORY_SQL,
    "inspector_workload": TS.INSPECTOR_WORKLOAD_SQL,
    "rolling_12m_spend": TS.ROLLING_12M_SPEND_SQL,
    "defect_category_trend": TS.DEFECT_CATEGORY_TREND_SQL,
    "condition_change": TS.CONDITION_CHANGE_SQL,
    "reactive_share_alerts": TS.REACTIVE_SHARE_ALERTS_SQL,
    "top_reactive_assets_by_suburb": TS.TOP_REACTIVE_ASSETS_BY_SUBURB_SQL,
    "inspection_overdue": TS.INSPECTION_OVERDUE_SQL,
    "maintenance_spend_ratio": TS.MAINTENANCE_SPEND_RATIO_SQL,
    "condition_after_work": OS.CONDITION_AFTER_WORK_SQL,
    "repeat_repairs": OS.REPEAT_REPAIRS_SQL,
}

ORDERED = {
    "condition_change",
    "reactive_share_alerts",
    "kpi_summary",
    "renewal_priority_register",
    "monthly_maintenance_trend",
    "monthly_spend_trend",
    "annual_condition_trend",
    "asset_type_summary",
    "asset_type_kpis",
    "suburb_risk_summary",
    "suburb_flood_risk",
}


def check(spark, data_dir: str, name: str, sql: str) -> None:
    df = getattr(jobs, name)(spark, data_dir)
    rows = df.collect()
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    problems = diff_rows(rows, expected, ordered=name in ORDERED)
    assert not problems, f"{name}: " + "; ".join(problems)


@pytest.mark.parametrize("name", sorted(CASES))
def test_mid_scale(spark, mid_dir, name):
    check(spark, mid_dir, name, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name, CASES[name])
