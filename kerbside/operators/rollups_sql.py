"""Reference SQL (DuckDB) for the per-asset rollups and the asset base."""

from __future__ import annotations

from ..functions.sql_text import half_up
from .cleaning_sql import with_clean

AS_OF = "DATE '2026-03-24'"
RECENT_FROM = "DATE '2024-01-01'"

_DAYS = f"date_diff('day', a.install_date, {AS_OF})"
AGE_EXPR = half_up(f"4 * {_DAYS}", "1461", 1, 0)
LIFE_EXPR = half_up(f"400 * {_DAYS}", "1461 * a.expected_life_years", 1, 0)

ROLLUP_CTES = f"""
latest_condition AS (
    SELECT inspection_id, asset_id, inspection_date, condition_score, condition_state, defect_count, risk_rating
    FROM clean_inspections c
    WHERE inspection_date IS NOT NULL
      AND inspection_date = (SELECT max(inspection_date) FROM clean_inspections x WHERE x.asset_id = c.asset_id)
),
maintenance_rollup AS (
    SELECT asset_id, count(*)::BIGINT AS work_order_count,
           count(*) FILTER (WHERE planned_unplanned = 'Unplanned')::BIGINT AS reactive_work_order_count,
           max(work_date) AS last_work_date
    FROM clean_work_orders GROUP BY asset_id
),
reactive_pairs AS (
    SELECT m.asset_id, m.work_date, c.amount_aud
    FROM clean_work_orders m LEFT JOIN clean_costs c ON m.work_order_id = c.linked_work_order_id
    WHERE m.planned_unplanned = 'Unplanned'
),
reactive_rollup AS (
    SELECT asset_id, count(*)::BIGINT AS reactive_work_orders,
           COALESCE(sum(amount_aud), 0)::DECIMAL(38,2) AS reactive_cost_aud
    FROM reactive_pairs GROUP BY asset_id
),
recent_reactive_rollup AS (
    SELECT asset_id, COALESCE(sum(amount_aud), 0)::DECIMAL(38,2) AS reactive_cost_24m_aud
    FROM reactive_pairs WHERE work_date >= {RECENT_FROM} GROUP BY asset_id
),
asset_lifecycle AS (
    SELECT a.asset_id, {AGE_EXPR} AS age_years, {LIFE_EXPR} AS life_consumed_pct FROM clean_assets a
),
work_cost_pairs AS (
    SELECT strftime(m.work_date, '%Y-%m') AS work_month, m.planned_unplanned, c.amount_aud
    FROM clean_work_orders m LEFT JOIN clean_costs c ON m.work_order_id = c.linked_work_order_id
),
monthly_work_cost AS (
    SELECT work_month, planned_unplanned, count(*)::BIGINT AS work_orders,
           COALESCE(sum(amount_aud), 0)::DECIMAL(38,2) AS total_cost_aud
    FROM work_cost_pairs GROUP BY work_month, planned_unplanned
)
"""


def with_rollups(body: str, extra_ctes: str = "") -> str:
    """A full statement over the cleaning and rollup CTEs."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return with_clean(body, ROLLUP_CTES + more)


LATEST_CONDITION_SQL = with_rollups("SELECT * FROM latest_condition")
MAINTENANCE_ROLLUP_SQL = with_rollups("SELECT * FROM maintenance_rollup")
REACTIVE_ROLLUP_SQL = with_rollups("SELECT * FROM reactive_rollup")
RECENT_REACTIVE_ROLLUP_SQL = with_rollups("SELECT * FROM recent_reactive_rollup")
ASSET_LIFECYCLE_SQL = with_rollups("SELECT * FROM asset_lifecycle")
MONTHLY_WORK_COST_SQL = with_rollups("SELECT * FROM monthly_work_cost")
