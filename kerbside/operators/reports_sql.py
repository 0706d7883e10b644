"""Reference SQL (DuckDB) for the dashboard and analyst reports."""

from __future__ import annotations

from ..functions.sql_text import half_up, round_half_away
from .rollups_sql import with_rollups

_MONTHLY = """
monthly AS (
    SELECT work_month, sum(work_orders)::BIGINT AS orders, sum(total_cost_aud)::DECIMAL(38,2) AS cost,
           COALESCE(sum(CASE WHEN planned_unplanned = 'Unplanned' THEN total_cost_aud END), 0)::DECIMAL(38,2) AS unplanned_cost
    FROM monthly_work_cost GROUP BY work_month
)
"""

MONTHLY_MAINTENANCE_TREND_SQL = with_rollups(
    f"""
SELECT work_month, orders AS total_work_orders, cost AS total_cost_aud,
       {half_up("100 * unplanned_cost", "cost", 2)} AS reactive_share_pct
FROM monthly ORDER BY work_month ASC NULLS FIRST
""",
    _MONTHLY,
)
MONTHLY_SPEND_TREND_SQL = with_rollups(
    f"""
SELECT work_month, orders AS work_orders, cost AS total_spend_aud, unplanned_cost AS reactive_spend_aud,
       {half_up("100 * unplanned_cost", "cost", 2)} AS reactive_share_pct
FROM monthly ORDER BY work_month ASC NULLS FIRST
""",
    _MONTHLY,
)

ANNUAL_CONDITION_TREND_SQL = with_rollups(
    f"""
SELECT strftime(c.inspection_date, '%Y') AS inspection_year, a.asset_type,
       {half_up("sum(c.condition_score)", "count(c.condition_score)", 2)} AS avg_condition_score,
       count(*) FILTER (WHERE c.condition_score < 2.5)::BIGINT AS poor_critical_assets
FROM clean_inspections c JOIN clean_assets a ON c.asset_id = a.asset_id
GROUP BY 1, 2 ORDER BY 1 ASC NULLS FIRST, 2 ASC NULLS FIRST
"""
)


