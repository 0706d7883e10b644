"""Reference SQL (DuckDB) for the trends, cubes and period analyses."""

from __future__ import annotations

from ..functions.sql_text import half_up
from .reports_sql import ANNUAL_CONDITION_TREND_SQL, MONTHLY_MAINTENANCE_TREND_SQL
from .rollups_sql import AS_OF, with_rollups
from .rules_sql import with_rules

FISCAL_YEAR_SPEND_SQL = with_rules(
    """
SELECT f.derived_fiscal_year AS fiscal_year, c.cost_type, c.funding_source, count(*)::BIGINT AS cost_rows,
       COALESCE(sum(c.amount_aud), 0)::DECIMAL(38,2) AS total_aud
FROM clean_costs c JOIN fiscal_year_label f ON f.cost_id = c.cost_id
GROUP BY ALL
"""
)


ANNUAL_CONDITION_SNAPSHOT_SQL = with_rollups(
    f"""
SELECT y.year_end, a.asset_type, count(*)::BIGINT AS assets,
       {half_up("sum(s.state)", "count(s.state)", 2)} AS avg_score,
       count(*) FILTER (WHERE s.state < 2.5)::BIGINT AS poor_assets
FROM years y
JOIN states s ON s.year_end = y.year_end
JOIN clean_assets a ON a.asset_id = s.asset_id
GROUP BY ALL
""",
    """
years AS (
    SELECT make_date(CAST(y AS INTEGER), 12, 31) AS year_end FROM range(2019, 2026) t(y)
),
scored AS (
    SELECT asset_id, inspection_date, condition_score FROM clean_inspections
    WHERE inspection_date IS NOT NULL AND condition_score IS NOT NULL
),
last_day AS (
    SELECT y.year_end, s.asset_id, max(s.inspection_date) AS d
    FROM years y JOIN scored s ON s.inspection_date <= y.year_end
    GROUP BY ALL
),
states AS (
    SELECT l.year_end, l.asset_id, min(s.condition_score) AS state
    FROM last_day l JOIN scored s ON s.asset_id = l.asset_id AND s.inspection_date = l.d
    GROUP BY ALL
)
""",
)

ASSET_CONDITION_HISTORY_SQL = with_rollups(
    f"""
SELECT asset_id, year(inspection_date)::INTEGER AS inspection_year, count(*)::BIGINT AS inspections,
       count(condition_score)::BIGINT AS scored,
       {half_up("sum(condition_score)", "count(condition_score)", 2)} AS mean_score,
       min(condition_score) AS min_score, max(condition_score) AS max_score
FROM clean_inspections WHERE inspection_date IS NOT NULL
GROUP BY ALL
"""
)

INSPECTOR_WORKLOAD_SQL = with_rollups(
    f"""
SELECT inspector, year(inspection_date)::INTEGER AS inspection_year, count(*)::BIGINT AS inspections,
       count(DISTINCT asset_id)::BIGINT AS assets,
       {half_up("sum(condition_score)", "count(condition_score)", 2)} AS avg_score,
       {half_up("sum(defect_count) FILTER (WHERE defect_count >= 0)", "count(defect_count) FILTER (WHERE defect_count >= 0)", 2)} AS avg_defects
FROM clean_inspections WHERE inspection_date IS NOT NULL
GROUP BY ALL
"""
)

ROLLING_12M_SPEND_SQL = with_rollups(
    """
SELECT t.asset_type, strftime(m.month_start, '%Y-%m') AS cost_month,
       COALESCE((SELECT sum(s.amount_aud) FROM spend s
                 WHERE s.asset_type IS NOT DISTINCT FROM t.asset_type AND s.month_start = m.month_start), 0)::DECIMAL(38,2) AS month_aud,
       COALESCE((SELECT sum(s.amount_aud) FROM spend s
                 WHERE s.asset_type IS NOT DISTINCT FROM t.asset_type
                   AND s.month_start > m.month_start - INTERVAL 12 MONTH
                   AND s.month_start <= m.month_start), 0)::DECIMAL(38,2) AS trailing_12m_aud
FROM (SELECT DISTINCT asset_type FROM spend) t
CROSS JOIN months m
""",
    """
spend AS (
    SELECT a.asset_type, date_trunc('month', c.cost_date) AS month_start, c.amount_aud
    FROM clean_costs c JOIN clean_assets a ON a.asset_id = c.asset_id
    WHERE c.cost_date IS NOT NULL AND c.amount_aud IS NOT NULL
),
months AS (
    SELECT CAST(g AS DATE) AS month_start
    FROM generate_series(DATE '2021-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) t(g)
)
""",
)

DEFECT_CATEGORY_TREND_SQL = with_rollups(
    f"""
SELECT year(w.work_date)::INTEGER AS work_year, a.asset_type, w.defect_category, count(*)::BIGINT AS work_orders,
       count(*) FILTER (WHERE w.planned_unplanned = 'Unplanned')::BIGINT AS unplanned_orders,
       {half_up("100 * count(*) FILTER (WHERE w.planned_unplanned = 'Unplanned')", "count(*)", 2, 0)} AS unplanned_share_pct
FROM clean_work_orders w JOIN clean_assets a ON a.asset_id = w.asset_id
WHERE w.work_date IS NOT NULL
GROUP BY ALL
"""
)

CONDITION_CHANGE_SQL = f"""
WITH t AS ({ANNUAL_CONDITION_TREND_SQL})
SELECT s.asset_type, s.avg_condition_score AS start_avg, e.avg_condition_score AS end_avg,
       e.avg_condition_score - s.avg_condition_score AS change
FROM t s JOIN t e ON e.asset_type IS NOT DISTINCT FROM s.asset_type
WHERE s.inspection_year = '2022' AND e.inspection_year = '2025'
ORDER BY change ASC, s.asset_type ASC NULLS FIRST
"""


REACTIVE_SHARE_ALERTS_SQL = f"""
WITH t AS ({MONTHLY_MAINTENANCE_TREND_SQL})
SELECT work_month, reactive_share_pct, CASE WHEN reactive_share_pct > 50 THEN 'peak' ELSE 'watch' END AS alert_level
FROM t WHERE work_month IS NOT NULL AND reactive_share_pct > 35
ORDER BY work_month
"""

TOP_REACTIVE_ASSETS_BY_SUBURB_SQL = with_rollups(
    """
SELECT suburb, rank, asset_id, asset_type, reactive_cost_24m_aud FROM (
    SELECT s.suburb, a.asset_id, a.asset_type,
           COALESCE(r.reactive_cost_24m_aud, 0)::DECIMAL(38,2) AS reactive_cost_24m_aud,
           row_number() OVER (PARTITION BY s.suburb
                              ORDER BY COALESCE(r.reactive_cost_24m_aud, 0) DESC, a.asset_id ASC)::INTEGER AS rank
    FROM clean_assets a
    JOIN clean_sites s ON s.asset_id = a.asset_id
    LEFT JOIN recent_reactive_rollup r ON r.asset_id = a.asset_id
) WHERE rank <= 5
"""
)

INSPECTION_OVERDUE_SQL = with_rollups(
    f"""
SELECT a.asset_id, a.asset_type, a.criticality, l.last_inspection_date,
       date_diff('day', l.last_inspection_date, {AS_OF})::INTEGER AS days_since
FROM clean_assets a
LEFT JOIN (SELECT asset_id, max(inspection_date) AS last_inspection_date FROM clean_inspections GROUP BY asset_id) l
       ON l.asset_id = a.asset_id
WHERE a.status = 'Active'
  AND (l.last_inspection_date IS NULL OR date_diff('day', l.last_inspection_date, {AS_OF}) > 365)
"""
)

MAINTENANCE_SPEND_RATIO_SQL = with_rules(
    f"""
SELECT s.asset_type, s.fiscal_year, s.maintenance_spend_aud, v.replacement_value_aud,
       {half_up("100 * s.maintenance_spend_aud", "v.replacement_value_aud", 2)} AS spend_pct
FROM (
    SELECT a.asset_type, f.derived_fiscal_year AS fiscal_year,
           COALESCE(sum(c.amount_aud), 0)::DECIMAL(38,2) AS maintenance_spend_aud
    FROM clean_costs c
    JOIN fiscal_year_label f ON f.cost_id = c.cost_id
    JOIN clean_assets a ON a.asset_id = c.asset_id
    WHERE c.linked_work_order_id IS NOT NULL AND c.cost_date IS NOT NULL
    GROUP BY ALL
) s
JOIN (
    SELECT asset_type, COALESCE(sum(replacement_value_aud), 0)::DECIMAL(38,2) AS replacement_value_aud
    FROM clean_assets GROUP BY asset_type
) v ON v.asset_type IS NOT DISTINCT FROM s.asset_type
"""
)
