"""Reference SQL (DuckDB) for the outcomes of work, stated row by row without reductions."""

from __future__ import annotations

from ..functions.sql_text import half_up
from .cleaning_sql import with_clean

_SCORED = """(SELECT asset_id, inspection_date AS day, min(condition_score) AS score FROM clean_inspections
      WHERE inspection_date IS NOT NULL AND condition_score BETWEEN 1 AND 5 GROUP BY ALL)"""

CONDITION_AFTER_WORK_SQL = with_clean(
    f"""
SELECT asset_type, count(*)::BIGINT AS works, count(after - before)::BIGINT AS measured_works,
       {half_up("sum(before) FILTER (after IS NOT NULL)", "count(after - before)", 2)} AS avg_before,
       {half_up("sum(after) FILTER (before IS NOT NULL)", "count(after - before)", 2)} AS avg_after,
       {half_up("sum(after - before)", "count(after - before)", 2)} AS avg_change,
       count(*) FILTER (after > before)::BIGINT AS improved_works
FROM (
    SELECT w.work_order_id, a.asset_type,
           arg_max(s.score, s.day) FILTER (s.day < w.work_date) AS before,
           arg_min(s.score, s.day) FILTER (s.day > w.work_date) AS after
    FROM clean_work_orders w JOIN clean_assets a ON a.asset_id = w.asset_id
    LEFT JOIN {_SCORED} s ON s.asset_id = w.asset_id
    WHERE w.status = 'Completed' AND w.work_date IS NOT NULL
      AND w.maintenance_type IN ('Minor Renewal', 'Emergency Repair')
    GROUP BY ALL
)
GROUP BY asset_type
"""
)

REPEAT_REPAIRS_SQL = with_clean(
    """
SELECT asset_id, defect_category, min(work_date) AS first_date, max(work_date) AS last_date,
       count(*)::BIGINT AS orders, COALESCE(sum(cost), 0)::DECIMAL(38,2) AS cost_aud
FROM (
    SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY asset_id, defect_category ORDER BY work_date, work_order_id
                                               ROWS UNBOUNDED PRECEDING) AS run
    FROM (
        SELECT w.*, (SELECT sum(c.amount_aud) FROM clean_costs c WHERE c.linked_work_order_id = w.work_order_id) AS cost,
               work_date - lag(work_date) OVER (PARTITION BY asset_id, defect_category ORDER BY work_date, work_order_id) AS gap
        FROM clean_work_orders w
        WHERE planned_unplanned = 'Unplanned' AND status = 'Completed' AND work_date IS NOT NULL AND defect_category <> ''
    )
)
GROUP BY asset_id, defect_category, run HAVING count(*) > 1
"""
)
