"""Reference SQL (DuckDB) for the statistical summaries.

The least-squares fits are stated exactly.  For the sketch-based summaries
the statements give the exact inputs (each group's values, or exact distinct
counts) that the approximate answers are checked against.
"""

from __future__ import annotations

from .cleaning_sql import with_clean

CONDITION_DETERIORATION_SLOPE_SQL = with_clean(
    """
SELECT asset_id, count(*)::BIGINT AS points, regr_slope(y, x) AS slope_per_year, regr_intercept(y, x) AS intercept
FROM (
    SELECT asset_id, inspection_date, condition_score::DOUBLE AS y,
           date_diff('day', DATE '2019-01-01', inspection_date)::DOUBLE / 365.25 AS x
    FROM clean_inspections
    WHERE inspection_date IS NOT NULL AND condition_score BETWEEN 1 AND 5
)
GROUP BY asset_id
HAVING count(*) >= 3 AND count(DISTINCT inspection_date) >= 2
"""
)

DETERIORATION_MODEL_FIT_SQL = with_clean(
    """
SELECT asset_type, count(*)::BIGINT AS rows, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
       regr_r2(y, x) AS r2
FROM (
    SELECT a.asset_type, i.condition_score::DOUBLE AS y,
           (date_diff('day', a.install_date, i.inspection_date)::DOUBLE / 365.25) / a.expected_life_years::DOUBLE AS x
    FROM clean_inspections i JOIN clean_assets a ON a.asset_id = i.asset_id
    WHERE i.inspection_date IS NOT NULL AND i.condition_score BETWEEN 1 AND 5
      AND a.install_date IS NOT NULL AND a.expected_life_years > 0
)
GROUP BY asset_type
HAVING count(DISTINCT x) >= 2
"""
)

SCORES_BY_TYPE_YEAR_SQL = with_clean(
    """
SELECT a.asset_type, year(i.inspection_date)::INTEGER AS inspection_year, list(i.condition_score::DOUBLE) AS scores
FROM clean_inspections i JOIN clean_assets a ON a.asset_id = i.asset_id
WHERE i.inspection_date IS NOT NULL AND i.condition_score IS NOT NULL
GROUP BY ALL
"""
)

ORDER_COSTS_BY_TYPE_SQL = with_clean(
    """
SELECT maintenance_type, list(order_cost) AS costs FROM (
    SELECT w.work_order_id, w.maintenance_type, COALESCE(sum(c.amount_aud), 0)::DOUBLE AS order_cost
    FROM clean_work_orders w JOIN clean_costs c ON c.linked_work_order_id = w.work_order_id
    GROUP BY ALL
) GROUP BY maintenance_type
"""
)

DISTINCT_ASSETS_MONTHLY_SQL = with_clean(
    """
SELECT strftime(inspection_date, '%Y-%m') AS inspection_month, count(*)::BIGINT AS inspections,
       count(DISTINCT asset_id)::BIGINT AS assets
FROM clean_inspections WHERE inspection_date IS NOT NULL
GROUP BY ALL
"""
)
