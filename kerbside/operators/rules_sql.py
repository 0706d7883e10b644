"""Reference SQL (DuckDB) for the business-rule labels, the label audits and the data-quality audits."""

from __future__ import annotations

from ..functions.sql_text import half_up, strict_date
from .cleaning_sql import with_clean

RULE_CTES = """
fiscal_year_label AS (
    SELECT cost_id, cost_date,
           CASE WHEN cost_date IS NOT NULL
                THEN 'FY' || CAST(year(cost_date) + CASE WHEN month(cost_date) >= 7 THEN 1 ELSE 0 END AS VARCHAR)
           END AS derived_fiscal_year
    FROM clean_costs
),
condition_state_label AS (
    SELECT inspection_id, condition_score,
           CASE WHEN condition_score IS NULL THEN NULL
                WHEN condition_score >= 4.5 THEN 'Excellent'
                WHEN condition_score >= 3.5 THEN 'Good'
                WHEN condition_score >= 2.5 THEN 'Fair'
                WHEN condition_score >= 1.5 THEN 'Poor'
                ELSE 'Critical' END AS derived_state
    FROM clean_inspections
),
risk_index_rows AS (
    SELECT i.inspection_id, s.location_id,
           (5.0::DOUBLE - i.condition_score::DOUBLE)
             + CASE a.criticality WHEN 'Medium' THEN 0.0 WHEN 'High' THEN 0.35 WHEN 'Critical' THEN 0.65 END::DOUBLE
             + CASE s.flood_risk_zone WHEN 'Low' THEN 0.0 WHEN 'Moderate' THEN 0.2 WHEN 'High' THEN 0.45 END::DOUBLE
             AS risk_index
    FROM clean_inspections i
    JOIN clean_assets a ON i.asset_id = a.asset_id
    JOIN clean_sites s ON i.asset_id = s.asset_id
),
risk_rating_label AS (
    SELECT inspection_id, location_id, risk_index,
           CASE WHEN risk_index IS NULL THEN NULL
                WHEN risk_index >= 4.0 THEN 'Critical'
                WHEN risk_index >= 2.9 THEN 'High'
                WHEN risk_index >= 1.8 THEN 'Moderate'
                ELSE 'Low' END AS derived_risk
    FROM risk_index_rows
),
flood_exposure_rows AS (
    SELECT s.location_id, s.asset_id, s.suburb,
           e.flood_bias + CASE WHEN a.asset_type IN ('Bridge', 'Drainage Line') THEN 0.12 ELSE 0.0 END AS exposure
    FROM clean_sites s
    LEFT JOIN suburb_exposure e ON e.suburb = s.suburb
    LEFT JOIN clean_assets a ON a.asset_id = s.asset_id
),
flood_zone_estimate AS (
    SELECT location_id, asset_id, suburb, exposure,
           CASE WHEN exposure IS NULL THEN NULL
                WHEN exposure >= 0.68 THEN 'High'
                WHEN exposure >= 0.38 THEN 'Moderate'
                ELSE 'Low' END AS estimated_zone
    FROM flood_exposure_rows
),
asset_criticality_rule AS (
    SELECT a.asset_id, s.location_id, a.asset_type, s.suburb,
           CASE WHEN a.asset_type IN ('Bridge', 'Community Building') THEN 'Critical'
                WHEN a.asset_type IN ('Road Segment', 'Drainage Line') AND e.priority_area IS TRUE THEN 'High'
                ELSE 'Medium' END AS derived_criticality
    FROM clean_assets a
    LEFT JOIN clean_sites s ON s.asset_id = a.asset_id
    LEFT JOIN suburb_exposure e ON e.suburb = s.suburb
)
"""


def with_rules(body: str) -> str:
    """A full statement over the cleaning and rule CTEs."""
    return with_clean(body, RULE_CTES)


FISCAL_YEAR_LABEL_SQL = with_rules("SELECT * FROM fiscal_year_label")
CONDITION_STATE_LABEL_SQL = with_rules("SELECT * FROM condition_state_label")
RISK_RATING_LABEL_SQL = with_rules("SELECT * FROM risk_rating_label")
FLOOD_ZONE_ESTIMATE_SQL = with_rules("SELECT * FROM flood_zone_estimate")
ASSET_CRITICALITY_RULE_SQL = with_rules("SELECT * FROM asset_criticality_rule")

CONDITION_STATE_AUDIT_SQL = with_rules(
    """
SELECT i.condition_state AS stored_state, l.derived_state, count(*)::BIGINT AS inspection_count
FROM condition_state_label l JOIN clean_inspections i ON i.inspection_id = l.inspection_id
WHERE l.condition_score IS NOT NULL AND i.condition_state IS DISTINCT FROM l.derived_state
GROUP BY ALL
"""
)

RISK_RATING_AUDIT_SQL = with_rules(
    """
SELECT i.risk_rating AS stored_rating, l.derived_risk, count(*)::BIGINT AS pair_count
FROM risk_rating_label l JOIN clean_inspections i ON i.inspection_id = l.inspection_id
WHERE l.derived_risk IS NOT NULL AND i.risk_rating IS DISTINCT FROM l.derived_risk
GROUP BY ALL
"""
)

FLOOD_ZONE_AUDIT_SQL = with_rules(
    """
SELECT s.flood_risk_zone AS recorded_zone, f.estimated_zone, count(*)::BIGINT AS site_count,
       s.flood_risk_zone = f.estimated_zone AS agrees
FROM flood_zone_estimate f JOIN clean_sites s ON s.location_id = f.location_id
WHERE f.estimated_zone IS NOT NULL
GROUP BY ALL
"""
)

CRITICALITY_AUDIT_SQL = with_rules(
    """
SELECT r.asset_id, r.location_id, a.criticality AS recorded_criticality, r.derived_criticality
FROM asset_criticality_rule r JOIN clean_assets a ON a.asset_id = r.asset_id
WHERE a.criticality IS DISTINCT FROM r.derived_criticality
"""
)

FISCAL_YEAR_AUDIT_SQL = with_rules(
    """
SELECT f.cost_id, f.cost_date, c.fiscal_year AS stored_fiscal_year, f.derived_fiscal_year
FROM fiscal_year_label f JOIN clean_costs c ON c.cost_id = f.cost_id
WHERE f.derived_fiscal_year IS NOT NULL AND c.fiscal_year IS DISTINCT FROM f.derived_fiscal_year
"""
)

KEY_VIOLATIONS_SQL = """
WITH ids AS (
    SELECT 'asset_register' AS table_name, trim(asset_id) AS k FROM asset_register
    UNION ALL SELECT 'asset_sites', trim(location_id) FROM asset_sites
    UNION ALL SELECT 'inspections', trim(inspection_id) FROM inspections
    UNION ALL SELECT 'work_orders', trim(work_order_id) FROM work_orders
    UNION ALL SELECT 'cost_ledger', trim(cost_id) FROM cost_ledger
),
registered AS (
    SELECT DISTINCT trim(asset_id) AS k FROM asset_register WHERE trim(asset_id) <> ''
),
named AS (
    SELECT 'asset_sites' AS table_name, trim(asset_id) AS k FROM asset_sites
    UNION ALL SELECT 'inspections', trim(asset_id) FROM inspections
    UNION ALL SELECT 'work_orders', trim(asset_id) FROM work_orders
    UNION ALL SELECT 'cost_ledger', trim(asset_id) FROM cost_ledger
),
orders AS (
    SELECT DISTINCT trim(work_order_id) AS k FROM work_orders WHERE trim(work_order_id) <> ''
)
SELECT table_name, 'duplicate_key' AS rule, k AS key, count(*)::BIGINT AS row_count
FROM ids WHERE k <> '' GROUP BY table_name, k HAVING count(*) > 1
UNION ALL
SELECT table_name, 'orphan_asset', k, count(*)::BIGINT
FROM named WHERE k <> '' AND k NOT IN (SELECT k FROM registered) GROUP BY table_name, k
UNION ALL
SELECT 'cost_ledger', 'orphan_work_order', trim(linked_work_order_id), count(*)::BIGINT
FROM cost_ledger
WHERE trim(linked_work_order_id) <> '' AND trim(linked_work_order_id) NOT IN (SELECT k FROM orders)
GROUP BY trim(linked_work_order_id)
"""

SITE_COVERAGE_GAPS_SQL = with_clean(
    """
SELECT asset_id, asset_type, site_count, CASE WHEN site_count = 0 THEN 'no_site' ELSE 'multiple_sites' END AS gap
FROM (
    SELECT a.asset_id, a.asset_type, count(s.location_id)::BIGINT AS site_count
    FROM clean_assets a LEFT JOIN (SELECT asset_id, 1 AS location_id FROM clean_sites) s ON s.asset_id = a.asset_id
    GROUP BY ALL
) WHERE site_count <> 1
"""
)

COST_ORDER_RECONCILIATION_SQL = with_clean(
    """
SELECT 'no_cost' AS issue, w.work_order_id AS ref_id, 0::BIGINT AS cost_rows, 0::DECIMAL(38,2) AS amount_aud
FROM clean_work_orders w
WHERE w.status = 'Completed'
  AND NOT EXISTS (SELECT 1 FROM clean_costs c WHERE c.linked_work_order_id = w.work_order_id)
UNION ALL
SELECT 'several_costs', w.work_order_id, count(*)::BIGINT, COALESCE(sum(c.amount_aud), 0)::DECIMAL(38,2)
FROM clean_work_orders w JOIN clean_costs c ON c.linked_work_order_id = w.work_order_id
GROUP BY w.work_order_id HAVING count(*) > 1
UNION ALL
SELECT 'orphan_link', c.cost_id, 1::BIGINT, COALESCE(c.amount_aud, 0)::DECIMAL(38,2)
FROM clean_costs c
WHERE c.linked_work_order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_work_orders w WHERE w.work_order_id = c.linked_work_order_id)
UNION ALL
SELECT 'asset_mismatch', c.cost_id, 1::BIGINT, COALESCE(c.amount_aud, 0)::DECIMAL(38,2)
FROM clean_costs c JOIN clean_work_orders w ON w.work_order_id = c.linked_work_order_id
WHERE c.asset_id IS DISTINCT FROM w.asset_id
"""
)

EXTRACT_ARRIVAL_LAG_SQL = f"""
WITH events AS (
    SELECT 'inspections' AS table_name, {strict_date('inspection_date')} AS event_date, exported_at FROM inspections
    UNION ALL SELECT 'work_orders', {strict_date('work_date')}, exported_at FROM work_orders
    UNION ALL SELECT 'cost_ledger', {strict_date('cost_date')}, exported_at FROM cost_ledger
),
lags AS (
    SELECT table_name, strftime(event_date, '%Y-%m') AS event_month,
           date_diff('day', event_date, CAST(timezone('UTC', exported_at) AS DATE)) AS lag_days
    FROM events WHERE event_date IS NOT NULL
)
SELECT table_name, event_month, count(*)::BIGINT AS rows, count(*) FILTER (WHERE lag_days > 30)::BIGINT AS late_rows,
       max(lag_days)::INTEGER AS max_lag_days
FROM lags GROUP BY ALL
"""

_TYPE_PENALTY = """CASE {t} WHEN 'Road Segment' THEN 0.30 WHEN 'Footpath' THEN 0.20 WHEN 'Drainage Line' THEN 0.28
    WHEN 'Bridge' THEN 0.35 WHEN 'Park Facility' THEN 0.16 WHEN 'Community Building' THEN 0.22 END::DOUBLE"""
_FLOOD_PENALTY = "CASE {z} WHEN 'Low' THEN 0.0 WHEN 'Moderate' THEN 0.25 WHEN 'High' THEN 0.55 END::DOUBLE"
_CRIT_PENALTY = "CASE {c} WHEN 'Medium' THEN 0.0 WHEN 'High' THEN 0.12 WHEN 'Critical' THEN 0.18 END::DOUBLE"


def _modelled(install: str, at: str, life: str, t: str, z: str, c: str) -> str:
    age = f"(date_diff('day', {install}, {at})::DOUBLE / 365.25)"
    raw = (
        f"(5.1::DOUBLE - 3.8::DOUBLE * {age} / CASE WHEN {life} > 0 THEN {life}::DOUBLE END"
        f" - {_TYPE_PENALTY.format(t=t)} - {_FLOOD_PENALTY.format(z=z)} - {_CRIT_PENALTY.format(c=c)})"
    )
    rounded = f"(sign({raw}) * floor(abs({raw}) * 10.0 + 0.5) / 10.0)"
    # DuckDB's least and greatest skip NULLs; a NULL input must stay NULL.
    return f"CASE WHEN {raw} IS NOT NULL THEN least(greatest({rounded}, 1.0), 5.0) END"


CONDITION_FORECAST_SQL = with_clean(
    f"""
SELECT a.asset_id, y.year_end,
       {_modelled('a.install_date', 'y.year_end', 'a.expected_life_years', 'a.asset_type', 's.flood_risk_zone', 'a.criticality')} AS forecast_score
FROM clean_assets a
LEFT JOIN clean_sites s ON s.asset_id = a.asset_id
CROSS JOIN (SELECT make_date(CAST(y AS INTEGER), 12, 31) AS year_end FROM range(2026, 2036) t(y)) y
"""
)

_ESTIMATE_CTES = """
estimates AS (
    SELECT w.work_order_id, w.asset_id, a.asset_type, w.maintenance_type, w.work_date, w.planned_unplanned,
           (a.asset_type IN ('Bridge', 'Community Building') OR w.labor_hours > 16) AS contractor_needed,
           round((w.labor_hours * CASE WHEN a.asset_type IN ('Bridge', 'Community Building') OR w.labor_hours > 16
                                       THEN 155 ELSE 110 END
                  + 1450 * CASE w.maintenance_type WHEN 'Preventive Maintenance' THEN 0.55
                               WHEN 'Routine Servicing' THEN 0.40 WHEN 'Reactive Repair' THEN 1.00
                               WHEN 'Defect Rectification' THEN 0.95 WHEN 'Emergency Repair' THEN 1.65
                               WHEN 'Minor Renewal' THEN 2.25 END)
                 * CASE WHEN a.asset_type = 'Bridge' THEN 1.55
                        WHEN a.asset_type = 'Community Building' THEN 1.35
                        WHEN a.asset_type = 'Drainage Line' AND w.maintenance_type IN ('Emergency Repair', 'Minor Renewal') THEN 1.25
                        ELSE 1 END, 2)::DECIMAL(18,2) AS estimated_cost_aud
    FROM clean_work_orders w JOIN clean_assets a ON a.asset_id = w.asset_id
)
"""

WORK_COST_ESTIMATE_SQL = with_clean(
    "SELECT work_order_id, asset_id, contractor_needed, estimated_cost_aud FROM estimates", _ESTIMATE_CTES
)

POST_WORK_COSTS_SQL = with_clean(
    """
SELECT 'EST-' || work_order_id AS cost_id, asset_id, work_date AS cost_date,
       CASE WHEN maintenance_type IN ('Minor Renewal', 'Emergency Repair') THEN 'Capital' ELSE 'Operational' END AS cost_type,
       estimated_cost_aud AS amount_aud,
       CASE WHEN planned_unplanned = 'Planned' THEN 'Operating Budget' ELSE 'Reactive Maintenance Reserve' END AS funding_source,
       work_order_id AS linked_work_order_id,
       CASE WHEN work_date IS NOT NULL
            THEN 'FY' || CAST(year(work_date) + CASE WHEN month(work_date) >= 7 THEN 1 ELSE 0 END AS VARCHAR) END AS fiscal_year
FROM estimates WHERE estimated_cost_aud IS NOT NULL
""",
    _ESTIMATE_CTES,
)

COST_ESTIMATE_VARIANCE_SQL = with_clean(
    f"""
SELECT asset_type, maintenance_type, count(*)::BIGINT AS orders, sum(actual)::DECIMAL(38,2) AS actual_aud,
       sum(estimated_cost_aud)::DECIMAL(38,2) AS estimated_aud,
       CASE WHEN sum(estimated_cost_aud) <> 0
            THEN {half_up("100 * (sum(actual) - sum(estimated_cost_aud))", "sum(estimated_cost_aud)", 2)} END AS variance_pct
FROM (
    SELECT e.work_order_id, e.asset_type, e.maintenance_type, e.estimated_cost_aud,
           COALESCE(sum(c.amount_aud), 0) AS actual
    FROM estimates e JOIN clean_costs c ON c.linked_work_order_id = e.work_order_id
    WHERE e.estimated_cost_aud IS NOT NULL
    GROUP BY ALL
) GROUP BY ALL
""",
    _ESTIMATE_CTES,
)

