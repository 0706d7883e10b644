"""Reference SQL (DuckDB) for the cleaning jobs, over the raw extracts.

``CLEAN_CTES`` defines the five cleaned tables as common table expressions;
the other modules' reference SQL builds on it.
"""

from __future__ import annotations

from ..functions.sql_text import strict_date


def _latest(key: str, order: str, others: list[str]) -> str:
    tie = ", ".join(f"{c} ASC NULLS FIRST" for c in others)
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order} DESC NULLS LAST, {tie}) = 1"


CLEAN_CTES = f"""
clean_assets AS (
    SELECT * FROM (
        SELECT trim(asset_id) AS asset_id, trim(asset_name) AS asset_name, trim(asset_type) AS asset_type,
               {strict_date('install_date')} AS install_date, expected_life_years, replacement_value_aud,
               trim(criticality) AS criticality, trim(owner_department) AS owner_department,
               trim(status) AS status, updated_at
        FROM asset_register
        WHERE trim(asset_id) <> ''
    ) a
    {_latest('asset_id', 'updated_at', ['asset_name', 'asset_type', 'install_date', 'expected_life_years', 'replacement_value_aud', 'criticality', 'owner_department', 'status'])}
),
clean_sites AS (
    SELECT trim(location_id) AS location_id, trim(asset_id) AS asset_id, trim(suburb) AS suburb,
           trim(ward) AS ward, trim(precinct) AS precinct,
           round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38,12)), 6)::DOUBLE AS latitude,
           round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38,12)), 6)::DOUBLE AS longitude,
           CASE lower(trim(flood_risk_zone)) WHEN 'high' THEN 'High' WHEN 'moderate' THEN 'Moderate'
                WHEN 'low' THEN 'Low' ELSE 'Low' END AS flood_risk_zone
    FROM asset_sites
),
clean_inspections AS (
    SELECT * FROM (
        SELECT trim(inspection_id) AS inspection_id, trim(asset_id) AS asset_id,
               {strict_date('inspection_date')} AS inspection_date,
               TRY_CAST(round(TRY_CAST(condition_score AS DECIMAL(16,6)), 1) AS DECIMAL(3,1)) AS condition_score,
               trim(condition_state) AS condition_state, defect_count, trim(risk_rating) AS risk_rating,
               trim(inspector) AS inspector, exported_at
        FROM inspections
    ) i
    {_latest('inspection_id', 'exported_at', ['asset_id', 'inspection_date', 'condition_score', 'condition_state', 'defect_count', 'risk_rating', 'inspector'])}
),
clean_work_orders AS (
    SELECT * FROM (
        SELECT trim(work_order_id) AS work_order_id, trim(asset_id) AS asset_id,
               {strict_date('work_date')} AS work_date, trim(maintenance_type) AS maintenance_type,
               trim(priority) AS priority,
               CASE WHEN lower(trim(planned_unplanned)) = 'unplanned' THEN 'Unplanned' ELSE 'Planned' END AS planned_unplanned,
               trim(status) AS status, labor_hours,
               CASE WHEN lower(trim(contractor_used)) = 'yes' THEN 'Yes' ELSE 'No' END AS contractor_used,
               trim(defect_category) AS defect_category, exported_at
        FROM work_orders
    ) w
    {_latest('work_order_id', 'exported_at', ['asset_id', 'work_date', 'maintenance_type', 'priority', 'planned_unplanned', 'status', 'labor_hours', 'contractor_used', 'defect_category'])}
),
clean_costs AS (
    SELECT * FROM (
        SELECT trim(cost_id) AS cost_id, trim(asset_id) AS asset_id, {strict_date('cost_date')} AS cost_date,
               trim(cost_type) AS cost_type, amount_aud, trim(funding_source) AS funding_source,
               NULLIF(trim(linked_work_order_id), '') AS linked_work_order_id, trim(fiscal_year) AS fiscal_year,
               exported_at
        FROM cost_ledger
    ) c
    {_latest('cost_id', 'exported_at', ['asset_id', 'cost_date', 'cost_type', 'amount_aud', 'funding_source', 'linked_work_order_id', 'fiscal_year'])}
)
"""


def with_clean(body: str, extra_ctes: str = "") -> str:
    """A full statement: the cleaning CTEs, optional further CTEs, then ``body``."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {CLEAN_CTES}{more}\n{body}"


CLEAN_ASSETS_SQL = with_clean("SELECT * FROM clean_assets")
CLEAN_SITES_SQL = with_clean("SELECT * FROM clean_sites")
CLEAN_INSPECTIONS_SQL = with_clean("SELECT * FROM clean_inspections")
CLEAN_WORK_ORDERS_SQL = with_clean("SELECT * FROM clean_work_orders")
CLEAN_COSTS_SQL = with_clean("SELECT * FROM clean_costs")
CLEANING_ROW_COUNTS_SQL = with_clean(
    """
SELECT 'assets_clean' AS cleaned_table, count(*)::BIGINT AS row_count FROM clean_assets
UNION ALL SELECT 'locations_clean', count(*)::BIGINT FROM clean_sites
UNION ALL SELECT 'condition_clean', count(*)::BIGINT FROM clean_inspections
UNION ALL SELECT 'maintenance_clean', count(*)::BIGINT FROM clean_work_orders
UNION ALL SELECT 'cost_clean', count(*)::BIGINT FROM clean_costs
"""
)
