"""Declared schemas of the six raw extracts, as the extract jobs deliver them.

Dates are text (staff-typed, validated by cleaning); money and hours are
exact decimals; export and revision stamps are timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, TS, D2 = StringType(), TimestampType(), DecimalType(18, 2)

ASSET_REGISTER = _schema(
    ("asset_id", S),
    ("asset_name", S),
    ("asset_type", S),
    ("install_date", S),
    ("expected_life_years", IntegerType()),
    ("replacement_value_aud", D2),
    ("criticality", S),
    ("owner_department", S),
    ("status", S),
    ("updated_at", TS),
)

ASSET_SITES = _schema(
    ("location_id", S),
    ("asset_id", S),
    ("suburb", S),
    ("ward", S),
    ("precinct", S),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("flood_risk_zone", S),
)

INSPECTIONS = _schema(
    ("inspection_id", S),
    ("asset_id", S),
    ("inspection_date", S),
    ("condition_score", DoubleType()),
    ("condition_state", S),
    ("defect_count", IntegerType()),
    ("risk_rating", S),
    ("inspector", S),
    ("exported_at", TS),
)

WORK_ORDERS = _schema(
    ("work_order_id", S),
    ("asset_id", S),
    ("work_date", S),
    ("maintenance_type", S),
    ("priority", S),
    ("planned_unplanned", S),
    ("status", S),
    ("labor_hours", DecimalType(9, 1)),
    ("contractor_used", S),
    ("defect_category", S),
    ("exported_at", TS),
)

COST_LEDGER = _schema(
    ("cost_id", S),
    ("asset_id", S),
    ("cost_date", S),
    ("cost_type", S),
    ("amount_aud", D2),
    ("funding_source", S),
    ("linked_work_order_id", S),
    ("fiscal_year", S),
    ("exported_at", TS),
)

SUBURB_EXPOSURE = _schema(
    ("suburb", S),
    ("ward", S),
    ("precinct", S),
    ("flood_bias", DoubleType()),
    ("priority_area", BooleanType()),
)

WORK_REQUESTS = _schema(
    ("request_id", LongType()),
    ("asset_id", S),
    ("raised_date", S),
    ("raised_by", S),
    ("work_order_id", S),
    ("exported_at", TS),
)

SCHEMAS: dict[str, StructType] = {
    "asset_register": ASSET_REGISTER,
    "asset_sites": ASSET_SITES,
    "inspections": INSPECTIONS,
    "work_orders": WORK_ORDERS,
    "cost_ledger": COST_LEDGER,
    "suburb_exposure": SUBURB_EXPOSURE,
}

# Every table that can be read or streamed: the asset extracts and the requests that lead to work.
ALL_SCHEMAS: dict[str, StructType] = {**SCHEMAS, "work_requests": WORK_REQUESTS}

# The column that identifies a row of each extract; a row without it cannot
# be merged, joined or reconciled and is quarantined on load.
KEY_COLUMNS: dict[str, str] = {
    "asset_register": "asset_id",
    "asset_sites": "location_id",
    "inspections": "inspection_id",
    "work_orders": "work_order_id",
    "cost_ledger": "cost_id",
    "suburb_exposure": "suburb",
}
