"""Reference SQL (DuckDB) for the typed load's per-table counts."""

from __future__ import annotations

# Key column of each extract; a row whose key is NULL or blank is quarantined.
_KEYS = [
    ("asset_register", "asset_id"),
    ("asset_sites", "location_id"),
    ("inspections", "inspection_id"),
    ("work_orders", "work_order_id"),
    ("cost_ledger", "cost_id"),
    ("suburb_exposure", "suburb"),
]

RAW_EXTRACT_LOAD_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*)::BIGINT AS rows_read,
       count(*) FILTER (WHERE trim({k}) IS NULL OR trim({k}) = '')::BIGINT AS rows_quarantined,
       count(*) FILTER (WHERE trim({k}) <> '')::BIGINT AS rows_written
FROM {t}"""
    for t, k in _KEYS
)
