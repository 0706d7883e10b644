"""Renewal demand and restated years against plain Python over the cleaned tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.operators.cleaning import clean_costs, clean_work_orders


def test_renewal_demand(spark, odd_dir):
    due = {}
    for r in jobs.condition_forecast(spark, odd_dir).where("forecast_score < 2.5").collect():
        due[r.asset_id] = min(r.year_end.year, due.get(r.asset_id, 9999))
    expected = defaultdict(lambda: [0, Decimal(0)])
    for a in jobs.clean_assets(spark, odd_dir).where("status = 'Active'").collect():
        for year in range(2026, 2036):
            entry = expected[a.asset_type, year]
            if due.get(a.asset_id) == year:
                entry[0] += 1
                entry[1] += ((a.replacement_value_aud or 0) * Decimal("0.40")).quantize(Decimal("0.01"), ROUND_HALF_UP)
    got = jobs.renewal_demand_profile(spark, odd_dir).collect()
    assert {tuple(r)[:2]: list(r)[2:] for r in got} == dict(expected) and len(got) == len(expected)


def test_year_close(spark, odd_dir):
    """Each close is worked out alone, from the rows exported before it."""
    x = jobs.extracts(spark, odd_dir)

    def figures(year: int, before: dt.date | None) -> dict:
        known = lambda t: t if before is None else t.where(F.col("exported_at") < F.lit(before).cast("timestamp"))
        spend = defaultdict(Decimal)
        for c in clean_costs(known(x.cost_ledger)).collect():
            spend[c.linked_work_order_id] += c.amount_aud or 0
        found = {"Planned": [0, Decimal(0)], "Unplanned": [0, Decimal(0)]}
        for o in clean_work_orders(known(x.work_orders)).where("status = 'Completed'").collect():
            if o.work_date and dt.date(year - 1, 7, 1) <= o.work_date <= dt.date(year, 6, 30):
                found[o.planned_unplanned][0] += 1
                found[o.planned_unplanned][1] += spend.get(o.work_order_id, 0)
        return found

    expected = set()
    for year in range(2022, 2026):
        then, now = figures(year, dt.date(year, 8, 1)), figures(year, None)
        expected |= {(f"FY{year}", k, then[k][0], now[k][0], then[k][1], now[k][1]) for k in then}
    assert {tuple(r) for r in jobs.year_close_restatement(spark, odd_dir).collect()} == expected
