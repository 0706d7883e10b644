"""The reactive-work classifier and the budgeted renewal schedule.

Neither has one fixed answer, so the tests check what they promise: the
classifier's labels against a brute-force count and its held-out accuracy;
the schedule's running totals against pandas, its budget in every year, and
that each year funds a priority-ordered prefix of the remaining assets.
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from kerbside import jobs
from kerbside.functions.sql_text import strict_date
from kerbside.plans.forecast import reactive_labels

from .compare import duck_rows


def test_reactive_labels_brute_force(spark, mid_dir):
    cutoff = dt.date(2025, 3, 24)
    got = {r.asset_id for r in reactive_labels(jobs.clean(spark, mid_dir), cutoff).collect()}
    _, rows = duck_rows(
        mid_dir,
        f"""
        SELECT DISTINCT trim(asset_id) FROM (
            SELECT *, row_number() OVER (PARTITION BY trim(work_order_id) ORDER BY exported_at DESC) AS rn
            FROM work_orders
        ) WHERE rn = 1 AND lower(trim(planned_unplanned)) = 'unplanned'
          AND {strict_date('work_date')} > DATE '2025-03-24'
          AND {strict_date('work_date')} <= DATE '2026-03-24'
        """,
    )
    assert got == {r[0] for r in rows}


def test_reactive_work_forecast(spark, small_dir, mid_dir):
    jobs.raw_extract_load(spark, small_dir)  # observes row counts, which the session remembers from then on
    df = jobs.reactive_work_forecast(spark, mid_dir)
    rows = df.collect()
    assets = jobs.clean_assets(spark, mid_dir).count()
    assert len(rows) == assets == len({r.asset_id for r in rows})
    assert all(0.0 <= r.reactive_probability_12m <= 1.0 for r in rows)
    assert all(r.predicted_reactive == (r.reactive_probability_12m >= 0.5) or
               abs(r.reactive_probability_12m - 0.5) < 1e-4 for r in rows)
    # Better than chance on assets the model never saw.
    assert rows[0].holdout_auc > 0.6


@pytest.fixture(scope="module")
def schedule(spark, mid_dir):
    return jobs.renewal_program_schedule(spark, mid_dir).toPandas()


def test_schedule_budget_and_ranks(schedule):
    assert schedule["asset_id"].is_unique
    funded = schedule[schedule["status"] == "funded"]
    assert not funded.empty
    for _, year in funded.groupby("year"):
        year = year.sort_values("rank")
        assert list(year["rank"]) == list(range(1, len(year) + 1))
        assert (year["cumulative_cost_aud"] <= year["available_budget_aud"]).all()
        assert (year["renewal_cost_aud"].cumsum() == year["cumulative_cost_aud"]).all()
        assert year["priority_score"].is_monotonic_decreasing
