"""Statistical summaries against brute-force answers computed in DuckDB.

Least-squares fits are compared with DuckDB's regression aggregates to a
tight relative tolerance.  Sketch-based answers are checked against what
they promise: each quantile is a value of its group whose rank is within 1%
of the group size of the exact rank ``ceil(q * n)``, and each distinct-count
estimate is within 2% of the exact count.
"""

from __future__ import annotations

import math

import pytest

from kerbside import jobs
from kerbside.operators import statistics_sql as SS

from .compare import diff_rows, duck_rows


@pytest.fixture(scope="module", params=["mid", "odd"])
def data_dir(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


@pytest.mark.parametrize("name", ["condition_deterioration_slope", "deterioration_model_fit"])
def test_least_squares(spark, data_dir, name):
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duck_rows(data_dir, getattr(SS, name.upper() + "_SQL"))
    assert df.columns == cols
    assert not diff_rows(df.collect(), expected)
    assert expected, "no fitted rows"


def _rank_ok(sorted_values: list[float], value: float, q: float) -> bool:
    n = len(sorted_values)
    target = max(1, math.ceil(q * n))
    slack = 0.01 * n
    return any(v == value and abs((i + 1) - target) <= slack for i, v in enumerate(sorted_values))


def _groups(data_dir: str, sql: str, keys: int) -> dict[tuple, list[float]]:
    _, rows = duck_rows(data_dir, sql)
    return {tuple(r[:keys]): sorted(float(v) for v in r[keys]) for r in rows}


def test_condition_score_quantiles(spark, data_dir):
    groups = _groups(data_dir, SS.SCORES_BY_TYPE_YEAR_SQL, 2)
    rows = jobs.condition_score_quantiles(spark, data_dir).collect()
    assert {(r.asset_type, r.inspection_year) for r in rows} == set(groups)
    for r in rows:
        values = groups[(r.asset_type, r.inspection_year)]
        assert r.scores == len(values)
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, got, q), (r, q)


def test_repair_cost_quantiles(spark, data_dir):
    groups = _groups(data_dir, SS.ORDER_COSTS_BY_TYPE_SQL, 1)
    rows = jobs.repair_cost_quantiles(spark, data_dir).collect()
    assert {(r.maintenance_type,) for r in rows} == set(groups)
    for r in rows:
        values = groups[(r.maintenance_type,)]
        assert r.orders == len(values)
        for q, got in ((0.5, r.p50_aud), (0.95, r.p95_aud)):
            assert _rank_ok(values, got, q), (r, q)


def test_approx_distinct_assets_monthly(spark, data_dir):
    _, exact = duck_rows(data_dir, SS.DISTINCT_ASSETS_MONTHLY_SQL)
    truth = {r[0]: (r[1], r[2]) for r in exact}
    rows = jobs.approx_distinct_assets_monthly(spark, data_dir).collect()
    assert {r.inspection_month for r in rows} == set(truth)
    for r in rows:
        inspections, assets = truth[r.inspection_month]
        assert r.inspections == inspections
        assert abs(r.assets_estimate - assets) <= 0.02 * assets, r
