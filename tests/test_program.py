"""The budget choice against all subsets, and its promises on whole tables."""

from __future__ import annotations

import itertools
import random

import pytest

from kerbside import jobs
from kerbside.plans.program import best_within_budget


@pytest.mark.parametrize("seed", range(4))
def test_small_programs_match_all_subsets(spark, seed):
    """Made-up assets, some dearer than the whole budget, some with equal worth."""
    rng = random.Random(seed)
    rows = [(f"A{i}", rng.choice([5.0, 20.0, rng.uniform(1, 150)]), rng.choice([40, rng.randint(1, 90)])) for i in range(13)]
    budget = [0, 60, 150, 10_000][seed]
    got = {r.asset_id for r in best_within_budget(spark.createDataFrame(rows, "asset_id string, score double, cost long"), budget).collect()}
    assert sum(c for i, _, c in rows if i in got) <= budget
    best = max(sum(s for _, s, _ in some) for k in range(14) for some in itertools.combinations(rows, k)
               if sum(c for *_, c in some) <= budget)
    assert sum(s for i, s, _ in rows if i in got) >= 0.995 * best


def test_larger_programs_reach_the_bound(spark):
    """3,000 made-up assets: no selection beats one that may split an asset."""
    rng = random.Random(9)
    rows = [(f"A{i}", rng.uniform(1, 150), rng.randint(1, 10**6)) for i in range(3000)]
    budget = sum(c for *_, c in rows) // 4
    got = {r.asset_id for r in best_within_budget(spark.createDataFrame(rows, "asset_id string, score double, cost long"), budget).collect()}
    left, bound = budget, 0.0
    for _, s, c in sorted(rows, key=lambda r: -r[1] / r[2]):
        part = min(1.0, left / c)
        bound, left = bound + part * s, left - part * c
    assert sum(c for i, _, c in rows if i in got) <= budget
    assert sum(s for i, s, _ in rows if i in got) >= 0.995 * bound


def test_both_programs_keep_their_budget(spark, odd_dir):
    rows = jobs.renewal_program_optimum(spark, odd_dir).collect()
    candidates = {r.asset_id for r in jobs.renewal_candidates(spark, odd_dir).collect()}
    assert len(rows) == len(candidates) and {r.asset_id for r in rows} == candidates
    for program in {r.program for r in rows}:
        own = [r for r in rows if r.program == program]
        spent = sum(r.estimate_mid_aud for r in own if r.selected)
        assert 0 < spent <= sum(r.estimate_mid_aud or 0 for r in own) / 4
    assert not any(r.selected and not (r.priority_score or 0) > 0 for r in rows)
