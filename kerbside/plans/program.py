"""The renewals that remove the most priority within a budget.

Assets are ranked by priority score per dollar.  Taking them in that order
until the money runs out is at most one asset short of the best possible
selection, so only the ranks around that point are worth a closer look: a few
hundred assets, for which an exact search over scaled scores finds the best use
of the money that is left.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.tables import stored
from ..operators.reports import priority_score
from ..operators.rules import renewal_candidates
from .renewal import running_total

CORE = 128
LARGEST_CORE = 1024
SHORTFALL = 0.005
CAPITAL_PROGRAM, SERVICE_PROGRAM = "High-value capital program", "Service backlog program"


def best_subset(scores: np.ndarray, costs: np.ndarray, budget: int, unit: float) -> np.ndarray:
    """Which items to take for the highest sum of scores, each counted in whole ``unit``s, within ``budget``."""
    gains = np.floor(scores / unit).astype(np.int64)
    least = np.full(int(gains.sum()) + 1, np.inf)  # the least cost of reaching each sum
    least[0] = 0
    taken = np.zeros((len(gains), len(least)), bool)
    for i, (gain, cost) in enumerate(zip(gains.tolist(), costs.tolist(), strict=True)):
        if gain:
            reached = least[:-gain] + cost
            taken[i, gain:] = reached < least[gain:]
            least[gain:] = np.minimum(least[gain:], reached)
    at = int(np.flatnonzero(least <= budget)[-1])
    chosen = np.zeros(len(gains), bool)
    for i in range(len(gains) - 1, -1, -1):
        if taken[i, at]:
            chosen[i] = True
            at -= int(gains[i])
    return chosen


def _topped_up(chosen: np.ndarray, costs: np.ndarray, budget: int) -> np.ndarray:
    """The selection and whatever else still fits, in rank order."""
    left, chosen = budget - int(costs[chosen].sum()), chosen.copy()
    for i in np.flatnonzero(~chosen):
        if costs[i] <= left:
            chosen[i] = True
            left -= int(costs[i])
    return chosen


def best_within_budget(items: DataFrame, budget: int) -> DataFrame:
    """``asset_id`` of the ``items`` (``asset_id``, ``score``, ``cost``) to take, each whole or not at all.

    ``score`` and ``cost`` are positive and costs whole numbers.  The selection
    never costs more than ``budget``, and its scores sum to within half a
    percent of the highest possible sum.  Only where single items decide over
    that much among thousands can it miss by more.
    """
    order = [(F.col("score") / F.col("cost")).desc(), F.col("asset_id")]
    affordable = items.where(F.col("cost") <= budget).withColumn("one", F.lit(1).cast("long"))
    ranked = stored(running_total(affordable, order, ["cost", "one"], ["spent", "rank"]), "ranked")
    cut, count = ranked.agg(F.coalesce(F.max(F.when(F.col("spent") <= budget, F.col("rank"))), F.lit(0)), F.count("*")).first()
    width = CORE
    while True:
        sure = F.col("rank") <= cut - width
        fixed = ranked.where(sure).agg(F.coalesce(F.sum("score"), F.lit(0.0)), F.coalesce(F.sum("cost"), F.lit(0))).first()
        core = ranked.where(~sure & (F.col("rank") <= cut + width)).orderBy("rank").select("asset_id", "score", "cost").toPandas()
        scores, costs, left = core.score.to_numpy(float), core.cost.to_numpy(np.int64), budget - int(fixed[1])
        fits = np.cumsum(costs) <= left
        bound = fixed[0] + scores[fits].sum()
        if not fits.all():  # no selection beats one that may take a part of the first item that doesn't fit
            after = int(fits.sum())
            bound += scores[after] * (left - costs[fits].sum()) / costs[after]
        picks = [_topped_up(np.zeros(len(core), bool), costs, left)]
        if len(core) and not fits.all():
            unit = bound * max(SHORTFALL / 2 / len(core), 5e-6)
            picks.append(_topped_up(best_subset(scores, costs, left, unit), costs, left))
        best = max(picks, key=lambda chosen: scores[chosen].sum())
        found = fixed[0] + scores[best].sum()
        if found >= (1 - SHORTFALL) * bound or width >= min(LARGEST_CORE, count):
            break
        width *= 2
    chosen = items.sparkSession.createDataFrame([(i,) for i in core.asset_id[best]], "asset_id string")
    return ranked.where(sure).select("asset_id").union(chosen)


def renewal_program_optimum(base: DataFrame, budget_share: float = 0.25) -> DataFrame:
    """Every renewal candidate with its program, score and estimate, and whether the program's budget goes to it.

    The high-value capital program and the service backlog each have
    ``budget_share`` of what renewing all their candidates would cost.
    """
    base = stored(base.select("asset_id", "asset_type", "latest_condition_score", "criticality", "flood_risk_zone",
                              "life_consumed_pct", "reactive_cost_24m_aud", "replacement_value_aud"), "base")
    estimates = renewal_candidates(base).groupBy("asset_id").agg(F.max("estimate_mid_aud").alias("estimate_mid_aud"))
    scores = priority_score(base).groupBy("asset_id").agg(F.max("priority_score").alias("priority_score"))
    capital = F.max(F.col("asset_type").isin(R.CRITICAL_TYPES))
    programs = base.groupBy("asset_id").agg(F.when(capital, CAPITAL_PROGRAM).otherwise(SERVICE_PROGRAM).alias("program"))
    candidates = stored(estimates.join(scores, "asset_id").join(programs, "asset_id").select(
        "asset_id", "program", "priority_score", "estimate_mid_aud"), "candidates")

    selected = None
    for program in (CAPITAL_PROGRAM, SERVICE_PROGRAM):
        own = candidates.where(F.col("program") == program)
        cents = (F.col("estimate_mid_aud") * 100).cast("long")
        total = own.agg(F.coalesce(F.sum(cents), F.lit(0))).first()[0]
        items = own.where("priority_score > 0 and estimate_mid_aud > 0").select(
            "asset_id", F.col("priority_score").alias("score"), cents.alias("cost"))
        chosen = best_within_budget(items, int(total * budget_share))
        selected = chosen if selected is None else selected.union(chosen)
    return candidates.join(selected.withColumn("selected", F.lit(True)), "asset_id", "left").withColumn(
        "selected", F.coalesce("selected", F.lit(False)))
