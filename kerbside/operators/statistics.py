"""Statistical summaries: deterioration trends, model fits and quantiles.

All of these are mergeable aggregates (sums of moments, quantile sketches,
HyperLogLog), so each executor reduces its share of the rows and only small
partial states are shuffled, however many inspections one asset has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import skew_join
from ..functions.text import year_month
from .cleaning import Clean


def _in_range_scores(inspections: DataFrame) -> DataFrame:
    s = F.col("condition_score")
    return inspections.where(
        F.col("inspection_date").isNotNull() & s.isNotNull() & (s >= 1) & (s <= 5)
    )


def condition_deterioration_slope(clean: Clean, origin: dt.date = dt.date(2019, 1, 1),
                                  min_points: int = 3) -> DataFrame:
    """Per asset, the least-squares slope of score over time, in points per year.

    ``x`` is years since ``origin`` (days / 365.25) and ``y`` the score.  The
    slope and intercept come from running moment aggregates; assets with
    fewer than ``min_points`` points or a single distinct date are left out.
    """
    pts = _in_range_scores(clean.inspections).select(
        "asset_id",
        "inspection_date",
        (F.datediff("inspection_date", F.lit(origin)).cast("double") / F.lit(365.25)).alias("x"),
        F.col("condition_score").cast("double").alias("y"),
    )
    fit = pts.groupBy("asset_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("points"),
        F.regr_slope("y", "x").alias("slope_per_year"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.min("inspection_date").alias("d0"),
        F.max("inspection_date").alias("d1"),
    )
    return fit.where((F.col("points") >= min_points) & (F.col("d0") != F.col("d1"))).select(
        "asset_id", "points", "slope_per_year", "intercept"
    )


def deterioration_model_fit(clean: Clean) -> DataFrame:
    """Per asset type, the least-squares line of score against share of life consumed.

    Inspections are matched to the register on ``asset_id``, in a join whose
    hot keys adaptive execution can split.  The fit itself is a mergeable moment aggregate.
    """
    assets = clean.assets.where(
        F.col("install_date").isNotNull() & (F.col("expected_life_years") > 0)
    ).select("asset_id", "asset_type", "install_date", "expected_life_years")
    scores = _in_range_scores(clean.inspections).select("asset_id", "inspection_date", "condition_score")
    rows = skew_join(scores, assets, ["asset_id"])
    x = (F.datediff("inspection_date", "install_date").cast("double") / F.lit(365.25)) / F.col(
        "expected_life_years"
    ).cast("double")
    pts = rows.select("asset_type", x.alias("x"), F.col("condition_score").cast("double").alias("y"))
    fit = pts.groupBy("asset_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_r2("y", "x").alias("r2"),
        F.min("x").alias("x0"),
        F.max("x").alias("x1"),
    )
    return fit.where(F.col("x0") != F.col("x1")).select("asset_type", "rows", "intercept", "slope", "r2")


def condition_score_quantiles(clean: Clean, accuracy: int = 10_000) -> DataFrame:
    """Per asset type and year: the 10th, 50th and 90th percentile scores.

    Uses a mergeable quantile sketch whose rank error is at most
    ``n / accuracy``; each answer is a score present in the group.
    """
    rows = clean.inspections.where(
        F.col("inspection_date").isNotNull() & F.col("condition_score").isNotNull()
    ).select("asset_id", F.year("inspection_date").alias("inspection_year"), F.col("condition_score").cast("double").alias("s"))
    joined = skew_join(rows, clean.assets.select("asset_id", "asset_type"), ["asset_id"])
    q = F.percentile_approx("s", [0.1, 0.5, 0.9], accuracy)
    return joined.groupBy("asset_type", "inspection_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("scores"), q.alias("q")
    ).select(
        "asset_type",
        "inspection_year",
        "scores",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


def approx_distinct_assets_monthly(clean: Clean, rsd: float = 0.005) -> DataFrame:
    """Per inspection month: exact inspections and a HyperLogLog estimate of distinct assets."""
    return (
        clean.inspections.where(F.col("inspection_date").isNotNull())
        .groupBy(year_month("inspection_date").alias("inspection_month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("inspections"),
            F.approx_count_distinct("asset_id", rsd).cast("bigint").alias("assets_estimate"),
        )
    )


def repair_cost_quantiles(clean: Clean, accuracy: int = 10_000) -> DataFrame:
    """Per maintenance type: costed orders and approximate median and 95th percentile cost."""
    per_order = (
        clean.costs.where(F.col("linked_work_order_id").isNotNull())
        .groupBy(F.col("linked_work_order_id").alias("work_order_id"))
        .agg(F.coalesce(F.sum("amount_aud"), F.lit(0)).alias("order_cost"))
    )
    rows = clean.work_orders.select("work_order_id", "maintenance_type").join(per_order, "work_order_id", "inner")
    q = F.percentile_approx(F.col("order_cost").cast("double"), [0.5, 0.95], accuracy)
    return rows.groupBy("maintenance_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("q")
    ).select("maintenance_type", "orders", F.col("q")[0].alias("p50_aud"), F.col("q")[1].alias("p95_aud"))
