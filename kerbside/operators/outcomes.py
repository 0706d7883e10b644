"""What work achieves: condition gained, defects that come back, and value kept up by renewals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.numeric import half_up_ratio, money_sum
from ..settings import DEFAULT, Settings
from .cleaning import Clean

MAJOR_WORK = ("Minor Renewal", "Emergency Repair")


def condition_after_work(clean: Clean) -> DataFrame:
    """Per asset type: scores at the last inspection before and the first one after completed major work.

    The lowest valid score of a day counts, and the day of the work counts for
    neither side.  Scores and works are reduced to one row per asset and day
    before they are put in order, so an asset's rows are bounded by the calendar.
    """
    score = F.col("condition_score")
    scores = clean.inspections.where(F.col("inspection_date").isNotNull() & score.between(1, 5)).select(
        "asset_id", F.col("inspection_date").alias("day"), score.alias("score"), F.lit(0).alias("work"))
    works = clean.work_orders.where(
        (F.col("status") == "Completed") & F.col("work_date").isNotNull() & F.col("maintenance_type").isin(*MAJOR_WORK)
    ).select("asset_id", F.col("work_date").alias("day"), F.lit(None).cast("decimal(3,1)").alias("score"),
             F.lit(1).alias("work"))
    days = scores.unionByName(works).groupBy("asset_id", "day").agg(F.min("score").alias("score"),
                                                                  F.sum("work").alias("works"))
    asset = Window.partitionBy("asset_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = days.withColumns({
        "before": F.last("score", ignorenulls=True).over(asset.orderBy("day")),
        "after": F.last("score", ignorenulls=True).over(asset.orderBy(F.desc("day"))),
    }).where("works > 0")
    change = F.col("after") - F.col("before")
    measured = F.when(change.isNotNull(), F.col("works"))

    def mean(value):
        return half_up_ratio(F.sum(value * measured), F.sum(measured), 2)

    return placed.join(clean.assets.select("asset_id", "asset_type"), "asset_id").groupBy("asset_type").agg(
        F.sum("works").alias("works"),
        F.coalesce(F.sum(measured), F.lit(0)).alias("measured_works"),
        mean(F.col("before")).alias("avg_before"),
        mean(F.col("after")).alias("avg_after"),
        mean(change).alias("avg_change"),
        F.coalesce(F.sum(F.when(change > 0, F.col("works"))), F.lit(0)).alias("improved_works"),
    )


def repeat_repairs(clean: Clean, max_gap_days: int = 90) -> DataFrame:
    """Runs of unplanned repairs of one defect on one asset, each at most ``max_gap_days`` after the last.

    Costs are those booked to the run's orders.  Orders are reduced to one row
    per day before they are put in order.
    """
    costs = clean.costs.groupBy(F.col("linked_work_order_id").alias("work_order_id")).agg(
        money_sum("amount_aud").alias("cost"))
    orders = clean.work_orders.where(
        (F.col("planned_unplanned") == "Unplanned") & (F.col("status") == "Completed")
        & F.col("work_date").isNotNull() & (F.col("defect_category") != "")
    ).select("work_order_id", "asset_id", "defect_category", "work_date")
    defect = ["asset_id", "defect_category"]
    days = orders.join(costs, "work_order_id", "left").groupBy(*defect, "work_date").agg(
        F.count("*").alias("orders"), F.sum("cost").alias("cost"))
    in_order = Window.partitionBy(*defect).orderBy("work_date")
    starts = F.datediff("work_date", F.lag("work_date").over(in_order)) > max_gap_days
    runs = days.withColumn("starts", starts.cast("int")).withColumn("run", F.coalesce(F.sum("starts").over(in_order), F.lit(0)))
    return runs.groupBy(*defect, "run").agg(
        F.min("work_date").alias("first_date"),
        F.max("work_date").alias("last_date"),
        F.sum("orders").alias("orders"),
        money_sum("cost").alias("cost_aud"),
    ).where("orders > 1").drop("run")


def asset_valuation_report(clean: Clean, first_year: int = 2022, last_year: int = 2025,
                           settings: Settings = DEFAULT) -> DataFrame:
    """Straight-line depreciation and written-down value per fiscal year and asset type, against capital spend.

    Assets without an install date, value or expected life are only counted
    (``unvalued_assets``).  A fiscal year ends on 30 June.
    """
    life, value = F.col("expected_life_years"), F.col("replacement_value_aud")
    years = F.array(*[
        F.struct(F.lit(f"FY{y}").alias("fiscal_year"), F.lit(dt.date(y - 1, 6, 30)).alias("opening"),
                 F.lit(dt.date(y, 6, 30)).alias("closing")) for y in range(first_year, last_year + 1)])

    def used(day: str):
        return F.least(F.greatest(F.datediff(day, "install_date") / 365.25 / life, F.lit(0.0)), F.lit(1.0))

    valued = F.coalesce(F.col("install_date").isNotNull() & value.isNotNull() & (life > 0), F.lit(False))
    held = valued & (F.col("install_date") <= F.col("closing"))
    worth = value.cast("double")
    spend = clean.costs.where((F.col("cost_type") == "Capital") & F.col("cost_date").isNotNull()).groupBy(
        "asset_id", R.fiscal_year("cost_date", settings.fiscal_start_month).alias("fiscal_year")).agg(
        F.sum("amount_aud").alias("capital"))
    rows = clean.assets.select("asset_id", "asset_type", "install_date", life, value, F.inline(years))
    report = rows.join(spend, ["asset_id", "fiscal_year"], "left").groupBy("fiscal_year", "asset_type").agg(
        F.count_if(held).alias("valued_assets"),
        F.count_if(~valued).alias("unvalued_assets"),
        money_sum(value, held).alias("gross_value_aud"),
        F.coalesce(F.sum(F.when(held, worth * (1 - used("closing")))), F.lit(0.0)).alias("written_down_aud"),
        F.coalesce(F.sum(F.when(held, worth * (used("closing") - used("opening")))), F.lit(0.0)).alias("depreciation_aud"),
        money_sum("capital").alias("capital_spend_aud"),
    )
    lost = F.col("depreciation_aud")
    return report.withColumn("renewal_ratio_pct", F.when(lost != 0, 100 * F.col("capital_spend_aud").cast("double") / lost))
