"""Trends, cubes and period analyses over the cleaned tables.

Facts are reduced per asset and period before they are joined to the
register, and calendar grids (months, year ends) are small literal
sequences expanded per group, never a cross join of data with data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.numeric import exact_mean, half_up_ratio, money_sum
from ..settings import DEFAULT, Settings
from .cleaning import Clean
from .rollups import recent_reactive_rollup


def fiscal_year_spend(clean: Clean, settings: Settings = DEFAULT) -> DataFrame:
    """Per derived fiscal year, cost type and funding source: rows and total spend."""
    return clean.costs.groupBy(
        R.fiscal_year("cost_date", settings.fiscal_start_month).alias("fiscal_year"), "cost_type", "funding_source"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("cost_rows"), money_sum("amount_aud").alias("total_aud"))


def spend_cube(base: DataFrame) -> DataFrame:
    """Total cost by suburb and asset type with suburb, type and grand subtotals."""
    return base.cube("suburb", "asset_type").agg(
        F.grouping("suburb").cast("boolean").alias("all_suburbs"),
        F.grouping("asset_type").cast("boolean").alias("all_types"),
        F.count(F.lit(1)).cast("bigint").alias("base_rows"),
        money_sum("total_cost_aud").alias("total_cost_aud"),
    ).select("suburb", "asset_type", "all_suburbs", "all_types", "base_rows", "total_cost_aud")


def annual_condition_snapshot(clean: Clean, first_year: int = 2019, last_year: int = 2025,
                              settings: Settings = DEFAULT) -> DataFrame:
    """Portfolio condition as known at each year end, per asset type.

    An asset's state at a year end is the lowest score recorded on its latest
    scored inspection date up to then.  Inspections are reduced to one row per
    (asset, date), then to one row per asset with its state at every year end.
    """
    day = F.col("inspection_date")
    per_day = (
        clean.inspections.where(day.isNotNull() & F.col("condition_score").isNotNull())
        .groupBy("asset_id", "inspection_date")
        .agg(F.min("condition_score").alias("day_score"))
    )
    ends = [F.lit(dt.date(year, 12, 31)) for year in range(first_year, last_year + 1)]
    states = F.array(*[
        F.struct(end.alias("year_end"), F.max_by("day_score", F.when(day <= end, day)).alias("state")) for end in ends
    ])
    per_asset = per_day.groupBy("asset_id").agg(states.alias("states"))
    assets = clean.assets.select("asset_id", "asset_type")
    rows = per_asset.join(assets, "asset_id").select("asset_type", F.inline("states")).where(F.col("state").isNotNull())
    return rows.groupBy("year_end", "asset_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("assets"),
        exact_mean(F.col("state")).alias("avg_score"),
        F.count_if(F.col("state") < F.lit(settings.poor_below)).cast("bigint").alias("poor_assets"),
    )


def asset_condition_history(clean: Clean) -> DataFrame:
    """Per asset and calendar year: inspections, scored inspections, mean, min and max score."""
    s = F.col("condition_score")
    return (
        clean.inspections.where(F.col("inspection_date").isNotNull())
        .groupBy("asset_id", F.year("inspection_date").alias("inspection_year"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("inspections"),
            F.count(s).cast("bigint").alias("scored"),
            exact_mean(s).alias("mean_score"),
            F.min(s).alias("min_score"),
            F.max(s).alias("max_score"),
        )
    )


def inspector_workload(clean: Clean) -> DataFrame:
    """Per inspector and year: inspections, distinct assets, mean score and mean defects."""
    defects = F.when(F.col("defect_count") >= 0, F.col("defect_count"))
    return (
        clean.inspections.where(F.col("inspection_date").isNotNull())
        .groupBy("inspector", F.year("inspection_date").alias("inspection_year"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("inspections"),
            F.countDistinct("asset_id").cast("bigint").alias("assets"),
            exact_mean(F.col("condition_score")).alias("avg_score"),
            half_up_ratio(F.sum(defects), F.count(defects), 2).alias("avg_defects"),
        )
    )


def _month_index(d):
    return F.year(d) * 12 + F.month(d) - 1


def rolling_12m_spend(clean: Clean, first_month: str = "2021-01", last_month: str = "2026-06") -> DataFrame:
    """Per asset type and month in a fixed range: the month's spend and the trailing 12 months.

    Costs are reduced per (asset, month) before the register join, then per
    (type, month).  Every type gets the full month grid (zero-filled) and the
    trailing sum is a range window of 12 months over the month index, so
    spend just before the first month still feeds its trailing total.
    """
    first = dt.date(int(first_month[:4]), int(first_month[5:7]), 1)
    last = dt.date(int(last_month[:4]), int(last_month[5:7]), 1)
    first_idx, last_idx = first.year * 12 + first.month - 1, last.year * 12 + last.month - 1
    dated = clean.costs.where(F.col("cost_date").isNotNull() & F.col("amount_aud").isNotNull())
    per_asset = dated.groupBy("asset_id", _month_index(F.col("cost_date")).alias("m")).agg(
        F.sum("amount_aud").alias("amount")
    )
    per_type = (
        per_asset.join(clean.assets.select("asset_id", "asset_type"), "asset_id", "inner")
        .groupBy("asset_type", "m")
        .agg(F.sum("amount").alias("amount"))
    )
    grid = per_type.select("asset_type").distinct().select(
        "asset_type", F.explode(F.sequence(F.lit(first_idx), F.lit(last_idx))).alias("m")
    ).withColumn("amount", F.lit(0).cast("decimal(38,2)"))
    filled = per_type.where(F.col("m").between(first_idx - 11, last_idx)).unionByName(grid).groupBy("asset_type", "m").agg(
        F.sum("amount").alias("amount")
    )
    w = Window.partitionBy("asset_type").orderBy("m").rangeBetween(-11, 0)
    rolled = filled.withColumn("trailing", F.sum("amount").over(w)).where(F.col("m") >= first_idx)
    month = F.make_date((F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1))
    return rolled.select(
        "asset_type",
        F.date_format(month, "yyyy-MM").alias("cost_month"),
        F.col("amount").cast("decimal(38,2)").alias("month_aud"),
        F.col("trailing").cast("decimal(38,2)").alias("trailing_12m_aud"),
    )


def defect_category_trend(clean: Clean) -> DataFrame:
    """Per work year, asset type and defect category: orders and unplanned share."""
    rows = clean.work_orders.where(F.col("work_date").isNotNull()).select(
        "asset_id", F.year("work_date").alias("work_year"), "defect_category", "planned_unplanned"
    )
    per_asset = rows.groupBy("asset_id", "work_year", "defect_category").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("planned_unplanned") == "Unplanned").alias("u")
    )
    joined = per_asset.join(clean.assets.select("asset_id", "asset_type"), "asset_id", "inner")
    return joined.groupBy("work_year", "asset_type", "defect_category").agg(
        F.sum("n").cast("bigint").alias("work_orders"),
        F.sum("u").cast("bigint").alias("unplanned_orders"),
    ).withColumn("unplanned_share_pct", half_up_ratio(F.col("unplanned_orders") * 100, F.col("work_orders"), 2))


def condition_change(trend: DataFrame, start_year: int = 2022, end_year: int = 2025) -> DataFrame:
    """Per type: rounded mean score in the start and end years and the change."""
    years = [str(start_year), str(end_year)]
    both = trend.where(F.col("inspection_year").isin(years)).groupBy("asset_type").agg(
        F.max(F.when(F.col("inspection_year") == years[0], F.col("avg_condition_score"))).alias("start_avg"),
        F.max(F.when(F.col("inspection_year") == years[1], F.col("avg_condition_score"))).alias("end_avg"),
        F.count_distinct("inspection_year").alias("years"),
    )
    change = (F.col("end_avg").cast("decimal(20,2)") - F.col("start_avg").cast("decimal(20,2)")).cast("double")
    return (
        both.where("years = 2")
        .drop("years")
        .withColumn("change", change)
        .orderBy("change", "asset_type")
    )


def backlog_vs_capital(type_summary: DataFrame) -> DataFrame:
    """Rank asset types by poor count and by pipeline; tag the capital program types.

    The input has one row per asset type (a handful), so the ranking windows
    run over a tiny, bounded table.
    """
    poor_rank = F.rank().over(Window.orderBy(F.col("poor_critical_assets").desc()))
    pipe_rank = F.rank().over(Window.orderBy(F.col("capital_pipeline_aud").desc()))
    return type_summary.select(
        "asset_type",
        "poor_critical_assets",
        "capital_pipeline_aud",
        poor_rank.cast("int").alias("poor_rank"),
        pipe_rank.cast("int").alias("pipeline_rank"),
        F.when(F.col("asset_type").isin(R.CRITICAL_TYPES), F.lit("High-value capital program"))
        .otherwise(F.lit("Service backlog program"))
        .alias("program"),
    )


def reactive_share_alerts(monthly: DataFrame, watch: float = 35, peak: float = 50) -> DataFrame:
    """Months whose unplanned share of cost is above the watch (or peak) level."""
    share = F.col("reactive_share_pct")
    return (
        monthly.where(F.col("work_month").isNotNull() & (share > F.lit(watch)))
        .select(
            "work_month",
            "reactive_share_pct",
            F.when(share > F.lit(peak), F.lit("peak")).otherwise(F.lit("watch")).alias("alert_level"),
        )
        .orderBy("work_month")
    )


def top_reactive_assets_by_suburb(clean: Clean, k: int = 5, settings: Settings = DEFAULT) -> DataFrame:
    """Per suburb, the ``k`` sited assets with the highest recent reactive cost.

    ``row_number() <= k`` is planned with a map-side group limit, so each
    input partition forwards at most ``k`` rows per suburb to the shuffle.
    """
    recent = recent_reactive_rollup(clean, settings.recent_from)
    rows = (
        clean.assets.select("asset_id", "asset_type")
        .join(clean.sites.select("asset_id", "suburb"), "asset_id", "inner")
        .join(recent, "asset_id", "left")
        .withColumn("reactive_cost_24m_aud", F.coalesce(F.col("reactive_cost_24m_aud"), F.lit(0)).cast("decimal(38,2)"))
    )
    w = Window.partitionBy("suburb").orderBy(F.col("reactive_cost_24m_aud").desc(), F.col("asset_id").asc())
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("suburb", F.col("rank").cast("int").alias("rank"), "asset_id", "asset_type", "reactive_cost_24m_aud")
    )


def inspection_overdue(clean: Clean, settings: Settings = DEFAULT, max_days: int = 365) -> DataFrame:
    """Active assets last inspected more than a year before ``as_of``, or never."""
    last = clean.inspections.groupBy("asset_id").agg(F.max("inspection_date").alias("last_inspection_date"))
    rows = clean.assets.where(F.col("status") == "Active").select("asset_id", "asset_type", "criticality").join(
        last, "asset_id", "left"
    )
    days = F.datediff(F.lit(settings.as_of), F.col("last_inspection_date"))
    return rows.withColumn("days_since", days.cast("int")).where(
        F.col("last_inspection_date").isNull() | (F.col("days_since") > max_days)
    )


def condition_forecast(clean: Clean, first_year: int = 2026, last_year: int = 2035) -> DataFrame:
    """Modelled condition of every asset-site pair at each year end of the horizon."""
    rows = clean.assets.select(
        "asset_id", "asset_type", "install_date", "expected_life_years", "criticality"
    ).join(clean.sites.select("asset_id", "flood_risk_zone"), "asset_id", "left")
    years = rows.withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
    year_end = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    age = F.datediff(year_end, F.col("install_date")).cast("double") / F.lit(365.25)
    return years.select(
        "asset_id",
        year_end.alias("year_end"),
        R.modelled_score(age, "expected_life_years", "asset_type", "flood_risk_zone", "criticality").alias(
            "forecast_score"
        ),
    )


def maintenance_spend_ratio(clean: Clean, settings: Settings = DEFAULT) -> DataFrame:
    """Per asset type and fiscal year: maintenance spend as a share of replacement value.

    Spend is the linked (work-order) cost rows dated in the fiscal year,
    credited to the asset named on the cost row; the denominator is the
    replacement value of every registered asset of the type.  A low share on
    an ageing type signals under-maintenance.  Costs are reduced per
    (asset, fiscal year) before meeting the register, and the register is
    reduced per type before the final join, so no join sees raw fact rows.
    """
    fy = R.fiscal_year("cost_date", settings.fiscal_start_month)
    per_asset = (
        clean.costs.where(F.col("linked_work_order_id").isNotNull() & F.col("cost_date").isNotNull())
        .groupBy("asset_id", fy.alias("fiscal_year"))
        .agg(F.sum("amount_aud").alias("spend"))
    )
    types = clean.assets.select("asset_id", "asset_type")
    spend = per_asset.join(types, "asset_id", "inner").groupBy("asset_type", "fiscal_year").agg(
        money_sum("spend").alias("maintenance_spend_aud")
    )
    value = clean.assets.groupBy(F.col("asset_type").alias("value_type")).agg(
        money_sum("replacement_value_aud").alias("replacement_value_aud")
    )
    joined = spend.join(value, spend["asset_type"].eqNullSafe(value["value_type"]), "inner")
    return joined.select(
        "asset_type",
        "fiscal_year",
        "maintenance_spend_aud",
        "replacement_value_aud",
        half_up_ratio(F.col("maintenance_spend_aud") * 100, F.col("replacement_value_aud"), 2).alias("spend_pct"),
    )


def inspection_interval_stats(clean: Clean) -> DataFrame:
    """Per asset type: median and 90th percentile of days between an asset's successive inspection days.

    Inspections of one day are one visit, so a monitored asset has no more
    visits than the calendar has days, however often it reports.
    """
    visits = clean.inspections.where(F.col("inspection_date").isNotNull()).select("asset_id", "inspection_date").distinct()
    following = F.lead("inspection_date").over(Window.partitionBy("asset_id").orderBy("inspection_date"))
    gaps = visits.withColumn("days", F.datediff(following, "inspection_date")).where("days is not null")
    return gaps.join(clean.assets.select("asset_id", "asset_type"), "asset_id").groupBy("asset_type").agg(
        F.count_distinct("asset_id").alias("assets"),
        F.count("*").alias("intervals"),
        F.expr("percentile_disc(0.5) within group (order by days)").cast("int").alias("median_days"),
        F.expr("percentile_disc(0.9) within group (order by days)").cast("int").alias("p90_days"),
    )
