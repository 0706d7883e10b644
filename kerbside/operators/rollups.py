"""Per-asset rollups and the per-asset base view.

Facts (inspections, orders, costs) are reduced to one row per asset, or per
work order, *before* they meet another table.  All joins of the base view are
keyed on ``asset_id``, so Spark shuffles each side once on that key and the
chain of left joins reuses the partitioning.  Reductions combine map-side,
which also tames the sensor-monitored hot asset that holds a large share of
inspections: its rows are pre-reduced in every input partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import half_up_ratio, money, money_sum
from ..settings import DEFAULT, Settings
from .cleaning import Clean

LATEST_COLUMNS = [
    "inspection_id",
    "asset_id",
    "inspection_date",
    "condition_score",
    "condition_state",
    "defect_count",
    "risk_rating",
]


def latest_condition(inspections: DataFrame, ties: str = "all") -> DataFrame:
    """Each asset's inspections on its latest inspection date.

    ``ties="all"`` keeps every inspection on that date (two on the same day
    give two rows); ``ties="one"`` keeps only the greatest inspection id.
    Undated inspections are ignored.  The rank filter is planned as a
    map-side group limit, so only the latest rows of each asset reach the
    shuffle.
    """
    dated = inspections.where(F.col("inspection_date").isNotNull()).select(*LATEST_COLUMNS)
    if ties == "one":
        w = Window.partitionBy("asset_id").orderBy(F.col("inspection_date").desc(), F.col("inspection_id").desc())
        ranked = dated.withColumn("_r", F.row_number().over(w))
    else:
        w = Window.partitionBy("asset_id").orderBy(F.col("inspection_date").desc())
        ranked = dated.withColumn("_r", F.rank().over(w))
    return ranked.where(F.col("_r") == 1).drop("_r")


def cost_rollup(costs: DataFrame) -> DataFrame:
    """Per asset: total, maintenance-linked, operational, capital and planned-capital sums."""
    a, t = F.col("amount_aud"), F.col("cost_type")
    return costs.groupBy("asset_id").agg(
        money_sum(a).alias("total_cost_aud"),
        money_sum(a, F.col("linked_work_order_id").isNotNull()).alias("maintenance_spend_aud"),
        money_sum(a, t == "Operational").alias("operational_cost_aud"),
        money_sum(a, t == "Capital").alias("capital_cost_aud"),
        money_sum(a, t == "Capital Planned").alias("capital_pipeline_aud"),
    )


def analyst_cost_rollup(costs: DataFrame) -> DataFrame:
    """As :func:`cost_rollup` without the pipeline; capital includes planned capital."""
    a, t = F.col("amount_aud"), F.col("cost_type")
    return costs.groupBy("asset_id").agg(
        money_sum(a).alias("total_cost_aud"),
        money_sum(a, F.col("linked_work_order_id").isNotNull()).alias("maintenance_spend_aud"),
        money_sum(a, t == "Operational").alias("operational_cost_aud"),
        money_sum(a, t.isin("Capital", "Capital Planned")).alias("capital_cost_aud"),
    )


def maintenance_rollup(work_orders: DataFrame) -> DataFrame:
    """Per asset: orders, unplanned orders and the last dated work."""
    return work_orders.groupBy("asset_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("work_order_count"),
        F.count_if(F.col("planned_unplanned") == "Unplanned").cast("bigint").alias("reactive_work_order_count"),
        F.max("work_date").alias("last_work_date"),
    )


def cost_per_order(costs: DataFrame) -> DataFrame:
    """Cost rows reduced to one row per linked order: how many rows and their sum.

    Matching orders to this instead of to raw cost rows keeps the join
    one-to-one; ``cost_rows`` restores the "one row per matched pair"
    counting.  Unlinked rows (renewal estimates share an empty link) never
    reach the join, so they cannot pile up on one reducer.
    """
    return (
        costs.where(F.col("linked_work_order_id").isNotNull())
        .groupBy(F.col("linked_work_order_id").alias("work_order_id"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("cost_rows"),
            F.sum("amount_aud").alias("order_cost"),
        )
    )


def orders_with_cost(work_orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Every order with its matched cost rows' count and sum (1 and 0 when none)."""
    return work_orders.join(cost_per_order(costs), "work_order_id", "left").select(
        *work_orders.columns,
        F.coalesce(F.col("cost_rows"), F.lit(1)).alias("pairs"),
        F.coalesce(F.col("order_cost"), F.lit(0)).alias("order_cost"),
    )


def _reactive_orders(clean: Clean) -> DataFrame:
    unplanned = clean.work_orders.where(F.col("planned_unplanned") == "Unplanned").select(
        "work_order_id", "asset_id", "work_date"
    )
    return orders_with_cost(unplanned, clean.costs)


def reactive_rollup(clean: Clean) -> DataFrame:
    """Per order asset: unplanned orders counted after matching costs, and their cost."""
    return _reactive_orders(clean).groupBy("asset_id").agg(
        F.sum("pairs").cast("bigint").alias("reactive_work_orders"),
        money_sum("order_cost").alias("reactive_cost_aud"),
    )


def recent_reactive_rollup(clean: Clean, recent_from: dt.date = DEFAULT.recent_from) -> DataFrame:
    """Per order asset: cost of unplanned work dated on or after ``recent_from``."""
    recent = _reactive_orders(clean).where(F.col("work_date") >= F.lit(recent_from))
    return recent.groupBy("asset_id").agg(money_sum("order_cost").alias("reactive_cost_24m_aud"))


def reactive_rollups(clean: Clean, recent_from: dt.date = DEFAULT.recent_from) -> DataFrame:
    """Both reactive rollups from one join: count, cost and recent cost per asset."""
    recent = F.col("work_date") >= F.lit(recent_from)
    return _reactive_orders(clean).groupBy("asset_id").agg(
        F.sum("pairs").cast("bigint").alias("reactive_work_orders"),
        money_sum("order_cost").alias("reactive_cost_aud"),
        money_sum("order_cost", recent).alias("reactive_cost_24m_aud"),
    )


def spend_rollup(clean: Clean) -> DataFrame:
    """Per cost-row asset: total, maintenance, reactive and pipeline spend.

    Spend is credited to the asset named on the cost row, even when its
    order names another.  Only linked rows are matched to orders; unlinked
    rows skip the join and are unioned back.
    """
    costs = clean.costs.select("asset_id", "amount_aud", "cost_type", "linked_work_order_id")
    orders = clean.work_orders.select(
        F.col("work_order_id").alias("linked_work_order_id"),
        F.col("planned_unplanned").alias("order_flag"),
    )
    linked = costs.where(F.col("linked_work_order_id").isNotNull()).join(orders, "linked_work_order_id", "left")
    unlinked = costs.where(F.col("linked_work_order_id").isNull()).withColumn("order_flag", F.lit(None).cast("string"))
    rows = linked.unionByName(unlinked)
    a = F.col("amount_aud")
    return rows.groupBy("asset_id").agg(
        money_sum(a).alias("total_spend_aud"),
        money_sum(a, F.col("linked_work_order_id").isNotNull()).alias("maintenance_spend_aud"),
        money_sum(a, F.col("order_flag") == "Unplanned").alias("reactive_spend_aud"),
        money_sum(a, F.col("cost_type") == "Capital Planned").alias("capital_pipeline_aud"),
    )


def lifecycle_columns(install_date, life_years, as_of: dt.date) -> tuple:
    """Age in years and share of life consumed, each exact and rounded to 0.1.

    With ``d`` days since install, age is ``d / 365.25 = 4d / 1461`` and life
    consumed is ``400d / (1461 * life)``; both are rounded from the exact
    integer ratio.  NULL install date gives NULL; NULL or 0 life gives a
    NULL share.
    """
    d = F.datediff(F.lit(as_of), install_date).cast("decimal(20,0)")
    life = life_years.cast("decimal(20,0)")
    age = half_up_ratio(d * 4, F.lit(1461), 1)
    share = half_up_ratio(d * 400, life * 1461, 1)
    return age, share


def asset_lifecycle(assets: DataFrame, as_of: dt.date = DEFAULT.as_of) -> DataFrame:
    """Per asset: ``age_years`` and ``life_consumed_pct`` at ``as_of``."""
    age, share = lifecycle_columns(F.col("install_date"), F.col("expected_life_years"), as_of)
    return assets.select("asset_id", age.alias("age_years"), share.alias("life_consumed_pct"))


BASE_COLUMNS = [
    "asset_id",
    "asset_name",
    "asset_type",
    "install_date",
    "expected_life_years",
    "replacement_value_aud",
    "criticality",
    "owner_department",
    "suburb",
    "ward",
    "precinct",
    "flood_risk_zone",
    "latest_inspection_date",
    "latest_condition_score",
    "latest_condition_state",
    "latest_defect_count",
    "latest_risk_rating",
    "age_years",
    "life_consumed_pct",
    "total_cost_aud",
    "maintenance_spend_aud",
    "operational_cost_aud",
    "capital_cost_aud",
    "capital_pipeline_aud",
    "reactive_work_orders",
    "reactive_cost_aud",
    "reactive_cost_24m_aud",
]


def _latest_prefixed(inspections: DataFrame) -> DataFrame:
    return latest_condition(inspections).select(
        "asset_id",
        F.col("inspection_date").alias("latest_inspection_date"),
        F.col("condition_score").alias("latest_condition_score"),
        F.col("condition_state").alias("latest_condition_state"),
        F.col("defect_count").alias("latest_defect_count"),
        F.col("risk_rating").alias("latest_risk_rating"),
    )


def _site_columns(sites: DataFrame) -> DataFrame:
    return sites.select("asset_id", "suburb", "ward", "precinct", "flood_risk_zone")


def asset_base(clean: Clean, settings: Settings = DEFAULT) -> DataFrame:
    """One row per asset, site and latest inspection, with lifecycle and spend.

    An asset with two sites or two inspections on its latest date appears
    once per combination.  Site and inspection fields are NULL when absent;
    the eight rollup measures are 0.
    """
    age, share = lifecycle_columns(F.col("install_date"), F.col("expected_life_years"), settings.as_of)
    assets = clean.assets.select(
        "asset_id",
        "asset_name",
        "asset_type",
        "install_date",
        "expected_life_years",
        "replacement_value_aud",
        "criticality",
        "owner_department",
        age.alias("age_years"),
        share.alias("life_consumed_pct"),
    )
    joined = (
        assets.join(_site_columns(clean.sites), "asset_id", "left")
        .join(_latest_prefixed(clean.inspections), "asset_id", "left")
        .join(cost_rollup(clean.costs), "asset_id", "left")
        .join(reactive_rollups(clean, settings.recent_from), "asset_id", "left")
    )
    zero_money = [
        "total_cost_aud",
        "maintenance_spend_aud",
        "operational_cost_aud",
        "capital_cost_aud",
        "capital_pipeline_aud",
        "reactive_cost_aud",
        "reactive_cost_24m_aud",
    ]
    cols = []
    for name in BASE_COLUMNS:
        if name in zero_money:
            cols.append(money(F.coalesce(F.col(name), F.lit(0))).alias(name))
        elif name == "reactive_work_orders":
            cols.append(F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


ANALYST_COLUMNS = [
    "asset_id",
    "asset_name",
    "asset_type",
    "install_date",
    "expected_life_years",
    "age_years",
    "life_consumed_pct",
    "replacement_value_aud",
    "criticality",
    "suburb",
    "ward",
    "precinct",
    "flood_risk_zone",
    "latest_inspection_date",
    "condition_score",
    "condition_state",
    "defect_count",
    "risk_rating",
    "work_order_count",
    "reactive_work_order_count",
    "last_work_date",
    "total_cost_aud",
    "maintenance_spend_aud",
    "operational_cost_aud",
    "capital_cost_aud",
]


def analyst_asset_table(clean: Clean, settings: Settings = DEFAULT) -> DataFrame:
    """Per-asset analyst table: site, latest condition, order counts and analyst cost sums.

    Sorted worst condition first (NULL first), then by capital cost descending.
    """
    age, share = lifecycle_columns(F.col("install_date"), F.col("expected_life_years"), settings.as_of)
    assets = clean.assets.select(
        "asset_id",
        "asset_name",
        "asset_type",
        "install_date",
        "expected_life_years",
        age.alias("age_years"),
        share.alias("life_consumed_pct"),
        "replacement_value_aud",
        "criticality",
    )
    latest = latest_condition(clean.inspections).select(
        "asset_id",
        F.col("inspection_date").alias("latest_inspection_date"),
        "condition_score",
        "condition_state",
        "defect_count",
        "risk_rating",
    )
    joined = (
        assets.join(_site_columns(clean.sites), "asset_id", "left")
        .join(latest, "asset_id", "left")
        .join(maintenance_rollup(clean.work_orders), "asset_id", "left")
        .join(analyst_cost_rollup(clean.costs), "asset_id", "left")
    )
    cols = []
    for name in ANALYST_COLUMNS:
        if name in ("work_order_count", "reactive_work_order_count"):
            cols.append(F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))
        elif name.endswith("_aud") and name != "replacement_value_aud":
            cols.append(money(F.coalesce(F.col(name), F.lit(0))).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols).orderBy(
        F.col("condition_score").asc_nulls_first(), F.col("capital_cost_aud").desc_nulls_last()
    )


def monthly_work_cost(clean: Clean) -> DataFrame:
    """Per work month and planned flag: orders counted after matching costs, and their cost."""
    rows = orders_with_cost(clean.work_orders.select("work_order_id", "work_date", "planned_unplanned"), clean.costs)
    return rows.groupBy(
        F.date_format("work_date", "yyyy-MM").alias("work_month"), "planned_unplanned"
    ).agg(
        F.sum("pairs").cast("bigint").alias("work_orders"),
        money_sum("order_cost").alias("total_cost_aud"),
    )
