"""Business rules applied to the portfolio's own tables.

The rules derive labels (fiscal year, condition state, risk rating, flood
zone, criticality), model expected condition and workload, estimate work
costs and post them as ledger rows, and list renewal candidates.  They are
column expressions plus key joins; the only broadcast is the suburb
exposure lookup, and only after its size is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.joins import skew_join
from ..functions.numeric import half_up_ratio
from ..functions.sizing import broadcast_if_small
from ..settings import DEFAULT, Settings
from .cleaning import Clean


def fiscal_year_label(costs: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``cost_id, cost_date, derived_fiscal_year`` for every cleaned cost row."""
    return costs.select(
        "cost_id", "cost_date", R.fiscal_year("cost_date", settings.fiscal_start_month).alias("derived_fiscal_year")
    )


def condition_state_label(inspections: DataFrame) -> DataFrame:
    """``inspection_id, condition_score, derived_state`` for every cleaned inspection."""
    return inspections.select(
        "inspection_id", "condition_score", R.condition_state("condition_score").alias("derived_state")
    )


def _asset_sites(clean: Clean, how: str = "inner") -> DataFrame:
    """One row per registered asset and each of its sites."""
    return clean.assets.select("asset_id", "asset_type", "criticality").join(
        clean.sites.select("asset_id", "location_id", "suburb", "flood_risk_zone"), "asset_id", how
    )


def rated_inspections(clean: Clean) -> DataFrame:
    """Every (inspection, site) of a registered, sited asset with its stored and derived risk.

    One asset may hold a large share of the inspections, so the join is one
    whose hot keys adaptive execution can split.
    """
    rows = skew_join(clean.inspections.select("inspection_id", "asset_id", "condition_score", "risk_rating"),
                     _asset_sites(clean), ["asset_id"])
    index = R.risk_index("condition_score", "criticality", "flood_risk_zone")
    return rows.withColumn("risk_index", index).withColumn("derived_risk", R.risk_rating("risk_index"))


def risk_rating_label(clean: Clean) -> DataFrame:
    """Derived risk per (inspection, site) of a registered, sited asset."""
    return rated_inspections(clean).select("inspection_id", "location_id", "risk_index", "derived_risk")


def zoned_sites(clean: Clean) -> DataFrame:
    """Every cleaned site with its recorded flood zone and the one its suburb's exposure suggests."""
    exposure = broadcast_if_small(clean.exposure.select("suburb", "flood_bias"), max_rows=100_000)
    asset_types = clean.assets.select("asset_id", "asset_type")
    rows = clean.sites.select("location_id", "asset_id", "suburb", "flood_risk_zone").join(
        exposure, "suburb", "left").join(asset_types, "asset_id", "left")
    return rows.withColumn("exposure", R.flood_exposure("flood_bias", "asset_type")).withColumn(
        "estimated_zone", R.flood_zone("exposure"))


def flood_zone_estimate(clean: Clean) -> DataFrame:
    """Estimated flood zone of every cleaned site from its suburb's exposure."""
    return zoned_sites(clean).select("location_id", "asset_id", "suburb", "exposure", "estimated_zone")


def assets_with_criticality(clean: Clean) -> DataFrame:
    """Each asset and each of its sites (or none) with the recorded and the rule-derived criticality."""
    priority = broadcast_if_small(clean.exposure.select("suburb", "priority_area"), max_rows=100_000)
    rows = _asset_sites(clean, "left").join(priority, "suburb", "left")
    return rows.withColumn("derived_criticality", R.criticality_rule("asset_type", "priority_area"))


def asset_criticality_rule(clean: Clean) -> DataFrame:
    """Rule-derived criticality per asset and each of its sites (or none)."""
    return assets_with_criticality(clean).select(
        "asset_id", "location_id", "asset_type", "suburb", "derived_criticality")


def age_years_exact(install_date, at: dt.date):
    """Unrounded age in years (days / 365.25) at a date, in doubles."""
    return F.datediff(F.lit(at), install_date).cast("double") / F.lit(365.25)


def modelled_condition(base: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Expected condition of every base row from wear and exposure penalties."""
    age = age_years_exact(F.col("install_date"), settings.as_of)
    return base.select(
        "asset_id",
        "latest_condition_score",
        R.modelled_score(age, "expected_life_years", "asset_type", "flood_risk_zone", "criticality").alias(
            "expected_score"
        ),
    )


def maintenance_outlook(base: DataFrame) -> DataFrame:
    """Expected workload factor and reactive-work probability of every base row."""
    return base.select(
        "asset_id",
        "latest_condition_score",
        R.workload_factor("asset_type", "latest_condition_score").alias("workload_factor"),
        R.reactive_probability("latest_condition_score").alias("reactive_probability"),
    )


def estimated_orders(clean: Clean, material_base: float = R.WORK_MATERIAL_BASE) -> DataFrame:
    """Cleaned orders of registered assets with their asset type and estimated cost.

    ``(hours x rate + material_base x multiplier) x uplift``, rounded to
    cents; NULL when hours are missing or the maintenance type is unknown.  An
    asset type without an uplift of its own has none.
    """
    orders = clean.work_orders.select(
        "work_order_id", "asset_id", "maintenance_type", "labor_hours", "work_date", "planned_unplanned")
    rows = skew_join(orders, clean.assets.select("asset_id", "asset_type"), ["asset_id"])
    t, m, h = F.col("asset_type"), F.col("maintenance_type"), F.col("labor_hours")
    needed = t.isin(R.WORK_CONTRACTOR_TYPES) | (h > F.lit(R.WORK_CONTRACTOR_HOURS))
    rate = F.when(needed, F.lit(R.WORK_RATE_CONTRACTOR)).otherwise(F.lit(R.WORK_RATE_IN_HOUSE))
    multiplier = R.lookup(m, {k: str(v) for k, v in R.WORK_MATERIAL_MULTIPLIER.items()}).cast("decimal(6,2)")
    uplift = (
        F.when(t == "Bridge", F.lit("1.55"))
        .when(t == "Community Building", F.lit("1.35"))
        .when((t == "Drainage Line") & m.isin(R.WORK_DRAINAGE_HEAVY_TYPES), F.lit("1.25"))
        .otherwise(F.lit("1"))
        .cast("decimal(6,2)")
    )
    material = F.lit(str(material_base)).cast("decimal(12,2)")
    estimate = (h * rate.cast("decimal(6,0)") + material * multiplier) * uplift
    return rows.withColumns({
        "contractor_needed": F.when(t.isNotNull(), needed),
        "estimated_cost_aud": F.round(estimate, 2).cast("decimal(18,2)"),
    })


def work_cost_estimate(clean: Clean, material_base: float = R.WORK_MATERIAL_BASE) -> DataFrame:
    """Estimated cost of each cleaned order of a registered asset."""
    return estimated_orders(clean, material_base).select(
        "work_order_id", "asset_id", "contractor_needed", "estimated_cost_aud")


def post_work_costs(clean: Clean, settings: Settings = DEFAULT) -> DataFrame:
    """Ledger rows for the estimated costs of cleaned orders."""
    rows = estimated_orders(clean).where(F.col("estimated_cost_aud").isNotNull())
    return rows.select(
        F.concat(F.lit("EST-"), F.col("work_order_id")).alias("cost_id"),
        "asset_id",
        F.col("work_date").alias("cost_date"),
        F.when(F.col("maintenance_type").isin(R.CAPITAL_WORK_TYPES), F.lit("Capital"))
        .otherwise(F.lit("Operational"))
        .alias("cost_type"),
        F.col("estimated_cost_aud").alias("amount_aud"),
        F.when(F.col("planned_unplanned") == "Planned", F.lit("Operating Budget"))
        .otherwise(F.lit("Reactive Maintenance Reserve"))
        .alias("funding_source"),
        F.col("work_order_id").alias("linked_work_order_id"),
        R.fiscal_year("work_date", settings.fiscal_start_month).alias("fiscal_year"),
    )


def renewal_candidates(base: DataFrame) -> DataFrame:
    """Base rows likely to need renewal, with low, mid and high planned-capital estimates."""
    s = F.col("latest_condition_score")
    likelihood = F.when(s <= F.lit(R.RENEWAL_CERTAIN_BELOW), F.lit(1.0)).when(
        (F.col("criticality") == "Critical") & (s <= F.lit(R.RENEWAL_CRITICAL_BELOW)),
        F.lit(R.RENEWAL_CRITICAL_LIKELIHOOD),
    )
    value = F.col("replacement_value_aud")

    def estimate(share: float):
        return F.round(value * F.lit(str(share)).cast("decimal(4,2)"), 2).cast("decimal(18,2)")

    rows = base.where(s.isNotNull()).select(
        "asset_id",
        "latest_condition_score",
        "criticality",
        likelihood.alias("likelihood"),
        estimate(R.RENEWAL_ESTIMATE_SHARES["low"]).alias("estimate_low_aud"),
        estimate(R.RENEWAL_ESTIMATE_SHARES["mid"]).alias("estimate_mid_aud"),
        estimate(R.RENEWAL_ESTIMATE_SHARES["high"]).alias("estimate_high_aud"),
        F.lit("Capital Planned").alias("cost_type"),
        F.lit("Renewal Program").alias("funding_source"),
    )
    return rows.where(F.col("likelihood").isNotNull())


def cost_estimate_variance(clean: Clean) -> DataFrame:
    """Actual linked cost against estimated cost, per asset type and maintenance type."""
    est = estimated_orders(clean).where(F.col("estimated_cost_aud").isNotNull())
    actual = (
        clean.costs.where(F.col("linked_work_order_id").isNotNull())
        .groupBy(F.col("linked_work_order_id").alias("work_order_id"))
        .agg(F.coalesce(F.sum("amount_aud"), F.lit(0)).alias("actual"))
    )
    rows = est.join(actual, "work_order_id", "inner")
    out = rows.groupBy("asset_type", "maintenance_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("actual").cast("decimal(38,2)").alias("actual_aud"),
        F.sum("estimated_cost_aud").cast("decimal(38,2)").alias("estimated_aud"),
    )
    return out.withColumn(
        "variance_pct",
        half_up_ratio((F.col("actual_aud") - F.col("estimated_aud")) * 100, F.col("estimated_aud"), 2),
    )
