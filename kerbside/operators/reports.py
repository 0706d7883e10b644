"""Dashboard and analyst reports.

Each report is one aggregation over the per-asset base (or over facts
reduced per asset first).  Report outputs are bounded by the number of asset
types, suburbs, months or years, never by the number of assets, so they are
safe to sort globally and to write as single files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.numeric import exact_mean, half_up_quotient, half_up_ratio, money, money_sum, round_half_away
from ..settings import DEFAULT, Settings
from .cleaning import Clean
from .rollups import (
    latest_condition,
    lifecycle_columns,
    monthly_work_cost,
    reactive_rollup,
    spend_rollup,
)

# The nine portfolio KPIs, in report order: (metric, note, kind).
KPI_ROWS = [
    ("Total assets", "Current active portfolio", "count"),
    ("Total replacement value (AUD)", "Portfolio replacement value", "amount"),
    ("Average latest condition score", "5 = excellent, 1 = critical", "amount"),
    ("Poor or critical assets", "Assets requiring intervention", "count"),
    ("Poor or critical share (%)", "Risk exposure in current portfolio", "amount"),
    ("Total maintenance spend (AUD)", "Completed work order spend", "amount"),
    ("Reactive maintenance share (%)", "Share of maintenance spend that is unplanned", "amount"),
    ("Assets past 80% of expected life", "Age-based renewal pressure", "count"),
    ("Planned capital pipeline (AUD)", "Forward renewal estimate", "amount"),
]


def _poor(score_col: str, settings: Settings):
    return F.count_if(F.col(score_col) < F.lit(settings.poor_below)).cast("bigint")


def kpi_summary(base: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Nine ``(metric, value, note)`` text rows over the base rows.

    One aggregation computes every measure; ``stack`` turns the single row
    into nine, so the base is scanned once.  Counts print as integers, the
    rest with two decimals; a NULL measure prints ``0.00``.
    """
    score = F.col("latest_condition_score")
    poor = F.count_if(score < F.lit(settings.poor_below))
    rows = F.count(F.lit(1))
    agg = base.agg(
        rows.cast("string").alias("m0"),
        F.sum("replacement_value_aud").cast("decimal(38,2)").alias("m1"),
        half_up_quotient(F.sum(score), F.count(score), 2).alias("m2"),
        poor.cast("string").alias("m3"),
        half_up_quotient(poor * 100, rows, 2).alias("m4"),
        F.sum("maintenance_spend_aud").cast("decimal(38,2)").alias("m5"),
        half_up_quotient(F.sum("reactive_cost_aud") * 100, F.sum("maintenance_spend_aud"), 2).alias("m6"),
        F.count_if(F.col("life_consumed_pct") >= F.lit(settings.aged_pct)).cast("string").alias("m7"),
        F.sum("capital_pipeline_aud").cast("decimal(38,2)").alias("m8"),
    )
    texts = []
    for i, (_, _, kind) in enumerate(KPI_ROWS):
        m = F.col(f"m{i}")
        if kind == "count":
            texts.append(F.coalesce(m, F.lit("0")))
        else:
            texts.append(F.coalesce(m.cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)")).cast("string"))
    rows_out = [
        F.struct(F.lit(i).alias("ordinal"), F.lit(metric).alias("metric"), texts[i].alias("value"), F.lit(note).alias("note"))
        for i, (metric, note, _) in enumerate(KPI_ROWS)
    ]
    out = agg.select(F.inline(F.array(*rows_out)))
    return out.orderBy("ordinal").drop("ordinal")


def _per_asset_with_latest(clean: Clean, *columns: str | Column) -> DataFrame:
    """These columns of the assets, combined with their latest inspections (or none) and spend."""
    latest = latest_condition(clean.inspections).select(
        "asset_id", F.col("condition_score").alias("latest_condition_score")
    )
    return (
        clean.assets.select("asset_id", *columns)
        .join(latest, "asset_id", "left")
        .join(spend_rollup(clean), "asset_id", "left")
    )


def portfolio_kpis(clean: Clean, settings: Settings = DEFAULT) -> DataFrame:
    """The nine KPIs as one numeric row, spend credited to the cost row's asset."""
    _, life_consumed = lifecycle_columns(F.col("install_date"), F.col("expected_life_years"), settings.as_of)
    rows_df = _per_asset_with_latest(clean, "replacement_value_aud", life_consumed.alias("life_consumed_pct"))
    score = F.col("latest_condition_score")
    poor = F.count_if(score < F.lit(settings.poor_below))
    rows = F.count(F.lit(1))
    maint = F.coalesce(F.sum("maintenance_spend_aud"), F.lit(0))
    return rows_df.agg(
        rows.cast("bigint").alias("total_assets"),
        money_sum("replacement_value_aud").alias("total_replacement_value_aud"),
        exact_mean(score).alias("average_condition_score"),
        poor.cast("bigint").alias("poor_critical_assets"),
        half_up_ratio(poor * 100, rows, 2).alias("poor_critical_share_pct"),
        F.count_if(F.col("life_consumed_pct") >= F.lit(settings.aged_pct)).cast("bigint").alias("assets_past_80pct_life"),
        money(maint).alias("total_maintenance_spend_aud"),
        half_up_ratio(F.coalesce(F.sum("reactive_spend_aud"), F.lit(0)) * 100, maint, 2).alias(
            "reactive_maintenance_share_pct"
        ),
        money_sum("capital_pipeline_aud").alias("planned_capital_pipeline_aud"),
    )


def asset_type_summary(base: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per asset type over base rows; largest pipeline, then reactive cost, first."""
    score = F.col("latest_condition_score")
    return (
        base.groupBy("asset_type")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("asset_count"),
            exact_mean(score).alias("avg_condition_score"),
            _poor("latest_condition_score", settings).alias("poor_critical_assets"),
            money_sum("maintenance_spend_aud").alias("maintenance_spend_aud"),
            money_sum("reactive_cost_aud").alias("reactive_cost_aud"),
            money_sum("capital_pipeline_aud").alias("capital_pipeline_aud"),
        )
        .orderBy(F.desc("capital_pipeline_aud"), F.desc("reactive_cost_aud"), F.asc_nulls_first("asset_type"))
    )


def asset_type_kpis(clean: Clean, settings: Settings = DEFAULT) -> DataFrame:
    """Analyst per-type KPIs with spend credited to the cost row's asset, no site join."""
    rows_df = _per_asset_with_latest(clean, "asset_type")
    score = F.col("latest_condition_score")
    return (
        rows_df.groupBy("asset_type")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("asset_count"),
            exact_mean(score).alias("avg_condition_score"),
            _poor("latest_condition_score", settings).alias("poor_critical_assets"),
            money_sum("maintenance_spend_aud").alias("maintenance_spend_aud"),
            money_sum("reactive_spend_aud").alias("reactive_spend_aud"),
            money_sum("capital_pipeline_aud").alias("capital_pipeline_aud"),
        )
        .orderBy(F.desc("capital_pipeline_aud"), F.desc("reactive_spend_aud"), F.asc_nulls_first("asset_type"))
    )


def suburb_risk_summary(base: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per suburb over base rows (unsited assets form the NULL suburb)."""
    score = F.col("latest_condition_score")
    return (
        base.groupBy("suburb")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("asset_count"),
            exact_mean(score).alias("avg_condition_score"),
            _poor("latest_condition_score", settings).alias("poor_critical_assets"),
            F.count_if(F.col("flood_risk_zone") == "High").cast("bigint").alias("high_flood_risk_assets"),
            money_sum("maintenance_spend_aud").alias("maintenance_spend_aud"),
            money_sum("reactive_cost_aud").alias("reactive_cost_aud"),
            money_sum("capital_pipeline_aud").alias("capital_pipeline_aud"),
        )
        .orderBy(F.desc("poor_critical_assets"), F.desc("reactive_cost_aud"), F.asc_nulls_first("suburb"))
    )


def suburb_flood_risk(clean: Clean) -> DataFrame:
    """Per suburb and flood zone: sited, inspected assets with reactive spend."""
    latest = latest_condition(clean.inspections).select("asset_id", "condition_score", "risk_rating")
    rows = (
        clean.assets.select("asset_id")
        .join(clean.sites.select("asset_id", "suburb", "flood_risk_zone"), "asset_id", "inner")
        .join(latest, "asset_id", "inner")
        .join(reactive_rollup(clean).select("asset_id", "reactive_cost_aud"), "asset_id", "left")
    )
    return (
        rows.groupBy("suburb", "flood_risk_zone")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("asset_count"),
            exact_mean(F.col("condition_score")).alias("avg_condition_score"),
            F.count_if(F.col("risk_rating").isin("High", "Critical")).cast("bigint").alias("high_risk_assets"),
            money_sum("reactive_cost_aud").alias("reactive_spend_aud"),
        )
        .orderBy(
            F.desc("high_risk_assets"),
            F.desc("reactive_spend_aud"),
            F.asc_nulls_first("suburb"),
            F.asc_nulls_first("flood_risk_zone"),
        )
    )


def _monthly(clean: Clean) -> DataFrame:
    unplanned = F.col("planned_unplanned") == "Unplanned"
    return monthly_work_cost(clean).groupBy("work_month").agg(
        F.sum("work_orders").cast("bigint").alias("orders"),
        money_sum("total_cost_aud").alias("cost"),
        money_sum("total_cost_aud", unplanned).alias("unplanned_cost"),
    )


def monthly_maintenance_trend(clean: Clean) -> DataFrame:
    """Per work month: orders, cost and unplanned share of cost (NULL month first)."""
    return (
        _monthly(clean)
        .select(
            "work_month",
            F.col("orders").alias("total_work_orders"),
            F.col("cost").alias("total_cost_aud"),
            half_up_ratio(F.col("unplanned_cost") * 100, F.col("cost"), 2).alias("reactive_share_pct"),
        )
        .orderBy(F.asc_nulls_first("work_month"))
    )


def monthly_spend_trend(clean: Clean) -> DataFrame:
    """Analyst monthly trend; the same numbers as the dashboard trend, plus reactive spend."""
    return (
        _monthly(clean)
        .select(
            "work_month",
            F.col("orders").alias("work_orders"),
            F.col("cost").alias("total_spend_aud"),
            F.col("unplanned_cost").alias("reactive_spend_aud"),
            half_up_ratio(F.col("unplanned_cost") * 100, F.col("cost"), 2).alias("reactive_share_pct"),
        )
        .orderBy(F.asc_nulls_first("work_month"))
    )


def annual_condition_trend(clean: Clean, settings: Settings = DEFAULT) -> DataFrame:
    """Per inspection year and asset type: mean score and poor inspections.

    Inspections are first reduced per (asset, year) so the join to the
    register moves one row per asset-year, however many inspections a
    monitored asset has.
    """
    poor = F.col("condition_score") < F.lit(settings.poor_below)
    per_asset_year = clean.inspections.groupBy(
        "asset_id", F.date_format("inspection_date", "yyyy").alias("inspection_year")
    ).agg(
        F.sum("condition_score").alias("score_sum"),
        F.count("condition_score").alias("score_n"),
        F.count_if(poor).alias("poor_n"),
    )
    rows = per_asset_year.join(clean.assets.select("asset_id", "asset_type"), "asset_id", "inner")
    return (
        rows.groupBy("inspection_year", "asset_type")
        .agg(
            half_up_ratio(F.sum("score_sum"), F.sum("score_n"), 2).alias("avg_condition_score"),
            F.sum("poor_n").cast("bigint").alias("poor_critical_assets"),
        )
        .orderBy(F.asc_nulls_first("inspection_year"), F.asc_nulls_first("asset_type"))
    )


def priority_score(base: DataFrame) -> DataFrame:
    """Renewal priority of every base row (NULL without score, life or value)."""
    pts = R.priority_points(
        "latest_condition_score",
        "criticality",
        "flood_risk_zone",
        "life_consumed_pct",
        "reactive_cost_24m_aud",
        "replacement_value_aud",
    )
    return base.select(
        "asset_id",
        "latest_condition_score",
        "criticality",
        "flood_risk_zone",
        "life_consumed_pct",
        "reactive_cost_24m_aud",
        "replacement_value_aud",
        round_half_away(pts, 2).alias("priority_score"),
    )


def _recommendation(settings: Settings):
    return R.recommendation(
        "latest_condition_score",
        "reactive_cost_24m_aud",
        settings.immediate_below,
        settings.poor_below,
        settings.review_spend,
    )


def renewal_recommendation(base: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The first renewal action that holds for every base row."""
    return base.select(
        "asset_id",
        "latest_condition_score",
        "reactive_cost_24m_aud",
        _recommendation(settings).alias("recommendation"),
    )


REGISTER_COLUMNS = [
    "asset_id",
    "asset_name",
    "asset_type",
    "suburb",
    "criticality",
    "flood_risk_zone",
    "latest_condition_score",
    "latest_condition_state",
    "latest_risk_rating",
    "age_years",
    "life_consumed_pct",
    "reactive_cost_24m_aud",
    "capital_pipeline_aud",
    "priority_score",
    "recommendation",
]


def renewal_priority_register(base: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The ``top_n`` base rows by priority (NULL last), then pipeline, then id.

    ``orderBy(...).limit(n)`` is planned as a top-k: each partition keeps its
    best ``n`` rows and only those reach the final merge.
    """
    pts = R.priority_points(
        "latest_condition_score",
        "criticality",
        "flood_risk_zone",
        "life_consumed_pct",
        "reactive_cost_24m_aud",
        "replacement_value_aud",
    )
    scored = base.select(
        *REGISTER_COLUMNS[:-2],
        round_half_away(pts, 2).alias("priority_score"),
        _recommendation(settings).alias("recommendation"),
    )
    order = [F.col("priority_score").desc_nulls_last(), F.col("capital_pipeline_aud").desc_nulls_last(), F.col("asset_id").asc_nulls_first()]
    order += [F.col(cn).asc_nulls_first() for cn in REGISTER_COLUMNS if cn not in ("priority_score", "capital_pipeline_aud", "asset_id")]
    return scored.orderBy(*order).limit(settings.top_n)
