"""Cleaning of the raw extracts.

Text is trimmed (case kept), staff-typed dates are parsed strictly, flags are
normalised, and repeated deliveries collapse to one row per business key.
Every step is a projection or a keyed reduction, so Catalyst pushes column
pruning and filters into the scan and the reductions combine map-side
before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, strict_date, trim_strings
from ..sources.extracts import Extracts


def latest_per_key(df: DataFrame, key: str, order_col: str, coarser: list[str] | None = None,
                   break_ties: bool = True) -> DataFrame:
    """Keep one row per ``key``: the latest ``order_col``.

    Ties on ``order_col`` are broken by the remaining columns, so the pick is
    deterministic and re-cleaning gives the same row.  Where rows with equal
    key and ``order_col`` are repeated deliveries, identical in all columns,
    pass ``break_ties=False``: then the reduction reads only these two columns
    besides those that the job uses.  ``row_number() == 1``
    is planned with a map-side group limit, so a key with many versions is
    cut down before the shuffle.  ``coarser`` names columns that are
    functions of the key (a storage bucket, say); adding them to the window
    lets an existing partitioning on them serve it without another shuffle.
    """
    coarser = list(coarser or [])
    others = [c for c in df.columns if c not in (key, order_col, *coarser)] if break_ties else []
    order = [F.col(order_col).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in others]
    w = Window.partitionBy(*coarser, key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_assets(register: DataFrame) -> DataFrame:
    """Trimmed register with parsed install dates, one row per asset: its latest record."""
    df = trim_strings(register)
    df = df.where(F.col("asset_id").isNotNull() & (F.col("asset_id") != ""))
    df = df.withColumn("install_date", strict_date("install_date"))
    return latest_per_key(df, "asset_id", "updated_at").select(*register.columns)


def clean_sites(sites: DataFrame) -> DataFrame:
    """Trimmed sites, coordinates to 6 places, flood zone High/Moderate/Low (else Low)."""
    df = trim_strings(sites)
    zone = F.lower(F.col("flood_risk_zone"))
    return df.select(
        "location_id",
        "asset_id",
        "suburb",
        "ward",
        "precinct",
        F.round("latitude", 6).alias("latitude"),
        F.round("longitude", 6).alias("longitude"),
        F.when(zone.isin("high", "moderate", "low"), F.initcap(zone)).otherwise(F.lit("Low")).alias("flood_risk_zone"),
    )


def clean_score(score) -> Column:
    """Condition score rounded to one place, half away from zero, as typed."""
    s = score if isinstance(score, Column) else F.col(score)
    return F.round(s.try_cast("decimal(16,6)"), 1).try_cast("decimal(3,1)")


def clean_inspections(inspections: DataFrame) -> DataFrame:
    """Trimmed inspections, parsed dates, scores to 0.1, one row per inspection id.

    Repeated deliveries of an inspection are identical; should two rows ever
    share an id with different values, the latest export wins.
    """
    df = trim_strings(inspections)
    df = df.withColumn("inspection_date", strict_date("inspection_date")).withColumn(
        "condition_score", clean_score("condition_score")
    )
    return latest_per_key(df, "inspection_id", "exported_at", break_ties=False)


def clean_work_orders(work_orders: DataFrame) -> DataFrame:
    """Trimmed orders, parsed dates, normalised flags, the latest exported version per order."""
    df = trim_strings(work_orders)
    df = df.select(
        "work_order_id",
        "asset_id",
        strict_date("work_date").alias("work_date"),
        "maintenance_type",
        "priority",
        F.when(F.lower("planned_unplanned") == "unplanned", F.lit("Unplanned"))
        .otherwise(F.lit("Planned"))
        .alias("planned_unplanned"),
        "status",
        "labor_hours",
        F.when(F.lower("contractor_used") == "yes", F.lit("Yes")).otherwise(F.lit("No")).alias("contractor_used"),
        "defect_category",
        "exported_at",
    )
    return latest_per_key(df, "work_order_id", "exported_at", break_ties=False)


def clean_costs(cost_ledger: DataFrame) -> DataFrame:
    """Trimmed ledger, parsed dates, blank links to NULL, one row per cost id."""
    df = trim_strings(cost_ledger)
    df = df.select(
        "cost_id",
        "asset_id",
        strict_date("cost_date").alias("cost_date"),
        "cost_type",
        "amount_aud",
        "funding_source",
        blank_to_null("linked_work_order_id").alias("linked_work_order_id"),
        "fiscal_year",
        "exported_at",
    )
    return latest_per_key(df, "cost_id", "exported_at", break_ties=False)


def clean_exposure(exposure: DataFrame) -> DataFrame:
    """Suburb exposure lookup with trimmed text (it is delivered clean)."""
    return trim_strings(exposure)


@dataclass(frozen=True)
class Clean:
    """The cleaned tables every report reads."""

    assets: DataFrame
    sites: DataFrame
    inspections: DataFrame
    work_orders: DataFrame
    costs: DataFrame
    exposure: DataFrame


def clean_all(x: Extracts) -> Clean:
    return Clean(
        assets=clean_assets(x.asset_register),
        sites=clean_sites(x.asset_sites),
        inspections=clean_inspections(x.inspections),
        work_orders=clean_work_orders(x.work_orders),
        costs=clean_costs(x.cost_ledger),
        exposure=clean_exposure(x.suburb_exposure),
    )


CLEANED_TABLE_NAMES = [
    ("assets_clean", "assets"),
    ("locations_clean", "sites"),
    ("condition_clean", "inspections"),
    ("maintenance_clean", "work_orders"),
    ("cost_clean", "costs"),
]


def cleaning_row_counts(clean: Clean) -> DataFrame:
    """Row count of each cleaned table, as five ``(cleaned_table, row_count)`` rows."""
    parts = [
        getattr(clean, attr).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(label).alias("cleaned_table"), "row_count"
        )
        for label, attr in CLEANED_TABLE_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
