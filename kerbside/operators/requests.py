"""From the request for work to its completion: waiting times and the backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, strict_date, trim_strings
from ..settings import DEFAULT, Settings
from .cleaning import Clean, latest_per_key


def clean_requests(requests: DataFrame) -> DataFrame:
    """Trimmed requests, parsed dates, blank orders to NULL, one row per request id."""
    df = trim_strings(requests).withColumn("raised_date", strict_date("raised_date")).withColumn(
        "work_order_id", blank_to_null("work_order_id"))
    return latest_per_key(df, "request_id", "exported_at", break_ties=False)


def _first_raised(requests: DataFrame) -> DataFrame:
    """When each order was first asked for."""
    named = requests.where("work_order_id is not null and raised_date is not null")
    return named.groupBy("work_order_id").agg(F.min("raised_date").alias("raised_date"))


def _reached(share: float, days: str) -> Column:
    """The least number of days that at least ``share`` of the rows don't exceed."""
    return F.expr(f"cast(percentile_disc({share}) within group (order by {days}) as int)")


def work_backlog_age(clean: Clean, requests: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Orders not yet completed and requests without an order, by asset type and stage, with their age in days."""
    waiting = clean.work_orders.where(F.col("status").isin("Open", "In Progress")).select(
        "work_order_id", "asset_id", F.col("status").alias("stage"))
    ordered = waiting.join(_first_raised(requests), "work_order_id", "left").select("asset_id", "stage", "raised_date")
    # Requests without an order all share one key, so only the others take part in the join.
    unknown = requests.where("work_order_id is not null").join(clean.work_orders.select("work_order_id"), "work_order_id", "left_anti")
    unordered = requests.where("work_order_id is null").select("asset_id", "raised_date").union(
        unknown.select("asset_id", "raised_date")).select("asset_id", F.lit("No order").alias("stage"), "raised_date")
    items = ordered.union(unordered).withColumn("days", F.datediff(F.lit(settings.as_of), "raised_date"))
    return items.join(clean.assets.select("asset_id", "asset_type"), "asset_id", "left").groupBy("asset_type", "stage").agg(
        F.count("*").alias("items"), F.count_if(F.col("days").isNull()).alias("undated_items"),
        _reached(0.5, "days").alias("median_days"), F.max("days").alias("oldest_days"))


def work_order_turnaround(clean: Clean, requests: DataFrame) -> DataFrame:
    """Days from an order's first request to its completion, per maintenance type and priority.

    Orders whose request was written up after the work are counted apart.
    """
    done = clean.work_orders.where("status = 'Completed'").select("work_order_id", "maintenance_type", "priority", "work_date")
    days = done.join(_first_raised(requests), "work_order_id", "left").withColumn("days", F.datediff("work_date", "raised_date"))
    return days.withColumn("measured", F.when(F.col("days") >= 0, F.col("days"))).groupBy("maintenance_type", "priority").agg(
        F.count("*").alias("completed_orders"), F.count("measured").alias("measured_orders"),
        F.count_if(F.col("days") < 0).alias("logged_after"),
        _reached(0.5, "measured").alias("median_days"), _reached(0.9, "measured").alias("p90_days"))
