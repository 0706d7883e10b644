"""Incremental monthly reactive-share alerts over work-order and cost feeds.

Each micro-batch changes a few orders and costs, so it should not re-read
the whole history.  Three tables under ``state_dir`` make that possible:

* ``orders``: current order versions and their linked cost rows, bucketed by
  order id.  An order and its costs share a bucket, so one merge stores both
  and notes on every row what its order has cost so far.
* ``totals``: orders and cost per month for each of those buckets.
* ``alerts``: every month's reactive share and its alert level, if it has one.

A batch is merged into the buckets it touches, and only the totals of those
buckets are counted anew.  Totals carry the version of the bucket they were
counted from, so a batch replayed after a failure at any step also catches up
on what the first attempt left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import half_up_ratio, money_sum
from ..functions.text import year_month
from ..operators.trends import reactive_share_alerts
from ..plans.merges import BUCKET, merge_orders_with_costs
from ..sources.versions import current_files, next_version, read_partitions, replace_partitions

# The small table with one row per month is one partition.
WHOLE = "whole"


def _count_changed_buckets(spark: SparkSession, orders_path: str, totals_path: str) -> None:
    """Bring the monthly totals of every bucket that was written since they were counted up to date."""
    files = current_files(spark, orders_path)
    counted = {(r.layout, r.part): r.version for r in current_files(spark, totals_path)}
    changed = [r.part for r in files if counted.get((r.layout, r.part), 0) < r.version]
    if not changed:
        return
    is_order = F.col("kind") == "order"
    unplanned = F.col("planned_unplanned") == "Unplanned"
    # Cost rows have no work date; their group keeps a bucket without orders in the table.
    totals = read_partitions(spark, orders_path, BUCKET, changed, files).groupBy(
        BUCKET, year_month("work_date").alias("work_month")).agg(
        F.count_if(is_order).alias("orders"),
        money_sum("order_cost", is_order).alias("cost"),
        money_sum("order_cost", is_order & unplanned).alias("unplanned_cost"),
    )
    replace_partitions(totals.repartition(1), totals_path, BUCKET, next_version(files) - 1, files[0].layout)


def apply_alert_batch(spark: SparkSession, state_dir: str, batch: DataFrame, watch: float = 35,
                      peak: float = 50) -> None:
    """Fold one batch of order versions and cost rows (see ``merge_orders_with_costs``) into the alert tables."""
    orders_path, totals_path, alerts_path = (f"{state_dir}/{name}" for name in ("orders", "totals", "alerts"))
    merge_orders_with_costs(spark, orders_path, batch)
    _count_changed_buckets(spark, orders_path, totals_path)

    totals = read_partitions(spark, totals_path, BUCKET)
    if totals is None:
        return
    months = totals.where(F.col("orders") > 0).groupBy("work_month").agg(
        money_sum("cost").alias("cost"), money_sum("unplanned_cost").alias("unplanned_cost")
    ).select("work_month", half_up_ratio(F.col("unplanned_cost") * 100, F.col("cost"), 2).alias("reactive_share_pct"))
    levels = reactive_share_alerts(months, watch, peak).select("work_month", "alert_level")
    shares = months.join(levels, "work_month", "left").withColumn(WHOLE, F.lit(0))
    replace_partitions(shares.coalesce(1), alerts_path, WHOLE, next_version(current_files(spark, alerts_path)))


def current_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The alerts as of the last batch, by month."""
    return read_partitions(spark, f"{state_dir}/alerts", WHOLE).drop(WHOLE).where(
        F.col("alert_level").isNotNull()).orderBy("work_month")
