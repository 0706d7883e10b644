"""Continuous jobs over the export feeds, with checkpointed progress.

* ``run_cost_ledger_append``: each cost transaction is appended to the
  ledger table exactly once, however often or late it is delivered.
* ``run_inspection_latest``: a per-asset latest-inspection table kept up to
  date as inspections arrive (late rows included).
* ``run_monthly_spend``: monthly spend per cost type, revised by late rows.
* ``run_reactive_share_alerts``: monthly reactive-share alerts revised as
  work-order versions and costs arrive.
* ``run_inspection_days``: each asset's inspected days, from which
  ``overdue_alerts`` tells who is or was overdue on any date.
* ``run_request_incidents``: requests about one asset that arrive close
  together, joined into incidents.

Each job runs until the feed is drained (``availableNow``); running it again
later resumes from its checkpoint.  State tables are updated with keyed
bucket merges, which are idempotent, so a micro-batch replayed after a
failure writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import year_month
from ..plans.merges import current_table, merge_inspection_days, merge_latest, merge_requests
from ..settings import DEFAULT, Settings
from .alerts import apply_alert_batch
from .feeds import (
    read_landing,
    stream_clean_costs,
    stream_clean_inspections,
    stream_clean_requests,
    stream_clean_work_orders,
)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_cost_ledger_append(spark: SparkSession, landing_dir: str, ledger_path: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Append newly seen cost transactions to the ledger table.

    Repeats are dropped by ``cost_id`` against the query's state store, and
    the file sink commits each micro-batch atomically through its log, so
    every transaction lands once across any number of restarts.
    """
    costs = stream_clean_costs(read_landing(spark, landing_dir, "cost_ledger", max_files_per_trigger))
    q = (
        costs.dropDuplicates(["cost_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(ledger_path)
    )
    _drain(q)


def run_inspection_latest(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Keep each asset's latest dated inspection and its count of distinct inspections.

    The streaming aggregate keeps one small state row per asset (the greatest
    ``(date, id)`` pair and a counter); every micro-batch upserts the assets
    it changed into the table, with the counter as the version.
    """
    rows = stream_clean_inspections(read_landing(spark, landing_dir, "inspections", max_files_per_trigger))
    dated = rows.where(F.col("inspection_date").isNotNull()).dropDuplicates(["inspection_id"])
    latest = dated.groupBy("asset_id").agg(
        F.max(
            F.struct("inspection_date", "inspection_id", "condition_score", "condition_state", "risk_rating")
        ).alias("latest"),
        F.count(F.lit(1)).alias("inspections_seen"),
    )

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        out = batch.select(
            "asset_id",
            "latest.inspection_id",
            "latest.inspection_date",
            "latest.condition_score",
            "latest.condition_state",
            "latest.risk_rating",
            F.col("inspections_seen").cast("bigint").alias("inspections_seen"),
        )
        merge_latest(batch.sparkSession, table_path, out, ["asset_id"], "inspections_seen")

    q = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    _drain(q)


def run_monthly_spend(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Monthly spend per cost type; late rows revise the month they belong to.

    Each cost id counts once (state-store de-duplication); the aggregate's
    changed groups are upserted with the row count as a monotone version.
    """
    costs = stream_clean_costs(read_landing(spark, landing_dir, "cost_ledger", max_files_per_trigger))
    monthly = (
        costs.dropDuplicates(["cost_id"])
        .where(F.col("cost_date").isNotNull())
        .groupBy(year_month("cost_date").alias("cost_month"), "cost_type")
        .agg(
            F.coalesce(F.sum("amount_aud"), F.lit(0)).cast("decimal(38,2)").alias("total_aud"),
            F.count(F.lit(1)).cast("bigint").alias("cost_rows"),
        )
    )

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        merge_latest(batch.sparkSession, table_path, batch, ["cost_month", "cost_type"], "cost_rows")

    q = (
        monthly.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    _drain(q)


def run_reactive_share_alerts(spark: SparkSession, orders_landing: str, costs_landing: str, state_dir: str,
                              checkpoint_dir: str, watch: float = 35, peak: float = 50,
                              max_files_per_trigger: int | None = None) -> None:
    """Revise monthly reactive-share alerts as order versions and costs arrive.

    Both feeds are unioned into one stream.  Each micro-batch merges order
    versions (latest export wins) and cost rows (one per id) into one state
    table and counts only the buckets anew that its orders and costs touch
    (see :mod:`kerbside.streaming.alerts`).
    """
    orders = stream_clean_work_orders(read_landing(spark, orders_landing, "work_orders", max_files_per_trigger))
    costs = stream_clean_costs(read_landing(spark, costs_landing, "cost_ledger", max_files_per_trigger))
    order_feed = orders.select(
        F.lit("order").alias("kind"), F.col("work_order_id").alias("id"), "asset_id", "work_date",
        "planned_unplanned", F.col("work_order_id").alias("order_id"),
        F.lit(None).cast("decimal(18,2)").alias("amount_aud"), "exported_at",
    )
    cost_feed = costs.select(
        F.lit("cost").alias("kind"), F.col("cost_id").alias("id"), "asset_id",
        F.lit(None).cast("date").alias("work_date"), F.lit(None).cast("string").alias("planned_unplanned"),
        F.col("linked_work_order_id").alias("order_id"), "amount_aud", "exported_at",
    )
    feed = order_feed.unionByName(cost_feed).where("order_id is not null")

    _apply_batches(feed, checkpoint_dir,
                   lambda session, batch: apply_alert_batch(session, state_dir, batch, watch, peak))


def _apply_batches(rows: DataFrame, checkpoint_dir: str, apply) -> None:
    """Call ``apply(session, batch)`` for every micro-batch of ``rows`` until the feed is drained."""
    q = (
        rows.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, _batch_id: apply(batch.sparkSession, batch))
        .trigger(availableNow=True)
        .start()
    )
    _drain(q)


def run_inspection_days(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Keep the days on which each asset was inspected; repeats and late inspections may come in any order."""
    rows = stream_clean_inspections(read_landing(spark, landing_dir, "inspections", max_files_per_trigger))
    _apply_batches(rows.where("inspection_date is not null and asset_id <> ''"), checkpoint_dir,
                   lambda session, batch: merge_inspection_days(session, table_path, batch))


def overdue_alerts(spark: SparkSession, table_path: str, settings: Settings = DEFAULT, max_days: int = 365) -> DataFrame:
    """Every spell in which an asset went more than ``max_days`` without inspection, as known on ``settings.as_of``.

    An alert needs no new row to appear: it follows from the date and the days
    that :func:`run_inspection_days` keeps.  It is open while ``cleared_on`` is
    NULL, and an inspection that arrives late can shorten, split or remove it.
    """
    as_of = F.lit(settings.as_of)
    since = F.date_add("inspection_date", max_days + 1)
    cleared = F.when(F.col("next_date") <= as_of, F.col("next_date"))
    return current_table(spark, table_path).where(
        (since <= as_of) & (F.col("next_date").isNull() | (F.col("next_date") > since))).select(
        "asset_id", F.col("inspection_date").alias("last_inspection_date"), since.alias("overdue_since"),
        cleared.alias("cleared_on"), F.datediff(F.coalesce(cleared, as_of), since).alias("overdue_days"))


def run_request_incidents(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str,
                          max_gap_days: int = 14, max_files_per_trigger: int | None = None) -> None:
    """Keep work requests with the incident that each belongs to; late requests extend and join incidents."""
    rows = stream_clean_requests(read_landing(spark, landing_dir, "work_requests", max_files_per_trigger))
    _apply_batches(rows.where("raised_date is not null and asset_id <> ''"), checkpoint_dir,
                   lambda session, batch: merge_requests(session, table_path, batch, max_gap_days))


def request_incidents(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per incident: its first and last day, its requests and the distinct orders raised for them."""
    return current_table(spark, table_path).groupBy("asset_id", "first_raised").agg(
        F.max("raised_date").alias("last_raised"), F.count("*").alias("requests"),
        F.count_distinct("work_order_id").alias("work_orders"))
