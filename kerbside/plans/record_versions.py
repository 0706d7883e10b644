"""Figures by what the records said at the time: an asset's status when money was spent, a year at its close."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.numeric import money, money_sum
from ..functions.text import utc_date
from ..operators.cleaning import Clean, clean_costs, clean_work_orders
from ..settings import DEFAULT, Settings
from .merges import register_versions


def spend_by_record_version(clean: Clean, register: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Costs per fiscal year, cost type and the asset's status on the cost date.

    Both sides are reduced to one row a day before they meet: an asset's costs
    of a day and type, and its last record of a day.  So an asset with any
    number of costs or revisions brings no more rows than there are days.
    """
    days = clean.costs.where("cost_date is not null").groupBy("asset_id", "cost_date", "cost_type").agg(
        F.count("*").alias("cost_rows"), F.sum("amount_aud").alias("total"))
    records = register_versions(register).groupBy("asset_id", utc_date("valid_from").alias("day")).agg(
        F.max_by(F.lower("status"), "valid_from").alias("status"))
    history = records.groupBy("asset_id").agg(F.array_sort(F.collect_list(F.struct("day", "status"))).alias("records"))
    known = F.filter("records", lambda r: r["day"] <= F.col("cost_date"))
    return days.join(history, "asset_id", "left").withColumn("status_then", F.try_element_at(known, F.lit(-1))["status"]).groupBy(
        R.fiscal_year("cost_date", settings.fiscal_start_month).alias("fiscal_year"), "cost_type", "status_then").agg(
        F.sum("cost_rows").alias("cost_rows"), F.count_distinct("asset_id").alias("assets"),
        money(F.coalesce(F.sum("total"), F.lit(0))).alias("total_aud"))


def _known_at_close(table: DataFrame, key: str, years: range) -> DataFrame:
    """Each raw row once for every close at which it was known and once for now, named at the front of its ``key``."""
    closes = F.array(F.struct(F.lit("now").alias("close"), F.lit(dt.date(9999, 1, 1)).alias("before")), *[
        F.struct(F.lit(f"{year}").alias("close"), F.lit(dt.date(year, 8, 1)).alias("before")) for year in years])
    known = table.withColumn("known", F.explode(F.filter(closes, lambda c: utc_date("exported_at") < c["before"])))
    return known.withColumn(key, F.concat("known.close", F.lit(":"), F.trim(key))).drop("known")


def year_close_restatement(work_orders: DataFrame, cost_ledger: DataFrame, years: range = range(2022, 2026),
                           settings: Settings = DEFAULT) -> DataFrame:
    """Completed orders and their cost per fiscal year, as known when the year closed and as known now.

    A year closes a month after it ends.  Both raw tables are cleaned once, with
    every row counted for each close at which it had been exported, so an order
    has the version that it had then.
    """
    close, plain = F.substring_index("work_order_id", ":", 1), F.expr("substring(work_order_id, instr(work_order_id, ':') + 1)")
    orders = clean_work_orders(_known_at_close(work_orders, "work_order_id", years)).where("status = 'Completed'").select(
        close.alias("close"), plain.alias("order"), "planned_unplanned",
        R.fiscal_year("work_date", settings.fiscal_start_month).alias("fiscal_year"))
    orders = orders.where(F.col("fiscal_year").isin([f"FY{y}" for y in years]) & (
        (F.col("close") == "now") | (F.concat(F.lit("FY"), "close") == F.col("fiscal_year"))))
    spend = clean_costs(_known_at_close(cost_ledger, "cost_id", years)).where("linked_work_order_id is not null").groupBy(
        F.substring_index("cost_id", ":", 1).alias("close"), F.col("linked_work_order_id").alias("order")).agg(
        F.sum("amount_aud").alias("spend"))

    now = F.col("close") == "now"
    found = orders.join(spend, ["close", "order"], "left").groupBy("fiscal_year", "planned_unplanned").agg(
        F.count_if(~now).alias("orders_at_close"), F.count_if(now).alias("orders_now"),
        money_sum("spend", ~now).alias("spend_at_close_aud"), money_sum("spend", now).alias("spend_now_aud"))
    every = orders.sparkSession.createDataFrame(
        [(f"FY{y}", kind) for y in years for kind in ("Planned", "Unplanned")], "fiscal_year string, planned_unplanned string")
    return every.join(found, ["fiscal_year", "planned_unplanned"], "left").fillna(0)
