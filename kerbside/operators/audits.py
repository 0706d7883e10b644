"""Data-quality audits: stored labels against rules, keys, coverage and lateness.

Audits compare what staff recorded with what the rules derive, and report
broken keys and links between the extracts.  Each is a keyed join or an
aggregation; facts are reduced per key before they are matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.numeric import money_sum
from ..functions.text import strict_date, utc_date
from ..settings import DEFAULT, Settings
from ..sources.extracts import Extracts
from .cleaning import Clean
from .rules import assets_with_criticality, rated_inspections, zoned_sites


def _differs(stored, derived):
    """True when the stored label is NULL or not exactly the derived one."""
    return stored.isNull() | (stored != derived)


def condition_state_audit(clean: Clean) -> DataFrame:
    """Counts of (stored, derived) condition-state pairs that disagree."""
    rows = clean.inspections.where(F.col("condition_score").isNotNull()).select(
        F.col("condition_state").alias("stored_state"), R.condition_state("condition_score").alias("derived_state"))
    return rows.where(_differs(F.col("stored_state"), F.col("derived_state"))).groupBy(
        "stored_state", "derived_state").agg(F.count(F.lit(1)).cast("bigint").alias("inspection_count"))


def risk_rating_audit(clean: Clean) -> DataFrame:
    """Counts of (stored, derived) risk-rating pairs that disagree, per inspection and site."""
    rows = rated_inspections(clean).where(F.col("derived_risk").isNotNull())
    bad = rows.where(_differs(F.col("risk_rating"), F.col("derived_risk")))
    return bad.groupBy(F.col("risk_rating").alias("stored_rating"), "derived_risk").agg(
        F.count(F.lit(1)).cast("bigint").alias("pair_count")
    )


def flood_zone_audit(clean: Clean) -> DataFrame:
    """Cross-tab of recorded against estimated site flood zones."""
    rows = zoned_sites(clean).where(F.col("estimated_zone").isNotNull())
    return rows.groupBy(F.col("flood_risk_zone").alias("recorded_zone"), "estimated_zone").agg(
        F.count(F.lit(1)).cast("bigint").alias("site_count"),
    ).withColumn("agrees", F.col("recorded_zone") == F.col("estimated_zone"))


def criticality_audit(clean: Clean) -> DataFrame:
    """Asset-site rows whose recorded criticality differs from the rule."""
    rows = assets_with_criticality(clean).withColumnRenamed("criticality", "recorded_criticality")
    return rows.where(_differs(F.col("recorded_criticality"), F.col("derived_criticality"))).select(
        "asset_id", "location_id", "recorded_criticality", "derived_criticality"
    )


def fiscal_year_audit(clean: Clean, settings: Settings = DEFAULT) -> DataFrame:
    """Cost rows whose stored fiscal year is blank, NULL or not the derived one."""
    rows = clean.costs.select(
        "cost_id", "cost_date", F.col("fiscal_year").alias("stored_fiscal_year"),
        R.fiscal_year("cost_date", settings.fiscal_start_month).alias("derived_fiscal_year"))
    return rows.where(F.col("derived_fiscal_year").isNotNull()
                      & _differs(F.col("stored_fiscal_year"), F.col("derived_fiscal_year")))


def _trimmed_key(col: str):
    t = F.trim(F.col(col))
    return F.when(t != "", t)


# Each table's own key, and the tables that name it by which column.
KEYS = {
    "asset_register": ("asset_id", dict.fromkeys(["asset_sites", "inspections", "work_orders", "cost_ledger"], "asset_id")),
    "asset_sites": ("location_id", {}),
    "inspections": ("inspection_id", {}),
    "work_orders": ("work_order_id", {"cost_ledger": "linked_work_order_id"}),
    "cost_ledger": ("cost_id", {}),
}
KEY_ROWS = 500_000


def key_violations(x: Extracts, task_rows: int = KEY_ROWS) -> DataFrame:
    """Duplicate primary keys and orphaned foreign keys across the raw extracts.

    Ids are compared after trimming.  One pass over each table sends every id
    to the table that owns it, and one count per id tells both kinds apart.
    The ids are dealt over more tasks as the tables grow, about ``task_rows``
    to each, so what a task holds stays the same.
    """
    ids, n_ids = None, 0
    for table in KEYS:
        named = {owner: key if owner == table else users.get(table) for owner, (key, users) in KEYS.items()}
        uses = [F.struct(F.lit(owner).alias("owner"), _trimmed_key(col).alias("key")) for owner, col in named.items() if col]
        rows = getattr(x, table)
        n_ids += rows.count() * len(uses)
        found = rows.select(F.inline(F.array(*uses))).where("key is not null").withColumn("table_name", F.lit(table))
        ids = found if ids is None else ids.union(found)
    counts = ids.repartition(n_ids // task_rows + 1, "owner", "key").groupBy("owner", "key").agg(
        *[F.count_if(F.col("table_name") == t).alias(t) for t in KEYS],
        F.count_if(F.col("table_name") == F.col("owner")).alias("owned"))
    per_table = F.inline(F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(t).alias("row_count")) for t in KEYS]))
    own = F.col("table_name") == F.col("owner")
    rule = F.when(own, "duplicate_key").when(F.col("owner") == "asset_register", "orphan_asset").otherwise("orphan_work_order")
    return counts.select("owner", "key", "owned", per_table).where(
        F.when(own, F.col("row_count") > 1).otherwise((F.col("owned") == 0) & (F.col("row_count") > 0))).select(
        "table_name", rule.alias("rule"), "key", "row_count")


def site_coverage_gaps(clean: Clean) -> DataFrame:
    """Registered assets with no site or with more than one site."""
    counts = clean.sites.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n"))
    rows = clean.assets.select("asset_id", "asset_type").join(counts, "asset_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (
        rows.select("asset_id", "asset_type", n.alias("site_count"))
        .where((F.col("site_count") == 0) | (F.col("site_count") > 1))
        .withColumn("gap", F.when(F.col("site_count") == 0, F.lit("no_site")).otherwise(F.lit("multiple_sites")))
    )


def cost_order_reconciliation(clean: Clean) -> DataFrame:
    """Orders without cost, orders with several costs, orphan links and asset mismatches."""
    orders = clean.work_orders.select("work_order_id", F.col("asset_id").alias("order_asset"), "status")
    costs = clean.costs.where(F.col("linked_work_order_id").isNotNull()).select(
        "cost_id", "asset_id", "amount_aud", F.col("linked_work_order_id").alias("work_order_id")
    )
    per_order = costs.groupBy("work_order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("cost_rows"), money_sum("amount_aud").alias("amount_aud")
    )
    # An order has one of the first two issues at most, a cost row one of the last two.
    no_cost = F.col("cost_rows").isNull() & (F.col("status") == "Completed")
    order_issue = F.when(no_cost, "no_cost").when(F.col("cost_rows") > 1, "several_costs")
    orphan = F.col("has_order").isNull()
    cost_issue = F.when(orphan, "orphan_link").when(~F.col("asset_id").eqNullSafe(F.col("order_asset")), "asset_mismatch")

    def issues(rows: DataFrame, issue: Column, ref_id: str, cost_rows: Column) -> DataFrame:
        amount = F.coalesce(F.col("amount_aud"), F.lit(0)).cast("decimal(38,2)")
        return rows.select(issue.alias("issue"), F.col(ref_id).alias("ref_id"), cost_rows.cast("bigint").alias("cost_rows"),
                           amount.alias("amount_aud")).where(F.col("issue").isNotNull())

    by_order = orders.join(per_order, "work_order_id", "left")
    by_cost = costs.join(orders.drop("status").withColumn("has_order", F.lit(True)), "work_order_id", "left")
    return issues(by_order, order_issue, "work_order_id", F.coalesce("cost_rows", F.lit(0))).unionByName(
        issues(by_cost, cost_issue, "cost_id", F.lit(1)))


def extract_arrival_lag(x: Extracts) -> DataFrame:
    """Per fact table and event month: rows, rows over 30 days late, and the worst lag."""
    parts = []
    for name, df, date_col in [
        ("inspections", x.inspections, "inspection_date"),
        ("work_orders", x.work_orders, "work_date"),
        ("cost_ledger", x.cost_ledger, "cost_date"),
    ]:
        parts.append(
            df.select(strict_date(date_col).alias("event_date"), utc_date("exported_at").alias("export_date"))
            .where(F.col("event_date").isNotNull())
            .select(
                F.lit(name).alias("table_name"),
                F.date_format("event_date", "yyyy-MM").alias("event_month"),
                F.datediff("export_date", "event_date").alias("lag_days"),
            )
        )
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("table_name", "event_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("lag_days") > 30).cast("bigint").alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )
