"""Keyed merges into Parquet tables: current-state upserts and versioned history.

A merged table is stored in hash buckets of its key, as many as its rows ask
for.  A merge reads only the buckets its batch touches, resolves each key with
a deterministic "latest wins" rule, writes those buckets anew and then switches
to them in one step, so a stopped merge leaves the table as it was.  Because
the rule is deterministic and order-free, merging batches in any order gives
the same table, and merging a batch twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import strict_date, trim_strings
from ..operators.cleaning import clean_assets, clean_work_orders, latest_per_key
from ..sources.versions import current_files, next_version, read_partitions, replace_partitions

BUCKET = "key_bucket"
BUCKET_ROWS = 1_000_000


def with_bucket(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int"))


def _merge(spark: SparkSession, path: str, batch: DataFrame, bucket_keys: list[str], bucket_rows: int,
           resolve: Callable[[DataFrame], DataFrame]) -> None:
    """Unite ``batch`` with the stored rows of its buckets and store what ``resolve`` makes of them.

    The number of buckets doubles until each holds about ``bucket_rows`` rows;
    a table that outgrows its buckets is written anew as a whole.
    """
    batch = batch.persist()
    try:
        new = batch.count()
        if not new:
            return
        files = current_files(spark, path)
        buckets = files[0].layout if files else 1
        while buckets * bucket_rows < new + sum(r.n_rows for r in files):
            buckets *= 2
        rows = with_bucket(batch, bucket_keys, buckets)
        touched = None
        if files and files[0].layout == buckets:
            touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]  # at most ``buckets`` values
        stored = read_partitions(spark, path, BUCKET, touched, files)
        if stored is not None:
            rows = rows.unionByName(with_bucket(stored.select(*batch.columns), bucket_keys, buckets))
        # One shuffle by bucket serves both the windows inside ``resolve`` and the write.
        replace_partitions(resolve(rows.repartition(BUCKET)), path, BUCKET, next_version(files), buckets)
    finally:
        batch.unpersist()


def merge_latest(spark: SparkSession, path: str, batch: DataFrame, keys: list[str], order_col: str,
                 bucket_rows: int = BUCKET_ROWS) -> None:
    """Upsert ``batch`` into the table at ``path``: per key, the greatest ``order_col`` wins.

    Ties on ``order_col`` are broken by the other columns, so the outcome
    does not depend on batch order.  A row older than the stored one never
    replaces it.
    """
    _merge(spark, path, batch, keys, bucket_rows, lambda rows: _latest(rows, keys, order_col))


def _latest(rows: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    keyed = rows.withColumn("_merge_key", F.struct(*[F.col(k) for k in keys]))
    return latest_per_key(keyed, "_merge_key", order_col, coarser=[BUCKET]).drop("_merge_key")


def merge_orders_with_costs(spark: SparkSession, path: str, batch: DataFrame, bucket_rows: int = BUCKET_ROWS) -> None:
    """Upsert order versions and the costs linked to them, stored together by order.

    ``batch`` has ``kind`` (``order`` or ``cost``), ``id``, ``order_id`` (an
    order's own id, or the one that a cost is linked to), ``amount_aud`` (null
    for orders) and ``exported_at``; the latest export of each ``kind`` and
    ``id`` wins.  Every stored row also has ``order_cost``, the sum of its
    order's costs, or 0.
    """
    def costed(rows: DataFrame) -> DataFrame:
        spent = F.sum("amount_aud").over(Window.partitionBy(BUCKET, "order_id"))
        return _latest(rows, ["kind", "id"], "exported_at").withColumn(
            "order_cost", F.coalesce(spent, F.lit(0)).cast("decimal(38,2)"))

    _merge(spark, path, batch, ["order_id"], bucket_rows, costed)


def merge_register_batch(spark: SparkSession, path: str, raw_batch: DataFrame) -> None:
    """Merge one register export into the current asset table (latest ``updated_at`` wins)."""
    merge_latest(spark, path, clean_assets(raw_batch), ["asset_id"], "updated_at")


def merge_work_order_batch(spark: SparkSession, path: str, raw_batch: DataFrame) -> None:
    """Merge one work-order export into the current order table (latest ``exported_at`` wins)."""
    merge_latest(spark, path, clean_work_orders(raw_batch), ["work_order_id"], "exported_at")


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The merged table without its storage bucket column."""
    return read_partitions(spark, path, BUCKET).drop(BUCKET)


HISTORY_COLUMNS = [
    "asset_id",
    "status",
    "criticality",
    "replacement_value_aud",
    "expected_life_years",
    "valid_from",
    "valid_to",
    "is_current",
]


def register_versions(raw: DataFrame) -> DataFrame:
    """Distinct cleaned record versions, one per (asset, revision time)."""
    df = trim_strings(raw)
    df = df.where(F.col("asset_id").isNotNull() & (F.col("asset_id") != "")).withColumn(
        "install_date", strict_date("install_date")
    )
    key = "_version_key"
    keyed = df.withColumn(key, F.struct("asset_id", "updated_at"))
    one = latest_per_key(keyed, key, "updated_at").drop(key)
    return one.select(
        "asset_id", "status", "criticality", "replacement_value_aud", "expected_life_years",
        F.col("updated_at").alias("valid_from"),
    )


def merge_history_batch(spark: SparkSession, path: str, raw_batch: DataFrame) -> None:
    """Add a register export to the versioned history, closing superseded versions.

    Versions of the touched assets are re-read, united with the new ones
    (one per revision time) and their validity intervals recomputed, so an
    open version is closed when a newer one arrives, even out of order.
    """
    def intervals(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("_version_key", F.struct("asset_id", "valid_from"))
        one = latest_per_key(keyed, "_version_key", "valid_from", coarser=[BUCKET])
        following = F.lead("valid_from").over(Window.partitionBy(BUCKET, "asset_id").orderBy("valid_from"))
        return one.withColumn("valid_to", following).withColumn("is_current", F.col("valid_to").isNull()).select(
            *HISTORY_COLUMNS, BUCKET)

    _merge(spark, path, register_versions(raw_batch), ["asset_id"], BUCKET_ROWS, intervals)


def merge_inspection_days(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Add inspections to the table of each asset's inspected days, each with the next one after it.

    An inspection that arrives late takes its place between the days around it.
    """
    def followed(rows: DataFrame) -> DataFrame:
        following = F.lead("inspection_date").over(Window.partitionBy(BUCKET, "asset_id").orderBy("inspection_date"))
        return rows.distinct().withColumn("next_date", following)

    _merge(spark, path, batch.select("asset_id", "inspection_date").distinct(), ["asset_id"], BUCKET_ROWS, followed)


def merge_requests(spark: SparkSession, path: str, batch: DataFrame, max_gap_days: int) -> None:
    """Add work requests to their table, each with the first day of its incident.

    An asset's requests are one incident as long as each follows the one before
    within ``max_gap_days``, so a late request can join two incidents.
    """
    def grouped(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("_request", F.struct("request_id"))
        one = latest_per_key(keyed, "_request", "exported_at", coarser=[BUCKET], break_ties=False).drop("_request")
        order = Window.partitionBy(BUCKET, "asset_id").orderBy("raised_date", "request_id")
        gap = F.datediff("raised_date", F.lag("raised_date").over(order))
        starts = one.withColumn("_start", F.when(gap.isNull() | (gap > max_gap_days), F.col("raised_date")))
        return starts.withColumn("first_raised", F.last("_start", ignorenulls=True).over(order)).drop("_start")

    columns = ["request_id", "asset_id", "raised_date", "work_order_id", "exported_at"]
    _merge(spark, path, batch.select(*columns), ["asset_id"], BUCKET_ROWS, grouped)
