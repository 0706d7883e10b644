"""Patterns in spend, defects and failures: unusual months, defects that follow one another, hotspots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import money
from ..settings import DEFAULT, Settings
from .cleaning import Clean


def spend_anomalies(clean: Clean, first: dt.date = dt.date(2021, 1, 1), last: dt.date = dt.date(2026, 2, 28),
                    limit: float = 5) -> DataFrame:
    """Monthly spend of every department and funding source, and whether it departs from the season's usual level.

    The usual level is the median of the same calendar month over all years.  A
    month stands out when it is ``limit`` times farther from it than the series'
    median month.
    """
    costs = clean.costs.where(F.col("cost_type").isin("Operational", "Capital") & F.col("cost_date").between(first, last))
    month = (F.year("cost_date") - first.year) * 12 + F.month("cost_date") - first.month
    per_asset = costs.groupBy("asset_id", "funding_source", month.alias("month")).agg(F.sum("amount_aud").alias("spend"))
    series = ["owner_department", "funding_source"]
    monthly = per_asset.join(clean.assets.select("asset_id", "owner_department"), "asset_id").groupBy(*series, "month").agg(
        F.sum("spend").alias("spend"))
    months = F.sequence(F.lit(0), F.lit((last.year - first.year) * 12 + last.month - first.month))
    found = monthly.groupBy(*series).agg(F.map_from_entries(F.collect_list(F.struct("month", "spend"))).alias("found"))
    spend = money(F.coalesce(F.try_element_at("found", F.col("month")), F.lit(0)))
    every = found.withColumn("month", F.explode(months)).select(*series, "month", spend.alias("spend_aud"))

    season = Window.partitionBy(*series, F.col("month") % 12)
    away = F.abs(F.col("spend_aud").cast("double") - F.col("usual_aud"))
    return (every.withColumn("usual_aud", F.median("spend_aud").over(season))
            .withColumn("spread_aud", F.median(away).over(Window.partitionBy(*series)))
            .select(*series, F.date_format(F.add_months(F.lit(first), F.col("month")), "yyyy-MM").alias("spend_month"),
                    "spend_aud", "usual_aud", "spread_aud",
                    F.when(F.col("spread_aud") > 0, away > limit * F.col("spread_aud")).alias("is_anomaly")))


def defect_sequences(clean: Clean, max_gap_days: int = 365) -> DataFrame:
    """Sequences of two and three defects on one asset, each within ``max_gap_days`` of the one before.

    An asset's defects are first reduced to one row a day.  Around each day, the
    defects of the days before and after it give all sequences through it.
    """
    defects = clean.work_orders.where("status = 'Completed' and work_date is not null and defect_category <> ''")
    days = defects.groupBy("asset_id", F.unix_date("work_date").alias("day")).agg(F.collect_set("defect_category").alias("now"))
    order = Window.partitionBy("asset_id").orderBy("day")

    def around(start: int, end: int):
        return F.array_distinct(F.flatten(F.collect_list("now").over(order.rangeBetween(start, end))))

    days = days.withColumns({"before": around(-max_gap_days, -1), "after": around(1, max_gap_days)}).join(
        clean.assets.select("asset_id", "asset_type"), "asset_id").withColumn("second_defect", F.explode("now"))
    keys = ["asset_type", "first_defect", "second_defect", "third_defect"]
    none = F.lit(None).cast("string")

    def counted(rows: DataFrame) -> DataFrame:
        return rows.select("asset_id", *keys).distinct().groupBy(*keys).agg(F.count("*").alias("assets"))

    single = days.select("asset_type", "asset_id", F.col("second_defect").alias("first_defect")).distinct().groupBy(
        "asset_type", "first_defect").agg(F.count("*").alias("started_assets"))
    led = days.withColumn("first_defect", F.explode("before"))
    twos = counted(led.withColumn("third_defect", none))
    threes = counted(led.withColumn("third_defect", F.explode("after")))
    started = twos.select(*keys[:3], F.col("assets").alias("started_assets"))
    found = twos.join(single, keys[:2]).select(*keys, "assets", "started_assets").union(
        threes.join(started, keys[:3]).select(*keys, "assets", "started_assets"))
    return found.withColumn("follow_pct", 100 * F.col("assets") / F.col("started_assets"))


def failure_hotspots(clean: Clean, settings: Settings = DEFAULT, limit: float = 2.576) -> DataFrame:
    """Grid cells of a hundredth of a degree whose surroundings hold more failing assets than chance gives.

    The Getis-Ord Gi* statistic compares the share of assets with recent
    unplanned work in a cell and the eight around it with that of all cells.
    """
    def hundredths(degrees: str):
        return F.floor(F.col(degrees).cast("decimal(12,6)") * 100).cast("int")

    failing = clean.work_orders.where(
        (F.col("planned_unplanned") == "Unplanned") & (F.col("status") == "Completed") & (F.col("work_date") >= settings.recent_from)
    ).select("asset_id").distinct().withColumn("failing", F.lit(1))
    sites = clean.sites.where("latitude between -90 and 90 and longitude between -180 and 180").select(
        "asset_id", hundredths("latitude").alias("cell_lat"), hundredths("longitude").alias("cell_lon")).distinct()
    cells = sites.join(clean.assets.select("asset_id"), "asset_id").join(failing, "asset_id", "left").groupBy(
        "cell_lat", "cell_lon").agg(F.count("*").alias("assets"), F.count("failing").alias("failing_assets")).withColumn(
        "x", F.col("failing_assets") / F.col("assets"))
    n, mean, spread, varied = cells.agg(
        F.count("*"), F.avg("x"), F.stddev_pop("x"), F.max("x") > F.min("x")).first()

    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    around = cells.withColumn("step", F.explode(steps)).groupBy(
        (F.col("cell_lat") + F.col("step.i")).alias("cell_lat"), (F.col("cell_lon") + F.col("step.j")).alias("cell_lon")).agg(
        F.count("*").alias("k"), F.sum("x").alias("near"))
    k = F.col("k")
    z = (F.col("near") - k * F.lit(mean)) / (F.lit(spread) * F.sqrt((F.lit(n) * k - k * k) / F.lit(max(n - 1, 1))))
    return cells.join(around, ["cell_lat", "cell_lon"]).withColumn(
        "z_score", F.when(F.lit(bool(varied)) & (k < n), z).cast("double")).select(
        "cell_lat", "cell_lon", "assets", "failing_assets", "z_score",
        F.coalesce(F.col("z_score") > limit, F.lit(False)).alias("is_hotspot"))
