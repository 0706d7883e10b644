"""Classifier for unplanned work in the next twelve months.

Features describe each registered asset as known at a cutoff date: latest
condition score, days since that inspection, age and share of life
consumed, type, criticality, flood zone, and its unplanned-work history.
The label is whether any unplanned order is dated in the twelve months
after the cutoff.  A logistic regression (Spark ML, distributed) is trained
at ``as_of`` minus one year, checked on held-out assets, and then applied
to features at ``as_of`` to score the coming year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.cleaning import Clean
from ..session import work_dir
from ..settings import DEFAULT, Settings

NUMERIC_FEATURES = [
    "score",
    "days_since_inspection",
    "age_years",
    "life_pct",
    "inspections_2y",
    "unplanned_1y",
    "unplanned_3y",
    "reactive_cost_2y",
    "replacement_value_k",
]
CATEGORICAL_FEATURES = ["asset_type", "criticality", "flood_risk_zone"]


def _shift_years(d: dt.date, years: int) -> dt.date:
    try:
        return d.replace(year=d.year + years)
    except ValueError:
        return d.replace(year=d.year + years, day=28)


def asset_features(clean: Clean, cutoff: dt.date) -> DataFrame:
    """One feature row per registered asset, using only facts dated on or before ``cutoff``."""
    c = F.lit(cutoff)
    insp = clean.inspections.where(
        F.col("inspection_date").isNotNull() & (F.col("inspection_date") <= c) & F.col("condition_score").isNotNull()
    )
    per_day = insp.groupBy("asset_id", "inspection_date").agg(F.min("condition_score").alias("day_score"))
    latest = per_day.groupBy("asset_id").agg(
        F.max_by("day_score", "inspection_date").cast("double").alias("score"),
        F.datediff(c, F.max("inspection_date")).cast("double").alias("days_since_inspection"),
        F.count_if(F.col("inspection_date") > F.lit(_shift_years(cutoff, -2))).cast("double").alias("inspections_2y"),
    )
    per_order = (
        clean.costs.where(F.col("linked_work_order_id").isNotNull())
        .groupBy(F.col("linked_work_order_id").alias("work_order_id"))
        .agg(F.sum("amount_aud").alias("order_cost"))
    )
    unplanned = clean.work_orders.where(
        (F.col("planned_unplanned") == "Unplanned") & F.col("work_date").isNotNull() & (F.col("work_date") <= c)
    ).select("work_order_id", "asset_id", "work_date")
    history = unplanned.join(per_order, "work_order_id", "left").groupBy("asset_id").agg(
        F.count_if(F.col("work_date") > F.lit(_shift_years(cutoff, -1))).cast("double").alias("unplanned_1y"),
        F.count_if(F.col("work_date") > F.lit(_shift_years(cutoff, -3))).cast("double").alias("unplanned_3y"),
        F.coalesce(
            F.sum(F.when(F.col("work_date") > F.lit(_shift_years(cutoff, -2)), F.col("order_cost"))), F.lit(0)
        ).cast("double").alias("reactive_cost_2y"),
    )
    site = clean.sites.groupBy("asset_id").agg(F.max("flood_risk_zone").alias("flood_risk_zone"))
    days = F.datediff(c, F.col("install_date")).cast("double")
    assets = clean.assets.select(
        "asset_id",
        "asset_type",
        F.coalesce(F.col("criticality"), F.lit("Unknown")).alias("criticality"),
        (days / 365.25).alias("age_years"),
        F.when(F.col("expected_life_years") > 0, days / 365.25 / F.col("expected_life_years") * 100).alias("life_pct"),
        (F.col("replacement_value_aud").cast("double") / 1000).alias("replacement_value_k"),
    )
    rows = (
        assets.join(latest, "asset_id", "left")
        .join(history, "asset_id", "left")
        .join(site, "asset_id", "left")
        .withColumn("flood_risk_zone", F.coalesce(F.col("flood_risk_zone"), F.lit("None")))
    )
    return rows.fillna(0.0, subset=["inspections_2y", "unplanned_1y", "unplanned_3y", "reactive_cost_2y"]).fillna(
        {"score": 3.0, "days_since_inspection": 3650.0, "age_years": 0.0, "life_pct": 0.0, "replacement_value_k": 0.0}
    )


def reactive_labels(clean: Clean, cutoff: dt.date) -> DataFrame:
    """1.0 for assets with unplanned work dated in the year after ``cutoff``."""
    end = _shift_years(cutoff, 1)
    hit = clean.work_orders.where(
        (F.col("planned_unplanned") == "Unplanned") & (F.col("work_date") > F.lit(cutoff)) & (F.col("work_date") <= F.lit(end))
    ).select("asset_id").distinct().withColumn("label", F.lit(1.0))
    return hit


def _pipeline() -> Pipeline:
    indexed, encoded = ([f"{c}_{kind}" for c in CATEGORICAL_FEATURES] for kind in ("idx", "vec"))
    indexer = StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=indexed, outputCols=encoded)
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + encoded, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, scaler, lr])


def training_set(clean: Clean, cutoff: dt.date) -> DataFrame:
    feats = asset_features(clean, cutoff)
    return feats.join(reactive_labels(clean, cutoff), "asset_id", "left").fillna(0.0, subset=["label"])


def holdout_split(df: DataFrame, holdout_share: float = 0.2):
    """Deterministic split by asset: the hash of the id decides, not a random draw."""
    h = F.pmod(F.xxhash64("asset_id"), F.lit(1000)) < int(holdout_share * 1000)
    return df.where(~h), df.where(h)


def reactive_work_forecast(clean: Clean, settings: Settings = DEFAULT, threshold: float = 0.5) -> DataFrame:
    """Probability of unplanned work in the twelve months after ``as_of`` for every asset.

    Also reports the model's area under the ROC curve on held-out assets at
    the training cutoff, so a reader can judge the scores.  The labelled
    features are written once: each step of the fit reads them again.  The
    fitted model is saved and loaded, which leaves its training summary
    behind: the summary holds the session, and tasks can't always receive it.
    """
    spark = clean.assets.sparkSession
    path = work_dir(spark, "reactive-forecast")
    training_set(clean, _shift_years(settings.as_of, -1)).write.parquet(f"{path}/features")
    train, test = holdout_split(spark.read.parquet(f"{path}/features"))
    _pipeline().fit(train).save(f"{path}/model")
    model = PipelineModel.load(f"{path}/model")
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    scored = model.transform(asset_features(clean, settings.as_of))
    p = vector_to_array("probability")[1]
    return scored.select(
        "asset_id",
        "asset_type",
        F.round(p, 4).alias("reactive_probability_12m"),
        (p >= F.lit(threshold)).alias("predicted_reactive"),
        F.lit(round(auc, 4)).alias("holdout_auc"),
    )
