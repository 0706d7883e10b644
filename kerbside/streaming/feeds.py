"""Streaming sources: export folders read as streams, cleaned on the way in.

Each extract is delivered as Parquet files dropped into a landing folder.
The file source records which files each micro-batch consumed in its
checkpoint, so a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, strict_date, trim_strings
from ..operators.cleaning import clean_score
from ..sources.schemas import ALL_SCHEMAS


def read_landing(spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the export files of ``table`` from ``landing_dir`` with its declared schema."""
    reader = spark.readStream.schema(ALL_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def stream_clean_inspections(df: DataFrame) -> DataFrame:
    """Row-wise cleaning of inspections (trim, strict date, score to 0.1)."""
    return trim_strings(df).withColumn("inspection_date", strict_date("inspection_date")).withColumn(
        "condition_score", clean_score("condition_score")
    )


def stream_clean_costs(df: DataFrame) -> DataFrame:
    """Row-wise cleaning of cost rows (trim, strict date, blank link to NULL)."""
    return (
        trim_strings(df)
        .withColumn("cost_date", strict_date("cost_date"))
        .withColumn("linked_work_order_id", blank_to_null("linked_work_order_id"))
    )


def stream_clean_work_orders(df: DataFrame) -> DataFrame:
    """Row-wise cleaning of work-order versions (trim, strict date, flags)."""
    return (
        trim_strings(df)
        .withColumn("work_date", strict_date("work_date"))
        .withColumn(
            "planned_unplanned",
            F.when(F.lower("planned_unplanned") == "unplanned", F.lit("Unplanned")).otherwise(F.lit("Planned")),
        )
        .withColumn(
            "contractor_used", F.when(F.lower("contractor_used") == "yes", F.lit("Yes")).otherwise(F.lit("No"))
        )
    )


def stream_clean_requests(df: DataFrame) -> DataFrame:
    """Row-wise cleaning of work requests (trim, strict date, blank order to NULL)."""
    return trim_strings(df).withColumn("raised_date", strict_date("raised_date")).withColumn(
        "work_order_id", blank_to_null("work_order_id"))
