"""Typed load of the raw extracts with a quarantine for unusable rows.

Each extract is bound to its declared schema by column name (a missing
column fails the load).  Rows whose key is NULL or blank after trimming go
to a quarantine table with the table name and the reason; every other row
is written unchanged, repeats and revisions included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..sources.extracts import extract_path, read_extract
from ..sources.schemas import KEY_COLUMNS, SCHEMAS

QUARANTINE_REASON = "missing key"


def load_raw_extracts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write typed tables and quarantined rows under ``out_dir``; return per-table counts."""
    out_dir = out_dir.rstrip("/")
    quarantine_path = f"{out_dir}/quarantine"
    first, rows_read = True, {}
    for table in SCHEMAS:
        df = read_extract(spark, extract_path(spark, data_dir, table), table)
        key = F.trim(F.col(KEY_COLUMNS[table]))
        bad = key.isNull() | (key == "")
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("n")).where(~bad).write.mode("overwrite").parquet(f"{out_dir}/tables/{table}")
        (
            df.where(bad)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(QUARANTINE_REASON).alias("reason"),
                F.to_json(F.struct(*df.columns)).alias("record"),
            )
            .write.mode("overwrite" if first else "append")
            .parquet(quarantine_path)
        )
        first = False
        rows_read[table] = seen.get["n"]
    quarantined = spark.read.parquet(quarantine_path).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_quarantined")
    )
    parts = None
    for table in SCHEMAS:
        written = spark.read.parquet(f"{out_dir}/tables/{table}").agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(table).alias("table_name"), F.lit(rows_read[table]).cast("bigint").alias("rows_read"), "rows_written"
        )
        parts = written if parts is None else parts.unionByName(written)
    q = F.coalesce(F.col("rows_quarantined"), F.lit(0)).cast("bigint")
    return parts.join(quarantined, "table_name", "left").select(
        "table_name",
        "rows_read",
        q.alias("rows_quarantined"),
        F.col("rows_written").cast("bigint").alias("rows_written"),
    )
