"""The dashboard build: clean the extracts and write the six dashboard reports.

The per-asset base feeds four reports, so it is computed once and written
as a table under the shared checkpoint folder; the reports read it back.
A written table, unlike a cache, survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import reports as RP
from ..operators.cleaning import clean_all
from ..operators.rollups import asset_base
from ..session import work_dir
from ..settings import DEFAULT, Settings
from ..sources.extracts import Extracts
from ..sources.reports import read_report, write_report

DASHBOARD_REPORTS = [
    "kpi_summary",
    "asset_type_summary",
    "suburb_risk_summary",
    "monthly_maintenance_trend",
    "annual_condition_trend",
    "renewal_priority_register",
]


def build_reports(spark: SparkSession, x: Extracts, settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    """The six report DataFrames, sharing one materialised base table."""
    clean = clean_all(x)
    base_path = work_dir(spark, "dashboard-base")
    asset_base(clean, settings).write.mode("overwrite").parquet(base_path)
    base = spark.read.parquet(base_path)
    return {
        "kpi_summary": RP.kpi_summary(base, settings),
        "asset_type_summary": RP.asset_type_summary(base, settings),
        "suburb_risk_summary": RP.suburb_risk_summary(base, settings),
        "monthly_maintenance_trend": RP.monthly_maintenance_trend(clean),
        "annual_condition_trend": RP.annual_condition_trend(clean, settings),
        "renewal_priority_register": RP.renewal_priority_register(base, settings),
    }


def dashboard_build(spark: SparkSession, x: Extracts, out_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the six reports under ``out_dir`` and return ``(report, row_count)`` rows."""
    counts = []
    for name, df in build_reports(spark, x, settings).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_report(df, path)
        counts.append((name, read_report(spark, path).count()))
    schema = T.StructType(
        [T.StructField("report", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
    )
    return spark.createDataFrame(counts, schema)
