"""Reading the raw extracts.

Columns bind by name, never by position: extra columns are ignored and a
missing declared column is an error.  Values are cast to the declared type;
Parquet extracts are already typed, CSV extracts arrive as text and are
converted with ``try_cast`` so one bad value never fails a whole load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import ALL_SCHEMAS, SCHEMAS


class MissingColumnError(ValueError):
    """A declared column is absent from an extract."""


def bind_columns(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` by name and cast to their types."""
    schema = ALL_SCHEMAS[table]
    present = {name.lower(): name for name in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing declared column(s) {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        src = F.col(f"`{present[f.name.lower()]}`")
        if df.schema[present[f.name.lower()]].dataType == f.dataType:
            cols.append(src.alias(f.name))
        else:
            cols.append(src.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def extract_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Location of an extract in any store Spark reads: ``<dir>/<table>.parquet``, ``.csv`` or no suffix."""
    base = f"{data_dir.rstrip('/')}/{table}"
    for path in (f"{base}.parquet", f"{base}.csv", base):
        try:
            spark.read.format("binaryFile").load(path)  # lists the files, reads none
            return path
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
    return f"{base}.parquet"


def read_extract(spark: SparkSession, path: str, table: str, fmt: str | None = None,
                 multi_line: bool = False) -> DataFrame:
    """Read one extract (header CSV or Parquet) and bind it to its declared schema.

    ``multi_line`` reads CSV values that contain line breaks; each file is then one task.
    """
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    if fmt == "csv":
        raw = spark.read.options(header=True, escape='"', multiLine=multi_line).csv(path)
    else:
        raw = spark.read.parquet(path)
    return bind_columns(raw, table)


@dataclass(frozen=True)
class Extracts:
    """The six raw extracts of one delivery, bound to their declared schemas."""

    asset_register: DataFrame
    asset_sites: DataFrame
    inspections: DataFrame
    work_orders: DataFrame
    cost_ledger: DataFrame
    suburb_exposure: DataFrame


def load_extracts(spark: SparkSession, data_dir: str, multi_line: bool = False) -> Extracts:
    """Bind the six extracts found in ``data_dir``."""
    return Extracts(**{t: read_extract(spark, extract_path(spark, data_dir, t), t, multi_line=multi_line) for t in SCHEMAS})
