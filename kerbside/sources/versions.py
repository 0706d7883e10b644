"""Parquet tables whose partitions are replaced whole, without a moment in which data is missing.

New files are written beside the ones they replace.  A small manifest names the
files that hold each partition, and one appended manifest file, moved into place
by a single rename, makes all partitions of a write visible together.  A job that
stops earlier leaves the table as it was.  One job may write a table at a time.

Replaced files stay, so that running readers can finish; the folders under
``data`` that the manifest's newest entries don't name may be deleted when none is.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MANIFEST = "version long, layout int, part string, batch string, n_rows long"


def manifest(spark: SparkSession, path: str) -> DataFrame | None:
    """The current files of each partition, or None for a table that was never written.

    Only entries of the newest layout count: a new layout replaces the whole table.
    """
    try:
        entries = spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    newest = F.max_by(F.struct("version", "batch", "n_rows"), "version").alias("newest")
    return entries.groupBy("layout", "part").agg(newest).select("layout", "part", "newest.*")


def current_files(spark: SparkSession, path: str) -> list:
    """Manifest rows of the live partitions: one small row for each."""
    found = manifest(spark, path)
    rows = found.collect() if found is not None else []
    layout = max((r.layout for r in rows), default=0)
    return [r for r in rows if r.layout == layout]


def read_partitions(spark: SparkSession, path: str, by: str, parts: list | None = None,
                    files: list | None = None) -> DataFrame | None:
    """Rows of the table's partitions (only ``parts``, if given), or None where there are none."""
    wanted = None if parts is None else {str(p) for p in parts}
    files = current_files(spark, path) if files is None else files
    folders = [f"{path}/data/batch={r.batch}/{by}={r.part}" for r in files if wanted is None or r.part in wanted]
    return spark.read.option("basePath", f"{path}/data").parquet(*folders).drop("batch") if folders else None


def replace_partitions(rows: DataFrame, path: str, by: str, version: int, layout: int = 0) -> None:
    """Make ``rows`` the whole content of each partition of ``by`` that they hold.

    ``version`` must exceed that of every earlier write.
    """
    spark, batch = rows.sparkSession, uuid.uuid4().hex
    folder = f"{path}/data/batch={batch}"
    rows.write.partitionBy(by).parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder).groupBy(F.col(by).cast("string").alias("part")).agg(
        F.count("*").alias("n_rows"))
    entries = written.select(F.lit(version).cast("long").alias("version"), F.lit(layout).alias("layout"), "part",
                             F.lit(batch).alias("batch"), "n_rows")
    _switch(entries, path)


def _switch(entries: DataFrame, path: str) -> None:
    entries.coalesce(1).write.mode("append").parquet(f"{path}/manifest")


def next_version(files: list) -> int:
    return max((r.version for r in files), default=0) + 1
