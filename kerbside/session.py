"""Spark session settings and the shared working folder.

Jobs that must materialise intermediate tables (upserts, streams, the
dashboard's base view) write them under the cluster's shared checkpoint
folder, named by ``spark.checkpoint.dir``.  A local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from runtime sizes, coalesces small
# shuffle partitions and splits skewed ones (a hot asset can hold a large
# share of one table's rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "kerbside", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set locally when absent."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    folder = tempfile.mkdtemp(prefix="kerbside-")
    sc.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/kerbside/{name}-{uuid.uuid4().hex[:12]}"


def materialised_ranges(df, partitions: int, order: list):
    """``df`` range-partitioned on ``order`` with a ``_pid`` column, checkpointed.

    Range bounds come from a sample whose seed depends on the plan, so two
    evaluations of the same range partitioning may cut it differently.  Jobs
    that read the partitions twice (a local pass and a per-partition summary)
    checkpoint them once into the shared folder and read that copy, which
    also cuts the lineage a lost executor would have to recompute.
    """
    from pyspark.sql import functions as F

    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order).withColumn("_pid", F.spark_partition_id())
    return ranged.checkpoint(eager=True)
