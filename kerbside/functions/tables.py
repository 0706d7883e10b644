"""Intermediate tables and connected components, shared by jobs of several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .joins import skew_join


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared working folder and read back.

    What reads it starts from files that every executor sees, so a lost
    executor costs only the tasks it was running.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _least_neighbour(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    return skew_join(edges, least, ["src"])


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every id in ``links`` (``a``, ``b``): the smallest id it reaches.

    Alternating large-star and small-star steps point all nodes of a component
    at its smallest id.  Each step is a grouped minimum and a join, so neither
    a long chain nor a hub with millions of links gathers in one task.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst"))
                   .distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("dst", "src"))
        large = (_least_neighbour(both).where("dst > src")
                 .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct())
        small = _least_neighbour(large)
        edges = stored(small.select("src", F.col("least").alias("dst"))
                       .union(small.where("dst <> least").select("dst", "least")).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("dst").alias("node")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
