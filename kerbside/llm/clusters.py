"""Clustering of integer vectors around centroids, in Spark's own expressions.

Each round compares every vector with the centroids, which are literals of the
query, and sums the vectors of each cluster column by column.  Only the sums,
one row a cluster, reach the driver.  All arithmetic is on integers, so the
result does not depend on how the vectors are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.tables import stored



def integer_vectors(df: DataFrame, id_column: str, vector_column: str, size: int, scale: int) -> DataFrame:
    """``id, point``: the vectors of exactly ``size`` finite components, each component x as floor(scale * x)."""
    x = F.col(vector_column)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return df.where((F.size(x) == size) & finite).select(
        F.col(id_column).alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("point"))


def _nearest(centroids: list[list[int]]) -> Column:
    """``distance, cluster`` of the nearest centroid; of equally near ones, that with the smallest number."""
    squares = "zip_with(point, array({}), (a, b) -> (a - b) * (a - b))"
    found = [f"struct(aggregate({squares.format(', '.join(f'{x}L' for x in centroid))}, 0L, (total, square) -> total + square)"
             f" AS distance, {k} AS cluster)" for k, centroid in enumerate(centroids)]
    return F.expr(f"array_min(array({', '.join(found)}))")


def _moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the floored mean of the vectors nearest to it; one without vectors stays."""
    size = len(centroids[0])
    sums = points.select(_nearest(centroids)["cluster"].alias("cluster"), "point").groupBy("cluster").agg(
        F.count("*").alias("n"), *[F.expr(f"sum(point[{i}]) AS s{i}") for i in range(size)])
    moved = list(centroids)
    for row in sums.collect():  # one row a cluster
        moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
    return moved


def cluster_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", size: int = 64,
                    clusters: int = 8, rounds: int = 10, seed: str = "3", scale: int = 1024) -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every usable vector of ``df``.

    Vectors that are null, of another size than ``size`` or with a null or
    non-finite component are left out.  The first centroids are the vectors
    whose ``<seed>:<id>`` have the smallest SHA-256; equal ids go by their
    vectors, and a null id comes last.  Repeated rows each count.  With fewer
    vectors than ``clusters`` each starts a cluster, and without any the result
    is empty.  Other columns of ``df`` don't matter, whatever their names.
    Components so large that a squared distance passes 64 bits raise an error.
    """
    points = stored(integer_vectors(df, id_column, vector_column, size, scale), "points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = [row.point for row in points.orderBy(order.asc_nulls_last(), "point").limit(clusters).collect()]
    if not centroids:
        centroids = [[0] * size]
    for _ in range(rounds):
        before, centroids = centroids, _moved(points, centroids)
        if before == centroids:  # every later round would repeat this one
            break

    placed = stored(points.select("id", _nearest(centroids).alias("nearest")).select("id", "nearest.*"), "placed")
    sums = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    inertia = F.array(*[F.lit(sums.get(k, 0)).cast("long") for k in range(len(centroids))])
    digests = F.array(*[F.sha2(F.lit(",".join(map(str, c))), 256) for c in centroids])
    return placed.select("id", "cluster", "distance", F.get(inertia, "cluster").alias("cluster_inertia"),
                         F.lit(sum(sums.values())).cast("long").alias("inertia"),
                         F.get(digests, "cluster").alias("centroid_sha256"))
