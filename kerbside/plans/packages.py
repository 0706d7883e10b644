"""Work packages: assets due for renewal that lie close together.

Sites fall into grid cells small enough that all sites of a cell are
neighbours, so a cell is one node however many sites it holds.  Two cells are
linked if any of their sites are near enough.  Seen from another cell, only the
foremost site of each row (or column) of coordinates can be the nearest one, so
a crowded cell brings its outline to the comparison and not all of its sites.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import skew_join
from ..functions.numeric import money
from ..functions.tables import components, stored
from ..operators.cleaning import Clean
from ..operators.rollups import latest_condition
from ..settings import DEFAULT, Settings

EARTH_RADIUS_M = 6_371_000
DEGREE_M = EARTH_RADIUS_M * math.pi / 180


def distance_m(lat_a, lon_a, lat_b, lon_b) -> Column:
    """Great-circle distance between two points given in degrees."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(x) for x in (lat_a, lon_a, lat_b, lon_b))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


class Grid:
    """Cells of 0.7 times the radius: bands of latitude, each cut into columns of the same width in metres."""

    def __init__(self, radius_m: float):
        self.radius_m = radius_m
        self.height = 0.7 * radius_m / DEGREE_M

    def _edges(self, band: Column) -> tuple[Column, Column]:
        south, north = F.abs(band * self.height), F.abs((band + 1) * self.height)
        return F.least(south, north), F.greatest(south, north)

    def band(self, lat: Column) -> Column:
        return F.floor(lat / self.height)

    def column(self, band: Column, lon: Column) -> Column:
        width = self.height / F.greatest(F.cos(F.radians(self._edges(band)[0])), F.lit(1e-6))
        return F.floor(lon / width)

    def reach(self, band: Column) -> Column:
        """Degrees of longitude that surely cover the radius between a band and the two below it."""
        widest = F.greatest(self._edges(band)[1], self._edges(band - 2)[1])
        return 1.01 * self.radius_m / DEGREE_M / F.greatest(F.cos(F.radians(widest)), F.lit(1e-6))


def near_cells(sites: DataFrame, radius_m: float) -> tuple[DataFrame, DataFrame]:
    """``sites`` (``latitude``, ``longitude``) with their ``cell``, and the pairs ``a, b`` of linked cells.

    The cells of places farther than the radius apart are never linked
    directly.  Longitudes do not wrap around at 180 degrees.
    """
    grid = Grid(radius_m)
    lat, lon, band = F.col("latitude"), F.col("longitude"), F.col("band")
    placed = sites.withColumn("band", grid.band(lat)).withColumn("column", grid.column(band, lon)).withColumn(
        "cell", band * (1 << 30) + F.col("column"))
    points = stored(placed.where("cell is not null").select("cell", "band", "column", "latitude", "longitude"), "points")

    def outline(foremost: Column, along: str, name: str) -> DataFrame:
        other = "longitude" if along == "latitude" else "latitude"
        rows = points.groupBy("cell", "band", "column", along).agg(foremost.alias(other))
        return rows.select("band", "column", F.struct("cell", "latitude", "longitude").alias(name))

    east = outline(F.max("longitude"), "latitude", "a").withColumn("step", F.explode(F.array(F.lit(1), F.lit(2))))
    beside = east.withColumn("column", F.col("column") + F.col("step")).join(
        outline(F.min("longitude"), "latitude", "b"), ["band", "column"]).select("a", "b")
    north = outline(F.max("latitude"), "longitude", "a").withColumn("step", F.explode(F.array(F.lit(1), F.lit(2))))
    north = north.withColumn("band", band + F.col("step")).withColumn("column", F.explode(F.sequence(
        grid.column(band, F.col("a.longitude") - grid.reach(band)), grid.column(band, F.col("a.longitude") + grid.reach(band)))))
    above = north.join(outline(F.min("latitude"), "longitude", "b"), ["band", "column"]).select("a", "b")
    near = distance_m("a.latitude", "a.longitude", "b.latitude", "b.longitude") <= radius_m
    links = beside.union(above).where(near).select(F.col("a.cell").alias("a"), F.col("b.cell").alias("b")).distinct()
    return placed.drop("band", "column"), links


def renewal_work_packages(clean: Clean, settings: Settings = DEFAULT, radius_m: float = 100) -> DataFrame:
    """The package of every site due for renewal, its assets and their value.

    A site is due when its asset's latest inspection scores below
    ``settings.poor_below``.  Sites within ``radius_m`` of each other share a
    package, and so do chains of them; one without coordinates is alone.
    """
    poor = latest_condition(clean.inspections).where(F.col("condition_score") < F.lit(settings.poor_below))
    due = clean.sites.join(clean.assets.select("asset_id", "replacement_value_aud"), "asset_id").join(
        poor.select("asset_id"), "asset_id", "left_semi")
    due = stored(due.select("location_id", "asset_id", "replacement_value_aud", "latitude", "longitude"), "due")

    placed, links = near_cells(due, radius_m)
    joined = skew_join(placed, components(links).withColumnRenamed("node", "cell"), ["cell"], "left")
    own = F.concat(F.lit("site "), "location_id")
    grouped = stored(joined.select("location_id", "asset_id", "replacement_value_aud", F.coalesce(
        F.coalesce("component", "cell").cast("string"), own).alias("package")), "grouped")
    per_asset = grouped.groupBy("package", "asset_id").agg(
        F.min("location_id").alias("first"), F.max("replacement_value_aud").alias("value"))
    packages = per_asset.groupBy("package").agg(
        F.min("first").alias("package_id"), F.count("*").alias("package_assets"),
        money(F.coalesce(F.sum("value"), F.lit(0))).alias("package_value_aud"))
    return skew_join(grouped, packages, ["package"]).select(
        "location_id", "asset_id", "package_id", "package_assets", "package_value_aud")
