"""Assets entered twice in the register under different ids.

Two entries are taken for one asset when they lie close together and their
names are alike, letter by letter, with the same numbers in them.  Entries with
equal names at one spot are one from the start, however many there are.  The
others are compared only if they are near and share one of the rarest pieces of
their names, so a depot full of assets makes no large block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import skew_join
from ..functions.tables import components, stored
from ..operators.cleaning import Clean
from .packages import DEGREE_M, Grid, distance_m

PIECE = 3
# Radius of the grid in radii of the search: with wide cells, most places touch only one.
CELL = 6


def _plain(name: Column) -> Column:
    """The name's words of letters and digits in lower case, one space between them."""
    return F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))


def _pieces(name: Column) -> Column:
    padded = F.concat(F.lit(" "), name, F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - PIECE + 1), lambda i: F.substring(padded, i, PIECE)))


def _numbers(name: Column) -> Column:
    return F.array_sort(F.regexp_extract_all(name, F.lit(r"(\p{Nd}+)"))).cast("string")


def _entries(clean: Clean) -> DataFrame:
    """Named assets at each of their places."""
    placed = clean.sites.where("latitude is not null and longitude is not null").select("asset_id", "latitude", "longitude")
    return clean.assets.select("asset_id", _plain(F.col("asset_name")).alias("name")).where("name <> ''").join(
        placed.distinct(), "asset_id")


def double_entries(entries: DataFrame, radius_m: float, likeness: float) -> DataFrame:
    """Pairs ``a, b`` of ``entries`` (``asset_id, name, latitude, longitude``) that chain all double entries together."""
    spot = ["name", "latitude", "longitude"]
    heads = stored(entries.groupBy(*spot).agg(F.min("asset_id").alias("head")), "heads")
    equal = skew_join(entries, heads, spot).select(F.col("head").alias("a"), F.col("asset_id").alias("b"))

    pieces = heads.select(F.xxhash64(*spot).alias("spot"), "*", F.explode(_pieces(F.col("name"))).alias("piece"))
    uses = pieces.groupBy("piece").agg(F.count("*").alias("uses"))
    ordered = skew_join(pieces, uses, ["piece"]).groupBy("spot", *spot).agg(
        F.array_sort(F.collect_list(F.struct("uses", "piece")))["piece"].alias("pieces"))
    # Names that are alike enough share a piece among so many of their rarest ones.
    first = F.slice("pieces", 1, F.size("pieces") - F.ceil(likeness * F.size("pieces")).cast("int") + 1)
    # Squares as wide as the radius around two near places overlap, so they touch a common cell.
    grid, half = Grid(CELL * radius_m), 0.505 * radius_m / DEGREE_M
    lat, lon, band = F.col("latitude"), F.col("longitude"), F.col("band")
    reach = grid.reach(band + 1) / (2 * CELL)
    placed = ordered.withColumn("band", F.explode(F.sequence(grid.band(lat - half), grid.band(lat + half)))).withColumn(
        "column", F.explode(F.sequence(grid.column(band, lon - reach), grid.column(band, lon + reach))))
    # Only two numbers for each piece meet here; names and places follow for the pairs that are left.
    keyed = stored(placed.withColumn("piece", F.explode(first)).select(
        F.xxhash64("band", "column", "piece", _numbers(F.col("name"))).alias("key"), "spot"), "keyed")
    a, b = keyed.withColumnRenamed("spot", "spot_a"), keyed.withColumnRenamed("spot", "spot_b")
    pairs = a.hint("merge").join(b, "key").where("spot_a < spot_b").select("spot_a", "spot_b").distinct()
    for x in ("a", "b"):
        side = heads.select(F.xxhash64(*spot).alias(f"spot_{x}"), F.struct("head", *spot).alias(x))
        pairs = skew_join(pairs, side, [f"spot_{x}"])
    near = distance_m("a.latitude", "a.longitude", "b.latitude", "b.longitude") <= radius_m
    names = F.col("a.name"), F.col("b.name")
    common = F.size(F.array_intersect(*map(_pieces, names)))
    alike = common >= likeness * (F.size(_pieces(names[0])) + F.size(_pieces(names[1])) - common)
    pairs = pairs.where(near & (_numbers(names[0]) == _numbers(names[1]))).where(alike)
    return equal.union(pairs.select("a.head", "b.head")).where("a <> b").distinct()


def register_duplicate_assets(clean: Clean, radius_m: float = 50, likeness: float = 0.7) -> DataFrame:
    """Every asset that seems to be entered more than once, with the entry to keep and the value counted twice.

    ``same_as`` is the smallest id of the group, and ``surplus_value_aud`` the
    value of every other entry.  ``likeness`` is the least share of name pieces
    of three characters that two names have in common.
    """
    groups = components(double_entries(_entries(clean), radius_m, likeness)).select(
        F.col("node").alias("asset_id"), F.col("component").alias("same_as"))
    surplus = F.when(F.col("asset_id") != F.col("same_as"), F.coalesce("replacement_value_aud", F.lit(0))).otherwise(0)
    return groups.join(clean.assets, "asset_id").select(
        "asset_id", "same_as", "asset_name", "asset_type", "status", "replacement_value_aud",
        surplus.cast("decimal(18,2)").alias("surplus_value_aud"))
