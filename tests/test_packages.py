"""Work packages against all pairs of sites."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.functions.tables import components
from kerbside.operators.rollups import latest_condition
from kerbside.plans.packages import near_cells, renewal_work_packages

from .small_tables import small_clean


def metres(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (tuple(map(math.radians, p)) for p in (a, b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(half))


def groups(points: dict) -> dict:
    """The smallest id that each one reaches over chains of neighbours within 100 m."""
    names, first = sorted(points), {}
    for name in names:
        if name in first:
            continue
        first[name], waiting = name, [name]
        while waiting:
            here = waiting.pop()
            for other in names:
                if other not in first and None not in (*points[here], *points[other]) and metres(
                        points[here], points[other]) <= 100:
                    first[other] = name
                    waiting.append(other)
    return first


@pytest.mark.parametrize("south,west", [(-32.9, 147.2), (0.0, 0.0), (62.0, -20.0)])
def test_chains_of_neighbours_match_all_pairs(spark, south, west):
    """Made-up places around the distance that decides, on both sides of the equator."""
    rng = random.Random(south)
    wide = 1 / math.cos(math.radians(south))
    points = {i: (round(south + rng.uniform(-0.01, 0.01), 6), round(west + rng.uniform(-0.01, 0.01) * wide, 6))
              for i in range(700)}
    points |= {1000 + i: (round(south + i * 0.00085, 6), west) for i in range(12)}
    sites = spark.createDataFrame([(i, *p) for i, p in points.items()], "id long, latitude double, longitude double")
    placed, links = near_cells(sites, 100)
    found = placed.join(components(links).withColumnRenamed("node", "cell"), "cell", "left").select(
        "id", F.coalesce("component", "cell").alias("group")).collect()
    least = {}
    for r in sorted(found):
        least.setdefault(r.group, r.id)
    expected = groups(points)
    assert {r.id: least[r.group] for r in found} == expected
    assert 20 < len(set(expected.values())) < 650


def test_crowded_cells_give_one_link_a_pair(spark):
    """2,000 made-up places on 40 m by 50 m, and as many 90 m east of them."""
    rows = [(i, -33 + (i % 40) * 1e-5, 147 + (i // 40 % 50) * 1e-5 + (i // 2000) * 1e-3) for i in range(4000)]
    placed, links = near_cells(spark.createDataFrame(rows, "id long, latitude double, longitude double"), 100)
    cells = placed.select("cell").distinct().count()
    assert cells - 1 <= links.count() <= cells * (cells - 1) / 2 < 50


def test_packages_count_each_asset_once(spark):
    """Made-up sites: two of one asset beside another asset, one without coordinates, one in fair condition."""
    site = lambda i, a, lat: {"location_id": f"L{i}", "asset_id": a, "suburb": "Hill", "latitude": lat, "longitude": 147.0}
    clean = small_clean(
        spark,
        asset_register=[{"asset_id": a, "asset_type": "Bridge", "replacement_value_aud": v} for a, v in (
            ("A", Decimal("100.50")), ("B", None), ("C", Decimal("7.00")), ("D", Decimal("9.00")))],
        asset_sites=[site(3, "A", -33.0), site(1, "A", -33.0005), site(2, "B", -33.001), site(4, "C", None), site(5, "D", -33.0)],
        inspections=[{"inspection_id": f"I{a}", "asset_id": a, "inspection_date": "2025-01-01", "condition_score": s}
                     for a, s in (("A", 2.4), ("B", 1.0), ("C", 2.0), ("D", 2.5))])
    got = {tuple(r) for r in renewal_work_packages(clean).collect()}
    assert got == {("L1", "A", "L1", 2, Decimal("100.50")), ("L2", "B", "L1", 2, Decimal("100.50")),
                   ("L3", "A", "L1", 2, Decimal("100.50")), ("L4", "C", "L4", 1, Decimal("7.00"))}


def test_whole_register(spark, odd_dir):
    clean = jobs.clean(spark, odd_dir)
    poor = latest_condition(clean.inspections).where("condition_score < 2.5").select("asset_id").distinct()
    due = clean.sites.join(poor, "asset_id").join(clean.assets.select("asset_id"), "asset_id").collect()
    expected = groups({r.location_id: (r.latitude, r.longitude) for r in due})
    assert {r.location_id: r.package_id for r in jobs.renewal_work_packages(spark, odd_dir).collect()} == expected
