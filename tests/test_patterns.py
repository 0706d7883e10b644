"""Spend anomalies, defect sequences, hotspots and double entries against plain Python and planted cases."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest

from kerbside import jobs
from kerbside.operators import patterns
from kerbside.plans.duplicates import double_entries, register_duplicate_assets

from .small_tables import small_clean


def test_a_yearly_peak_is_usual_and_a_single_one_is_not(spark):
    """Made-up ledger: 100 to 110 a month, 900 every June, and once 500 in a March."""
    rows = []
    for k in range(62):
        year, month = 2021 + k // 12, k % 12 + 1
        amount = 900 if month == 6 else 500 if (year, month) == (2023, 3) else 100 + k % 7
        rows.append({"cost_id": f"C{k}", "asset_id": "A", "cost_date": f"{year}-{month:02}-05", "cost_type": "Operational",
                     "amount_aud": Decimal(amount)})
    clean = small_clean(spark, cost_ledger=rows, asset_register=[{"asset_id": "A", "owner_department": "Roads"}])
    assert {r.spend_month for r in patterns.spend_anomalies(clean).collect() if r.is_anomaly} == {"2023-03"}


def test_spend_anomalies_match_plain_python(spark, odd_dir):
    clean = jobs.clean(spark, odd_dir)
    owners = {r.asset_id: r.owner_department for r in clean.assets.collect()}
    spend = defaultdict(lambda: defaultdict(Decimal))
    for r in clean.costs.collect():
        if r.asset_id in owners and r.cost_type in ("Operational", "Capital") and r.cost_date and (
                dt.date(2021, 1, 1) <= r.cost_date <= dt.date(2026, 2, 28)):
            spend[owners[r.asset_id], r.funding_source][f"{r.cost_date:%Y-%m}"] += r.amount_aud or 0
    months = [f"{2021 + k // 12}-{k % 12 + 1:02}" for k in range(62)]
    expected = {}
    for key, found in spend.items():
        usual = {m: float(statistics.median(found[o] for o in months if o[5:] == m[5:])) for m in months}
        away = {m: abs(float(found[m]) - usual[m]) for m in months}
        spread = statistics.median(away.values())
        expected |= {(*key, m): (found[m], usual[m], spread, away[m] > 5 * spread if spread else None) for m in months}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.spend_anomalies(spark, odd_dir).collect()}
    assert got.keys() == expected.keys()
    for key, (amount, usual, spread, flag) in expected.items():
        assert got[key][0] == amount and got[key][1:3] == pytest.approx((usual, spread), abs=1e-6) and got[key][3] == flag


def test_defect_sequences_match_plain_python(spark, odd_dir):
    clean = jobs.clean(spark, odd_dir)
    types = {r.asset_id: r.asset_type for r in clean.assets.collect()}
    events = defaultdict(set)
    for r in clean.work_orders.collect():
        if r.asset_id in types and r.status == "Completed" and r.work_date and r.defect_category:
            events[r.asset_id].add((r.work_date, r.defect_category))
    shown = defaultdict(set)
    for asset, found in events.items():
        after = {e: [o for o in found if 0 < (o[0] - e[0]).days <= 365] for e in found}
        for e in found:
            shown[types[asset], e[1]].add(asset)
            for f in after[e]:
                shown[types[asset], e[1], f[1]].add(asset)
                for g in after[f]:
                    shown[types[asset], e[1], f[1], g[1]].add(asset)
    expected = {(*key, *[None] * (4 - len(key))): (len(assets), len(shown[key[:-1]])) for key, assets in list(shown.items()) if len(key) > 2}
    got = jobs.defect_sequences(spark, odd_dir).collect()
    assert {tuple(r)[:4]: (r.assets, r.started_assets) for r in got} == expected and len(got) == len(expected)
    assert all(r.follow_pct == pytest.approx(100 * r.assets / r.started_assets) for r in got)


def hotspots(shares: dict) -> dict:
    n, m = len(shares), statistics.fmean(shares.values())
    s = statistics.pstdev(shares.values())
    found = {}
    for a, b in shares:
        near = [shares[a + i, b + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (a + i, b + j) in shares]
        k = len(near)
        found[a, b] = None if s == 0 or k == n else (sum(near) - k * m) / (s * math.sqrt((n * k - k * k) / (n - 1)))
    return found


def test_hotspots_on_a_made_up_grid(spark):
    """One asset a cell on 12 by 12 cells; all nine around one cell fail, and a few elsewhere."""
    cells = [(i, j) for i in range(12) for j in range(12)]
    failing = {(i, j) for i in (3, 4, 5) for j in (6, 7, 8)} | {(0, 0), (10, 2)}
    clean = small_clean(
        spark, asset_register=[{"asset_id": f"A{i}-{j}"} for i, j in cells],
        asset_sites=[{"location_id": f"L{i}-{j}", "asset_id": f"A{i}-{j}", "latitude": -33.1 + i / 100, "longitude": 147.0 + j / 100}
                     for i, j in cells],
        work_orders=[{"work_order_id": f"W{i}-{j}", "asset_id": f"A{i}-{j}", "status": "Completed", "work_date": "2024-01-01",
                      "planned_unplanned": "unplanned"} for i, j in failing])
    got = {(r.cell_lat + 3310, r.cell_lon - 14700): r for r in patterns.failure_hotspots(clean).collect()}
    expected = hotspots({c: float(c in failing) for c in cells})
    assert {c: r.z_score for c, r in got.items()} == pytest.approx(expected)
    assert got[4, 7].is_hotspot and not got[0, 0].is_hotspot and not got[10, 2].is_hotspot


def test_double_entries_are_found(spark):
    """A made-up register with assets entered again under other ids, and different assets at one depot."""
    rng = random.Random(1)
    rows = [(f"A{i:04}", f"Bridge - {rng.choice(['Corvin Bend', 'Emberlee', 'Saltreach'])} - {i:04}",
             -33 + rng.uniform(0, 0.02), 147 + rng.uniform(0, 0.02)) for i in range(300)]
    again = {"B1": (rows[10], "bridge {} 0010"), "B2": (rows[20], "Bridge - {}. - 0020 "), "B3": (rows[20], "Bridges - {} - 0020"),
             "B4": (rows[30], "Bridge - {} - 0031")}
    place = {a: name.split(" - ")[1] for a, name, *_ in rows}
    rows += [(b, text.format(place[r[0]]), r[2] + 0.0001, r[3]) for b, (r, text) in again.items()]
    rows += [(f"D{i:03}", f"Pump {i % 50:03}", -33.5, 147.5) for i in range(150)]  # each of 50 pumps three times
    rows += [("E1", None, -33.5, 147.5), ("E2", " - ", -33.5, 147.5)]
    clean = small_clean(
        spark, asset_register=[{"asset_id": a, "asset_name": n, "replacement_value_aud": Decimal(5)} for a, n, *_ in rows],
        asset_sites=[{"location_id": f"L{a}", "asset_id": a, "latitude": lat, "longitude": lon} for a, _, lat, lon in rows])
    got = {r.asset_id: r for r in register_duplicate_assets(clean).collect()}
    expected = {"A0010": "A0010", "B1": "A0010", "A0020": "A0020", "B2": "A0020", "B3": "A0020"}
    expected |= {f"D{i:03}": f"D{i % 50:03}" for i in range(150)}
    assert {a: r.same_as for a, r in got.items()} == expected
    assert sum(r.surplus_value_aud for r in got.values()) == 5 * (3 + 100)


def test_name_pieces_are_not_gathered_in_one_place(spark, capsys):
    """The pair search is never a broadcast: its rows are many times the register's, however small the files look."""
    rows = [(f"A{i}", f"pump {i}", -33.5, 147.5) for i in range(9)]  # made-up entries
    double_entries(spark.createDataFrame(rows, "asset_id string, name string, latitude double, longitude double"), 50, 0.7).explain()
    assert "SortMergeJoin [key#" in capsys.readouterr().out
