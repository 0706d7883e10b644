"""Multi-step jobs: typed load with quarantine, and the dashboard build."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.plans import dashboard as DB
from kerbside.plans import loading_sql
from kerbside.plans.loading import load_raw_extracts
from kerbside.sources.extracts import load_extracts
from kerbside.sources.reports import read_report

from .compare import diff_rows, duck_rows


@pytest.fixture(scope="module", params=["mid", "odd"])
def data_dir(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


def test_raw_extract_load_counts(spark, data_dir):
    df = jobs.raw_extract_load(spark, data_dir)
    cols, expected = duck_rows(data_dir, loading_sql.RAW_EXTRACT_LOAD_SQL)
    assert df.columns == cols
    assert not diff_rows(df.collect(), expected)


def test_raw_extract_load_writes_rows_unchanged(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="load-")
    load_raw_extracts(spark, odd_dir, out).collect()
    raw = spark.read.parquet(os.path.join(odd_dir, "asset_register.parquet"))
    kept = raw.where(F.length(F.trim("asset_id")) > 0)
    written = spark.read.parquet(f"{out}/tables/asset_register")
    assert written.columns == raw.columns
    assert written.exceptAll(kept).count() == 0 and kept.exceptAll(written).count() == 0
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == raw.count() - kept.count()
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {"missing key"}


def test_raw_extract_load_fails_on_missing_column(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="extracts-")
    for name in os.listdir(small_dir):
        if name.endswith(".parquet"):
            df = spark.read.parquet(os.path.join(small_dir, name))
            if name.startswith("cost_ledger"):
                df = df.drop("amount_aud")
            df.write.parquet(os.path.join(folder, name))
    with pytest.raises(Exception, match="amount_aud"):
        load_raw_extracts(spark, folder, tempfile.mkdtemp(prefix="load-")).collect()


def test_dashboard_build_counts(spark, odd_dir):
    counts = {r.report: r.row_count for r in jobs.dashboard_build(spark, odd_dir).collect()}
    reports = DB.build_reports(spark, load_extracts(spark, odd_dir))
    assert counts == {name: df.count() for name, df in reports.items()}


def test_dashboard_reports_round_trip(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="dashboard-")
    x = load_extracts(spark, odd_dir)
    first = {r.report: r.row_count for r in DB.dashboard_build(spark, x, out).collect()}
    reports = DB.build_reports(spark, x)
    for name, df in reports.items():
        as_text = df.select([F.col(c).cast("string").alias(c) for c in df.columns]).collect()
        back = read_report(spark, f"{out}/{name}")
        assert back.columns == df.columns, name
        assert [tuple(r) for r in back.collect()] == [tuple(r) for r in as_text], name
    again = {r.report: r.row_count for r in DB.dashboard_build(spark, x, out).collect()}
    assert again == first
