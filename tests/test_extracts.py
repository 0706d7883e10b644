"""CSV extracts, and checks of their keys."""

from __future__ import annotations

from kerbside.jobs import extracts
from kerbside.operators.audits import key_violations
from kerbside.plans.loading import load_raw_extracts
from kerbside.sources.extracts import extract_path, read_extract
from kerbside.sources.schemas import SCHEMAS


def test_csv_extracts_load_like_parquet(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "csv")
    for table in SCHEMAS:
        rows = read_extract(spark, extract_path(spark, odd_dir, table), table)
        rows.selectExpr("'x, \"y\"' AS note", "*").write.csv(f"{folder}/{table}.csv", header=True, escape='"')
    got = load_raw_extracts(spark, folder, str(tmp_path / "a")).collect()
    expected = load_raw_extracts(spark, odd_dir, str(tmp_path / "b")).collect()
    assert sorted(got) == sorted(expected) and all(r.rows_read == r.rows_quarantined + r.rows_written for r in got)


def test_unusable_csv_values_become_null(spark, tmp_path):
    # Made-up register rows: columns in another order, one more column, a quoted comma and a bad number.
    names = [f.name for f in SCHEMAS["asset_register"].fields]
    values = {"asset_id": "A1", "asset_name": '"Bridge, ""old"""', "replacement_value_aud": "n/a"}
    order = ["extra", *reversed(names)]
    (tmp_path / "asset_register.csv").write_text(
        ",".join(order) + "\n" + ",".join(values.get(n, "") for n in order) + "\n")
    path = extract_path(spark, str(tmp_path), "asset_register")
    row = read_extract(spark, path, "asset_register").first()
    assert (row.asset_id, row.asset_name, row.replacement_value_aud) == ("A1", 'Bridge, "old"', None)


def test_key_check_spreads_as_tables_grow(spark, odd_dir):
    x = extracts(spark, odd_dir)
    spread = key_violations(x, task_rows=50)
    assert spread.rdd.getNumPartitions() > x.inspections.count() // 50
    assert sorted(spread.collect()) == sorted(key_violations(x).collect())
