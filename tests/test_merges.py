"""Keyed merges: growth, small batches and a merge that stops half way."""

from __future__ import annotations

import pytest

from kerbside.plans import merges
from kerbside.sources import versions

SCHEMA = "id string, value int, seen int"


def merge(spark, path, rows):
    merges.merge_latest(spark, path, spark.createDataFrame(rows, SCHEMA), ["id"], "seen", bucket_rows=50)


def content(spark, path):
    return {r.id: r.value for r in merges.current_table(spark, path).collect()}


def test_buckets_grow_and_a_small_batch_touches_few(spark, tmp_path):
    path = str(tmp_path / "table")
    merge(spark, path, [(f"k{i}", i, 1) for i in range(40)])
    assert [r.layout for r in versions.current_files(spark, path)] == [1]
    merge(spark, path, [(f"k{i}", i, 1) for i in range(30, 400)])
    before = {r.part: r.batch for r in versions.current_files(spark, path)}
    assert len(before) == 16 and len(content(spark, path)) == 400
    merge(spark, path, [("k7", -7, 2), ("k7", -8, 0)])
    after = {r.part: r.batch for r in versions.current_files(spark, path)}
    assert sum(after[p] != before[p] for p in before) == 1
    assert content(spark, path) == {f"k{i}": i for i in range(400)} | {"k7": -7}


def test_a_stopped_merge_changes_nothing_and_can_run_again(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    merge(spark, path, [("a", 1, 1), ("b", 1, 1)])

    def stop(entries, path):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(versions, "_switch", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge(spark, path, [("b", 2, 2), ("c", 2, 2)])
    assert content(spark, path) == {"a": 1, "b": 1}
    merge(spark, path, [("b", 2, 2), ("c", 2, 2)])
    assert content(spark, path) == {"a": 1, "b": 2, "c": 2}


def test_an_empty_batch_and_an_unreadable_table(spark, tmp_path):
    path = str(tmp_path / "table")
    merge(spark, path, [])
    assert versions.read_partitions(spark, path, merges.BUCKET) is None
    (tmp_path / "table" / "manifest").mkdir(parents=True)
    (tmp_path / "table" / "manifest" / "part-0.parquet").write_text("not a Parquet file, made up for this test")
    with pytest.raises(Exception):
        merge(spark, path, [("a", 1, 1)])
