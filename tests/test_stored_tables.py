"""Tests that snapshots and tables commit atomically and read correctly with a plain Parquet reader."""

import json
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from firnflow.sinks import append_table, editions
from firnflow.sinks.append_table import AppendTable
from firnflow.sinks.editions import SnapshotStore, get_current_snapshot
from firnflow.sinks.keyed_table import BUCKET_MANIFEST, KeyedTable
from tests.compare import assert_same_rows
from tests.networks import EDGE_CASE_IDS

SCHEMA = {"name": "string", "value": "bigint"}


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "name string, value long").coalesce(1)


def stop(*arguments):
    raise InterruptedError


def test_snapshot_is_visible_only_after_commit(spark, tmp_path):
    output_dir = str(tmp_path / "out [1]")
    store = SnapshotStore(spark, output_dir)
    with store.drafting() as first_snapshot:
        assert get_current_snapshot(spark, output_dir) is None
    with pytest.raises(InterruptedError), store.drafting() as aborted_snapshot:
        rows(spark, ("a", 1)).write.parquet(f"{aborted_snapshot}/table")
        stop()
    assert get_current_snapshot(
        spark, output_dir
    ) == first_snapshot and store.unfinished() == [(2, aborted_snapshot)]

    with store.drafting() as slow_snapshot:
        for _ in range(2):
            with store.drafting() as fast_snapshot:
                pass
    assert (
        store.current() == (3, fast_snapshot)
        and (2, slow_snapshot) in store.published()
    )


def test_updates_rewrite_only_affected_buckets_as_plain_parquet(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "name", n_buckets=5)
    initial_values = dict.fromkeys(EDGE_CASE_IDS, 0)
    assert table.version() is None and table.read().isEmpty()
    table.upsert(rows(spark, *initial_values.items()), ["name"], 0)
    initial_df = table.read()
    initial_dirs = table.folders()

    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, "name", n_buckets=99)
    reopened.upsert(rows(spark, (EDGE_CASE_IDS[0], None)), ["name"], 1)
    assert len(set(table.folders()) - set(initial_dirs)) == 1
    table.replace(
        rows(spark, *((name, 0) for name in EDGE_CASE_IDS[:9])), rows(spark), 7
    )
    expected = [(EDGE_CASE_IDS[0], None), *((name, 0) for name in EDGE_CASE_IDS[9:])]
    assert_same_rows(table.read(), expected)
    assert_same_rows(initial_df, initial_values.items())

    latest_snapshot = max(
        marker.parent for marker in tmp_path.glob(f"*/{editions.MARKER}")
    )
    bucket_globs = [
        f"{tmp_path}/{folder}/*.parquet"
        for folder in json.loads((latest_snapshot / BUCKET_MANIFEST).read_text())
        if folder
    ]
    assert_same_rows(duckdb.read_parquet(bucket_globs).select("name, value"), expected)


def test_replace_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path / "a [table]"), SCHEMA, "name")
    table.replace_all(rows(spark, ("a", 1), ("a", 5)), 0)
    scope = rows(spark, ("a", 3)).withColumnRenamed("value", "since")
    delete_condition = F.col("value") >= F.col("since")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(editions, "write_text", stop)
        table.replace(scope, rows(spark, ("a", 666)), 1, delete_condition)
    assert_same_rows(table.read(), [("a", 1), ("a", 5)])
    for value in (3, 4):
        table.replace(scope, rows(spark, ("a", value)), 1, delete_condition)
    assert_same_rows(table.read(), [("a", 1), ("a", 3)])


def test_replace_rejects_out_of_scope_rows_without_overwriting_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "name")
    table.replace_all(rows(spark, ("a", 1)), 0)
    with pytest.raises(ValueError, match="outside the scope"):
        table.replace(rows(spark), rows(spark, ("b", 2)), 1)
    assert_same_rows(table.read(), [("a", 1)])


def test_append_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path / "log"), SCHEMA)
    assert table.version() is None and table.read().isEmpty()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(append_table, "rename", stop)
        table.append(rows(spark, ("a", 666)), 0)
    for value in (1, 2):
        table.append(rows(spark, ("a", value)), 0)
    assert (
        table.append(rows(spark, ("b", 3))) == 1
        and len(list(Path(table.path).iterdir())) == 3
    )
    assert_same_rows(table.read(after=0), [("b", 3)])
    assert_same_rows(table.read(until=0), [("a", 1)])
    assert_same_rows(spark.read.parquet(table.path), [("a", 1, 0), ("b", 3, 1)])
