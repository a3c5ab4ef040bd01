"""Tests for stored tables, scratch storage and report output."""

import logging
from pathlib import Path
from types import SimpleNamespace

import pytest

from creditloom.operators.concurrent import run_concurrently
from creditloom.storage import tables
from creditloom.storage.output import JobOutput
from creditloom.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from creditloom.storage.tables import StoredTable
from tests.support import get_executed_plan, create_df, read_report, collect_sorted_rows


def create_key_value_df(spark, *rows):
    return create_df(spark, "value string, key int", rows)


def test_add_upserts_rows_by_key(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), keys=("key",))
    assert not table.exists()
    table.add(create_key_value_df(spark, ("old", 1), ("kept", 2), ("old", None)))
    table.add(create_key_value_df(spark, (None, 1), ("new", None)))
    assert collect_sorted_rows(table.read()) == [("kept", 2), ("new", None), (None, 1)]
    assert collect_sorted_rows(
        table.read(only=create_key_value_df(spark, ("x", 2), ("y", 2)))
    ) == [("kept", 2)]


def test_open_deduplicates_without_explicit_keys(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), keys=("key",))
    table.add(create_key_value_df(spark, ("old", 1)))
    table.add(create_key_value_df(spark, ("new", 1)))
    assert collect_sorted_rows(StoredTable.open(spark, str(tmp_path)).read()) == [
        ("new", 1)
    ]


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    snapshot_df = table.replace(create_key_value_df(spark, ("a", 1)))
    assert collect_sorted_rows(table.replace(create_key_value_df(spark, ("b", 2)))) == [
        ("b", 2)
    ]
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), keys=("key",))
    table.add(create_key_value_df(spark, ("a", 1)))
    failing_df = spark.range(2).selectExpr(
        "string(raise_error('lost')) AS value", "2 AS key"
    )
    with pytest.raises(Exception, match="lost"):
        table.add(failing_df, 1)
    assert (table.version(), collect_sorted_rows(table.read())) == (0, [("a", 1)])
    table.add(create_key_value_df(spark, ("b", 2)), 1)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError, match="cannot take version 0"):
        table.add(create_key_value_df(spark, ("c", 3)), 0)


def test_add_appends_rows_when_table_has_no_keys(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for _ in range(2):
        table.add(create_key_value_df(spark, ("a", 1)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 1)]


def test_change_sets_are_compacted_when_limit_is_exceeded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 2)
    table = StoredTable(spark, str(tmp_path), keys=("key",))
    input_rows = [(str(i), i % 2) for i in range(5)]
    for row in input_rows:
        assert table.superseded_folders() == []
        table.add(create_key_value_df(spark, row))
    assert collect_sorted_rows(table.read()) == input_rows[3:]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert len(table.superseded_folders()) == 3


def test_clustered_table_compacts_appends_and_pushes_down_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 2)
    table = StoredTable(spark, str(tmp_path), clustered_by="key")
    input_rows = [("a", i % 4 * 1000) for i in range(8)]
    for row in input_rows:
        table.add(create_key_value_df(spark, row))
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert collect_sorted_rows(table.read()) == sorted(input_rows)
    range_df = table.read_around(
        create_key_value_df(spark, ("x", 0), ("x", 3000), ("x", None))
    )
    assert collect_sorted_rows(range_df) == [
        ("a", 0),
        ("a", 0),
        ("a", 3000),
        ("a", 3000),
    ]
    assert "PushedFilters: [Or(" in get_executed_plan(range_df)
    assert table.read_around(create_key_value_df(spark)).isEmpty()


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(9))
    assert df.count() == 9
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    outer_dir = create_scratch_folder(spark)
    with scratch_scope():
        scoped_dirs = [
            create_scratch_folder(spark),
            *run_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
    all_dirs = [outer_dir, *scoped_dirs, create_scratch_folder(spark)]
    assert [Path(path).exists() for path in all_dirs] == [True, False, False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_reports_are_stored_and_logged(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "creditloom"):
        JobOutput(spark, str(tmp_path)).report(
            "levels", create_key_value_df(spark, ("weaver", None))
        )
    assert read_report(tmp_path, "levels") == [{"value": "weaver", "key": None}]
    assert "weaver" in caplog.text
