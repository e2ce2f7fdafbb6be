"""Test output tables with retried, uncommitted and compacted batches."""

from datetime import date

import pyarrow.parquet as pq

from tests.support import create_df, collect_sorted_rows
from tidemark.streaming import tables
from tidemark.streaming.tables import (
    BatchTable,
    DatePartitionedTable,
    SnapshotTable,
    UpsertTable,
)
from tidemark.workspace import create_scratch_folder, scratch_scope

COUNT_SCHEMA = "key string, n bigint"


def _write_batch(
    table: BatchTable, batch_id: int, *rows: tuple, schema: str = COUNT_SCHEMA
) -> None:
    table.write(create_df(table.spark, rows, schema), batch_id)


def test_upsert_keeps_latest_row_per_key_and_supports_time_travel(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, COUNT_SCHEMA, keys=["key"])
    assert collect_sorted_rows(table.read()) == []
    _write_batch(table, 0, ("a", 1), (None, 1))
    _write_batch(table, 1, (None, 2), ("b", 1))
    assert collect_sorted_rows(table.read()) == [(None, 2), ("a", 1), ("b", 1)]
    assert collect_sorted_rows(table.read(before=1)) == [(None, 1), ("a", 1)]
    assert collect_sorted_rows(
        UpsertTable(spark, tmp_path, keys=["key"]).read()
    ) == collect_sorted_rows(table.read())


def test_read_uses_latest_committed_batch_attempt(spark, tmp_path):
    table = BatchTable(spark, tmp_path, COUNT_SCHEMA)
    for attempt in range(3):
        _write_batch(table, 0, ("a", attempt))
    (tmp_path / "batch_id=0/since=0/attempt=2/_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_compaction_preserves_updates_and_deletes_and_allows_last_batch_retry(
    spark, tmp_path
):
    schema = f"{COUNT_SCHEMA}, is_deleted boolean"
    table = UpsertTable(spark, tmp_path, schema, keys=["key"])
    expected = {}
    for batch_id, change in enumerate(["+a", "+b", "-a", "+c", "-b", "+a", "+c"]):
        operation, key = change
        if batch_id % 2:
            _write_batch(table, batch_id, ("first attempt", 0, False), schema=schema)
            assert table.compact() == []
        _write_batch(table, batch_id, (key, batch_id, operation == "-"), schema=schema)
        expected[key] = batch_id
        if operation == "-":
            del expected[key]
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert table.folder.find("batch_id=[0-4]/*/*") == ["batch_id=4/since=0/attempt=1"]


def test_compacting_table_from_another_run_returns_superseded_paths(spark, tmp_path):
    table = BatchTable(spark, tmp_path, COUNT_SCHEMA, partition_by=["key"])
    for batch_id in range(3):
        _write_batch(table, batch_id, ("007", batch_id))
    expected = [("007", n) for n in range(3)]
    for attempt in (1, 2):
        superseded_paths = tables.open_changelog(spark, tmp_path).compact()
        relative_paths = [
            path.removeprefix(f"{table.folder.path}/") for path in superseded_paths
        ]
        assert relative_paths == ["batch_id=0", "batch_id=1/since=1/attempt=0"]
        assert collect_sorted_rows(table.history(), "batch_id") == [(1,), (1,), (2,)]
        assert collect_sorted_rows(table.read()) == expected
        # Remove the _SUCCESS marker to simulate an interrupted compaction.
        (tmp_path / f"batch_id=1/since=0/attempt={attempt}/_SUCCESS").unlink()
        assert collect_sorted_rows(table.read()) == expected


def test_amendment_survives_batch_retry_and_is_overridden_by_next_batch(
    spark, tmp_path
):
    table = UpsertTable(spark, tmp_path, COUNT_SCHEMA, keys=["key"])
    _write_batch(table, 0, ("a", 1), ("b", 1))
    table.amend(create_df(spark, [("a", 5), ("b", 5)], COUNT_SCHEMA))
    _write_batch(table, 0, ("a", 1), ("b", 1), ("c", 1))
    assert table.next_batch_id() == 1
    _write_batch(table, 1, ("b", 2))
    assert collect_sorted_rows(table.read()) == [("a", 5), ("b", 2), ("c", 1)]
    table.compact()
    assert collect_sorted_rows(table.read()) == [("a", 5), ("b", 2), ("c", 1)]


def test_cleanup_removes_only_snapshots_from_current_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_GRACE_BATCHES", 1)
    _write_batch(SnapshotTable(spark, tmp_path, COUNT_SCHEMA), 0, ("a", 0))
    second_run_table = SnapshotTable(spark, tmp_path, COUNT_SCHEMA)
    for batch_id in range(1, 5):
        _write_batch(second_run_table, batch_id, ("a", batch_id))
    assert collect_sorted_rows(second_run_table.read()) == [("a", 4)]
    assert second_run_table.folder.find("*") == [f"batch_id={n}" for n in (0, 2, 3, 4)]


def test_rebuild_overwrites_only_selected_date_partitions(spark, tmp_path):
    schema = "n bigint, day date"
    day1, day2, day3 = (date(2025, 3, day) for day in (6, 7, 8))
    table = DatePartitionedTable(spark, tmp_path, schema, day="day")
    table.rebuild(create_df(spark, [(1, day1), (2, day2), (3, day3)], schema))
    for _ in range(2):
        table.rebuild(create_df(spark, [(10, day1), (20, day2)], schema), [day2, day3])
        assert collect_sorted_rows(table.read()) == [(1, day1), (20, day2)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (1, day1),
        (20, day2),
    ]
    assert sorted(pq.read_table(tmp_path)["n"].to_pylist()) == [1, 20]


def test_scratch_folders_use_checkpoint_dir_and_are_removed_on_scope_exit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "other").mkdir()
    with scratch_scope():
        assert create_scratch_folder(session).path.startswith(f"file:{tmp_path}/")
    assert [entry.name for entry in tmp_path.iterdir()] == ["other"]
