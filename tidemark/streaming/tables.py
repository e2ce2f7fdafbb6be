"""Parquet tables that stay consistent when a micro-batch partially fails or is replayed.

Spark's file sink is append-only (`AppendTable`). The other streaming tables are changelogs written
from `foreachBatch`: each write goes to a new folder, `batch_id=N/since=M/attempt=K`, and is
committed once Spark writes its `_SUCCESS` marker. It covers batches M to N, and the latest attempt
of a batch takes precedence. Files are immutable, so write cost depends only on the rows written.
"""

import re
import uuid
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from tidemark.folders import Folder, ManagedFolder
from tidemark.session import temporary_settings

DELETED_COLUMN = "is_deleted"

# Retain a superseded snapshot for this many batches so that in-flight reads can finish.
_GRACE_BATCHES = 16

# A changelog records its key columns as an empty folder's name, so it is never merged without them.
_KEYS, _NO_KEYS = "_keys", "-"

_WRITE_PARTITION_COLUMNS = ("batch_id", "since", "attempt")
_NO_PARTITION_TYPE_INFERENCE_CONF = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, unlike one built from an empty list."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).where(lit(False)).select(*null_columns)


class _Write(NamedTuple):
    batch_id: int
    since: int
    attempt: int

    @property
    def name(self) -> str:
        return f"batch_id={self.batch_id}/since={self.since}/attempt={self.attempt}"

    @property
    def is_amendment(self) -> bool:
        """Whether this write follows a batch without covering any, so retries never replace it."""
        return self.since > self.batch_id


class Table:
    """A folder of Parquet files. Readers may omit `schema` once the table has been written."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _no_rows(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return empty_dataframe(self.spark, self.schema)

    def _own_columns(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names) if self.schema else rows

    def _plain_rows(self) -> DataFrame:
        return self._own_columns(
            self.spark.read.load(self.folder.path, "parquet", self.schema)
        )


class AppendTable(Table):
    """The output of Spark's exactly-once file sink."""

    def read(self) -> DataFrame:
        return (
            self._plain_rows()
            if self.folder.find("_spark_metadata/[0-9]*")
            else self._no_rows()
        )


class DatePartitionedTable(Table):
    """A date-partitioned Parquet table for batch jobs that overwrite selected partitions.

    Overwritten partitions are backed up under `_replaced`, which readers skip, so a bad rebuild can
    be rolled back. An interrupted rebuild must be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        day: str,
    ):
        super().__init__(spark, path, schema)
        self.day = day

    def rebuild(self, rows: DataFrame, days: Sequence[date] | None = None) -> None:
        """Overwrite the given days, even those with no new rows, or all days if `days` is None."""
        if days is not None:
            rows = rows.where(col(self.day).isin(list(days)))
        build_id = uuid.uuid4().hex
        staging_dir = ManagedFolder(self.spark, f"{self.folder.path}/_draft-{build_id}")
        data_dir = staging_dir / "rows"
        backup_dir = self.folder / f"_replaced/{build_id}"
        rows.write.partitionBy(self.day).parquet(data_dir.path)
        for day in ["*"] if days is None else set(days):
            for partition in self.folder.find(f"{self.day}={day}"):
                (self.folder / partition).move_to(backup_dir.create() / partition)
            for partition in data_dir.find(f"{self.day}={day}"):
                (data_dir / partition).move_to(self.folder / partition)
        staging_dir.remove()

    def read(self) -> DataFrame:
        return (
            self._plain_rows() if self.folder.find(f"{self.day}=*") else self._no_rows()
        )


class BatchTable(Table):
    """A table holding the rows of all its batches. `compact` merges older ones into one folder."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.partition_by = list(partition_by)
        self._own_folders: dict[str, ManagedFolder] = {}

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, superseding any earlier attempt. Columns not in the schema are ignored."""
        (self.folder / f"{_KEYS}/{self._keys_note()}").create()
        self._store(rows, batch_id, since=batch_id)

    def amend(self, rows: DataFrame) -> None:
        """Write rows from outside the stream. They are kept even if its last batch is replayed."""
        next_batch_id = self.next_batch_id()
        if next_batch_id == 0:
            raise FileNotFoundError(f"there is no batch to amend in {self.folder.path}")
        self._store(rows, next_batch_id - 1, since=next_batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current table, or its state before a batch that has not been compacted."""
        return self._load(self._in_force(before)).drop(*_WRITE_PARTITION_COLUMNS)

    def history(self) -> DataFrame:
        """Return each batch's rows with its `batch_id`; a compacted range uses its last ID."""
        return self._load(self._in_force()).drop("since", "attempt")

    def has_batch(self, batch_id: int) -> bool:
        return bool(self.folder.find(f"batch_id={batch_id}/since=*/attempt=*/_SUCCESS"))

    def next_batch_id(self) -> int:
        return max((write.batch_id + 1 for write in self._finished()), default=0)

    def compact(self, before: int | None = None, is_settled: bool = False) -> list[str]:
        """Compact the batches `before` an ID into one folder of well-sized files, in one Spark job.

        The latest batch is skipped because the stream may still replay it, unless the caller rules
        that out with `is_settled`. The stream may keep running, and an interrupted compaction has
        no effect. Superseded folders written by this instance are deleted; the paths of the other
        superseded folders are returned and are safe to delete.
        """
        upper_bound = self.next_batch_id() - (not is_settled)
        writes = self._in_force(
            upper_bound if before is None else min(before, upper_bound)
        )
        if len(writes) > 1:
            # Disable type inference so that partition folder names are written back unchanged.
            with temporary_settings(self.spark, _NO_PARTITION_TYPE_INFERENCE_CONF):
                stored_df = self._load(writes)
            if self.schema is None:
                self.partition_by = stored_df.columns[
                    stored_df.columns.index("attempt") + 1 :
                ]
            compacted_df = self._combine(
                stored_df.withColumns(
                    {name: col(name).cast("int") for name in _WRITE_PARTITION_COLUMNS}
                )
            )
            compacted_df = compacted_df.drop(*_WRITE_PARTITION_COLUMNS).hint(
                "rebalance", *self.partition_by
            )
            self._store(compacted_df, writes[0].batch_id, since=0)
        return self._release(before=None)

    def _keys_note(self) -> str:
        return _NO_KEYS

    def _combine(self, rows: DataFrame) -> DataFrame:
        """Merge the rows of all writes so far into the resulting table state."""
        return rows

    def _finished(self) -> list[_Write]:
        """Return each batch's latest committed attempt and its amendments, oldest first."""
        markers = self.folder.find("batch_id=*/since=*/attempt=*/_SUCCESS")
        writes = [
            _Write(*map(int, re.findall(r"=(\d+)", marker))) for marker in markers
        ]
        writes.sort(
            key=lambda write: (write.batch_id, write.is_amendment, write.attempt)
        )
        return list({w if w.is_amendment else w.batch_id: w for w in writes}.values())

    def _in_force(self, before: int | None = None) -> list[_Write]:
        """Return the writes that have not been superseded by a later one, newest first."""
        active_writes = []
        for write in reversed(self._finished()):
            if before is None or write.batch_id < before:
                active_writes.append(write)
                before = write.since
        return active_writes

    def _load(self, writes: list[_Write]) -> DataFrame:
        if not writes:
            return self._no_rows().withColumns(
                dict.fromkeys(_WRITE_PARTITION_COLUMNS, lit(0))
            )
        paths = [f"{self.folder.path}/{write.name}" for write in writes]
        reader = self.spark.read.option("basePath", self.folder.path)
        if self.schema is None:
            return reader.parquet(*paths)
        schema = StructType([*self.schema])
        for name in _WRITE_PARTITION_COLUMNS:
            schema.add(name, "integer")
        return reader.schema(schema).parquet(*paths).select(*schema.names)

    def _store(self, rows: DataFrame, batch_id: int, since: int) -> None:
        batch_dir = self.folder / f"batch_id={batch_id}"
        attempts = [
            int(name.rpartition("=")[2]) for name in batch_dir.find("since=*/attempt=*")
        ]
        target_dir = (
            self.folder / _Write(batch_id, since, max(attempts, default=-1) + 1).name
        )
        for folder in (batch_dir, target_dir):
            if not folder.exists():
                self._own_folders[folder.path] = ManagedFolder(self.spark, folder.path)
        (
            self._own_columns(rows)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(target_dir.path, "append", self.partition_by)
        )

    def _release(self, before: int | None) -> list[str]:
        """Delete this instance's folders superseded as of `before`; return other stale paths."""
        active_writes = self._in_force(before)
        if not active_writes:
            return []
        min_batch_id = active_writes[-1].batch_id
        active_names = {write.name for write in active_writes}
        stale_batches = [
            name
            for name in self.folder.find("batch_id=*")
            if int(name.split("=")[1]) < min_batch_id
        ]
        markers = self.folder.find(
            f"batch_id={min_batch_id}/since=*/attempt=*/_SUCCESS"
        )
        stale_attempts = sorted(
            {marker.removesuffix("/_SUCCESS") for marker in markers} - active_names
        )
        stale_paths = [
            f"{self.folder.path}/{name}" for name in (*stale_batches, *stale_attempts)
        ]
        unmanaged_paths = [
            path for path in stale_paths if path not in self._own_folders
        ]
        stale_prefixes = tuple(f"{path}/" for path in stale_paths)
        for managed_path in [
            path for path in self._own_folders if f"{path}/".startswith(stale_prefixes)
        ]:
            self._own_folders.pop(managed_path).remove()
        return unmanaged_paths


class SnapshotTable(BatchTable):
    """A table that each batch fully overwrites, for streams in complete output mode.

    Each run deletes the superseded snapshots that it wrote itself, unless `keep_history` is
    set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        keep_history: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.keep_history = keep_history

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self._store(rows, batch_id, since=0)
        if (
            not self.keep_history
            and batch_id > _GRACE_BATCHES
            and batch_id % _GRACE_BATCHES == 0
        ):
            self._release(before=batch_id - _GRACE_BATCHES)

    def history(self) -> DataFrame:
        return self._load(self._finished()).drop("since", "attempt")


class UpsertTable(BatchTable):
    """A table holding the latest row for each key, for streams in update output mode.

    Each write must have at most one row per key. If there is a boolean `is_deleted` column, rows
    where it is true are tombstones that delete their key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by=partition_by)
        self.keys = list(keys)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to the key columns held in `matching`.

        `where` is pushed down to the scan, so if it matches a row it must also match all later
        versions of that row.
        """
        writes = self._in_force(before)
        df = self._load(writes)
        if where is not None:
            df = df.where(where)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(*df.columns)
        df = self._combine(df) if len(writes) > 1 else _drop_deleted_rows(df)
        return df.drop(*_WRITE_PARTITION_COLUMNS, DELETED_COLUMN)

    def _keys_note(self) -> str:
        return ",".join(self.keys)

    def _combine(self, rows: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(
            *map(desc, _WRITE_PARTITION_COLUMNS)
        )
        ranked_df = rows.withColumn("_age", F.row_number().over(newest_first))
        return _drop_deleted_rows(ranked_df.where(col("_age") == 1).drop("_age"))


def open_changelog(spark: SparkSession, path: str) -> BatchTable:
    """Open an existing `BatchTable` or `UpsertTable`, using the keys recorded by its writer."""
    key_markers = (Folder(spark, path) / _KEYS).find("*")
    if len(key_markers) != 1:
        raise FileNotFoundError(f"{path} is not a changelog that a job has written")
    if key_markers == [_NO_KEYS]:
        return BatchTable(spark, path)
    return UpsertTable(spark, path, keys=key_markers[0].split(","))


def changes(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows to upsert: all of `new_df`, plus tombstones for keys only in `old_df`."""
    union_df = new_df.withColumn(DELETED_COLUMN, lit(False)).unionByName(
        old_df.withColumn(DELETED_COLUMN, lit(True))
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(DELETED_COLUMN))
    return (
        union_df.withColumn("_place", row_number)
        .where(col("_place") == 1)
        .drop("_place")
    )


def _drop_deleted_rows(rows: DataFrame) -> DataFrame:
    return rows.where(~col(DELETED_COLUMN)) if DELETED_COLUMN in rows.columns else rows
