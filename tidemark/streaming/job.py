"""Jobs: groups of streaming queries that start and stop together and resume from checkpoints."""

from __future__ import annotations

import hashlib
import math
import time
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import cached_property
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidemark.folders import Folder
from tidemark.session import temporary_settings
from tidemark.sources.live import file_stream_reader
from tidemark.streaming.console import print_batch
from tidemark.streaming.settings import STREAM_DEFAULTS, MOUNTED_CHECKPOINT_CONF
from tidemark.streaming.tables import (
    AppendTable,
    BatchTable,
    SnapshotTable,
    Table,
    UpsertTable,
    empty_dataframe,
)
from tidemark.workspace import scratch_scope

AS_FAST_AS_POSSIBLE = "0 seconds"
_POLL_SECONDS = 0.2

BatchHandler = Callable[[DataFrame, int], None]


class JobListener(Protocol):
    """Monitors a job's streaming queries while they run."""

    def watching(self, queries: Mapping[str, StreamingQuery]) -> AbstractContextManager:
        """Return a context entered before `queries` is populated and exited after they all stop."""

    def poll(self) -> None:
        """Called periodically while the queries run."""


class MissingCheckpointError(RuntimeError):
    """Output exists without its checkpoint, so batch IDs would reset and skip or overwrite rows."""


class _Stream(NamedTuple):
    writer: DataStreamWriter
    tables: Sequence[Table]
    settings: Mapping[str, str]
    stage: int


def read_state(checkpoint: Folder, **options: str) -> DataFrame | None:
    """Read the `key` and `value` rows of a checkpoint's state store, or None if it has no commit."""
    if not checkpoint.find("commits/[0-9]*"):
        return None
    return checkpoint.spark.read.load(checkpoint.path, "statestore", **options)


@dataclass
class Job:
    """Collects the streams that a plan declares, then runs them.

    A stream called `name` writes to `output/name` and stores its offsets and state in
    `checkpoint/name`. If `broker` is set, published messages go to Kafka. The streams listed in
    `console`, or all streams if it is True, print their schema and rows instead of storing or
    publishing them, and use a separate checkpoint.
    """

    spark: SparkSession
    output: str
    checkpoint: str
    broker: str | None = None
    console: bool | Collection[str] = False
    settings: Mapping[str, str] = field(default_factory=dict)
    watchers: list[JobListener] = field(default_factory=list)
    _streams: dict[str, _Stream] = field(default_factory=dict, init=False, repr=False)
    _stage: int = field(default=0, init=False, repr=False)

    def path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def checkpoint_of(self, name: str) -> Folder:
        subpath = f"console/{name}" if self._prints(name) else name
        return Folder(self.spark, f"{self.checkpoint}/{subpath}")

    def state_of(self, name: str, schema_if_empty: str) -> DataFrame:
        """Return the `key` and `value` rows of a stream's checkpointed aggregation state."""
        state_df = read_state(self.checkpoint_of(name))
        return (
            empty_dataframe(self.spark, StructType.fromDDL(schema_if_empty))
            if state_df is None
            else state_df
        )

    def again(self) -> Job:
        """Return a copy of this job with the same paths but no streams or listeners."""
        return replace(self, watchers=[])

    @cached_property
    def run_no(self) -> int:
        """The 1-based number of this run among all runs on the same checkpoint."""
        runs_folder = self.checkpoint_of("_runs")
        run_no = len(runs_folder.find("*")) + 1
        (runs_folder / str(run_no)).create()
        return run_no

    def pin(self, name: str, value: object) -> None:
        """Record a parameter that the checkpointed state depends on, and raise if it has changed."""
        digest = hashlib.sha256(repr(value).encode()).hexdigest()
        digest_folder = self.checkpoint_of("_pinned") / name
        if digest_folder.find("*") not in ([], [digest]):
            raise ValueError(
                f"{name} differs from the one with which {self.checkpoint} was begun"
            )
        (digest_folder / digest).create()

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> AppendTable:
        """Append a stream without a watermark to a table, with exactly-once semantics."""
        table = AppendTable(self.spark, self.path(name), df.schema)
        writer = df.writeStream.format("parquet").option("path", table.folder.path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._declare(name, df, "append", writer, [table])
        return table

    def append_watermarked(
        self, name: str, df: DataFrame, settings: Mapping[str, str] | None = None
    ) -> BatchTable:
        """Append a watermarked stream to a table, with exactly-once semantics.

        Spark's file sink skips a retried micro-batch that it has already written, so that batch's
        event times never advance the watermark. This sink re-executes the batch, so the stream
        drops the same late records as it would have without the failure.
        """
        table = BatchTable(self.spark, self.path(name), df.schema)
        self.each_batch(name, df, table.write, [table], settings=settings)
        return table

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        settings: Mapping[str, str] | None = None,
    ) -> UpsertTable:
        """Upsert the aggregate rows that each micro-batch updates."""
        table = UpsertTable(self.spark, self.path(name), df.schema, keys=keys)
        self.each_batch(
            name, df, table.write, [table], mode="update", settings=settings
        )
        return table

    def snapshot(
        self, name: str, df: DataFrame, keep_history: bool = False
    ) -> SnapshotTable:
        """Write a full snapshot of an aggregate after each micro-batch."""
        table = SnapshotTable(
            self.spark, self.path(name), df.schema, keep_history=keep_history
        )
        self.each_batch(name, df, table.write, [table], mode="complete")
        return table

    def publish(self, name: str, messages_df: DataFrame) -> AppendTable | None:
        """Send each row's `key` and `value` to its `topic`.

        Delivery to Kafka is at-least-once. Without a broker, messages are written exactly once to
        a table partitioned by topic, and that table is returned.
        """
        if self.broker is None:
            return self.append(name, messages_df, partition_by=["topic"])
        records_df = messages_df.select("topic", "key", col("value").cast("binary"))
        writer = records_df.writeStream.format("kafka").option(
            "kafka.bootstrap.servers", self.broker
        )
        self._declare(name, messages_df, "append", writer, [])
        return None

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: BatchHandler,
        tables: Sequence[Table],
        mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Pass each micro-batch and its ID to `handler`, which writes to `tables`.

        A batch is retried after a failure, so the handler must read its own tables as they were
        before that batch ID.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        self._declare(
            name, df, mode, df.writeStream.foreachBatch(process_batch), tables, settings
        )

    def stream_of(self, table: AppendTable) -> DataFrame:
        """Read an upstream table as a stream. Streams declared afterwards form a later stage."""
        self._stage += 1
        return (
            file_stream_reader(self.spark)
            .schema(table.schema)
            .parquet(table.folder.create().path)
        )

    def run(
        self, interval: str = AS_FAST_AS_POSSIBLE, stop_after: timedelta | None = None
    ) -> None:
        """Run until a stream terminates or `stop_after` elapses; stop all and raise any error."""
        deadline = (
            math.inf
            if stop_after is None
            else time.monotonic() + stop_after.total_seconds()
        )
        with self.started(processingTime=interval) as queries:
            self._supervise(
                queries,
                until=lambda terminated: any(terminated) or time.monotonic() > deadline,
            )

    def catch_up(self) -> None:
        """Process all currently available data, then stop. A failure stops every stream."""
        for stage in range(self._stage + 1):
            with self.started(stage, availableNow=True) as queries:
                self._supervise(queries, until=all)

    @contextmanager
    def started(
        self, stage: int | None = None, **trigger
    ) -> Iterator[dict[str, StreamingQuery]]:
        """Run all streams, or one stage's, inside the block; see `DataStreamWriter.trigger`."""
        if not isinstance(self.console, bool) and not set(self.console) <= set(
            self._streams
        ):
            raise ValueError(
                f"the job can print only its streams: {', '.join(self._streams)}"
            )
        names = [
            name
            for name, stream in self._streams.items()
            if stage in (None, stream.stage)
        ]
        for name in names:
            self._refuse_output_without_checkpoint(name)
        queries: dict[str, StreamingQuery] = {}
        with ExitStack() as stack:
            for listener in self.watchers:
                stack.enter_context(listener.watching(queries))
            for name in names:
                queries[name] = self._start(name, trigger)
                stack.callback(queries[name].stop)
            yield queries

    def _prints(self, name: str) -> bool:
        return self.console if isinstance(self.console, bool) else name in self.console

    def _declare(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        writer: DataStreamWriter,
        tables: Sequence[Table],
        settings: Mapping[str, str] | None = None,
    ) -> None:
        if name in self._streams:
            raise ValueError(f"the job already has a stream called {name}")
        if self._prints(name):
            print(f"{name}: {df.schema.treeString()}", flush=True)
            writer = df.writeStream.foreachBatch(print_batch)
            tables = []
        self._streams[name] = _Stream(
            writer.outputMode(mode), tables, settings or {}, self._stage
        )

    def _refuse_output_without_checkpoint(self, name: str) -> None:
        checkpoint = self.checkpoint_of(name)
        if (checkpoint / "metadata").exists():
            return
        for table in self._streams[name].tables:
            if table.folder.find("*"):
                raise MissingCheckpointError(
                    f"{table.folder.path} already holds output but {checkpoint.path} is new; "
                    "use the checkpoint that wrote it, or an empty output"
                )

    def _start(self, name: str, trigger: Mapping[str, object]) -> StreamingQuery:
        stream = self._streams[name]
        checkpoint = self.checkpoint_of(name)
        filesystem_conf = MOUNTED_CHECKPOINT_CONF if checkpoint.scheme == "file" else {}
        settings = {
            **STREAM_DEFAULTS,
            **filesystem_conf,
            **self.settings,
            **stream.settings,
        }
        with temporary_settings(self.spark, settings):
            return stream.writer.trigger(**trigger).start(
                checkpointLocation=checkpoint.path
            )

    def _supervise(
        self, queries: Mapping[str, StreamingQuery], until: Callable[[list[bool]], bool]
    ) -> None:
        while not until(
            [query.awaitTermination(_POLL_SECONDS) for query in queries.values()]
        ):
            for listener in self.watchers:
                listener.poll()
