"""Logging of a job's per-micro-batch progress metrics to a table."""

import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from threading import Condition

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tidemark.functions.times import MILLISECOND
from tidemark.streaming.job import Job
from tidemark.streaming.settings import STATE_METRICS_CONF
from tidemark.streaming.tables import BatchTable

PROGRESS_SCHEMA = """
    stream_name string, batch_no bigint, started_at timestamp, duration_ms bigint,
    input_rows bigint, input_rows_per_second double, processed_rows_per_second double,
    state_rows bigint, state_bytes bigint, late_state_rows bigint, offsets_behind bigint,
    trigger_ms bigint, is_behind boolean
"""

# How long a stopped job waits for Spark to deliver its final progress events.
_TIMEOUT_SECONDS = 60


class _ProgressCollector(StreamingQueryListener):
    """Buffers every micro-batch's progress event, regardless of how many Spark itself retains."""

    def __init__(self):
        self._changed = Condition()
        self._waiting: list[StreamingQueryProgress] = []
        self._ended: set[str] = set()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        with self._changed:
            self._waiting.append(event.progress)

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()

    def await_end(self, run_ids: set[str]) -> None:
        with self._changed:
            self._changed.wait_for(lambda: run_ids <= self._ended, _TIMEOUT_SECONDS)

    def take(self) -> list[StreamingQueryProgress]:
        with self._changed:
            drained, self._waiting = self._waiting, []
        return drained


class ProgressLog:
    """A job listener that appends query progress to the `progress` table in the job's output.

    `is_behind` is true for a micro-batch that took longer than the job's `trigger` interval.
    """

    def __init__(
        self, job: Job, trigger: timedelta | None = None, flush_seconds: float = 20
    ):
        self.table = BatchTable(job.spark, job.path("progress"), PROGRESS_SCHEMA)
        self._trigger_ms = trigger // MILLISECOND if trigger else None
        self._flush_seconds = flush_seconds
        self._flushed_at = time.monotonic()
        self._reports = _ProgressCollector()
        self._queries: Mapping[str, StreamingQuery] = {}
        job.settings = {**job.settings, **STATE_METRICS_CONF}
        job.watchers.append(self)

    @contextmanager
    def watching(self, queries: Mapping[str, StreamingQuery]) -> Iterator[None]:
        self._queries = queries
        self.table.spark.streams.addListener(self._reports)
        try:
            yield
        finally:
            self._reports.await_end({query.runId for query in queries.values()})
            self.table.spark.streams.removeListener(self._reports)
            self._flush()

    def poll(self) -> None:
        if time.monotonic() - self._flushed_at >= self._flush_seconds:
            self._flush()

    def _flush(self) -> None:
        self._flushed_at = time.monotonic()
        names_by_run_id = {query.runId: name for name, query in self._queries.items()}
        records = [
            _build_progress_record(
                names_by_run_id[str(progress.runId)], progress, self._trigger_ms
            )
            for progress in self._reports.take()
            if str(progress.runId) in names_by_run_id
            and "addBatch" in progress.durationMs
        ]
        if records:
            arrow_table = pa.Table.from_pylist(
                records, to_arrow_schema(self.table.schema)
            )
            progress_df = self.table.spark.createDataFrame(
                arrow_table, self.table.schema
            )
            self.table.write(progress_df.coalesce(1), self.table.next_batch_id())


def _build_progress_record(
    name: str, progress: StreamingQueryProgress, trigger_ms: int | None
) -> dict:
    """Build a progress row. `offsets_behind` is the maximum partition lag, reported only by Kafka."""
    lags = [
        (source.metrics or {}).get("maxOffsetsBehindLatest")
        for source in progress.sources
    ]
    state_operators = progress.stateOperators
    return {
        "stream_name": name,
        "batch_no": progress.batchId,
        "started_at": datetime.fromisoformat(progress.timestamp),
        "duration_ms": progress.batchDuration,
        "input_rows": progress.numInputRows,
        "input_rows_per_second": progress.inputRowsPerSecond,
        "processed_rows_per_second": progress.processedRowsPerSecond,
        "state_rows": sum(operator.numRowsTotal for operator in state_operators),
        "state_bytes": sum(operator.memoryUsedBytes for operator in state_operators),
        "late_state_rows": sum(
            operator.numRowsDroppedByWatermark for operator in state_operators
        ),
        "offsets_behind": max(
            (int(lag) for lag in lags if lag is not None), default=None
        ),
        "trigger_ms": trigger_ms,
        "is_behind": trigger_ms is not None and progress.batchDuration > trigger_ms,
    }
