"""Replay of recordings through a streaming plan, to reprocess history or test a change against it.

A plan is a function that takes a `Job` and one stream per recording. The same function runs on live
sources; a replay only feeds it the recorded rows, unmodified, and writes to a scratch folder.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, get, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from tidemark.folders import Folder
from tidemark.functions.times import utc_date
from tidemark.sources.live import file_stream_reader
from tidemark.sources.recordings import (
    RECORDINGS,
    read_recording,
    recorded_bytes,
    stream_recording,
)
from tidemark.streaming.job import AS_FAST_AS_POSSIBLE, Job
from tidemark.streaming.patterns import skip_backlog
from tidemark.streaming.settings import LARGE_INPUT_CONF
from tidemark.workspace import create_scratch_folder

Result = TypeVar("Result")

# Once decoded and sorted, a task's rows take up about 30 times their compressed size.
_BYTES_PER_STATE_PARTITION = 16 << 20

_SLICE_BYTES_PER_CORE = 32 << 20
_POLL_SECONDS = 0.02

# A row group is the smallest unit a task can read, so each replay batch needs several per core.
_ROW_GROUPS_PER_CORE = 16
_LEAST_ROW_GROUP_BYTES = 1 << 20
_GREATEST_ROW_GROUP_BYTES = 32 << 20


def create_scratch_job(spark: SparkSession, data_dir: str, *recordings: str) -> Job:
    """Create a job in a scratch folder, with the state partition count sized to the input.

    Spark cannot resize state partitions adaptively. A larger input gets more tasks rather than
    larger ones, in full waves that keep every core busy.
    """
    input_bytes = recorded_bytes(spark, data_dir, *recordings)
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = max(
        1, math.ceil(input_bytes / (num_cores * _BYTES_PER_STATE_PARTITION))
    )
    settings = {"spark.sql.shuffle.partitions": str(num_waves * num_cores)}
    if num_waves > 1:
        settings |= LARGE_INPUT_CONF
    scratch_path = create_scratch_folder(spark).path
    return Job(
        spark, f"{scratch_path}/output", f"{scratch_path}/checkpoint", settings=settings
    )


def sliced_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a recording's files in micro-batches small enough to fit in cluster memory."""
    max_bytes = spark.sparkContext.defaultParallelism * _SLICE_BYTES_PER_CORE
    return stream_recording(spark, data_dir, name, maxBytesPerTrigger=max_bytes)


def replay(
    spark: SparkSession,
    data_dir: str,
    plan: Callable[..., Result],
    *recordings: str,
    sliced: bool = False,
) -> Result:
    """Run a plan directly on the recorded files. Its result must not depend on batch boundaries.

    By default a single micro-batch is used, so each result and state row is written once. Plans
    that cache their micro-batch in memory must set `sliced` to limit the batch size.
    """
    job = create_scratch_job(spark, data_dir, *recordings)
    open_stream = sliced_stream if sliced else stream_recording
    result = plan(job, *[open_stream(spark, data_dir, name) for name in recordings])
    job.catch_up()
    return result


def replay_by_day(
    spark: SparkSession, data_dir: str, plan: Callable[..., Result], *recordings: str
) -> Result:
    """Run a plan with one micro-batch per UTC day of arrival, oldest first."""
    with ReplayBatches.by_day(spark, data_dir, *recordings) as daily_batches:
        return daily_batches.play(plan)


class ReplayBatches:
    """Recordings split by arrival time into numbered batches, which are fed to a job one at a time.

    A single shuffle-free pass stages the rows in one partition folder per batch. Delivering a batch
    atomically publishes its files to the inbox folder that the streams read. Recordings replayed
    together share the inbox, so a batch reaches all their streams in the same micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        recordings: Sequence[str],
        delivery_no: Callable[[Column], Column],
    ):
        self._job = create_scratch_job(spark, data_dir, *recordings)
        self._copies = create_scratch_folder(spark)
        self._waiting = self._copies / "waiting"
        self._inbox = (self._copies / "inbox").create()
        self._n_delivered = 0

        tagged_dfs = [
            read_recording(spark, data_dir, name)
            .withColumn("recording", lit(name))
            .withColumn("delivery", delivery_no(col(RECORDINGS[name].arrival_column)))
            for name in recordings
        ]
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )
        row_group_bytes = _row_group_bytes(
            spark, recorded_bytes(spark, data_dir, *recordings)
        )
        writer = combined_df.write.option(
            "parquet.block.size", row_group_bytes
        ).partitionBy("delivery")
        writer.parquet(self._waiting.path)
        self.numbers = sorted(
            int(name.split("=")[1]) for name in self._waiting.find("delivery=*")
        )

        self._schema = combined_df.drop("delivery").schema
        inbox_df = self._stream_of(self._inbox)
        self.streams = [
            inbox_df.where(col("recording") == name).select(tagged_df.columns[:-2])
            for name, tagged_df in zip(recordings, tagged_dfs)
        ]

    @classmethod
    def by_day(
        cls, spark: SparkSession, data_dir: str, *recordings: str
    ) -> ReplayBatches:
        """Create one batch per UTC day, numbered in days since the epoch."""
        return cls(
            spark,
            data_dir,
            recordings,
            lambda arrival_time: unix_date(utc_date(arrival_time)),
        )

    @classmethod
    def cut_at(
        cls,
        spark: SparkSession,
        data_dir: str,
        cuts: Sequence[datetime],
        *recordings: str,
    ) -> ReplayBatches:
        """Split by arrival time: batch 0 precedes the first cutoff, batch 1 the second, etc."""
        return cls(
            spark,
            data_dir,
            recordings,
            lambda arrival_time: sum(
                (arrival_time >= lit(cutoff)).cast("int") for cutoff in cuts
            ),
        )

    def __enter__(self) -> ReplayBatches:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._copies.remove()

    def deliver(self, batch_no: int) -> None:
        """Publish a staged batch to the inbox. Do nothing if the batch has no rows."""
        if batch_no not in self.numbers:
            return
        self._n_delivered += 1
        batch_folder = self._waiting / f"delivery={batch_no}"
        if self._inbox.renames_atomically:
            batch_folder.move_to(self._inbox / str(batch_no))
            return
        # Object stores move file by file. A file sink's metadata log makes the copy atomic to readers.
        copy_job = Job(
            self._job.spark, self._copies.path, f"{self._copies.path}/courier"
        )
        copy_job.append("inbox", self._stream_of(batch_folder))
        copy_job.catch_up()

    def job(self) -> Job:
        """Return a new job with the same output and checkpoint as the previous ones."""
        return self._job.again()

    def skip(self, batch_no: int, plan: Callable[..., object]) -> None:
        """Deliver a batch as backlog before the plan first starts, so that it is never read."""
        self.deliver(batch_no)
        skip_backlog(self.job(), plan, *self.streams)

    def run(self, batch_no: int, plan: Callable[..., Result]) -> Result:
        """Deliver a batch, then run the plan from its checkpoint until it has caught up."""
        self.deliver(batch_no)
        job = self.job()
        result = plan(job, *self.streams)
        job.catch_up()
        return result

    def play(
        self, plan: Callable[..., Result], batch_nos: Sequence[int] | None = None
    ) -> Result:
        """Run the plan on all batches, or the given ones, in order and each as one micro-batch."""
        job = self.job()
        result = plan(job, *self.streams)
        with job.started(processingTime=AS_FAST_AS_POSSIBLE) as queries:
            for batch_no in self.numbers if batch_nos is None else batch_nos:
                self.deliver(batch_no)
                for name, query in queries.items():
                    _await_batch_logged(
                        query, job.checkpoint_of(name), self._n_delivered - 1
                    )
            # Wait twice: the first call may return on a file listing that predates the last batch.
            for query in 2 * list(queries.values()):
                query.processAllAvailable()
        return result

    def day_of_batch(self, batch_id: Column) -> Column:
        """Map a batch ID to its date in a daily replay. The IDs must not count no-data batches."""
        epoch_days = lit(self.numbers).cast("array<int>")
        return date_from_unix_date(get(epoch_days, batch_id))

    def _stream_of(self, folder: Folder) -> DataFrame:
        reader = file_stream_reader(folder.spark).schema(self._schema)
        return reader.parquet(folder.path, recursiveFileLookup=True)


def _await_batch_logged(
    query: StreamingQuery, checkpoint: Folder, log_offset: int
) -> None:
    """Wait until a query has recorded its next micro-batch's files in the file source log.

    The following batch can then be delivered while that one runs, so the query is never idle.
    """
    while not checkpoint.find(f"sources/0/{{{log_offset},{log_offset}.compact}}"):
        if not query.isActive:
            raise query.exception() or RuntimeError(
                "a stream was stopped during its replay"
            )
        time.sleep(_POLL_SECONDS)


def _row_group_bytes(spark: SparkSession, total_bytes: int) -> int:
    target_bytes = total_bytes // (
        spark.sparkContext.defaultParallelism * _ROW_GROUPS_PER_CORE
    )
    return min(max(target_bytes, _LEAST_ROW_GROUP_BYTES), _GREATEST_ROW_GROUP_BYTES)
