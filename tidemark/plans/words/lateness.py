"""Late-record auditing for the watermarked word count, and a comparison of watermark delays.

Spark reports only how many partial aggregates it dropped. To audit individual records, these
streams union each micro-batch's input lines with its updated counts, and track the watermark in a
table. The count and its audit run in a single stream, so they always see the same batches.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from tidemark.functions.times import (
    MINUTE,
    SECOND,
    period_end,
    period_start,
    shift,
    utc_date,
)
from tidemark.operators.ordering import running
from tidemark.operators.watermarks import restore_event_time
from tidemark.operators.windows import is_late, window_counts
from tidemark.plans.words.counts import COUNT_KEYS, DELAY, WINDOW
from tidemark.sources.decoding import accepted
from tidemark.sources.records import decode_words, read_word_records
from tidemark.streaming.job import Job
from tidemark.streaming.replay import replay_by_day
from tidemark.streaming.tables import BatchTable, SnapshotTable, UpsertTable
from tidemark.workspace import cached

CANDIDATE_DELAY_MINUTES = (0, 5, 10, 15, 60, 120, 1440)

_COUNT_SCHEMA = "window_start timestamp, window_end timestamp, word string, n bigint"
_LATE_RECORD_SCHEMA = (
    "msg_id bigint, word string, event_time timestamp, watermark_time timestamp"
)
_METRICS_SCHEMA = """
    batch_day date, n_messages bigint, n_rejected bigint, n_late bigint,
    watermark_after timestamp, n_open bigint
"""


def _counts_and_lines(messages: DataFrame) -> DataFrame:
    """Union the windowed counts with the decoded input lines.

    Count rows have `n` and `latest`. Line rows have `msg_id`, plus `event_time` if they are valid.
    """
    lines = decode_words(messages)
    max_event_time = restore_event_time(F.max("event_time"))
    counts = window_counts(
        accepted(lines),
        ["word"],
        "event_time",
        WINDOW,
        delay=DELAY,
        latest=max_event_time,
    )
    valid_event_time = when(col("reason").isNull(), col("event_time")).alias(
        "event_time"
    )
    return counts.unionByName(
        lines.select("msg_id", "arrived_at", "word", valid_event_time),
        allowMissingColumns=True,
    )


def _max_timestamp_literal(df: DataFrame, timestamp: Column) -> Column:
    """Return the maximum `timestamp` as a literal, which scans can use to skip files."""
    micros_df = df.select(unix_micros(timestamp).alias("position"))
    max_row = micros_df.orderBy(desc("position")).first()
    return timestamp_micros(lit(max_row.position if max_row else None).cast("bigint"))


def _get_current_watermark(table: BatchTable, batch_id: int) -> Column:
    return _max_timestamp_literal(table.read(before=batch_id), col("watermark_after"))


def _advance_watermark(watermark: Column, max_event_time: Column) -> Column:
    return greatest(watermark, shift(max_event_time, -DELAY))


def keep_late_records(job: Job, messages: DataFrame) -> BatchTable:
    """Maintain the watermarked `counts`, and append the dropped records to `late_records`."""
    counts = UpsertTable(job.spark, job.path("counts"), _COUNT_SCHEMA, keys=COUNT_KEYS)
    late_records = BatchTable(job.spark, job.path("late_records"), _LATE_RECORD_SCHEMA)
    watermarks = SnapshotTable(
        job.spark, job.path("watermark"), "watermark_after timestamp"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        watermark = _get_current_watermark(watermarks, batch_id)
        is_count = col("n").isNotNull()
        with cached(
            batch.where(is_count | is_late("event_time", WINDOW, watermark))
        ) as df:
            counts.write(df.where(is_count), batch_id)
            late_df = df.where(~is_count).withColumn("watermark_time", watermark)
            late_records.write(late_df, batch_id)
            new_watermark = _advance_watermark(watermark, F.max("latest")).alias(
                "watermark_after"
            )
            watermarks.write(df.agg(new_watermark), batch_id)

    tables = [counts, late_records, watermarks]
    job.each_batch(
        "counts", _counts_and_lines(messages), process_batch, tables, mode="update"
    )
    return late_records


def _counts_and_line_totals(batch: DataFrame, watermark: Column) -> DataFrame:
    """Pass count rows through, and aggregate all line rows into a single row with a null `n`."""
    word = when(col("n").isNotNull(), col("word")).alias("word")
    return batch.groupBy("window_start", "window_end", word, "n", "latest").agg(
        utc_date(F.max("arrived_at")).alias("batch_day"),
        count("msg_id").alias("n_messages"),
        (count("msg_id") - count("event_time")).alias("n_rejected"),
        count_if(is_late("event_time", WINDOW, watermark)).alias("n_late"),
    )


def keep_watermark_metrics(job: Job, messages: DataFrame) -> BatchTable:
    """Maintain the watermarked `counts`, and append a `metrics` row per non-empty micro-batch."""
    counts = UpsertTable(job.spark, job.path("counts"), _COUNT_SCHEMA, keys=COUNT_KEYS)
    metrics = BatchTable(job.spark, job.path("metrics"), _METRICS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        watermark = _get_current_watermark(metrics, batch_id)
        is_count = col("n").isNotNull()
        with cached(_counts_and_line_totals(batch, watermark)) as df:
            counts.write(df.where(is_count), batch_id)
            new_watermark = _max_timestamp_literal(
                df, _advance_watermark(watermark, col("latest"))
            )
            open_counts = counts.read().where(
                col("window_start") > shift(new_watermark, -WINDOW)
            )
            state_metrics = {
                "watermark_after": new_watermark,
                "n_open": open_counts.agg(count("*")).scalar(),
            }
            metrics.write(df.where(~is_count).withColumns(state_metrics), batch_id)

    job.each_batch(
        "counts",
        _counts_and_lines(messages),
        process_batch,
        [counts, metrics],
        mode="update",
    )
    return metrics


def count_dropped_by_delay(
    records: DataFrame,
    delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES,
    trigger_interval: timedelta = 5 * SECOND,
) -> DataFrame:
    """Count the records each watermark delay would drop, with a micro-batch per `trigger_interval`.

    The `front` column is the maximum event time of all earlier triggers. The watermark is `front`
    minus the delay.
    """
    trigger_counts = records.groupBy(
        unix_micros(period_start("arrived_at", trigger_interval)).alias(
            "trigger_start"
        ),
        period_end("event_time", WINDOW).alias("window_end"),
    ).agg(count("*").alias("n"), F.max("event_time").alias("latest"))
    with_prior_max = running(
        trigger_counts,
        F.max,
        "latest",
        keys=[],
        order="trigger_start",
        block=period_start(timestamp_micros("trigger_start"), 60 * MINUTE),
        name="front",
        exclusive=True,
    )

    def build_drop_stats(minutes: int) -> Column:
        is_dropped = col("window_end") <= shift("front", -minutes * MINUTE)
        return struct(
            lit(minutes).alias("delay_minutes"),
            zeroifnull(F.sum("n")).alias("n_records"),
            zeroifnull(F.sum(when(is_dropped, col("n")))).alias("n_lost"),
        )

    return (
        with_prior_max.agg(
            array(*map(build_drop_stats, delay_minutes)).alias("candidates")
        )
        .select(inline("candidates"))
        .withColumn("lost_share", try_divide("n_lost", "n_records"))
    )


def word_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records dropped by the watermark, using one micro-batch per day."""
    return replay_by_day(spark, data_dir, keep_late_records, "word_messages").read()


def word_watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark and the input, reject, late and open-state counts per daily batch."""
    return replay_by_day(
        spark, data_dir, keep_watermark_metrics, "word_messages"
    ).read()


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each candidate delay would have dropped, to help tune the watermark."""
    return count_dropped_by_delay(read_word_records(spark, data_dir))
