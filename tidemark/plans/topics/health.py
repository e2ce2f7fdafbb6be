"""Health checks for topic delivery gaps and stream processing lag."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    lag,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from tidemark.functions.times import (
    DAY,
    MILLISECOND,
    MINUTE,
    SECOND,
    period_start,
    seconds_between,
    shift,
    utc_date,
    utc_midnight,
)
from tidemark.operators.ordering import running
from tidemark.operators.skew import skew_join_aggregate
from tidemark.plans.devices.counts import keep_user_counts
from tidemark.plans.topics.ingest import EVENT_TOPICS
from tidemark.plans.words.counts import keep_watermarked_counts
from tidemark.sources.recordings import read_recording, read_topics
from tidemark.streaming.job import Job
from tidemark.streaming.progress import ProgressLog
from tidemark.streaming.replay import ReplayBatches
from tidemark.workspace import materialize

SILENCE_THRESHOLD = 15 * MINUTE


def find_silence_gaps(
    arrivals: DataFrame, threshold: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Find each partition's delivery gaps and count the topic's other messages during each gap.

    A gap longer than `threshold` cannot fit inside a time bucket of that length, so only the first
    and last arrival per bucket are needed. The message count during a gap is the difference between
    two cumulative counts.
    """
    buckets = arrivals.groupBy(
        "topic", "partition_no", period_start("arrived_at", threshold)
    )
    arrival_window = Window.partitionBy("topic", "partition_no").orderBy("silent_until")
    gaps = materialize(
        buckets.agg(
            F.min("arrived_at").alias("silent_until"), F.max("arrived_at").alias("last")
        )
        .withColumn("silent_from", lag("last").over(arrival_window))
        .where(col("silent_until") > shift("silent_from", threshold))
        .select("topic", "partition_no", "silent_from", "silent_until")
    )
    bounds = gaps.select(
        "topic", explode(array("silent_from", "silent_until")).alias("at")
    )
    counts = _cumulative_arrival_counts(arrivals, bounds)
    start_counts = counts.selectExpr(
        "topic", "at AS silent_from", "through AS through_start"
    )
    end_counts = counts.selectExpr(
        "topic", "at AS silent_until", "through - n AS before_end"
    )
    return (
        gaps.join(start_counts, ["topic", "silent_from"])
        .join(end_counts, ["topic", "silent_until"])
        .select(
            *gaps.columns,
            (col("before_end") - col("through_start")).alias("n_elsewhere"),
        )
    )


def _cumulative_arrival_counts(arrivals: DataFrame, bounds: DataFrame) -> DataFrame:
    """Count the topic's arrivals at each bound (`n`) and up to and including it (`through`).

    Exact timestamps are kept only within seconds that contain a bound; all other arrivals are
    aggregated per second.
    """
    bound_seconds = bounds.select(
        "topic", period_start("at", SECOND).alias("second")
    ).distinct()
    timestamp = when(col("is_exact"), col("arrived_at")).otherwise(col("second"))
    counts = (
        arrivals.withColumn("second", period_start("arrived_at", SECOND))
        .join(
            materialize(bound_seconds.withColumn("is_exact", lit(True))),
            ["topic", "second"],
            "left",
        )
        .groupBy("topic", timestamp.alias("at"))
        .agg(count("*").alias("n"))
    )
    block = period_start("at", MINUTE)
    cumulative = running(
        counts, F.sum, "n", keys=["topic"], order="at", block=block, name="through"
    )
    return cumulative.join(bounds, ["topic", "at"], "left_semi")


def evaluate_daily_batches(
    batches: DataFrame, arrivals: DataFrame, trigger: timedelta
) -> DataFrame:
    """Compare the `duration_ms` of each `batch_day`'s micro-batch with actual message arrivals.

    `is_behind` is true if the processing rate was below the arrival rate in that day's busiest
    `trigger` interval. `backlog_rows` counts the messages that arrive while the batch runs,
    assuming it starts at the following midnight.
    """
    day = col("batch_day")
    batch_start = utc_midnight(date_add("batch_day", 1))
    interval_counts = arrivals.groupBy(
        period_start("arrived_at", trigger).alias("slice")
    ).count()
    daily_stats = interval_counts.groupBy(utc_date("slice").alias("batch_day")).agg(
        F.sum("count").alias("n"),
        (F.max("count") / trigger.total_seconds()).alias("peak"),
    )
    duration_days = (col("duration_ms") / (DAY // MILLISECOND)).cast("int")
    runs = batches.select("batch_day", "duration_ms").distinct()
    runs = runs.withColumn("later", explode(sequence(lit(1), duration_days + 1)))
    during_batch = (utc_date("arrived_at") == date_add(day, col("later"))) & (
        seconds_between(batch_start, "arrived_at") * 1000 < col("duration_ms")
    )
    backlogs = (
        skew_join_aggregate(arrivals, runs, during_batch)
        .groupBy("batch_day", "duration_ms")
        .count()
    )
    return (
        batches.join(daily_stats, "batch_day")
        .join(backlogs, ["batch_day", "duration_ms"], "left")
        .select(
            *batches.columns,
            col("peak").alias("peak_arrivals_per_second"),
            zeroifnull("count").alias("backlog_rows"),
            lit(trigger // MILLISECOND).cast("bigint").alias("trigger_ms"),
            (col("peak") * col("duration_ms") > col("n") * 1000).alias("is_behind"),
        )
    )


def _monitor_stream(
    spark: SparkSession,
    data_dir: str,
    plan: Callable,
    recording: str,
    trigger: timedelta,
) -> DataFrame:
    def run_with_progress_log(job: Job, messages: DataFrame) -> ProgressLog:
        plan(job, messages)
        return ProgressLog(job)

    with ReplayBatches.by_day(spark, data_dir, recording) as daily_batches:
        progress = daily_batches.play(run_with_progress_log).table.read()
    batch_index = (
        row_number().over(Window.partitionBy("stream_name").orderBy("batch_no")) - 1
    )
    batches = (
        progress.where(col("input_rows") > 0)
        .drop("input_rows_per_second", "offsets_behind", "trigger_ms", "is_behind")
        .select(lit(recording).alias("topic"), "*")
        .withColumn("batch_day", daily_batches.day_of_batch(batch_index))
    )
    return evaluate_daily_batches(
        batches, read_recording(spark, data_dir, recording), trigger
    )


def topic_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partition delivery gaps longer than 15 minutes, which explain bursts of late data.

    `n_elsewhere` counts the messages on the topic's other partitions during the gap: a high count
    suggests a stalled partition, and zero suggests an idle topic.
    """
    return find_silence_gaps(read_topics(spark, data_dir, EVENT_TOPICS))


def stream_progress_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rates, duration, backlog and state per micro-batch for the device and word counts.

    Each day is one micro-batch, whose processing rate is compared with the recorded arrival rate.
    Timings are measured, so they vary between runs.
    """
    devices = _monitor_stream(
        spark, data_dir, keep_user_counts, "device_messages", 3 * SECOND
    )
    words = _monitor_stream(
        spark, data_dir, keep_watermarked_counts, "word_messages", 5 * SECOND
    )
    return devices.union(words)
