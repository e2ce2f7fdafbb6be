"""Windowed counts on the device stream, with restart recovery and late-data correction.

Devices that were offline upload whole sessions hours late. The watermarked count therefore trades
completeness for bounded state: it drops an event whose window ended 15 minutes or more before the
maximum event time of earlier micro-batches. A batch recount can backfill those events afterwards.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, lit, zeroifnull

from tidemark.functions.json_fields import encode_object
from tidemark.functions.sketches import hll_sketch
from tidemark.functions.times import HOUR, MINUTE, to_interval_string
from tidemark.operators.windows import flatten_window, window_counts
from tidemark.plans.calendar import RESTART_AT
from tidemark.sources.decoding import prefilter_by_text
from tidemark.sources.recordings import read_recording
from tidemark.sources.records import (
    DEVICE_FIELDS,
    decode_devices,
    device_events,
    device_fields,
)
from tidemark.streaming.job import Job
from tidemark.streaming.replay import ReplayBatches, replay, replay_by_day
from tidemark.streaming.settings import NO_DATA_BATCHES_CONF, SKETCH_AGGREGATION_CONF
from tidemark.streaming.tables import AppendTable, UpsertTable
from tidemark.workspace import materialize

WINDOW = 15 * MINUTE
DELAY = 15 * MINUTE
COUNT_KEYS = ("window_start", "user_id")

# The device type with a dedicated consumer, and the topic that consumer reads.
IPHONE = "iPhone"
IPHONE_TOPIC = "iPhone_devices"


def _count_by_user_window(
    messages: DataFrame, window: timedelta, delay: timedelta | None
) -> DataFrame:
    timestamped_events = decode_devices(messages).where(col("event_time").isNotNull())
    return window_counts(
        timestamped_events, ["user_id"], "event_time", window, delay=delay
    ).drop("window_end")


def keep_user_counts(
    job: Job, messages: DataFrame, window: timedelta = WINDOW, delay: timedelta = DELAY
) -> UpsertTable:
    """Upsert watermarked counts per user and window; messages without an id count as one user."""
    job.pin("window", window)
    return job.upsert(
        "counts",
        _count_by_user_window(messages, window, delay),
        COUNT_KEYS,
        NO_DATA_BATCHES_CONF,
    )


def keep_event_counts(job: Job, messages: DataFrame) -> UpsertTable:
    """Upsert each user's 15-minute event counts into `counts`. Late events are never dropped."""
    counts = window_counts(device_events(messages), ["user_id"], "event_time", WINDOW)
    return job.upsert("counts", counts.drop("window_end"), COUNT_KEYS)


def route_iphones(job: Job, messages: DataFrame) -> AppendTable | None:
    """Publish the declared fields of every iPhone message, including late or incomplete ones."""
    candidates = device_fields(prefilter_by_text(messages, "payload", IPHONE))
    iphone_messages = candidates.where(col("device_type") == IPHONE).select(
        "msg_id",
        lit(IPHONE_TOPIC).alias("topic"),
        col("user_id").alias("key"),
        encode_object(DEVICE_FIELDS).alias("value"),
    )
    return job.publish("iphone_topic", iphone_messages)


def count_and_route(
    job: Job, messages: DataFrame, window: timedelta = WINDOW, delay: timedelta = DELAY
) -> tuple[UpsertTable, AppendTable | None]:
    """Upsert watermarked counts per user and window, and route iPhone messages to their topic."""
    return keep_user_counts(job, messages, window, delay), route_iphones(job, messages)


def repair_counts(
    counts: UpsertTable, messages: DataFrame, window: timedelta = WINDOW
) -> DataFrame:
    """Recount the raw messages in batch, fix any stored undercounts, and return the corrections.

    Counts are never decreased, so `messages` may cover only part of the topic.
    """
    stored_counts = counts.read().withColumnRenamed("n", "n_streamed")
    corrections = materialize(
        _count_by_user_window(messages, window, delay=None)
        .unionByName(stored_counts, allowMissingColumns=True)
        .groupBy(*COUNT_KEYS)
        .agg(
            zeroifnull(F.max("n_streamed")).alias("n_streamed"),
            F.max("n").alias("n_corrected"),
        )
        .where(col("n_corrected") > col("n_streamed"))
    )
    if not corrections.isEmpty():
        counts.amend(corrections.select(*COUNT_KEYS, col("n_corrected").alias("n")))
    return corrections


def repair_stored_counts(
    messages: DataFrame, output: str, window: timedelta = WINDOW
) -> DataFrame:
    """Backfill the events dropped by the watermark into a stopped job's `counts` table.

    `window` must match the window duration that the job used.
    """
    counts = UpsertTable(messages.sparkSession, f"{output}/counts", keys=COUNT_KEYS)
    return repair_counts(counts, messages, window)


def keep_active_users(job: Job, messages: DataFrame) -> UpsertTable:
    """Upsert event counts and user estimates per sliding hour; state is one small sketch each."""
    windowed_stats = (
        device_events(messages)
        .groupBy(
            F.window("event_time", to_interval_string(HOUR), to_interval_string(WINDOW))
        )
        .agg(
            count("*").alias("n_events"),
            hll_sketch_estimate(hll_sketch("user_id")).alias("users_estimate"),
        )
    )
    active_users = flatten_window(windowed_stats).drop("window_end")
    return job.upsert(
        "active_users", active_users, ["window_start"], settings=SKETCH_AGGREGATION_CONF
    )


def device_counts_and_iphone_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the counts table and the iPhone topic, with one micro-batch per day.

    `sink` identifies where each row was written. Count rows have `window_start` and `n`; routed
    messages have `msg_id` and their JSON payload in `out_value`.
    """
    counts, topic = replay_by_day(spark, data_dir, count_and_route, "device_messages")
    column_mapping = {"topic": "sink", "key": "user_id", "value": "out_value"}
    return (
        counts.read()
        .select(lit("counts").alias("sink"), "user_id", "window_start", "n")
        .unionByName(
            topic.read().withColumnsRenamed(column_mapping), allowMissingColumns=True
        )
    )


def device_counts_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_AT
) -> DataFrame:
    """Return each user's 15-minute counts before and after a stream restart."""
    with ReplayBatches.cut_at(spark, data_dir, [stop_at], "device_messages") as batches:
        first_resumed_batch = batches.run(0, keep_event_counts).next_batch_id()
        counts = batches.run(1, keep_event_counts)
    counts_at_stop = counts.read(before=first_resumed_batch).withColumnRenamed(
        "n", "n_at_stop"
    )
    return (
        counts.read()
        .join(counts_at_stop, list(COUNT_KEYS), "left")
        .select(*COUNT_KEYS, zeroifnull("n_at_stop").alias("n_at_stop"), "n")
    )


def device_late_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermarked 15-minute counts that missed late events, before and after repair."""
    counts = replay_by_day(spark, data_dir, keep_user_counts, "device_messages")
    return repair_counts(counts, read_recording(spark, data_dir, "device_messages"))


def active_users_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and estimate distinct users in one-hour windows sliding every 15 minutes."""
    return replay(spark, data_dir, keep_active_users, "device_messages").read()
