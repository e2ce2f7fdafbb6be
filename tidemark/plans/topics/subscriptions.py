"""Subscribers that start from a topic's latest offsets.

Only the first run skips existing messages. Later runs resume from the checkpointed offsets, so
messages that arrive during downtime are not lost.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_valid_utf8

from tidemark.plans.calendar import RESTART_AT, SUBSCRIBE_AT
from tidemark.plans.devices.counts import route_iphones
from tidemark.plans.heroes.jobs import route_heroes
from tidemark.streaming.job import Job
from tidemark.streaming.replay import ReplayBatches, replay
from tidemark.streaming.tables import AppendTable


def copy_messages(job: Job, messages: DataFrame) -> AppendTable:
    """Append every raw message to `messages`, tagged with the current run number."""
    return job.append("messages", messages.withColumn("run_no", lit(job.run_no)))


def relay_topics(job: Job, heroes: DataFrame, devices: DataFrame) -> None:
    """Run the hero department routes and the iPhone route in a single job."""
    route_heroes(job, heroes)
    route_iphones(job, devices)


def latest_offset_resume(
    spark: SparkSession,
    data_dir: str,
    subscribe_at: datetime = SUBSCRIBE_AT,
    stop_at: datetime = RESTART_AT,
) -> DataFrame:
    """Return the offset ranges a new subscriber consumed before and after a restart."""
    with ReplayBatches.cut_at(
        spark, data_dir, [subscribe_at, stop_at], "word_messages"
    ) as batches:
        batches.skip(0, copy_messages)
        batches.run(1, copy_messages)
        copied = batches.run(2, copy_messages).read()
    return copied.groupBy("run_no", "partition_no").agg(
        count("*").alias("n"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
    )


def broker_topic_relay(
    spark: SparkSession, data_dir: str, subscribe_at: datetime | None = None
) -> DataFrame:
    """Dry-run `relay_topics` without a broker and return every message it would publish.

    Topics are simulated with directories. By default the routes consume from the first message.
    If `subscribe_at` is given, they skip messages that arrived before that time.
    """

    def run_route(route, recording: str) -> AppendTable:
        if subscribe_at is None:
            return replay(spark, data_dir, route, recording)
        with ReplayBatches.cut_at(
            spark, data_dir, [subscribe_at], recording
        ) as batches:
            batches.skip(0, route)
            return batches.run(1, route)

    def get_published_messages(route, recording: str) -> DataFrame:
        routed = run_route(route, recording).read()
        return routed.select(
            lit(recording).alias("source_topic"),
            "msg_id",
            "topic",
            col("key").alias("out_key"),
            make_valid_utf8(col("value").cast("string")).alias("out_value"),
        )

    heroes = get_published_messages(route_heroes, "hero_messages")
    return heroes.union(get_published_messages(route_iphones, "device_messages"))
