"""Ingestion of raw input into accepted and rejected records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tidemark.functions.times import utc_date
from tidemark.sources import records
from tidemark.sources.decoding import accepted, rejected, materialize_decoded
from tidemark.sources.recordings import read_recording
from tidemark.streaming.job import Job
from tidemark.streaming.patterns import RoutedMessages, route_messages
from tidemark.streaming.replay import replay
from tidemark.workspace import create_scratch_path, write_table

# Maps each topic to its decoder and the columns of its accepted table.
EVENT_TOPICS = {
    "device_messages": (records.decode_devices, records.DEVICE_EVENT_COLUMNS),
    "impression_messages": (
        records.decode_impressions,
        ("ad_id", "impression_time", "campaign"),
    ),
    "ad_click_messages": (records.decode_ad_clicks, ("ad_id", "click_time", "user_id")),
    "word_messages": (records.decode_words, ("word", "event_time")),
}


def ingest_topics(
    job: Job,
    devices: DataFrame,
    impressions: DataFrame,
    clicks: DataFrame,
    words: DataFrame,
) -> dict[str, RoutedMessages]:
    """Route each of the four topics to accepted and rejected tables, using one stream per topic.

    Each topic's `tally` table records the counts for every micro-batch by arrival day.
    """
    streams = devices, impressions, clicks, words
    return {
        topic: route_messages(
            job, topic, decode(messages), columns, tally=_daily_counts
        )
        for (topic, (decode, columns)), messages in zip(
            EVENT_TOPICS.items(), streams, strict=True
        )
    }


def _daily_counts(messages: DataFrame) -> DataFrame:
    return messages.groupBy(utc_date("arrived_at").alias("arrival_day")).agg(
        count("*").alias("n_read"),
        count_if(col("reason").isNull()).alias("n_accepted"),
        count("reason").alias("n_rejected"),
    )


def _stored_counts(tables: RoutedMessages) -> DataFrame:
    """Read a topic's `tally` table if it includes the first batch, or else recount its messages."""
    if tables.tally is not None and tables.tally.has_batch(0):
        return tables.tally.read()
    messages = tables.accepted.read().unionByName(
        tables.rejected.read(), allowMissingColumns=True
    )
    return _daily_counts(messages)


def reconcile(tables: dict[str, RoutedMessages]) -> DataFrame:
    """Count the read, accepted and rejected messages by topic and arrival day."""
    counts = [
        _stored_counts(routed).withColumn("topic", lit(topic))
        for topic, routed in tables.items()
    ]
    totals = [
        F.sum(name).alias(name) for name in ("n_read", "n_accepted", "n_rejected")
    ]
    return reduce(DataFrame.union, counts).groupBy("topic", "arrival_day").agg(*totals)


def sort_delimited_lines(
    words: DataFrame, activity: DataFrame, output: str
) -> DataFrame:
    """Parse lines into the `words` and `activity` tables, writing invalid ones to `quarantine`.

    Return the quarantine table, which holds each raw line with its source and first error.
    """

    def build_quarantine_rows(
        source: str, decoded: DataFrame, line_column: str
    ) -> DataFrame:
        rejected_df = rejected(decoded, line_column).select(lit(source), "*")
        return rejected_df.toDF("source_table", "line_text", "reason")

    word_columns = "msg_id", "arrived_at", "word", "event_time"
    activity_columns = "event_id", "event_time"
    words = materialize_decoded(records.decode_words(words), "payload", *word_columns)
    activity = materialize_decoded(
        records.decode_activity(activity), "line_text", *activity_columns
    )
    write_table(accepted(words).select(*word_columns), f"{output}/words")
    write_table(accepted(activity).select(*activity_columns), f"{output}/activity")
    quarantine = build_quarantine_rows("word_messages", words, "payload").union(
        build_quarantine_rows("session_lines", activity, "line_text")
    )
    return write_table(quarantine, f"{output}/quarantine")


def topic_ingest_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily read, accepted and rejected counts for each of the four ingested topics."""
    return reconcile(replay(spark, data_dir, ingest_topics, *EVENT_TOPICS, sliced=True))


def delimited_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid comma-separated lines with their source and rejection reason."""
    words = read_recording(spark, data_dir, "word_messages")
    activity = read_recording(spark, data_dir, "session_lines")
    return sort_delimited_lines(words, activity, create_scratch_path(spark))
