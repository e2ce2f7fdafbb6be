"""Device stream jobs that validate, archive, deduplicate or route messages into tables."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, octet_length, zeroifnull

from tidemark.functions.text import folder_name
from tidemark.functions.times import utc_date
from tidemark.operators.deduplication import deduplicate_stream
from tidemark.operators.watermarks import restore_event_time, with_watermark
from tidemark.sources.records import (
    DEVICE_EVENT_COLUMNS,
    decode_devices,
    device_events,
    device_fields,
)
from tidemark.streaming.job import Job
from tidemark.streaming.patterns import (
    Destination,
    RoutedMessages,
    fan_out,
    route_messages,
)
from tidemark.streaming.replay import replay, create_scratch_job, sliced_stream
from tidemark.streaming.tables import AppendTable, BatchTable

_INJECTED_FAILURE_MESSAGE = "failure drill: the dead-letter destination is unreachable"


def quarantine_messages(job: Job, messages: DataFrame) -> RoutedMessages:
    """Append valid events to `devices/accepted` and invalid messages to `devices/rejected`."""
    return route_messages(
        job, "devices", decode_devices(messages), DEVICE_EVENT_COLUMNS
    )


def archive_events(job: Job, messages: DataFrame) -> AppendTable:
    """Append parsed events, including late ones, to `archive`, partitioned by event date."""
    events = device_events(messages).select(
        "msg_id",
        "user_id",
        "event_time",
        utc_date("event_time").alias("event_date"),
        "resource",
        "device_type",
        "os_version",
    )
    return job.append("archive", events, partition_by=["event_date"])


def remove_retries(
    job: Job, messages: DataFrame, delay: timedelta | None = None
) -> BatchTable:
    """Deduplicate events on all five decoded fields and append the first occurrence to `events`.

    By default, deduplication state never expires. Setting a watermark `delay` bounds the state, but
    drops every event behind the watermark, whether or not it is a duplicate.
    """
    events = device_events(messages)
    if delay is not None:
        events = with_watermark(events, "event_time", delay)
    deduplicated = deduplicate_stream(
        events, DEVICE_EVENT_COLUMNS, ["arrived_at", "msg_id"]
    )
    deduplicated = deduplicated.select("msg_id", *DEVICE_EVENT_COLUMNS)
    if delay is not None:
        deduplicated = deduplicated.withColumn(
            "event_time", restore_event_time("event_time")
        )
    events_table = BatchTable(job.spark, job.path("events"), deduplicated.schema)
    job.each_batch(
        "events", deduplicated, events_table.write, [events_table], mode="update"
    )
    return events_table


def _route_by_device_type(batch: DataFrame) -> DataFrame:
    routable = batch.where(col("device_type").isNotNull())
    return routable.withColumn("destination", folder_name(col("device_type")))


def _filter_dead_letters(batch: DataFrame) -> DataFrame:
    return batch.where(col("device_type").isNull())


DESTINATIONS = {
    "by_type": Destination(_route_by_device_type, partition_by=["destination"]),
    "dead_letters": Destination(_filter_dead_letters),
}


def route_by_type(
    job: Job,
    messages: DataFrame,
    destinations: Mapping[str, Destination] = DESTINATIONS,
) -> list[BatchTable]:
    """Route each message to its device type's partition of `by_type`, or to `dead_letters`.

    Device types are discovered dynamically and matched exactly. Messages with a missing, unparseable
    or empty type go to `dead_letters`.
    """
    device_type = nullif(col("device_type"), lit("")).alias("device_type")
    messages_with_type = device_fields(messages).select(*messages.columns, device_type)
    return fan_out(job, "routing", messages_with_type, destinations)


def _fail_between_writes(job: Job, messages: DataFrame) -> None:
    """Run routing and fail its first micro-batch between the `by_type` and `dead_letters` writes."""

    def inject_failure(df: DataFrame) -> DataFrame:
        if not df.isStreaming:
            raise OSError(_INJECTED_FAILURE_MESSAGE)
        return df

    route_by_type(
        job, messages, {**DESTINATIONS, "dead_letters": Destination(inject_failure)}
    )
    try:
        job.catch_up()
    except StreamingQueryException as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise


def device_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid device messages with their rejection reasons."""
    tables = replay(
        spark, data_dir, quarantine_messages, "device_messages", sliced=True
    )
    return tables.rejected.read()


def device_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all device events from the archive partitioned by event date."""
    return replay(spark, data_dir, archive_events, "device_messages").read()


def device_retry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated device events, each with the message ID of its first occurrence."""
    return replay(spark, data_dir, remove_retries, "device_messages").read()


def device_type_fanout_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a micro-batch failure, retry the batch and summarize each destination's contents."""
    messages = sliced_stream(spark, data_dir, "device_messages")
    job = create_scratch_job(spark, data_dir, "device_messages")
    _fail_between_writes(job.again(), messages)
    by_type, dead_letters = route_by_type(job, messages)
    job.catch_up()
    delivered = by_type.read().unionByName(
        dead_letters.read(), allowMissingColumns=True
    )
    return delivered.groupBy("device_type").agg(
        count("*").alias("n"),
        F.min("msg_id").alias("min_msg_id"),
        F.max("msg_id").alias("max_msg_id"),
        zeroifnull(F.sum(octet_length("payload"))).alias("payload_bytes"),
    )
