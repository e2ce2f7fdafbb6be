"""Resequence out-of-order device events and reprocess quarantined messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tidemark.functions.times import SECOND, period_start, shift, utc_date
from tidemark.operators.ordering import running
from tidemark.operators.skew import skew_join_aggregate
from tidemark.plans.devices.counts import DELAY
from tidemark.sources.decoding import accepted, rejected, materialize_decoded
from tidemark.sources.records import DEVICE_EVENT_COLUMNS, decode_devices, device_events
from tidemark.streaming.job import Job
from tidemark.streaming.replay import replay, replay_by_day
from tidemark.streaming.settings import CONCURRENT_WRITERS_CONF
from tidemark.streaming.tables import (
    DELETED_COLUMN,
    BatchTable,
    SnapshotTable,
    UpsertTable,
)
from tidemark.workspace import materialize, create_scratch_path, write_table

_PENDING_EVENT_SCHEMA = (
    "msg_id bigint, user_id string, event_time timestamp, resource string"
)
_EVENT_SCHEMA = f"{_PENDING_EVENT_SCHEMA}, device_type string, os_version string, arrived_at timestamp, outcome string"
_QUARANTINE_SCHEMA = f"""
    msg_id bigint, arrived_at timestamp, msg_key string, payload string, reason string,
    {DELETED_COLUMN} boolean
"""


def resequence_events(
    job: Job, messages: DataFrame, delay: timedelta = DELAY
) -> BatchTable:
    """Buffer events until the watermark passes them, then append them to `released`.

    Released events get per-user sequence numbers in event-time order. Events that arrive behind the
    watermark go to `late`. State is stored in two tables: `waiting` holds the buffered events, whose
    maximum event time determines the watermark, and `numbers` holds each user's last sequence number.
    """
    job.pin("delay", delay)
    spark = job.spark
    released_table = BatchTable(
        spark,
        job.path("released"),
        f"{_PENDING_EVENT_SCHEMA}, release_day date, seq_no long",
    )
    late_table = BatchTable(
        spark, job.path("late"), f"{_PENDING_EVENT_SCHEMA}, arrived_at timestamp"
    )
    buffer_table = SnapshotTable(spark, job.path("waiting"), _PENDING_EVENT_SCHEMA)
    sequence_table = UpsertTable(
        spark, job.path("numbers"), "user_id string, last long", keys=["user_id"]
    )
    event_time = col("event_time")
    is_late = col("is_late")
    watermark = unix_micros(shift(F.max(event_time), -delay)).alias("watermark")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        buffered = buffer_table.read(batch_id)
        observation = Observation()
        (previous_watermark,) = buffered.agg(watermark).first()
        flagged = (
            batch.unionByName(buffered, allowMissingColumns=True)
            .withColumn(
                "is_late",
                coalesce(
                    unix_micros(event_time) <= lit(previous_watermark), lit(False)
                ),
            )
            .observe(observation, watermark, utc_date(F.max("arrived_at")).alias("day"))
        )
        path = create_scratch_path(spark)
        staged = write_table(flagged, path, partition_by=["is_late"])
        late_table.write(staged.where(is_late), batch_id)

        # Re-read in the job's session to use its shuffle partition count instead of the stream's.
        on_time = (
            spark.read.schema(staged.schema)
            .parquet(path)
            .where(~is_late)
            .select(*buffered.columns)
        )
        # Compare the raw column with a timestamp so the scan can skip pages using Parquet statistics.
        new_watermark = timestamp_micros(lit(observation.get["watermark"]))
        release_day = observation.get["day"]
        buffer_table.write(on_time.where(event_time > new_watermark), batch_id)

        ready = on_time.where(event_time <= new_watermark)
        counts = materialize(ready.groupBy("user_id").count())
        last_seq_numbers = sequence_table.read(
            batch_id, matching=counts.select("user_id")
        )
        user_offsets = materialize(
            counts.join(last_seq_numbers, "user_id", "left").fillna({"last": 0})
        )
        sequence_table.write(
            user_offsets.withColumn("last", col("last") + col("count")), batch_id
        )
        release_columns = {
            "release_day": lit(release_day).cast("date"),
            "seq_no": col("last") + col("place"),
        }
        released_table.write(
            skew_join_aggregate(
                _add_sequence_numbers(ready), user_offsets, "user_id"
            ).withColumns(release_columns),
            batch_id,
        )

    events = device_events(messages).select(*late_table.schema.names)
    tables = [released_table, late_table, buffer_table, sequence_table]
    job.each_batch(
        "released", events, process_batch, tables, settings=CONCURRENT_WRITERS_CONF
    )
    return released_table


def _add_sequence_numbers(materialized_events: DataFrame) -> DataFrame:
    """Add a per-user row number as `place`, sorting only within one-second buckets per user."""
    return running(
        materialized_events.withColumns(
            {"order": struct("event_time", "msg_id"), "one": lit(1)}
        ),
        F.sum,
        "one",
        keys=["user_id"],
        order="order",
        block=period_start("event_time", SECOND),
        name="place",
        is_stored=True,
    )


def _open_tables(spark: SparkSession, output: str) -> tuple[BatchTable, UpsertTable]:
    quarantine_table = UpsertTable(
        spark, f"{output}/quarantine", _QUARANTINE_SCHEMA, keys=["msg_id"]
    )
    return BatchTable(spark, f"{output}/events", _EVENT_SCHEMA), quarantine_table


def store_events(job: Job, messages: DataFrame) -> str:
    """Write valid events to `events` and invalid messages to a replayable `quarantine` table."""
    events_table, quarantine_table = _open_tables(job.spark, job.output)
    metadata_columns = "msg_id", "arrived_at", "msg_key"

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = materialize_decoded(
            decode_devices(batch), "payload", *metadata_columns, *DEVICE_EVENT_COLUMNS
        )
        events_table.write(
            accepted(decoded).withColumn("outcome", lit(None).cast("string")), batch_id
        )
        invalid_messages = rejected(decoded, *metadata_columns, "payload").withColumn(
            DELETED_COLUMN, lit(False)
        )
        quarantine_table.write(invalid_messages, batch_id)

    job.each_batch("events", messages, route_batch, [events_table, quarantine_table])
    return job.output


def replay_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Repair quarantined JSON objects and move them to `events`.

    A missing user ID falls back to the message key, and a missing or invalid event time to the
    arrival time. `output` is the path returned by `store_events`. The replay is idempotent and safe
    to rerun after an interruption: events are inserted before their messages are deleted from
    quarantine, and never inserted twice. Returns the outcome of every message ever quarantined.
    """
    events_table, quarantine_table = _open_tables(spark, output)
    is_id_missing = col("user_id").isNull()
    is_time_missing = col("event_time").isNull()
    outcome = (
        when(~is_id_missing, "time_filled")
        .when(~is_time_missing, "id_filled")
        .otherwise("both_filled")
    )
    repaired_columns = {
        "outcome": outcome,
        "user_id": coalesce("user_id", "msg_key"),
        "event_time": coalesce("event_time", "arrived_at"),
    }
    candidates = (
        quarantine_table.read()
        .where(col("reason").isin("no_id", "bad_time"))
        .drop("reason")
    )
    recovered = materialize(
        decode_devices(candidates)
        .withColumns(repaired_columns)
        .where(~is_id_missing & ~is_time_missing)
    )

    def read_replayed_events() -> DataFrame:
        return events_table.read().where(col("outcome").isNotNull())

    if not recovered.isEmpty():
        events_table.amend(
            recovered.join(read_replayed_events(), "msg_id", "left_anti")
        )
        quarantine_table.amend(recovered.withColumn(DELETED_COLUMN, lit(True)))
    still_quarantined = quarantine_table.read().select(
        "msg_id", lit("quarantined").alias("outcome")
    )
    return (
        read_replayed_events()
        .select("msg_id", "outcome", "user_id", "event_time", "resource")
        .unionByName(still_quarantined, allowMissingColumns=True)
    )


def device_event_resequencing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return released events with their sequence numbers, using one micro-batch per day."""
    return replay_by_day(spark, data_dir, resequence_events, "device_messages").read()


def device_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined message's replay outcome and its recovered event, if any."""
    return replay_quarantine(
        spark, replay(spark, data_dir, store_events, "device_messages")
    )
