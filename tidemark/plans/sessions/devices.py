"""User sessionization of the device event stream.

A session ends one gap after its last event, and an event exactly at that time still extends it. In
streaming, a session is finalized once the watermark reaches its end, and is never reopened.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tidemark.functions.times import MINUTE, shift
from tidemark.operators.sessions import update_open_sessions, is_closed, sessions
from tidemark.plans.devices.counts import DELAY
from tidemark.sources.records import ADD_TO_CART, device_events, read_device_events
from tidemark.streaming.job import Job
from tidemark.streaming.replay import replay_by_day
from tidemark.streaming.tables import BatchTable, SnapshotTable
from tidemark.workspace import cached

SESSION_GAP = 5 * MINUTE
SESSION_GAP_AFTER_CART = 15 * MINUTE

_SESSION_SCHEMA = (
    "user_id string, session_start timestamp, session_end timestamp, n bigint"
)


def append_closed_sessions(job: Job, messages: DataFrame) -> BatchTable:
    """Append each user session to `sessions` once the watermark closes it.

    The only state is the `open_sessions` table.
    """
    closed_table = BatchTable(job.spark, job.path("sessions"), _SESSION_SCHEMA)
    open_table = SnapshotTable(job.spark, job.path("open_sessions"), _SESSION_SCHEMA)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        state = open_table.read(before=batch_id)
        merged = update_open_sessions(
            state, events, ["user_id"], "event_time", SESSION_GAP, DELAY
        )
        with cached(merged):
            is_final = is_closed(col("session_end"), merged, SESSION_GAP, DELAY)
            closed_table.write(merged.where(is_final), batch_id)
            open_table.write(merged.where(~is_final), batch_id)

    events = device_events(messages).select("user_id", "event_time")
    job.each_batch("sessions", events, process_batch, [closed_table, open_table])
    return closed_table


def device_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user sessions closed by the watermark, replaying one micro-batch per day."""
    return replay_by_day(
        spark, data_dir, append_closed_sessions, "device_messages"
    ).read()


def device_dynamic_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions with a 15-minute gap after an add-to-cart and 5 minutes otherwise."""
    expiry = when(
        col("resource") == ADD_TO_CART, shift("event_time", SESSION_GAP_AFTER_CART)
    ).otherwise(shift("event_time", SESSION_GAP))
    return sessions(
        read_device_events(spark, data_dir),
        ["user_id"],
        "event_time",
        SESSION_GAP,
        expiry,
    )
