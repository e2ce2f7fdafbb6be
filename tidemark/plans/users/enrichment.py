"""Stream-static joins that enrich the device stream with user details.

These joins use no hints. Spark broadcasts the user table while it is under the broadcast threshold;
above that it shuffles, and adaptive query execution splits partitions skewed by high-volume users.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tidemark.functions.times import period_start
from tidemark.operators.lookups import version_join
from tidemark.operators.skew import skew_join_aggregate
from tidemark.plans.devices.counts import WINDOW
from tidemark.plans.users.profiles import PRECEDENCE_COLUMNS, get_current_locations
from tidemark.sources.recordings import read_recording
from tidemark.sources.records import DEVICE_FIELDS, device_events, device_fields
from tidemark.sources.schemas import USER_DETAIL, conform_to_schema
from tidemark.streaming.job import Job
from tidemark.streaming.patterns import maintain_summary
from tidemark.streaming.replay import replay
from tidemark.streaming.tables import AppendTable, BatchTable, UpsertTable

# A DataFrame's file listing is fixed at creation, so plans take a loader to pick up new files.
UserLoader = Callable[[], DataFrame]

_ENRICHED_EVENT_SCHEMA = """
    msg_id bigint, user_id string, event_time timestamp,
    user_name string, user_location string, loaded_at timestamp
"""


def enrich_known_users(
    job: Job, messages: DataFrame, load_users: UserLoader
) -> AppendTable:
    """Inner join messages to the users loaded at job start and append to `enriched`.

    A message produces one output row per matching user row.
    """
    return _enrich(job, messages, load_users(), "inner")


def enrich_all_messages(
    job: Job, messages: DataFrame, load_users: UserLoader
) -> AppendTable:
    """Left join messages to the users loaded at job start and append to `enriched`.

    A message produces one output row per matching user row, or a single row if it has no match.
    """
    return _enrich(job, messages, load_users(), "left")


def _enrich(job: Job, messages: DataFrame, users: DataFrame, how: str) -> AppendTable:
    parsed = device_fields(messages).select(
        "msg_id", *[field.column for field in DEVICE_FIELDS]
    )
    joined = parsed.join(conform_to_schema(users, USER_DETAIL), "user_id", how)
    return job.append(
        "enriched", joined.select(*parsed.columns, "user_name", "user_location")
    )


def enrich_as_of_arrival(
    job: Job, messages: DataFrame, load_users: UserLoader
) -> BatchTable:
    """Join each event to its user's version as of arrival time and append to `enriched`.

    The user table is reloaded for each micro-batch, so new exports take effect without a restart.
    """
    enriched = BatchTable(job.spark, job.path("enriched"), _ENRICHED_EVENT_SCHEMA)

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions = load_users().select("user_id", *PRECEDENCE_COLUMNS)
        joined = version_join(batch_df, versions, "user_id", "arrived_at", "loaded_at")
        enriched.write(joined, batch_id)

    events = device_events(messages).select(
        "msg_id", "arrived_at", "user_id", "event_time"
    )
    job.each_batch("enriched", events, enrich_batch, [enriched])
    return enriched


def keep_location_counts(
    job: Job, messages: DataFrame, load_users: UserLoader
) -> UpsertTable:
    """Upsert event and exact user counts per 15-minute window and location into `location_counts`.

    When a window receives new events, it is recomputed with the current location of all its users.
    """

    def count_by_user(events: DataFrame) -> DataFrame:
        window_start = period_start("event_time", WINDOW).alias("window_start")
        return events.groupBy(window_start, "user_id").agg(count("*").alias("n"))

    def aggregate_by_location(user_counts: DataFrame) -> DataFrame:
        joined = skew_join_aggregate(
            user_counts, get_current_locations(load_users()), "user_id", "left"
        )
        return joined.groupBy("window_start", "user_location").agg(
            F.sum("n").alias("n"), count_distinct("user_id").alias("n_users")
        )

    return maintain_summary(
        job,
        "location_counts",
        device_events(messages).select("user_id", "event_time"),
        to_facts=count_by_user,
        summarise=aggregate_by_location,
        period="window_start",
        keys=["window_start", "user_location"],
        groups_vanish=True,
    )


def _replay_with_users(spark: SparkSession, data_dir: str, plan: Callable) -> DataFrame:
    load_users = partial(read_recording, spark, data_dir, "user_details")
    return replay(
        spark, data_dir, partial(plan, load_users=load_users), "device_messages"
    ).read()


def device_user_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages from known users with name and location, one row per matching user row."""
    return _replay_with_users(spark, data_dir, enrich_known_users)


def device_user_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages with user name and location, which are null for unmatched users."""
    return _replay_with_users(spark, data_dir, enrich_all_messages)


def device_refreshed_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event enriched with its user's version as of arrival time."""
    return _replay_with_users(spark, data_dir, enrich_as_of_arrival)


def location_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and active users per 15-minute window and current user location."""
    return _replay_with_users(spark, data_dir, keep_location_counts)
