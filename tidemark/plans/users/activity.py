"""User activity metrics: latest activity, daily web and app activity, and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from tidemark.functions.times import utc_date
from tidemark.operators.deduplication import latest_per_key
from tidemark.sources.decoding import accepted, rejected
from tidemark.sources.records import (
    ADD_TO_CART,
    decode_web_clicks,
    device_events,
    read_device_events,
)
from tidemark.streaming.job import Job
from tidemark.streaming.replay import replay
from tidemark.streaming.tables import UpsertTable


def keep_latest_activity(job: Job, messages: DataFrame) -> UpsertTable:
    """Upsert each user's latest activity into `activity`, by event time rather than arrival."""
    latest = latest_per_key(
        device_events(messages),
        ["user_id"],
        ["event_time", "msg_id", "resource", "device_type"],
        n=count("*"),
        first_seen=F.min("event_time"),
    )
    activity = latest.select(
        "user_id",
        "n",
        "first_seen",
        col("event_time").alias("last_seen"),
        col("resource").alias("last_resource"),
        col("device_type").alias("last_device_type"),
    )
    return job.upsert("activity", activity, keys=["user_id"])


def keep_daily_activity(
    job: Job, web_lines: DataFrame, app_messages: DataFrame
) -> UpsertTable:
    """Deduplicate web and app clicks into `events`, then aggregate them into `daily_activity`.

    Records without a user, event time or resource go to `rejects`. Deduplication has no
    watermark, so it catches duplicates however late they arrive but keeps every event in state.
    """
    web = web_lines.select(lit("web").alias("channel"), "line_text")
    decoded = decode_web_clicks(web.union(app_messages.select(lit("app"), "payload")))
    job.append("rejects", rejected(decoded, "channel", "line_text"))
    valid_clicks = accepted(decoded).select(
        "channel", "user_id", "event_time", "resource"
    )
    events = job.stream_of(job.append("events", valid_clicks.dropDuplicates()))

    is_web = col("channel") == "web"
    is_app_first = F.min(when(~is_web, col("event_time"))) == F.min("event_time")
    daily_activity = events.groupBy(
        "user_id", utc_date("event_time").alias("event_date")
    ).agg(
        count_if(is_web).alias("n_web"),
        count_if(~is_web).alias("n_app"),
        count_if(col("resource") == ADD_TO_CART).alias("n_cart_adds"),
        when(is_app_first, "app").otherwise("web").alias("first_channel"),
    )
    return job.upsert("daily_activity", daily_activity, keys=["user_id", "event_date"])


def web_app_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct web and app event counts, cart adds and first channel per user and day."""
    return replay(
        spark, data_dir, keep_daily_activity, "click_log_lines", "device_messages"
    ).read()


def user_latest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's event count, first and last event times, and last resource and device."""
    return replay(spark, data_dir, keep_latest_activity, "device_messages").read()


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention: the share of each cohort that is active on each day.

    A user's cohort is the UTC date of their earliest event; `day_no` is the days since that date.
    """
    events = read_device_events(spark, data_dir)
    active_days = events.select(
        "user_id", utc_date("event_time").alias("day")
    ).distinct()
    cohort_date = F.min("day").over(Window.partitionBy("user_id"))
    # Every user in a cohort is active on day 0, so the maximum count is the cohort size.
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort_date"))
    return (
        active_days.withColumn("cohort_date", cohort_date)
        .groupBy("cohort_date", datediff("day", "cohort_date").alias("day_no"))
        .agg(count("*").alias("n_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("n_users") / col("cohort_size"))
    )
