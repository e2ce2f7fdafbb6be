"""Registry of CLI jobs, with their inputs and default triggers."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.times import parse_duration
from tidemark.operators.interval_join import Spread
from tidemark.plans.ads import attribution, audiences, pairs
from tidemark.plans.clicklog import jobs as clicklog
from tidemark.plans.devices import counts as device_counts
from tidemark.plans.devices import delivery, recovery
from tidemark.plans.heroes import headcount
from tidemark.plans.heroes import jobs as heroes
from tidemark.plans.models import propensity, recommendations
from tidemark.plans.sessions import activity
from tidemark.plans.sessions import devices as device_sessions
from tidemark.plans.text import jobs as text
from tidemark.plans.ticks import jobs as ticks
from tidemark.plans.topics import ingest, repair, subscriptions
from tidemark.plans.users import activity as user_activity
from tidemark.plans.users import enrichment, profiles
from tidemark.plans.visits import abandonment, summaries
from tidemark.plans.words import counts as word_counts
from tidemark.plans.words import lateness, trends
from tidemark.sources import live, schemas
from tidemark.sources.recordings import read_topics
from tidemark.streaming.job import AS_FAST_AS_POSSIBLE


class InputSpec(NamedTuple):
    """A job input: the function that opens its path or URI, and its help text."""

    open: Callable[[SparkSession, str], object]
    help: str


class Option(NamedTuple):
    """A job keyword argument, passed on the command line as a string or a table path."""

    name: str
    parse: Callable[[str], object]
    help: str
    is_table: bool = False


class Command(NamedTuple):
    """A job function and its inputs, in argument order. Only streaming jobs have a trigger.

    A job with no inputs operates on an existing output and receives the SparkSession instead.
    """

    function: Callable
    inputs: Mapping[str, InputSpec]
    trigger: str | None = None
    options: tuple[Option, ...] = ()


def _read_messages(spark: SparkSession, path: str) -> DataFrame:
    return schemas.conform_to_schema(spark.read.parquet(path), schemas.TEXT_MESSAGE)


def _parse_dates(listed: str) -> list[date]:
    return [date.fromisoformat(day) for day in listed.split(",")]


TOPIC = InputSpec(
    live.topic_stream,
    "kafka://host:port/topic, a Parquet folder, or FOLDER?format=text",
)
BINARY_TOPIC = TOPIC._replace(open=partial(live.topic_stream, binary=True))
TEXT = InputSpec(
    live.text_stream, "socket://host:port, a Parquet folder, or FOLDER?format=text"
)
TICKS = InputSpec(
    live.tick_stream, "rate://rows-per-second, or a folder of Parquet ticks"
)
FILES = InputSpec(live.file_lines, "a folder of text or JSON-lines files")
NEW_FILES = FILES._replace(open=partial(live.file_lines, streaming=True))
NEW_USERS = InputSpec(
    partial(live.user_exports, streaming=True),
    "a folder of user exports; add ?format=json for JSON",
)
USERS = NEW_USERS._replace(
    open=lambda spark, folder: partial(live.user_exports, spark, folder)
)
MESSAGES = InputSpec(_read_messages, "a Parquet table of messages")
MODEL = InputSpec(
    lambda spark, path: spark.read.parquet(path), "the table of a saved model"
)
TOPIC_TABLES = InputSpec(
    read_topics, "a folder with a Parquet table of messages for each topic"
)
RECEIPTS = InputSpec(
    lambda spark, path: schemas.conform_to_schema(
        spark.read.parquet(path), schemas.RECEIPT
    ),
    "a Parquet table of an ingest's receipts",
)
JOIN_OUTPUT = InputSpec(
    pairs.stored_pairs, "the output folder of ad_click_interval_join"
)
COUNT_STATE = InputSpec(
    word_counts.stored_state, "the checkpoint folder of a watermarked count"
)

SALTING = Option(
    "spread", Spread.parse, "busy ads to split, as lanes=16&left=AD&right=AD&right=AD"
)
SALT_BUCKETS = Option("lanes", str, "the table that ad_join_lanes wrote", is_table=True)
DAYS = Option(
    "days", _parse_dates, "the dates to replace, comma-separated (default: all)"
)
WINDOW = Option(
    "window", parse_duration, "the length of a window, such as '10 minutes'"
)
SLIDE = Option(
    "slide", parse_duration, "the time from the start of one window to the next"
)
DELAY = Option(
    "delay", parse_duration, "how far the watermark trails the greatest event time"
)
GAP = Option(
    "gap", parse_duration, "the longest pause within a session, such as '5 minutes'"
)
WITHIN = Option(
    "within", parse_duration, "how long after an impression a click still matches"
)

_ONE_TOPIC = {"source": TOPIC}
_WITH_USERS = {"source": TOPIC, "users": USERS}
_AD_TOPICS = {"impressions": TOPIC, "clicks": TOPIC}
_AD_MESSAGES = {"impressions": MESSAGES, "clicks": MESSAGES}

COMMANDS = {
    "click_log_stream_ingest": Command(
        clicklog.ingest_clicks, {"source": NEW_FILES}, AS_FAST_AS_POSSIBLE
    ),
    "click_log_batch_report": Command(clicklog.write_click_report, {"source": FILES}),
    "cart_click_extract": Command(clicklog.write_cart_clicks, {"source": FILES}),
    "click_log_sorted_export": Command(clicklog.write_sorted_clicks, {"source": FILES}),
    "click_log_file_audit": Command(clicklog.write_file_audit, {"source": FILES}),
    "hero_department_routing": Command(
        heroes.route_heroes, {"source": BINARY_TOPIC}, "3 seconds"
    ),
    "hero_current_roster": Command(
        heroes.keep_roster, {"source": BINARY_TOPIC}, "3 seconds"
    ),
    "hero_department_headcount": Command(
        headcount.keep_headcounts, {"source": BINARY_TOPIC}, "1 minute"
    ),
    "tick_derived_columns": Command(
        ticks.append_multiples, {"source": TICKS}, "5 seconds"
    ),
    "tick_fanout": Command(ticks.fan_out_multiples, {"source": TICKS}, "3 seconds"),
    "word_tumbling_counts": Command(
        word_counts.keep_tumbling_counts, _ONE_TOPIC, "5 seconds", (WINDOW,)
    ),
    "word_sliding_counts": Command(
        word_counts.keep_sliding_counts, _ONE_TOPIC, "5 seconds", (WINDOW, SLIDE)
    ),
    "word_watermarked_counts": Command(
        word_counts.keep_watermarked_counts, _ONE_TOPIC, "5 seconds", (WINDOW, DELAY)
    ),
    "word_update_changelog": Command(
        word_counts.keep_changelog, _ONE_TOPIC, "5 seconds", (WINDOW,)
    ),
    "word_closed_windows": Command(
        word_counts.append_closed_windows, _ONE_TOPIC, "5 seconds", (WINDOW, DELAY)
    ),
    "word_hourly_rollup": Command(
        word_counts.append_closed_hours, _ONE_TOPIC, "5 seconds"
    ),
    "word_state_inventory": Command(
        word_counts.write_state_inventory, {"state": COUNT_STATE}
    ),
    "word_late_records": Command(lateness.keep_late_records, _ONE_TOPIC, "5 seconds"),
    "word_watermark_progress": Command(
        lateness.keep_watermark_metrics, _ONE_TOPIC, "5 seconds"
    ),
    "word_top_per_window": Command(trends.keep_leaderboard, _ONE_TOPIC, "5 seconds"),
    "running_word_count": Command(
        text.keep_running_count, {"source": TEXT}, AS_FAST_AS_POSSIBLE
    ),
    "word_count_snapshots": Command(text.keep_snapshots, {"source": TEXT}, "1 hour"),
    "word_count_changelog": Command(
        text.keep_count_changes, {"source": TEXT}, "5 seconds"
    ),
    "frequent_words_estimate": Command(
        text.keep_frequent_words, {"source": TEXT}, "5 seconds"
    ),
    "device_counts_and_iphone_route": Command(
        device_counts.count_and_route, _ONE_TOPIC, "3 seconds", (WINDOW, DELAY)
    ),
    "device_counts_restart": Command(
        device_counts.keep_event_counts, _ONE_TOPIC, "3 seconds"
    ),
    "device_late_correction": Command(
        device_counts.repair_stored_counts, {"source": MESSAGES}, options=(WINDOW,)
    ),
    "active_users_estimate": Command(
        device_counts.keep_active_users, _ONE_TOPIC, "3 seconds"
    ),
    "device_message_quarantine": Command(
        delivery.quarantine_messages, _ONE_TOPIC, "3 seconds"
    ),
    "device_event_store": Command(recovery.store_events, _ONE_TOPIC, "1 minute"),
    "device_quarantine_replay": Command(recovery.replay_quarantine, {}),
    "device_event_resequencing": Command(
        recovery.resequence_events, _ONE_TOPIC, "1 minute", (DELAY,)
    ),
    "device_event_archive": Command(delivery.archive_events, _ONE_TOPIC, "1 minute"),
    "device_retry_dedup": Command(
        delivery.remove_retries, _ONE_TOPIC, "3 seconds", (DELAY,)
    ),
    "device_type_fanout_retry": Command(
        delivery.route_by_type, _ONE_TOPIC, "3 seconds"
    ),
    "device_user_inner_join": Command(
        enrichment.enrich_known_users, _WITH_USERS, "3 seconds"
    ),
    "device_user_left_join": Command(
        enrichment.enrich_all_messages, _WITH_USERS, "3 seconds"
    ),
    "device_refreshed_enrichment": Command(
        enrichment.enrich_as_of_arrival, _WITH_USERS, "1 minute"
    ),
    "location_window_counts": Command(
        enrichment.keep_location_counts, _WITH_USERS, "5 minutes"
    ),
    "user_profile_upsert": Command(
        profiles.keep_profiles, {"source": NEW_USERS}, "1 minute"
    ),
    "user_profile_history": Command(
        profiles.keep_profile_history, {"source": NEW_USERS}, "1 minute"
    ),
    "web_app_daily_activity": Command(
        user_activity.keep_daily_activity,
        {"web": NEW_FILES, "devices": TOPIC},
        "1 minute",
    ),
    "user_latest_activity": Command(
        user_activity.keep_latest_activity, _ONE_TOPIC, "3 seconds"
    ),
    "session_counts": Command(
        activity.write_sessions, {"source": FILES}, options=(GAP,)
    ),
    "session_incremental_merge": Command(
        activity.keep_sessions, {"source": NEW_FILES}, "1 minute", (GAP,)
    ),
    "device_closed_sessions": Command(
        device_sessions.append_closed_sessions, _ONE_TOPIC, "1 minute"
    ),
    "visit_summaries": Command(summaries.write_visits, {"source": MESSAGES}),
    "cart_abandonment_alerts": Command(
        abandonment.keep_abandoned_carts, _ONE_TOPIC, "1 minute"
    ),
    "ad_click_interval_join": Command(
        pairs.append_pairs, _AD_TOPICS, "3 seconds", (SALTING, SALT_BUCKETS, WITHIN)
    ),
    "impression_outcomes": Command(
        pairs.append_outcomes, _AD_TOPICS, "3 seconds", (SALTING, SALT_BUCKETS)
    ),
    "ad_join_lanes": Command(pairs.write_lanes, _AD_MESSAGES),
    "ad_join_reconciliation": Command(
        pairs.write_reconciliation, {**_AD_MESSAGES, "joined": JOIN_OUTPUT}
    ),
    "ad_join_backfill": Command(pairs.rebuild_pairs, _AD_MESSAGES, options=(DAYS,)),
    "campaign_hourly_click_rate": Command(
        attribution.keep_click_rates, _AD_TOPICS, "5 minutes"
    ),
    "store_daily_audiences": Command(
        audiences.store_daily_audiences, _AD_MESSAGES, options=(DAYS,)
    ),
    "topic_ingest_group": Command(
        ingest.ingest_topics,
        {"devices": TOPIC, **_AD_TOPICS, "words": TOPIC},
        "3 seconds",
    ),
    "delimited_line_quarantine": Command(
        ingest.sort_delimited_lines, {"words": MESSAGES, "activity": FILES}
    ),
    "topic_ingest_repair": Command(
        repair.repair_ingest, {"topics": TOPIC_TABLES, "receipts": RECEIPTS}
    ),
    "latest_offset_resume": Command(
        subscriptions.copy_messages, _ONE_TOPIC, "5 seconds"
    ),
    "broker_topic_relay": Command(
        subscriptions.relay_topics,
        {"heroes": BINARY_TOPIC, "devices": TOPIC},
        "3 seconds",
    ),
    "train_click_model": Command(propensity.train_click_model, _AD_MESSAGES),
    "score_impressions": Command(
        propensity.score_impressions, {"source": TOPIC, "model": MODEL}, "3 seconds"
    ),
    "train_order_model": Command(propensity.train_order_model, {"source": MESSAGES}),
    "product_recommendations": Command(
        recommendations.write_recommendations, {"source": MESSAGES}
    ),
}
