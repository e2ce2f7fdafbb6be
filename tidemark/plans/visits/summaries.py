"""Visit summaries and the cart funnel. Events are ordered by event time, then by message ID.

Every metric is an aggregate over the visit, so even a very long visit from a shared account is
partially aggregated map-side instead of being shuffled to a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from tidemark.functions.times import utc_date
from tidemark.operators.sessions import (
    BUCKET_COL,
    join_session_buckets,
    sessionize_buckets,
    with_session_no,
)
from tidemark.plans.sessions.devices import SESSION_GAP
from tidemark.sources.recordings import read_recording
from tidemark.sources.records import (
    ADD_TO_CART,
    PLACE_ORDER,
    PRODUCT_PREFIX,
    device_events,
    read_device_events,
)
from tidemark.workspace import (
    materialize,
    create_scratch_path,
    scratch_scope,
    write_table,
)

VISIT_KEYS = ["user_id", "visit_no"]


def position(*extra_columns: str) -> Column:
    """Build a struct that orders events within a visit and carries `extra_columns` along."""
    return struct("event_time", "msg_id", *extra_columns)


def _materialize_visit_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize the columns needed for visits, so events are decoded once for both passes."""
    return materialize(
        events.select("user_id", "event_time", "msg_id", "resource", *extra_columns)
    )


def visit_events(events: DataFrame) -> DataFrame:
    """Sessionize events and return them with their `visit_no`, ordering columns and resource."""
    sessionized = with_session_no(
        _materialize_visit_events(events), ["user_id"], "event_time", SESSION_GAP
    )
    return sessionized.withColumnRenamed("session_no", "visit_no")


def summarise_visits(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per visit.

    The entry and exit resources come from the first and last event, even if they are null.
    """
    first_event = F.min(position("resource"))
    last_event = F.max(position("resource"))
    return (
        visit_events(events)
        .groupBy(*VISIT_KEYS)
        .agg(
            first_event["event_time"].alias("first_time"),
            last_event["event_time"].alias("last_time"),
            first_event["resource"].alias("entry_resource"),
            last_event["resource"].alias("exit_resource"),
            count("*").alias("n_events"),
            count_distinct("resource").alias("n_resources"),
            count_if(col("resource") == ADD_TO_CART).alias("n_cart_adds"),
        )
    )


@scratch_scope()
def write_visits(messages: DataFrame, output: str) -> DataFrame:
    """Write one row per visit with its entry and exit resources, event count and cart adds."""
    return write_table(summarise_visits(device_events(messages)), output)


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count visits at each funnel stage (product, cart, order) by start date and entry device.

    A visit completes the funnel if and only if a cart add falls between its first product view and
    its last order. Both bounds are aggregates, so only cart adds need joining back to their visit.
    """
    resource = col("resource")
    funnel_events = _materialize_visit_events(events, "device_type")
    buckets = sessionize_buckets(
        funnel_events,
        ["user_id"],
        "event_time",
        SESSION_GAP,
        F.min(position("device_type")).alias("entry"),
        F.min(when(resource.startswith(PRODUCT_PREFIX), position())).alias(
            "first_product"
        ),
        F.max(when(resource == PLACE_ORDER, position())).alias("last_order"),
    ).withColumnRenamed("session_no", "visit_no")
    first_product = (
        F.min("first_product")
        .over(Window.partitionBy(*VISIT_KEYS))
        .alias("first_product")
    )
    buckets = materialize(
        buckets.select(*VISIT_KEYS, BUCKET_COL, "entry", first_product, "last_order")
    )
    cart_adds = funnel_events.where(resource == ADD_TO_CART)
    adds_after_product = (
        join_session_buckets(cart_adds, buckets, ["user_id"], "event_time", SESSION_GAP)
        .where(position() > col("first_product"))
        .select(*VISIT_KEYS, position().alias("first_add"))
    )
    min_aggs = [
        F.min(name).alias(name) for name in ("entry", "first_product", "first_add")
    ]
    return (
        buckets.unionByName(adds_after_product, allowMissingColumns=True)
        .groupBy(*VISIT_KEYS)
        .agg(*min_aggs, F.max("last_order").alias("last_order"))
        .groupBy(utc_date("entry.event_time").alias("start_date"), "entry.device_type")
        .agg(
            count("*").alias("n_visits"),
            count("first_product").alias("n_product"),
            count("first_add").alias("n_cart"),
            count_if(col("first_add") < col("last_order")).alias("n_order"),
        )
    )


def visit_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every visit with its entry and exit resources, event count and cart adds."""
    return write_visits(
        read_recording(spark, data_dir, "device_messages"), create_scratch_path(spark)
    )


def cart_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit counts for the product, cart and order funnel stages per day and device."""
    return compute_funnel(read_device_events(spark, data_dir))
