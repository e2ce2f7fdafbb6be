"""Detection of non-billable clicks: rapid repeat clicks and coordinated click rings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidemark.functions.times import SECOND
from tidemark.operators.debounce import debounce
from tidemark.operators.graphs import connected_components
from tidemark.operators.sessions import with_session_no
from tidemark.operators.skew import skew_join_aggregate
from tidemark.sources.records import read_ad_clicks
from tidemark.workspace import materialize

BILLING_DEBOUNCE_INTERVAL = 10 * SECOND
CO_CLICK_WINDOW = 2 * SECOND


def detect_click_rings(clicks: DataFrame) -> DataFrame:
    """Group users who are connected by clicks on the same ad at most two seconds apart.

    All users in a session of such clicks are connected, so linking each to the session's minimum
    user ID gives the same connected components as linking every pair, with at most one edge per
    click.
    """
    user_clicks = materialize(
        clicks.select("ad_id", "click_time", col("user_id").alias("source"))
    )
    session_keys = ["ad_id", "session_no"]
    session_users = with_session_no(
        user_clicks, ["ad_id"], "click_time", CO_CLICK_WINDOW
    ).drop("click_time")
    session_users = materialize(session_users)
    min_users = session_users.groupBy(*session_keys).agg(
        F.min("source").alias("target")
    )
    rings = connected_components(
        skew_join_aggregate(session_users, min_users, session_keys)
    ).toDF("user_id", "ring_id")
    ring_sizes = rings.groupBy("ring_id").agg(count("*").alias("ring_size"))
    return skew_join_aggregate(rings, ring_sizes, "ring_id").select(
        "user_id", "ring_id", "ring_size"
    )


def _read_identified_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ad_clicks(spark, data_dir).where(col("user_id").isNotNull())


def ad_click_debounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable clicks, at most one per user and ad in any 10 seconds.

    The debounce interval starts at the last billable click; the `n_suppressed` clicks within it do
    not extend it. Clicks with a null `user_id` cannot be compared and are excluded.
    """
    clicks = _read_identified_clicks(spark, data_dir).withColumnRenamed(
        "click_msg_id", "msg_id"
    )
    billable_clicks = debounce(
        clicks, ["user_id", "ad_id"], "click_time", "msg_id", BILLING_DEBOUNCE_INTERVAL
    )
    return billable_clicks.select(
        "msg_id", "user_id", "ad_id", "click_time", "n_suppressed"
    )


def ad_click_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user in a suspected click ring, with the ring's minimum user ID and size."""
    return detect_click_rings(_read_identified_clicks(spark, data_dir))
