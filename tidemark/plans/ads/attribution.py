"""Click attribution to impressions and campaigns, without materializing impression-click pairs.

A click matches every impression of its ad from 0 to 1 hour earlier. It is attributed to the latest
match, with ties broken by the highest message id. Matching uses event time only, so late messages
are never dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tidemark.functions.times import HOUR, MINUTE, period_start, seconds_between, shift
from tidemark.operators.lookups import (
    as_of_join,
    flag_followed_by_event,
    flag_from_event_bounds,
    summarise_event_bounds,
)
from tidemark.operators.skew import skew_join_aggregate
from tidemark.plans.ads.pairs import AD_RECORDINGS, CLICK_WINDOW
from tidemark.plans.users.profiles import get_current_locations
from tidemark.sources.decoding import prefilter_by_text
from tidemark.sources.recordings import read_recording
from tidemark.sources.records import (
    ADD_TO_CART,
    parse_ad_clicks,
    device_events,
    parse_impressions,
    read_ad_clicks,
    read_impressions,
)
from tidemark.streaming.job import Job
from tidemark.streaming.patterns import maintain_summary
from tidemark.streaming.replay import replay
from tidemark.streaming.tables import UpsertTable
from tidemark.workspace import materialize

CONVERSION_WINDOW = HOUR
CANDIDATE_LIMIT_MINUTES = (1, 5, 15, 30, 60, 120, 360, 1440)


def attribute_clicks(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Join each click to its ad's latest impression in the prior hour, dropping unmatched clicks."""
    candidates = impressions.select(
        "ad_id", "impression_time", "impression_msg_id", "campaign"
    )
    joined = as_of_join(
        clicks, candidates, ["ad_id"], "click_time", "impression_time", CLICK_WINDOW
    )
    return joined.where(col("impression_msg_id").isNotNull())


def flag_clicked(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Add `clicked`: whether the ad was clicked within the hour after the impression."""
    click_times = clicks.select("ad_id", "click_time")
    start = col("impression_time")
    return flag_followed_by_event(
        impressions, click_times, "ad_id", start, "click_time", CLICK_WINDOW, "clicked"
    )


def flag_matched(
    clicks: DataFrame, impressions: DataFrame, *label_cols: str
) -> DataFrame:
    """Add `matched`: whether the ad had an impression in the prior hour, per `label_cols`."""
    impression_times = impressions.select("ad_id", "impression_time", *label_cols)
    start = shift("click_time", -CLICK_WINDOW)
    return flag_followed_by_event(
        clicks,
        impression_times,
        "ad_id",
        start,
        "impression_time",
        CLICK_WINDOW,
        "matched",
    )


def _hourly_ad_facts(batch: DataFrame) -> DataFrame:
    """Return a batch's impressions and, per ad and hour, the click bounds needed to flag them."""
    impressions = (
        batch.where(col("impression_time").isNotNull())
        .drop("click_time")
        .withColumn("period", period_start("impression_time", CLICK_WINDOW))
    )
    clicks = batch.where(col("click_time").isNotNull()).select("ad_id", "click_time")
    click_bounds = summarise_event_bounds(clicks, "ad_id", "click_time", CLICK_WINDOW)
    return impressions.unionByName(click_bounds, allowMissingColumns=True)


def _compute_click_rates(facts: DataFrame) -> DataFrame:
    impression_time = col("impression_time")
    impressions = facts.where(impression_time.isNotNull()).select(
        "ad_id", "campaign", "impression_time"
    )
    click_bounds = (
        facts.where(impression_time.isNull())
        .groupBy("ad_id", "period")
        .agg(
            F.max("last_event").alias("last_event"),
            F.min("next_event").alias("next_event"),
        )
    )
    return (
        flag_from_event_bounds(
            impressions, click_bounds, "ad_id", impression_time, CLICK_WINDOW, "clicked"
        )
        .groupBy("campaign", period_start(impression_time, HOUR).alias("hour_start"))
        .agg(count("*").alias("n_impressions"), count_if("clicked").alias("n_clicked"))
        .withColumn("click_rate", col("n_clicked") / col("n_impressions"))
    )


def keep_click_rates(
    job: Job, impressions: DataFrame, clicks: DataFrame
) -> UpsertTable:
    """Upsert each campaign's hourly click-through rate into `click_rates`, including late data."""
    parsed_impressions = parse_impressions(impressions).select(
        "ad_id", "campaign", "impression_time"
    )
    parsed_clicks = parse_ad_clicks(clicks).select("ad_id", "click_time")
    return maintain_summary(
        job,
        "click_rates",
        parsed_impressions.unionByName(parsed_clicks, allowMissingColumns=True),
        to_facts=_hourly_ad_facts,
        summarise=_compute_click_rates,
        period="period",
        keys=["campaign", "hour_start"],
        reads_twice=True,
    )


def _load_attributed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute_clicks(
        read_impressions(spark, data_dir), read_ad_clicks(spark, data_dir)
    )


def campaign_hourly_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of impressions that were clicked, per campaign and hour."""
    return replay(spark, data_dir, keep_click_rates, *AD_RECORDINGS).read()


def ad_click_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attributed click with its last-touch impression, so no click is counted twice."""
    delay = seconds_between("impression_time", "click_time")
    return _load_attributed_clicks(spark, data_dir).select(
        "click_msg_id",
        "impression_msg_id",
        "ad_id",
        "campaign",
        delay.alias("delay_seconds"),
    )


def unmatched_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks the one-hour join excludes, with a reason: unknown ad, too early or expired."""
    impressions = materialize(
        read_impressions(spark, data_dir).select("ad_id", "impression_time")
    )
    unmatched = flag_matched(read_ad_clicks(spark, data_dir), impressions).where(
        ~col("matched")
    )
    first_impressions = impressions.groupBy("ad_id").agg(
        F.min("impression_time").alias("debut")
    )
    reason = (
        when(col("debut").isNull(), "unknown_ad")
        .when(col("debut") > col("click_time"), "too_early")
        .otherwise("expired")
    )
    return skew_join_aggregate(unmatched, first_impressions, "ad_id", "left").select(
        "click_msg_id", "ad_id", "user_id", "click_time", reason.alias("reason")
    )


def campaign_location_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attributed clicks and distinct users per campaign and current user location."""
    locations = get_current_locations(read_recording(spark, data_dir, "user_details"))
    return (
        _load_attributed_clicks(spark, data_dir)
        .groupBy("campaign", "user_id")
        .count()
        .join(locations, "user_id", "left")
        .groupBy("campaign", "user_location")
        .agg(F.sum("count").alias("n_clicks"), count("user_id").alias("n_users"))
    )


def campaign_cart_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's share of attributed clicks whose user adds to cart within an hour."""
    messages = read_recording(spark, data_dir, "device_messages")
    events = device_events(prefilter_by_text(messages, "payload", ADD_TO_CART))
    cart_events = events.where(col("resource") == ADD_TO_CART).select(
        "user_id", "event_time"
    )
    attributed_clicks = _load_attributed_clicks(spark, data_dir)
    click_time = col("click_time")
    return (
        flag_followed_by_event(
            attributed_clicks,
            cart_events,
            "user_id",
            click_time,
            "event_time",
            CONVERSION_WINDOW,
            "won",
        )
        .groupBy("campaign")
        .agg(count("*").alias("n_clicks"), count_if("won").alias("n_converted"))
        .withColumn("conversion_rate", col("n_converted") / col("n_clicks"))
    )


def ad_click_delay_curve(
    spark: SparkSession,
    data_dir: str,
    limit_minutes: Sequence[int] = CANDIDATE_LIMIT_MINUTES,
) -> DataFrame:
    """Return the fraction of clicks that a join would match under each candidate time bound."""
    impressions = read_impressions(spark, data_dir).select("ad_id", "impression_time")
    clicks = read_ad_clicks(spark, data_dir).select("ad_id", "click_time")

    def count_matches(minutes: int) -> Column:
        is_within_limit = col("click_time") <= shift(
            "impression_time", minutes * MINUTE
        )
        return struct(
            lit(minutes).alias("limit_minutes"),
            count("*").alias("n_clicks"),
            count_if(is_within_limit).alias("n_matched"),
        )

    return (
        as_of_join(clicks, impressions, ["ad_id"], "click_time", "impression_time")
        .agg(array(*map(count_matches, limit_minutes)).alias("candidates"))
        .select(inline("candidates"))
        .withColumn("matched_share", try_divide("n_matched", "n_clicks"))
    )
