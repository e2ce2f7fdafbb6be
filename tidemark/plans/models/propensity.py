"""Propensity models for ad clicks and visit-to-order conversion.

Both models are trained in batch and saved as tables. Their queries use a time-based split, training
before a cutoff and scoring from the cutoff onward, so results reflect performance on held-out data.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    substring_index,
    when,
    zeroifnull,
)

from tidemark.functions.times import DAY, HOUR, period_start, seconds_between
from tidemark.operators.odds import fit_odds_model, predict
from tidemark.operators.ordering import top_n_per_group
from tidemark.plans.ads.attribution import flag_clicked
from tidemark.plans.calendar import TRAIN_UNTIL
from tidemark.plans.visits.summaries import VISIT_KEYS, visit_events
from tidemark.sources.records import (
    PLACE_ORDER,
    parse_ad_clicks,
    device_events,
    parse_impressions,
    read_ad_clicks,
    read_device_events,
    read_impressions,
)
from tidemark.streaming.job import Job
from tidemark.streaming.replay import replay
from tidemark.streaming.tables import AppendTable
from tidemark.workspace import (
    materialize,
    create_scratch_path,
    scratch_scope,
    write_table,
)

CLICK_FEATURES = ("campaign", "time_of_day")
ORDER_FEATURES = ("third_page", "second_page", "first_page")

_TIME_OF_DAY_BUCKET = 3 * HOUR
_N_OPENING_EVENTS = 3


def _with_time_of_day(impressions: DataFrame) -> DataFrame:
    midnight, bucket_start = (
        period_start("impression_time", duration)
        for duration in (DAY, _TIME_OF_DAY_BUCKET)
    )
    return impressions.withColumn(
        "time_of_day", seconds_between(midnight, bucket_start).cast("int")
    )


def _train_and_save_click_model(
    labeled_impressions: DataFrame, output: str
) -> DataFrame:
    return write_table(
        fit_odds_model(
            _with_time_of_day(labeled_impressions), CLICK_FEATURES, "clicked"
        ),
        output,
    )


def train_click_model(
    impressions: DataFrame, clicks: DataFrame, output: str
) -> DataFrame:
    """Fit click odds by campaign and time of day from raw messages and save the model as a table."""
    labeled_impressions = flag_clicked(
        parse_impressions(impressions), parse_ad_clicks(clicks)
    )
    return _train_and_save_click_model(labeled_impressions, output)


def score_impressions(
    job: Job, messages: DataFrame, model: DataFrame, since: datetime | None = None
) -> AppendTable:
    """Predict each impression's click probability with a saved model and append it to `scores`."""
    impressions = parse_impressions(messages)
    if since is not None:
        impressions = impressions.where(col("impression_time") >= since)
    scored = predict(_with_time_of_day(impressions), model, CLICK_FEATURES)
    return job.append("scores", scored.select(*impressions.columns, "probability"))


def extract_visit_features(events: DataFrame) -> DataFrame:
    """Extract the first three page types and the `has_order` label for visits with 3+ events.

    `has_order` considers only events after the third, which prevents label leakage.
    """
    is_order = col("resource") == PLACE_ORDER
    sessionized_events = materialize(visit_events(events))
    order_counts = (
        sessionized_events.where(is_order)
        .groupBy(*VISIT_KEYS)
        .agg(count("*").alias("orders"))
    )

    def page_type_at(position: int) -> Column:
        return F.max(
            when(col("place") == position, substring_index("resource", "/", 1))
        )

    return (
        top_n_per_group(
            sessionized_events, VISIT_KEYS, ["event_time", "msg_id"], _N_OPENING_EVENTS
        )
        .groupBy(*VISIT_KEYS)
        .agg(
            F.min("event_time").alias("first_time"),
            page_type_at(1).alias("first_page"),
            page_type_at(2).alias("second_page"),
            page_type_at(3).alias("third_page"),
            count("*").alias("opening_events"),
            count_if(is_order).alias("opening_orders"),
        )
        .where(col("opening_events") == _N_OPENING_EVENTS)
        .join(order_counts, VISIT_KEYS, "left")
        .withColumn("has_order", zeroifnull("orders") > col("opening_orders"))
        .select("user_id", "first_time", *ORDER_FEATURES, "has_order")
    )


@scratch_scope()
def _write_visit_features(events: DataFrame, output: str) -> DataFrame:
    return write_table(extract_visit_features(events), output)


def _train_and_save_order_model(visit_features: DataFrame, output: str) -> DataFrame:
    return write_table(
        fit_odds_model(visit_features, ORDER_FEATURES, "has_order"), output
    )


def train_order_model(messages: DataFrame, output: str) -> DataFrame:
    """Fit order odds by a visit's first three page types from raw messages and save the model."""
    return _train_and_save_order_model(
        extract_visit_features(device_events(messages)), output
    )


def ad_click_model(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train on impressions before `train_until`, score the rest as a stream and join their labels."""
    impressions = read_impressions(spark, data_dir)
    clicks = read_ad_clicks(spark, data_dir)
    labeled_impressions = materialize(flag_clicked(impressions, clicks).drop("ad_id"))
    is_training = col("impression_time") < train_until
    model = _train_and_save_click_model(
        labeled_impressions.where(is_training), create_scratch_path(spark)
    )
    scoring_plan = partial(score_impressions, model=model, since=train_until)
    scores = replay(spark, data_dir, scoring_plan, "impression_messages").read()
    holdout_labels = labeled_impressions.where(~is_training).select(
        "impression_msg_id", "clicked"
    )
    return scores.join(holdout_labels, "impression_msg_id").select(
        col("impression_msg_id").alias("msg_id"), "campaign", "clicked", "probability"
    )


def visit_order_model(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train on visits before `train_until` and score the rest from their first three events."""
    visit_features = _write_visit_features(
        read_device_events(spark, data_dir), create_scratch_path(spark)
    )
    is_training = col("first_time") < train_until
    model = _train_and_save_order_model(
        visit_features.where(is_training), create_scratch_path(spark)
    )
    scored = predict(visit_features.where(~is_training), model, ORDER_FEATURES)
    return scored.select("user_id", "first_time", "has_order", "probability")
