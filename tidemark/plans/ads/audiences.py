"""Audience estimates. A campaign's audience is the users who clicked one of its impressions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_estimate,
    theta_union,
    when,
)

from tidemark.functions.sketches import PRECISION, hll_sketch, theta_sketch
from tidemark.functions.times import utc_date
from tidemark.operators.ordering import write_sorted
from tidemark.plans.ads.attribution import flag_matched
from tidemark.plans.ads.pairs import read_ad_messages
from tidemark.sources.records import (
    parse_ad_clicks,
    parse_impressions,
    read_ad_clicks,
    read_impressions,
)
from tidemark.streaming.tables import DatePartitionedTable
from tidemark.workspace import materialize, create_scratch_path

# Sketches take up to 256 KB, so a block of this many campaigns stays within 16 MB.
_CAMPAIGNS_PER_BLOCK = 64


def _audience_clicks(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    identified_clicks = clicks.where(col("user_id").isNotNull())
    return flag_matched(identified_clicks, impressions, "campaign").where("matched")


def build_daily_audience_sketches(
    impressions: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Build one HLL `sketch` per campaign and day, to be stored instead of the clicks."""
    return (
        _audience_clicks(impressions, clicks)
        .groupBy("campaign", utc_date("click_time").alias("click_date"))
        .agg(hll_sketch("user_id").alias("sketch"))
    )


def store_daily_audiences(
    impressions: DataFrame,
    clicks: DataFrame,
    output: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write each campaign's audience sketches from raw messages, for `days` or for all days.

    Other date partitions are left unchanged, so a nightly run needs only that day's clicks and the
    impressions starting one hour earlier. Returns the full table for `estimate_cumulative_reach`.
    """
    daily_sketches = build_daily_audience_sketches(
        parse_impressions(impressions), parse_ad_clicks(clicks)
    )
    table = DatePartitionedTable(
        daily_sketches.sparkSession, output, daily_sketches.schema, day="click_date"
    )
    table.rebuild(daily_sketches, days)
    return table.read()


def estimate_cumulative_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each campaign's daily audience and cumulative reach using only stored sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("campaign").orderBy("click_date")
    )
    return daily_sketches.select(
        "campaign",
        "click_date",
        hll_sketch_estimate("sketch").alias("daily_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("reach_estimate"),
    )


def estimate_audience_overlap(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for every pair of campaigns.

    Clicks are first aggregated to one sketch per campaign, so only campaign pairs are generated.
    Campaigns are paired in blocks, so each sketch is shuffled once per block rather than once per
    campaign.
    """
    campaign_impressions = impressions.where(col("campaign").isNotNull())
    sketches = (
        _audience_clicks(campaign_impressions, clicks)
        .groupBy("campaign")
        .agg(theta_sketch("user_id"))
    )
    numbered_sketches = write_sorted(
        sketches.toDF("campaign", "sketch"),
        ["campaign"],
        create_scratch_path(clicks.sparkSession),
    )
    blocks = materialize(
        numbered_sketches.groupBy(
            floor((col("row_no") - 1) / _CAMPAIGNS_PER_BLOCK).alias("block")
        ).agg(collect_list(struct("campaign", "sketch")).alias("members"))
    )
    block_ids = sequence(lit(0), lit(blocks.count() - 1))
    block_pairs = blocks.withColumn("other", explode(block_ids))
    sides = [
        any_value(when(side_condition, col("members")), ignoreNulls=True)
        for side_condition in (
            col("block") <= col("other"),
            col("block") >= col("other"),
        )
    ]
    return (
        block_pairs.groupBy(least("block", "other"), greatest("block", "other"))
        .agg(sides[0].alias("earlier"), sides[1].alias("later"))
        .select(inline("earlier").alias("campaign_a", "a"), "later")
        .select("campaign_a", "a", inline("later").alias("campaign_b", "b"))
        .where(col("campaign_a") < col("campaign_b"))
        .select(
            "campaign_a",
            "campaign_b",
            theta_sketch_estimate(theta_union("a", "b", PRECISION)).alias(
                "union_estimate"
            ),
            theta_sketch_estimate(theta_intersection("a", "b")).alias(
                "shared_estimate"
            ),
        )
    )


def campaign_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's estimated daily audience and cumulative reach."""
    impressions, clicks = read_ad_messages(spark, data_dir)
    return estimate_cumulative_reach(
        store_daily_audiences(impressions, clicks, create_scratch_path(spark))
    )


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated combined and shared audience sizes for every pair of campaigns."""
    return estimate_audience_overlap(
        read_impressions(spark, data_dir), read_ad_clicks(spark, data_dir)
    )
