"""Streaming and batch interval joins of each click to its ad's impressions in the prior hour.

Both interval bounds are inclusive. The streaming joins use one global watermark: the minimum over
the two streams of the maximum event time minus that stream's delay. They drop incoming messages at
or before the watermark and evict state that can no longer match. The batch rebuild drops nothing.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tidemark.functions.times import DAY, HOUR, MICROSECOND, MINUTE, shift, utc_date
from tidemark.operators.interval_join import (
    TASK_PAIRS,
    TASK_ROWS,
    JoinSide,
    Spread,
    interval_join,
    compute_salt_table,
    deduplicate_unmatched,
)
from tidemark.operators.ordering import trailing_sum
from tidemark.plans.calendar import RESTART_AT
from tidemark.sources.decoding import rejected_messages
from tidemark.sources.recordings import read_recording
from tidemark.sources.records import (
    parse_ad_clicks,
    decode_ad_clicks,
    decode_impressions,
    parse_impressions,
)
from tidemark.streaming.job import Job
from tidemark.streaming.joins import join_streams
from tidemark.streaming.replay import ReplayBatches, replay_by_day
from tidemark.streaming.settings import NO_DATA_BATCHES_CONF, STREAM_JOIN_CONF
from tidemark.streaming.tables import BatchTable, DatePartitionedTable
from tidemark.workspace import cached, materialize, create_scratch_path, write_table

CLICK_WINDOW = HOUR
IMPRESSION_DELAY = 60 * MINUTE
CLICK_DELAY = 120 * MINUTE

AD_RECORDINGS = ("impression_messages", "ad_click_messages")

# Fraction of messages sampled to detect hot ads. One task's worth of rows yields about 100 samples.
_SAMPLE_FRACTION = 0.02

_OUTCOME_SCHEMA = "impression_msg_id bigint, click_msg_id bigint, ad_id string, impression_time timestamp"


def _build_join_sides(
    impressions: DataFrame, clicks: DataFrame
) -> tuple[JoinSide, JoinSide]:
    impression_side = JoinSide(impressions, "impression_time", IMPRESSION_DELAY)
    return impression_side, JoinSide(clicks, "click_time", CLICK_DELAY)


def estimate_salt_table(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Estimate the salt table for ads where a single hour of stored messages would skew the join.

    Only a sample is decoded. Salting affects how rows are partitioned, never the join result.
    """
    sampled_impressions = parse_impressions(
        impressions.sample(_SAMPLE_FRACTION, seed=0)
    )
    sampled_clicks = parse_ad_clicks(clicks.sample(_SAMPLE_FRACTION, seed=0))
    return compute_salt_table(
        *_build_join_sides(sampled_impressions, sampled_clicks),
        "ad_id",
        CLICK_WINDOW,
        _SAMPLE_FRACTION,
    )


def write_lanes(impressions: DataFrame, clicks: DataFrame, output: str) -> DataFrame:
    """Write the salt table for ads too large for one task; pass it to a stream join as `lanes`."""
    return write_table(estimate_salt_table(impressions, clicks), output)


def _salt_table_if_large(impressions: DataFrame, clicks: DataFrame) -> DataFrame | None:
    n_impressions = impressions.count()
    n_clicks = clicks.count()
    if (
        n_impressions * n_clicks <= TASK_PAIRS
        and max(n_impressions, n_clicks) <= TASK_ROWS
    ):
        return None
    return materialize(estimate_salt_table(impressions, clicks))


def _build_stream_join(
    job: Job,
    name: str,
    sources: tuple[DataFrame, DataFrame],
    how: str,
    spread: Spread | None,
    lanes: DataFrame | None,
    within: timedelta = CLICK_WINDOW,
) -> DataFrame:
    """Return the joined stream, and register a dead-letter stream for malformed messages."""
    if spread is not None and lanes is not None:
        raise ValueError("give either a spread or a lane table, not both")
    impressions, clicks = sources
    rejected_impressions = rejected_messages(decode_impressions(impressions))
    rejected_clicks = rejected_messages(decode_ad_clicks(clicks))
    rejects = rejected_impressions.withColumn("source", lit("impressions")).unionByName(
        rejected_clicks.withColumn("source", lit("clicks"))
    )
    job.append("rejects", rejects)
    sides = _build_join_sides(parse_impressions(impressions), parse_ad_clicks(clicks))
    lanes = lanes if spread is None else spread.as_table(job.spark, "ad_id")
    return join_streams(job, name, sides, sources, "ad_id", within, how, lanes)


def append_pairs(
    job: Job,
    impressions: DataFrame,
    clicks: DataFrame,
    spread: Spread | None = None,
    within: timedelta = CLICK_WINDOW,
    lanes: DataFrame | None = None,
) -> BatchTable:
    """Append each matching impression-click pair to `pairs`, tagged with the run number.

    Hot ads are salted according to `spread` or `lanes`, defaulting to the previous run's salting.
    For each ad, a change takes effect from the first hour with no messages buffered in state yet.
    """
    job.pin("within", within)
    pairs = _build_stream_join(
        job, "pairs", (impressions, clicks), "inner", spread, lanes, within
    ).select(
        "impression_msg_id",
        "click_msg_id",
        "ad_id",
        "campaign",
        "impression_time",
        "user_id",
        "click_time",
        lit(job.run_no).alias("run_no"),
    )
    return job.append_watermarked("pairs", pairs, STREAM_JOIN_CONF)


def append_outcomes(
    job: Job,
    impressions: DataFrame,
    clicks: DataFrame,
    spread: Spread | None = None,
    lanes: DataFrame | None = None,
) -> BatchTable:
    """Append pairs to `outcomes`, plus unclicked impressions once the watermark expires them."""
    joined = _build_stream_join(
        job, "outcomes", (impressions, clicks), "left_outer", spread, lanes
    )
    table = BatchTable(job.spark, job.path("outcomes"), _OUTCOME_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            table.write(deduplicate_unmatched(batch, "click_msg_id"), batch_id)

    outcomes = joined.drop("campaign", "user_id", "click_time")
    job.each_batch(
        "outcomes",
        outcomes,
        write_batch,
        [table],
        settings={**STREAM_JOIN_CONF, **NO_DATA_BATCHES_CONF},
    )
    return table


def rebuild_pairs(
    impressions: DataFrame,
    clicks: DataFrame,
    output: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Rebuild the pairs from raw messages for the given impression dates, or for all dates."""
    parsed_impressions = parse_impressions(impressions).drop("campaign")
    parsed_clicks = parse_ad_clicks(clicks)
    if days is not None:
        parsed_impressions = parsed_impressions.where(
            utc_date("impression_time").isin(list(days))
        )
        parsed_clicks = parsed_clicks.where(
            utc_date("click_time").isin([*days, *(day + DAY for day in days)])
        )
    salt_table = _salt_table_if_large(impressions, clicks)
    pairs = interval_join(
        *_build_join_sides(parsed_impressions, parsed_clicks),
        "ad_id",
        CLICK_WINDOW,
        lanes=salt_table,
    ).select(
        "impression_msg_id",
        "click_msg_id",
        "ad_id",
        "user_id",
        "click_time",
        utc_date("impression_time").alias("impression_date"),
    )
    table = DatePartitionedTable(
        pairs.sparkSession, output, pairs.schema, day="impression_date"
    )
    table.rebuild(pairs, days)
    return table.read()


def count_missed_pairs(
    impressions: DataFrame, clicks: DataFrame, found: DataFrame
) -> DataFrame:
    """Count the pairs in the raw messages, and those missing from `found`, per impression date.

    Pairs are not materialized: each impression has one per click on its ad in the following hour.
    """
    parsed_impressions = parse_impressions(impressions)
    window_ends = parsed_impressions.select(
        "ad_id", shift("impression_time", CLICK_WINDOW), lit(1), lit(0)
    )
    counts_by_time = (
        window_ends.union(
            parse_ad_clicks(clicks).select("ad_id", "click_time", lit(0), lit(1))
        )
        .toDF("ad_id", "at", "closing", "clicks")
        .groupBy("ad_id", "at")
        .agg(F.sum("closing").alias("closing"), F.sum("clicks").alias("clicks"))
    )
    emitted_counts = found.groupBy(
        utc_date("impression_time").alias("impression_date")
    ).count()
    return (
        trailing_sum(
            counts_by_time,
            ["ad_id"],
            "at",
            "clicks",
            CLICK_WINDOW + MICROSECOND,
            "in_hour",
        )
        .groupBy(utc_date(shift("at", -CLICK_WINDOW)).alias("impression_date"))
        .agg(F.sum(col("closing") * col("in_hour")).alias("n_pairs"))
        .where(col("n_pairs") > 0)
        .join(emitted_counts, "impression_date", "left")
        .withColumn("n_missed", col("n_pairs") - zeroifnull("count"))
        .withColumn("missed_share", col("n_missed") / col("n_pairs"))
        .drop("count")
    )


def stored_pairs(spark: SparkSession, job_output: str) -> DataFrame:
    """Read the pairs from a streaming join's output directory."""
    return BatchTable(spark, f"{job_output}/pairs").read()


def write_reconciliation(
    impressions: DataFrame, clicks: DataFrame, found: DataFrame, output: str
) -> DataFrame:
    """Write daily counts of the pairs a streaming join missed, to identify days to backfill."""
    return write_table(count_missed_pairs(impressions, clicks, found), output)


def read_ad_messages(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw impression and click messages, in that order."""
    return [read_recording(spark, data_dir, name) for name in AD_RECORDINGS]


def _bind_salt_table(spark: SparkSession, data_dir: str, plan: Callable) -> Callable:
    return partial(plan, lanes=_salt_table_if_large(*read_ad_messages(spark, data_dir)))


def ad_click_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs emitted by the watermarked join, with one micro-batch per day."""
    plan = _bind_salt_table(spark, data_dir, append_pairs)
    return replay_by_day(spark, data_dir, plan, *AD_RECORDINGS).read().drop("run_no")


def impression_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs and the impressions that expired unclicked, with one micro-batch per day."""
    plan = _bind_salt_table(spark, data_dir, append_outcomes)
    return replay_by_day(spark, data_dir, plan, *AD_RECORDINGS).read()


def ad_join_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_AT
) -> DataFrame:
    """Return the pairs emitted by a restarted join, including those that span the restart."""
    plan = _bind_salt_table(spark, data_dir, append_pairs)
    with ReplayBatches.cut_at(spark, data_dir, [stop_at], *AD_RECORDINGS) as batches:
        batches.run(0, plan)
        pairs = batches.run(1, plan)
    return pairs.read().select("impression_msg_id", "click_msg_id", "ad_id", "run_no")


def ad_join_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all pairs in batch, including late messages that the streaming join dropped."""
    impressions, clicks = read_ad_messages(spark, data_dir)
    return rebuild_pairs(impressions, clicks, create_scratch_path(spark))


def ad_join_reconciliation(
    spark: SparkSession, data_dir: str, job_output: str | None = None
) -> DataFrame:
    """Return daily counts of the pairs the streaming join missed, to identify days to backfill.

    If `job_output` is not given, the join is replayed with one micro-batch per day.
    """
    if job_output is None:
        streamed_pairs = ad_click_interval_join(spark, data_dir)
    else:
        streamed_pairs = stored_pairs(spark, job_output)
    return count_missed_pairs(*read_ad_messages(spark, data_dir), streamed_pairs)
