"""Sessionization: grouping each key's events into maximal runs with no gap above a timeout.

Spark's `session_window` sorts all events of a key in one task. Here events are first pre-aggregated
into time buckets one gap long, so no bucket can contain a session boundary. That aggregation is
partitioned by key and time, and leaves even the hottest key with only one row per bucket to merge.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros, when

from tidemark.functions.times import period_start, shift
from tidemark.operators.skew import skew_join_aggregate

BUCKET_COL = "_cell"


def sessions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    expiry: Column | None = None,
) -> DataFrame:
    """Return one row per session: the keys, `session_start`, `session_end` and event count `n`.

    An event keeps its session open for `gap`, or until its own `expiry`, which must be no earlier.
    An event at exactly that time still belongs to the session.
    """
    return merge_intervals(
        _aggregate_buckets(events, keys, time_col, gap, expiry),
        keys,
        F.sum("n").alias("n"),
    )


def sessionize_buckets(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta, *aggs: Column
) -> DataFrame:
    """Return one row per key and time bucket, with `aggs` over its events and its `session_no`."""
    return assign_session_numbers(
        _aggregate_buckets(events, keys, time_col, gap, None, *aggs), keys
    )


def join_session_buckets(
    events: DataFrame,
    buckets: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
) -> DataFrame:
    """Join each event to its row in `buckets`, the output of `sessionize_buckets`."""
    bucketed = events.withColumn(BUCKET_COL, period_start(time_col, gap))
    return skew_join_aggregate(bucketed, buckets, [*keys, BUCKET_COL]).drop(BUCKET_COL)


def with_session_no(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Add `session_no`, which numbers each key's sessions from 1. Reads `events` twice."""
    buckets = sessionize_buckets(events, keys, time_col, gap).select(
        *keys, BUCKET_COL, "session_no"
    )
    return join_session_buckets(events, buckets, keys, time_col, gap)


def assign_session_numbers(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign one `session_no` to overlapping or adjacent (`session_start`, `session_end`) rows."""
    key_window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = when(col("session_start") <= max_previous_end, 0).otherwise(1)
    return (
        intervals.withColumn("_opens", is_new_session)
        .withColumn("session_no", F.sum("_opens").over(key_window))
        .drop("_opens")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Merge overlapping or adjacent intervals, computing `aggs` over each merged interval."""
    bounds = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    )
    merged = (
        assign_session_numbers(intervals, keys)
        .groupBy(*keys, "session_no")
        .agg(*bounds, *aggs)
    )
    return merged.drop("session_no")


def compute_session_upserts(
    existing_sessions: DataFrame,
    new_sessions: DataFrame,
    keys: Sequence[str],
    tombstone_col: str,
) -> DataFrame:
    """Return the upserts, by `keys` and `session_start`, that merge new and existing sessions.

    Existing sessions that are merged into one with an earlier start are flagged in `tombstone_col`.
    Unaffected sessions are omitted.
    """
    intervals = new_sessions.withColumn("_is_new", lit(True)).unionByName(
        existing_sessions.withColumn("_is_new", lit(False))
    )
    per_session = Window.partitionBy(*keys, "session_no")
    return (
        assign_session_numbers(intervals, keys)
        .withColumns(
            {
                tombstone_col: col("session_start")
                > F.min("session_start").over(per_session),
                "session_end": F.max("session_end").over(per_session),
                "n": F.sum("n").over(per_session),
                "_is_touched": F.max("_is_new").over(per_session),
            }
        )
        .where(col("_is_touched") & ~(col(tombstone_col) & col("_is_new")))
        .select(*new_sessions.columns, tombstone_col)
        .distinct()
    )


def update_open_sessions(
    open_sessions: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    delay: timedelta,
) -> DataFrame:
    """Merge a micro-batch into the open sessions, dropping events that expire by the watermark.

    Combined with `is_closed`, this reproduces the results of a watermarked `session_window`.
    """
    on_time_events = events.where(
        ~is_closed(shift(time_col, gap), open_sessions, gap, delay)
    )
    intervals = (
        _aggregate_buckets(on_time_events, keys, time_col, gap, None)
        .drop(BUCKET_COL)
        .unionByName(open_sessions)
    )
    return merge_intervals(intervals, keys, F.sum("n").alias("n"))


def is_closed(
    session_end: Column, known_sessions: DataFrame, gap: timedelta, delay: timedelta
) -> Column:
    """Return whether `session_end` is at or before the watermark.

    The latest event is always in an open session, so `known_sessions` determines the watermark.
    """
    (watermark,) = known_sessions.agg(
        unix_micros(shift(F.max("session_end"), -gap - delay))
    ).first()
    return lit(False) if watermark is None else unix_micros(session_end) <= watermark


def _aggregate_buckets(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    expiry: Column | None,
    *aggs: Column,
) -> DataFrame:
    return events.groupBy(*keys, period_start(time_col, gap).alias(BUCKET_COL)).agg(
        F.min(time_col).alias("session_start"),
        F.max(shift(time_col, gap) if expiry is None else expiry).alias("session_end"),
        count("*").alias("n"),
        *aggs,
    )
