"""As-of joins and time-range lookups that avoid generating every pair of an interval join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lead, lit, struct, when

from tidemark.functions.times import MINUTE, period_start, shift
from tidemark.operators.ordering import with_lookback_column, running
from tidemark.operators.skew import skew_join_aggregate
from tidemark.workspace import materialize

# Up to this many versions per key, a range join is cheaper than sorting the rows by time.
_MAX_RANGE_JOIN_VERSIONS = 32


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    within: timedelta | None = None,
) -> DataFrame:
    """Left-join each left row to the latest right row with the same key at or before its time.

    Ties go to the greatest right row, comparing its remaining columns in order. If `within` is set,
    right rows older than that are ignored. Both sides are reduced to distinct timestamps per key
    before sorting, so neither hot keys nor heavy duplication overload a single task. `left` is read
    twice, so it is materialized first.
    """
    left = materialize(left)
    value_cols = [name for name in right.columns if name not in (*keys, right_time_col)]
    candidates = right.select(
        *keys,
        col(right_time_col).alias(left_time_col),
        struct(right_time_col, *value_cols).alias("_offer")
    )
    timeline = (
        left.select(*keys, left_time_col, lit(True).alias("_asked"))
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy(*keys, left_time_col)
        .agg(F.max("_asked").alias("_asked"), F.max("_offer").alias("_offer"))
    )
    if within is None:
        block = period_start(left_time_col, MINUTE)
        latest = running(
            timeline,
            F.max,
            "_offer",
            keys=keys,
            order=left_time_col,
            block=block,
            name="_latest",
        )
    else:
        latest = with_lookback_column(
            timeline, keys, left_time_col, within, "_latest", F.max("_offer").over
        )
        latest = latest.where(
            col("_latest")[right_time_col] >= shift(left_time_col, -within)
        )
    matches = latest.where("_asked").select(*keys, left_time_col, "_latest.*")
    return skew_join_aggregate(left, matches, [*keys, left_time_col], "left")


def version_join(
    df: DataFrame, versions: DataFrame, key: str, time_col: str, valid_from_col: str
) -> DataFrame:
    """As-of join `df` to a slowly changing dimension, usually without sorting `df`.

    If every key has only a few versions, this is a range join on each version's validity interval,
    which Spark broadcasts if the dimension is small enough. Otherwise it uses `as_of_join`.
    """
    value_cols = [
        name for name in versions.columns if name not in (key, valid_from_col)
    ]
    versions = materialize(
        versions.where(col(key).isNotNull())
        .groupBy(key, valid_from_col)
        .agg(F.max(struct(*value_cols)).alias("_version"))
        .select(key, valid_from_col, "_version.*")
    )
    if (
        not versions.groupBy(key)
        .count()
        .where(col("count") > _MAX_RANGE_JOIN_VERSIONS)
        .isEmpty()
    ):
        return as_of_join(df, versions, [key], time_col, valid_from_col)
    valid_until = lead(valid_from_col).over(
        Window.partitionBy(key).orderBy(valid_from_col)
    )
    intervals = versions.withColumn("_until", valid_until).withColumnRenamed(
        key, "_key"
    )
    condition = (
        (col(key) == col("_key"))
        & (col(time_col) >= col(valid_from_col))
        & (col("_until").isNull() | (col(time_col) < col("_until")))
    )
    return skew_join_aggregate(df, intervals, condition, "left").drop("_key", "_until")


def flag_followed_by_event(
    df: DataFrame,
    events: DataFrame,
    key: str,
    start: Column,
    event_time_col: str,
    span: timedelta,
    output_col: str,
) -> DataFrame:
    """Flag rows whose key has an event between `start` and `start + span`, inclusive.

    If `events` has additional columns, each row is repeated for every combination of their values
    found in its own or the next period, and flagged separately for each combination.
    """
    event_bounds = summarise_event_bounds(events, key, event_time_col, span)
    return flag_from_event_bounds(df, event_bounds, key, start, span, output_col)


def summarise_event_bounds(
    events: DataFrame, key: str, time_col: str, span: timedelta
) -> DataFrame:
    """Return, per key and `span`-long `period`, its last event time and the next period's first.

    A range of length `span` covers the end of one period and the start of the next, so `last_event`
    and `next_event` are enough to determine whether it contains an event.
    """
    group_cols = [column for column in events.columns if column not in (key, time_col)]
    period = period_start(time_col, span)
    bucketed = events.withColumn("period", explode(array(period, shift(period, -span))))
    return bucketed.groupBy(key, "period", *group_cols).agg(
        F.max(when(period == col("period"), col(time_col))).alias("last_event"),
        F.min(when(period > col("period"), col(time_col))).alias("next_event"),
    )


def flag_from_event_bounds(
    df: DataFrame,
    event_bounds: DataFrame,
    key: str,
    start: Column,
    span: timedelta,
    output_col: str,
) -> DataFrame:
    """Flag rows like `flag_followed_by_event`, given the output of `summarise_event_bounds`."""
    has_event = (col("last_event") >= start) | (col("next_event") <= shift(start, span))
    bucketed = df.withColumn("period", period_start(start, span))
    return (
        skew_join_aggregate(bucketed, event_bounds, [key, "period"], "left")
        .withColumn(output_col, coalesce(has_event, lit(False)))
        .drop("period", "last_event", "next_event")
    )
