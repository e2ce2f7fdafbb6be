"""Counts of state transitions between consecutive events of a key."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from tidemark.functions.times import SECOND, to_micros
from tidemark.session import shuffle_partitions
from tidemark.workspace import materialize

_SORT_COLUMNS = ("key", "position", "tie_break")


def count_transitions(
    events: DataFrame,
    key: str,
    time_col: str,
    tie_break_col: str,
    state_col: str,
    gap: timedelta,
) -> DataFrame:
    """Count events by their state (`target`) and that of their key's previous event (`source`).

    `source` is null if there is no previous event within `gap`, or if that event's state is null.
    `seconds` is the total elapsed time over the `n` transitions.

    Events are range-partitioned evenly by key, time and tie-breaker, which splits hot keys and even
    hot timestamps. Each partition is scanned independently, and its first event is then linked to
    the last event of the previous partition.
    """
    num_partitions = shuffle_partitions(events.sparkSession)
    rows = events.select(key, unix_micros(time_col), tie_break_col, state_col).toDF(
        *_SORT_COLUMNS, "target"
    )
    partition_window = Window.partitionBy("range").orderBy(*_SORT_COLUMNS)
    is_first, is_last = (
        offset_func("range").over(partition_window).isNull()
        for offset_func in (lag, lead)
    )
    linked = (
        materialize(rows)
        .repartitionByRange(num_partitions, *_SORT_COLUMNS)
        .withColumn("range", spark_partition_id())
        .repartitionById(num_partitions, "range")
        .transform(_link_previous_event, partition_window, gap)
        .withColumns({"is_first": is_first, "is_last": is_last})
    )
    boundary_key = when(col("is_first") | col("is_last"), struct(*_SORT_COLUMNS))
    # Range boundaries are sampled, so materialize to give both branches below the same ones.
    partial_counts = materialize(
        linked.groupBy("source", "target", "is_first", boundary_key.alias("end")).agg(
            count("*").alias("n"), F.sum("elapsed").alias("elapsed")
        )
    )
    boundary_transitions = (
        partial_counts.where(col("end").isNotNull())
        .select("end.*", "target", "is_first", "n")
        .transform(
            _link_previous_event, Window.partitionBy("key").orderBy(*_SORT_COLUMNS), gap
        )
        .where("is_first")
    )
    return (
        partial_counts.where(~col("is_first"))
        .unionByName(boundary_transitions, allowMissingColumns=True)
        .groupBy("source", "target")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("elapsed") / to_micros(SECOND)).alias("seconds"),
        )
    )


def _link_previous_event(
    rows: DataFrame, in_order: Window, gap: timedelta
) -> DataFrame:
    lag_cols = {
        f"_{name}": lag(name).over(in_order) for name in ("key", "position", "target")
    }
    elapsed = col("position") - col("_position")
    is_transition = (col("key") == col("_key")) & (elapsed <= to_micros(gap))
    transition_cols = {
        "source": when(is_transition, col("_target")),
        "elapsed": when(is_transition, elapsed.cast("double")),
    }
    return rows.withColumns(lag_cols).withColumns(transition_cols).drop(*lag_cols)
