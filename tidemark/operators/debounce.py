"""Debounce events: keep an event and suppress those that follow it within a wait interval."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    inline,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tidemark.functions.times import MICROSECOND, shift
from tidemark.operators.graphs import traverse_chains
from tidemark.operators.lookups import as_of_join
from tidemark.operators.ordering import trailing_sum
from tidemark.workspace import materialize


def debounce(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    wait: timedelta,
    fold_limit: int = 2000,
) -> DataFrame:
    """Return the keys, `time_col`, `id_col` and `n_suppressed` count of each retained event.

    The first event per key is retained, as is each event more than `wait` after the last retained
    one. Ties are broken by the smallest `id_col`, which must be unique. Each decision depends on
    the previous one, so keys with up to `fold_limit` distinct timestamps are folded as an array,
    while hot keys above that limit use distributed pointer jumping.
    """
    timestamps = materialize(
        events.groupBy(*keys, col(time_col).alias("at")).agg(
            F.min(id_col).alias("node"), count("*").alias("n")
        )
    )
    key_counts = timestamps.groupBy(*keys).count()
    hot_keys = materialize(key_counts.where(col("count") > fold_limit))
    if hot_keys.isEmpty():
        retained = _debounce_by_fold(timestamps, keys, wait)
    else:
        retained = _debounce_by_fold(
            timestamps.join(hot_keys, list(keys), "left_anti"), keys, wait
        ).unionByName(
            _debounce_by_pointer_jumping(
                timestamps.join(hot_keys, list(keys), "left_semi"), keys, wait
            )
        )
    return retained.select(
        *keys,
        col("at").alias(time_col),
        col("node").alias(id_col),
        (col("n") - 1).alias("n_suppressed"),
    )


def _debounce_by_fold(
    timestamps: DataFrame, keys: Sequence[str], wait: timedelta
) -> DataFrame:
    def merge(acc: Column, event: Column) -> Column:
        if_suppressed = acc.withField("last.n", acc["last"]["n"] + event["n"])
        if_retained = struct(finish(acc).alias("earlier"), event.alias("last"))
        is_suppressed = event["at"] <= shift(acc["last"]["at"], wait)
        return when(is_suppressed, if_suppressed).otherwise(if_retained)

    def finish(acc: Column) -> Column:
        return array_append(acc["earlier"], acc["last"])

    event_type = timestamps.select("at", "node", "n").schema.simpleString()
    sorted_events = col("in_order")
    initial = struct(array(), sorted_events[0]).cast(
        f"struct<earlier: array<{event_type}>, last: {event_type}>"
    )
    retained = aggregate(
        F.slice(sorted_events, 2, size(sorted_events)), initial, merge, finish
    )
    return (
        timestamps.groupBy(*keys)
        .agg(sort_array(collect_list(struct("at", "node", "n"))).alias("in_order"))
        .select(*keys, inline(retained))
    )


def _debounce_by_pointer_jumping(
    timestamps: DataFrame, keys: Sequence[str], wait: timedelta
) -> DataFrame:
    """Link each timestamp to the next one that would be retained, then traverse the chains.

    A timestamp after a gap longer than `wait` is always retained, so it starts a chain. Forward
    lookups are implemented as backward lookups on negated timestamps.
    """
    window_size = wait + MICROSECOND
    with_negated_time = timestamps.withColumn(
        "mirror", timestamp_micros(-unix_micros("at"))
    )
    with_counts = materialize(
        with_negated_time.transform(
            trailing_sum, keys, "at", "n", window_size, "n_behind"
        )
        .transform(trailing_sum, keys, "mirror", "n", window_size, "n_ahead")
        .withColumn("is_start", col("n_behind") == col("n"))
    )
    sources = with_counts.select(
        *keys, "node", shift("mirror", -window_size).alias("wait_over")
    )
    targets = with_counts.select(
        *keys, "mirror", col("node").alias("target"), "is_start"
    )
    edges = (
        as_of_join(sources, targets, keys, "wait_over", "mirror", within=wait)
        .where(~col("is_start"))
        .select(col("node").alias("source"), "target")
    )
    retained = traverse_chains(with_counts.where("is_start").select("node"), edges)
    return with_counts.join(retained, "node", "left_semi").select(
        *keys, "at", "node", col("n_ahead").alias("n")
    )
