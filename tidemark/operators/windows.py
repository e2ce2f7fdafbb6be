"""Event-time windows. The counts support both batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tidemark.functions.times import to_interval_string, period_end
from tidemark.operators.watermarks import (
    WATERMARK_OFFSET,
    restore_event_time,
    with_watermark,
)


def window_counts(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    slide: timedelta | None = None,
    delay: timedelta | None = None,
    **aggs: Column,
) -> DataFrame:
    """Count events per key and epoch-aligned window: `window_start`, `window_end`, keys and `n`.

    With a watermark `delay`, a stream drops events for windows behind the watermark and evicts
    those windows from state. Without one it accepts all events and its state grows without bound.
    `aggs` are additional named aggregates of `time_col`; if `delay` is set, they must read it
    through `restore_event_time`.
    """
    events = events.select(*keys, time_col)
    slide = slide or duration
    offset = timedelta()
    if delay is not None:
        events = with_watermark(events, time_col, delay)
        offset = WATERMARK_OFFSET
    window = F.window(
        time_col,
        to_interval_string(duration),
        to_interval_string(slide),
        to_interval_string(offset % slide),
    )
    agg_exprs = [agg.alias(name) for name, agg in aggs.items()]
    counts = flatten_window(
        events.groupBy(window, *keys).agg(count("*").alias("n"), *agg_exprs)
    )
    if delay is None:
        return counts
    return counts.withColumns(
        {name: restore_event_time(name) for name in ("window_start", "window_end")}
    )


def closed_window_counts(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    delay: timedelta | None,
) -> DataFrame:
    """Count events per tumbling window for append output mode, which emits each window once."""
    if delay is None:
        raise ValueError(
            "append output needs a watermark delay: without one no window ever closes"
        )
    return window_counts(events, keys, time_col, duration, delay=delay)


def is_late(event_time: Column | str, duration: timedelta, watermark: Column) -> Column:
    """Return whether the event's tumbling window ends by the watermark, so the count drops it."""
    return coalesce(period_end(event_time, duration) <= watermark, lit(False))


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace Spark's `window` struct with the columns `window_start` and `window_end`."""
    bounds = col("window.start").alias("window_start"), col("window.end").alias(
        "window_end"
    )
    return df.select(*bounds, *[name for name in df.columns if name != "window"])
