"""Watermarks that drop nothing until a stream has seen its first event.

Spark's watermark starts at the Unix epoch, so it drops all earlier timestamps as well as the epoch
itself, which is what a reset clock reports. Event times are therefore shifted forward by
`WATERMARK_OFFSET` and restored on output. Checkpoints and Spark's progress reports show the shifted
times.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame

from tidemark.functions.times import DAY, to_interval_string, shift

# 2,000 Gregorian years, enough to shift even year 1 past the Unix epoch.
WATERMARK_OFFSET = 730_485 * DAY


def with_watermark(df: DataFrame, time_col: str, delay: timedelta) -> DataFrame:
    """Shift `time_col` forward by `WATERMARK_OFFSET` and set a watermark on it with `delay`."""
    return df.withColumn(time_col, shift(time_col, WATERMARK_OFFSET)).withWatermark(
        time_col, to_interval_string(delay)
    )


def restore_event_time(shifted_time: Column | str) -> Column:
    """Undo the shift applied by `with_watermark` to get the original event time."""
    return shift(shifted_time, -WATERMARK_OFFSET)
