"""UTC timestamp arithmetic. All results are independent of the session time zone."""

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_millis,
    to_utc_timestamp,
    transform,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_UNITS = {
    "millisecond": MILLISECOND,
    "second": SECOND,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
}

_TIMESTAMP_PATTERN = r"^\s*(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_NAIVE_TIMESTAMP_PATTERN = _TIMESTAMP_PATTERN + r"\s*\z"
_OFFSET_TIMESTAMP_PATTERN = _TIMESTAMP_PATTERN + r"(?:Z|[+-]\d\d:\d\d)\s*\z"


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp to millisecond precision, defaulting to UTC. Null if invalid.

    A plain cast is too lenient for payloads: it reads `2025` as January 1 and `12:00` as noon today.
    """
    with_offset = when(
        text.rlike(_NAIVE_TIMESTAMP_PATTERN), concat(text, lit("Z"))
    ).when(text.rlike(_OFFSET_TIMESTAMP_PATTERN), text)
    return timestamp_millis(unix_millis(with_offset.try_cast("timestamp")))


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as `10 minutes` or `1 hour`."""
    match = re.fullmatch(rf"(\d+) *({'|'.join(_UNITS)})s?", text.strip())
    if match is None:
        raise ValueError(
            f"expected a whole number and one of {', '.join(_UNITS)}: {text}"
        )
    return int(match[1]) * _UNITS[match[2]]


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for `window`, `session_window` and `withWatermark`."""
    return f"{to_micros(duration)} microseconds"


def shift(timestamp: Column | str, delta: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(delta))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned period of length `duration`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))


def period_end(timestamp: Column | str, duration: timedelta) -> Column:
    return shift(period_start(timestamp, duration), duration)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    return timestamp_micros(unix_date(date) * to_micros(DAY))


def local_date(timestamp: Column | str, time_zone: Column | str) -> Column:
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def local_midnight(date: Column | str, time_zone: Column | str) -> Column:
    return to_utc_timestamp(utc_midnight(date), time_zone)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)


def timestamp_range(start: Column | str, end: Column | str, step: timedelta) -> Column:
    """Return an array of timestamps in [start, end), `step` apart. `end` must be after `start`."""
    epoch_micros = sequence(
        unix_micros(start), unix_micros(end) - 1, lit(to_micros(step))
    )
    return transform(epoch_micros, timestamp_micros)
