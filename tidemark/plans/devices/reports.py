"""Batch reports on device events.

An event is a message with a user ID and a parseable timestamp. Retries are not deduplicated, and a
null device type or OS version forms its own group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    grouping,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    schema_of_variant,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tidemark.functions.json_fields import json_type
from tidemark.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    local_date,
    local_midnight,
    period_start,
    seconds_between,
    shift,
    timestamp_range,
    utc_date,
)
from tidemark.operators.ordering import trailing_sum
from tidemark.operators.windows import window_counts
from tidemark.plans.devices.counts import DELAY, WINDOW
from tidemark.sources.decoding import parse_json_objects
from tidemark.sources.recordings import read_recording
from tidemark.sources.records import DEVICE_FIELDS, read_device_events

REPORTING_ZONES = ("UTC", "America/New_York", "Asia/Kolkata")

_DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def device_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each top-level field and JSON type, with first and last seen times."""
    parsed = parse_json_objects(
        read_recording(spark, data_dir, "device_messages"), "payload"
    )
    value_type = json_type(schema_of_variant("value"))
    return (
        parsed.select("arrived_at", explode("members").alias("field_name", "value"))
        .groupBy("field_name", value_type.alias("json_type"))
        .agg(
            count("*").alias("n"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn(
            "is_declared", col("field_name").isin([f.name for f in DEVICE_FIELDS])
        )
    )


def device_traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled 15-minute counts and rolling hourly sums for each type's active days."""
    events = read_device_events(spark, data_dir)
    counts_by_day = (
        window_counts(events, ["device_type"], "event_time", WINDOW)
        .groupBy("device_type", period_start("window_start", DAY).alias("day"))
        .agg(
            map_from_entries(collect_list(struct("window_start", "n"))).alias("counts")
        )
    )
    series = counts_by_day.withColumn(
        "window_start", explode(timestamp_range("day", shift("day", DAY), WINDOW))
    ).withColumn("n", zeroifnull(try_element_at("counts", "window_start")))
    return trailing_sum(
        series.drop("day", "counts"),
        ["device_type"],
        "window_start",
        "n",
        HOUR,
        "n_last_hour",
    )


def device_local_day_counts(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = REPORTING_ZONES
) -> DataFrame:
    """Count events and users per local date in each time zone; DST days may last 23 or 25 hours."""
    date_columns = {
        f"date_{i}": local_date("event_time", zone) for i, zone in enumerate(zones)
    }
    zone = col("zone_name")
    date = col("local_date")
    exploded_zone_dates = explode(
        map_from_arrays(lit(list(zones)), array(*date_columns))
    )
    return (
        read_device_events(spark, data_dir)
        .withColumns(date_columns)
        .groupBy("user_id", *date_columns)
        .count()
        .select(
            "user_id", "count", exploded_zone_dates.alias("zone_name", "local_date")
        )
        .groupBy(zone, date)
        .agg(F.sum("count").alias("n"), count_distinct("user_id").alias("n_users"))
        .select(
            zone,
            date,
            local_midnight(date, zone).alias("day_start"),
            local_midnight(date_add(date, 1), zone).alias("day_end"),
            "n",
            "n_users",
        )
    )


def device_burst_alerts(
    spark: SparkSession, data_dir: str, min_events: int = 6
) -> DataFrame:
    """Return the event times at which a user has `min_events` or more in the trailing minute."""
    events = read_device_events(spark, data_dir)
    counts_by_timestamp = events.groupBy("user_id", "event_time").count()
    rolling_counts = trailing_sum(
        counts_by_timestamp, ["user_id"], "event_time", "count", MINUTE, "n"
    )
    return rolling_counts.where(col("n") >= min_events).drop("count")


def device_platform_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily events and users by device type and OS version; `grain` labels each level."""
    group_columns = "event_date", "device_type", "os_version"
    grain = (
        when(grouping("os_version") == 0, "version")
        .when(grouping("device_type") == 0, "type")
        .otherwise("day")
    )
    return (
        read_device_events(spark, data_dir)
        .withColumn("event_date", utc_date("event_time"))
        .groupBy(*group_columns, "user_id")
        .count()
        .groupingSets(
            [group_columns, group_columns[:2], group_columns[:1]], *group_columns
        )
        .agg(
            grain.alias("grain"),
            F.sum("count").alias("n"),
            count_distinct("user_id").alias("n_users"),
        )
        .select("grain", *group_columns, "n", "n_users")
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of arrival delay per day and device type."""
    delay = seconds_between("event_time", "arrived_at")
    quantiles = percentile_approx(
        delay, [*_DELAY_QUANTILES.values()], _QUANTILE_ACCURACY
    )
    return (
        read_device_events(spark, data_dir)
        .groupBy(utc_date("arrived_at").alias("arrival_day"), "device_type")
        .agg(count("*").alias("n"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[i] for i, name in enumerate(_DELAY_QUANTILES)}
        )
        .drop("quantiles")
    )


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days and device types with events timestamped later than their arrival.

    A single fast clock advances the watermark for all devices. Skew greater than the watermark
    delay, counted in `n_beyond_delay`, can cause the stream to drop on-time events.
    """
    skew_seconds = seconds_between("arrived_at", "event_time")
    return (
        read_device_events(spark, data_dir)
        .groupBy(utc_date("arrived_at").alias("arrival_day"), "device_type")
        .agg(
            count("*").alias("n"),
            count_if(skew_seconds > 0).alias("n_ahead"),
            count_if(skew_seconds > DELAY.total_seconds()).alias("n_beyond_delay"),
            F.max(skew_seconds).alias("max_lead_seconds"),
        )
        .where(col("n_ahead") > 0)
    )
