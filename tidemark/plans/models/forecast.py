"""Forecast the next day's hourly traffic per device type."""

import math
from collections.abc import Sequence
from datetime import datetime
from statistics import fmean, linear_regression

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from tidemark.functions.times import DAY, HOUR, seconds_between
from tidemark.plans.calendar import FORECAST_FROM
from tidemark.sources.records import read_device_events
from tidemark.workspace import materialize

_HOURS_PER_DAY = DAY // HOUR

# A trend fitted to only a few days is noisy, so ignore it unless it exceeds this many standard errors.
_TREND_STANDARD_ERRORS = 4.0


def forecast_day(
    events: DataFrame, day_start: datetime, training_days: int
) -> DataFrame:
    """Return forecast and actual counts for the 24 hours from `day_start`, trained on prior days.

    Each device type's forecast is its mean count for that hour, scaled by the overall traffic trend.
    James-Stein shrinkage pulls its hourly profile toward the global profile to the extent that the
    difference is explained by noise, which is estimated from the type's day-to-day variation.
    """
    hour_offset = floor(
        seconds_between(lit(day_start), "event_time") / HOUR.total_seconds()
    )
    counts = materialize(
        events.where(col("device_type").isNotNull())
        .withColumn("hour_no", hour_offset)
        .where(
            col("hour_no").between(-training_days * _HOURS_PER_DAY, _HOURS_PER_DAY - 1)
        )
        .groupBy(
            "device_type",
            (-floor(col("hour_no") / _HOURS_PER_DAY)).alias("days_ago"),
            pmod("hour_no", lit(_HOURS_PER_DAY)).alias("hour"),
        )
        .count()
    )
    is_training = col("days_ago") > 0
    day_filters = [
        col("days_ago") == days_ago for days_ago in range(training_days, 0, -1)
    ]
    hour_filters = [col("hour") == hour for hour in range(_HOURS_PER_DAY)]
    hourly_totals, daily_totals = (
        counts.where(is_training)
        .agg(
            _conditional_cell_totals(hour_filters),
            _conditional_cell_totals(day_filters),
        )
        .first()
    )
    global_profile = lit([n / max(sum(hourly_totals), 1) for n in hourly_totals])

    volume = col("volume")
    training_counts = col("trained")
    type_profile = transform(training_counts, lambda n: n / volume)
    between_day_chi_squared = _array_sum(
        transform("by_day", lambda day_counts: _chi_squared(day_counts, type_profile))
    )
    noise_chi_squared = greatest(
        between_day_chi_squared / max(training_days - 1, 1), lit(_HOURS_PER_DAY - 1)
    )
    shrinkage = noise_chi_squared / greatest(
        _chi_squared(training_counts, global_profile), noise_chi_squared
    )
    hour = col("hour")
    global_weight = col("leaning")
    expected = (1 - global_weight) * training_counts[
        hour
    ] + global_weight * volume * global_profile[hour]
    return (
        counts.groupBy("device_type")
        .agg(
            F.sum(when(is_training, col("count"))).alias("volume"),
            _conditional_cell_totals(hour_filters, is_training).alias("trained"),
            array(
                *(
                    _conditional_cell_totals(hour_filters, day_filter)
                    for day_filter in day_filters
                )
            ).alias("by_day"),
            _conditional_cell_totals(hour_filters, ~is_training).alias("actual"),
        )
        .where(volume > 0)
        .withColumn("leaning", shrinkage)
        .select("*", posexplode("actual").alias("hour", "n_actual"))
        .select(
            "device_type",
            (lit(day_start) + hour * lit(HOUR)).alias("hour_start"),
            "n_actual",
            (_estimate_growth_factor(daily_totals) * expected / training_days).alias(
                "n_forecast"
            ),
        )
    )


def _estimate_growth_factor(daily_totals: Sequence[int]) -> float:
    """Estimate the ratio of next-day traffic to the daily mean.

    Fits a log-linear trend and shrinks its growth rate toward zero based on its standard error.
    """
    if len(daily_totals) < 3 or min(daily_totals) == 0:
        return 1.0
    days = range(-len(daily_totals), 0)
    log_totals = [math.log(n) for n in daily_totals]
    slope, intercept = linear_regression(days, log_totals)
    residual_variance = sum(
        (y - intercept - slope * x) ** 2 for x, y in zip(days, log_totals)
    ) / (len(daily_totals) - 2)
    slope_variance = max(residual_variance, 1 / fmean(daily_totals)) / sum(
        (x - fmean(days)) ** 2 for x in days
    )
    squared_threshold = _TREND_STANDARD_ERRORS**2 * slope_variance
    slope *= 1 - squared_threshold / max(slope**2, squared_threshold)
    return 1 / fmean(math.exp(slope * x) for x in days)


def _conditional_cell_totals(
    cell_filters: Sequence[Column], condition: Column | bool = True
) -> Column:
    """Sum `count` over rows matching `condition`, returning an array with one total per filter."""
    return array(
        *[zeroifnull(F.sum(when(x & condition, col("count")))) for x in cell_filters]
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + zeroifnull(x))


def _chi_squared(counts: Column, proportions: Column) -> Column:
    """Compute Pearson's chi-squared statistic for hourly counts against expected proportions."""
    expected = transform(
        proportions, lambda proportion: proportion * _array_sum(counts)
    )
    return _array_sum(
        zip_with(counts, expected, lambda n, mean: try_divide((n - mean) ** 2, mean))
    )


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    day_start: datetime = FORECAST_FROM,
    training_days: int = 4,
) -> DataFrame:
    """Return one day's forecast and actual hourly counts per device type, for capacity planning."""
    return forecast_day(read_device_events(spark, data_dir), day_start, training_days)
