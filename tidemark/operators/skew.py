"""Helpers for handling data skew caused by hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

_MAX_PARTITIONS = 1 << 20


def skew_join_aggregate(
    rows: DataFrame,
    aggregated: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a per-key aggregate in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle, but an aggregate is already partitioned by its key. This forces another shuffle
    of the smaller side. Pass the result through `forget_partitioning` before grouping it by the
    same key.
    """
    return rows.join(forget_partitioning(aggregated), on, how)


def forget_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the existing partitioning by key from the query planner, without moving any data."""
    return rows.coalesce(_MAX_PARTITIONS)
