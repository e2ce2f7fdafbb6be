"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key, ordered by `columns` with nulls first, plus any `aggregates`.

    Implemented as an aggregation, so rows are partially aggregated before the shuffle and streaming
    state holds one row per key.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_latest"), *agg_exprs)
        .select(*keys, "_latest.*", *aggregates)
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """In update mode, emit each key once: the first row by `order_by` in its first micro-batch.

    `dropDuplicates` keeps an arbitrary row and shuffles all duplicates of a key to one task, whereas
    this aggregation combines them before the shuffle. In a stream, `current_timestamp` is fixed per
    micro-batch, even on retry, so a key is new if and only if it has a single batch timestamp.
    """
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(struct(*order_by)).alias("_first"),
            (F.min("_batch") == F.max("_batch")).alias("_is_new"),
        )
        .where("_is_new")
        .select(*keys, "_first.*")
    )
