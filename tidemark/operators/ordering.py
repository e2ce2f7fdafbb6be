"""Ranking, running aggregates and sorting that never send a whole key or table to one task."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    col,
    explode,
    monotonically_increasing_id,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tidemark.functions.times import to_micros, period_start, shift
from tidemark.session import shuffle_partitions
from tidemark.workspace import materialize, scratch_scope, write_table

# Block length in lookback spans. About one row in eight is replicated into the next block.
_SPANS_PER_BLOCK = 8

# Part file numbers have five digits, so beyond this count the names no longer sort numerically.
_MAX_SORTED_FILES = 100_000


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's top `n` rows, ranked in `place`. Spark limits groups before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= n)


def running(
    rows: DataFrame,
    agg_func: Callable[[str], Column],
    value: str,
    *,
    keys: Sequence[str],
    order: str,
    block: Column,
    name: str,
    exclusive: bool = False,
    is_stored: bool = False,
) -> DataFrame:
    """Add the running sum or maximum of `value` per key, up to the current row's `order`.

    `block` splits each key into ranges and must be non-decreasing in `order`. Each block is
    computed independently, seeded with the aggregate of all preceding blocks. `exclusive` excludes
    rows with the same `order`, which must then be an integer column.

    `rows` is read twice, so it is materialized first unless `is_stored` says it already is.
    """
    rows = (rows if is_stored else materialize(rows)).withColumn("_block", block)
    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = key_window.rowsBetween(Window.unboundedPreceding, -1)
    seeds = (
        rows.groupBy(*keys, "_block")
        .agg(agg_func(value).alias(value))
        .withColumn(value, agg_func(value).over(preceding_blocks))
        .where(col(value).isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_first(order))
        .rangeBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    )
    return (
        rows.unionByName(seeds, allowMissingColumns=True)
        .withColumn(name, agg_func(value).over(running_window))
        .where(col(order).isNotNull())
        .drop("_block")
    )


def with_lookback_column(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    span: timedelta,
    name: str,
    window_func: Callable[[Window], Column],
) -> DataFrame:
    """Add a column computed by `window_func` over a time-ordered window of each key's rows.

    The window is ordered in microseconds and is only guaranteed to look back as far as `span`: each
    key is split into time blocks, and rows near the end of a block are replicated into the next.

    To reduce shuffle size, the timestamp is encoded as its block and its offset from the block's
    start. The offset is negative for replicated rows.
    """
    block_length = _SPANS_PER_BLOCK * span
    own_block = period_start(time, block_length)
    lookahead_block = period_start(shift(time, span), block_length)
    blocks = when(
        own_block != lookahead_block, array(own_block, lookahead_block)
    ).otherwise(array(own_block))
    block_start = unix_micros("_block")
    offset = col("_position")
    block_window = Window.partitionBy(*keys, "_block").orderBy(offset)
    return (
        rows.withColumn("_block", explode(blocks))
        .withColumn("_position", unix_micros(time) - block_start)
        .withColumn(name, window_func(block_window))
        .where(offset.isNull() | (offset >= 0))
        .withColumn(time, timestamp_micros(block_start + offset))
        .drop("_block", "_position")
    )


def trailing_sum(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    span: timedelta,
    name: str,
) -> DataFrame:
    """Add the rolling sum of `value` per key over the interval `(time - span, time]`.

    Pass one row per key and timestamp, which bounds the work per task even for hot keys.
    """

    def subtract_cumulative_sums(block_window: Window) -> Column:
        # Spark recomputes a sliding frame for each row, whereas growing frames take linear time.
        cumulative_window = block_window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        expired_window = block_window.rangeBetween(
            Window.unboundedPreceding, -to_micros(span)
        )
        return F.sum(value).over(cumulative_window) - zeroifnull(
            F.sum(value).over(expired_window)
        )

    return with_lookback_column(rows, keys, time, span, name, subtract_cumulative_sums)


@scratch_scope()
def write_sorted(rows: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """Write rows globally sorted in file name order and return them with a 1-based `row_no`.

    A unique ID breaks ties, so even duplicate rows are distributed evenly across files.
    """
    num_files = min(shuffle_partitions(rows.sparkSession), _MAX_SORTED_FILES)
    sorted_df = (
        materialize(rows.withColumn("_serial", monotonically_increasing_id()))
        .repartitionByRange(num_files, *order, "_serial")
        .drop("_serial")
        .sortWithinPartitions(*order)
    )
    written_df = write_table(sorted_df, path).withColumns(
        {"_file": col("_metadata.file_name"), "_index": col("_metadata.row_index")}
    )
    preceding_files = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    file_offset = zeroifnull(F.sum("count").over(preceding_files))
    offsets = (
        written_df.groupBy("_file")
        .count()
        .select("_file", file_offset.alias("_offset"))
    )
    row_no = col("_offset") + col("_index") + 1
    return written_df.join(broadcast(offsets), "_file").select(
        row_no.alias("row_no"), *rows.columns
    )
