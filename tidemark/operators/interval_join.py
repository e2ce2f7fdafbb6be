"""Skew-resistant interval join of two batch or two streaming DataFrames.

A join on the key alone compares all rows of a key in one task. Here a time bucket (*period*) is
added to the join key, and each right row is replicated to the two periods that can hold its
matches. If a single period of a key is still too large for one task, the key is salted on both
sides: each row is hashed to one of its own side's salts (*lanes*) and replicated across all salts
of the other side, so any two rows are compared exactly once.

The *salt table* has one row per hot key, with its salt counts in `lanes` (`left` and `right`) and
an optional `exceptions` map of per-period overrides. It only affects partitioning and never changes
which rows match.
"""

import math
from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple
from urllib.parse import parse_qs

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tidemark.functions.times import to_micros, period_start
from tidemark.operators.skew import skew_join_aggregate
from tidemark.operators.watermarks import restore_event_time, with_watermark

PERIOD_COL = "_period"

# Per-task limits on compared pairs and on rows from either side, independent of input size.
TASK_PAIRS, TASK_ROWS = 25_000_000, 250_000

_RIGHT_LANE = "_right_lane"
_RIGHT_LANES = "_right_lanes"


class JoinSide(NamedTuple):
    """One input of the join. A stream needs a watermark `delay`, which bounds its state.

    `reminders` are times, in a column of the same name, that move the watermark but join nothing.
    """

    rows: DataFrame
    time: str
    delay: timedelta | None = None
    reminders: DataFrame | None = None


class Spread(NamedTuple):
    """Manual salting config: the hot keys of each side and the number of salts (`lanes`)."""

    busy_left: Sequence[str] = ()
    busy_right: Sequence[str] = ()
    lanes: int = 1

    @classmethod
    def parse(cls, query_string: str) -> "Spread":
        """Parse a query string such as `lanes=16&left=a&right=b&right=c`."""
        params = parse_qs(query_string, strict_parsing=True)
        if int(params.get("lanes", [0])[0]) < 1 or set(params) - {
            "lanes",
            "left",
            "right",
        }:
            raise ValueError(
                f"expected lanes=N and any number of left=KEY and right=KEY: {query_string}"
            )
        return cls(
            params.get("left", ()), params.get("right", ()), int(params["lanes"][0])
        )

    def as_table(self, spark: SparkSession, key: str) -> DataFrame:
        hot_keys = lit(sorted({*self.busy_left, *self.busy_right})).cast(
            "array<string>"
        )
        left_salts, right_salts = (
            when(col(key).isin(list(side_keys)), self.lanes).otherwise(1)
            for side_keys in (self.busy_left, self.busy_right)
        )
        hot_keys_df = spark.range(1, numPartitions=1).select(
            explode(hot_keys).alias(key)
        )
        return hot_keys_df.withColumn("lanes", _lanes(left_salts, right_salts))


def compute_salt_table(
    left: JoinSide,
    right: JoinSide,
    key: str,
    within: timedelta,
    sample_fraction: float = 1.0,
    task_pairs: int = TASK_PAIRS,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Compute the salt table that keeps each salted join key within `task_pairs` and `task_rows`.

    The inputs may be samples taken at `sample_fraction`. A side with no sampled rows in a period
    is assumed to have `1 / sample_fraction` rows there, since the sample could have missed them.
    """
    bucketed_sides = [
        _assign_periods(side.rows, side.time, within, is_right).select(
            key, PERIOD_COL, lit(is_right)
        )
        for side, is_right in ((left, False), (right, True))
    ]
    n_left, n_right = (
        greatest(count_if(col("is_right") == is_right), lit(1)) / sample_fraction
        for is_right in (False, True)
    )

    def max_salt_count(count_col: str, other_count_col: str) -> Column:
        rows_per_salt = greatest(
            lit(math.sqrt(task_pairs)), task_pairs / col(other_count_col)
        )
        return F.max(ceil(col(count_col) / least(rows_per_salt, lit(task_rows))))

    return (
        bucketed_sides[0]
        .union(bucketed_sides[1])
        .toDF(key, PERIOD_COL, "is_right")
        .groupBy(key, PERIOD_COL)
        .agg(n_left.alias("lefts"), n_right.alias("rights"))
        .groupBy(key)
        .agg(
            _lanes(
                max_salt_count("lefts", "rights"), max_salt_count("rights", "lefts")
            ).alias("lanes")
        )
        .where(greatest("lanes.left", "lanes.right") > 1)
    )


def effective_salt_count(salt_table: DataFrame) -> Column:
    """Return the salt counts of a row that has `PERIOD_COL` and was left-joined to `salt_table`."""
    overrides = (
        [col("exceptions")[col(PERIOD_COL)]]
        if "exceptions" in salt_table.columns
        else []
    )
    return coalesce(*overrides, "lanes", _lanes(lit(1), lit(1)))


def right_column_name(name: str) -> str:
    """Return the alias of a right-side join key column, as used in the join and its state store."""
    return f"_other_{name}"


def interval_join(
    left: JoinSide,
    right: JoinSide,
    key: str,
    within: timedelta,
    how: str = "inner",
    lanes: DataFrame | None = None,
) -> DataFrame:
    """Join each left row to the right rows with the same key 0 to `within` later, inclusive.

    `lanes` is an optional salt table. Pass the result of a `left_outer` join through
    `deduplicate_unmatched`.
    """
    left_df = _salt_and_replicate(left, key, within, lanes, is_right=False)
    right_df = _salt_and_replicate(right, key, within, lanes, is_right=True)
    right_aliases = {
        name: right_column_name(name)
        for name in (key, PERIOD_COL, "_left_lane", _RIGHT_LANE)
    }
    condition = col(right.time).between(col(left.time), col(left.time) + lit(within))
    for name, right_name in right_aliases.items():
        condition &= col(name) == col(right_name)
    joined = left_df.join(right_df.withColumnsRenamed(right_aliases), condition, how)
    restored_times = {
        side.time: restore_event_time(side.time)
        for side in (left, right)
        if side.rows.isStreaming
    }
    columns = [*left.rows.columns, *right.rows.drop(key).columns]
    if how == "left_outer":
        columns += _RIGHT_LANE, _RIGHT_LANES
    return joined.withColumns(restored_times).select(*columns)


def deduplicate_unmatched(joined: DataFrame, right_id_col: str) -> DataFrame:
    """Keep one unmatched row for each left row that had no match under any salt.

    All replicas of a left row expire together, so on a stream this can be applied per micro-batch.
    Duplicate left rows have the same matches, and each keeps its own output row.
    """
    columns = joined.drop(_RIGHT_LANE, _RIGHT_LANES).columns
    is_unmatched_replica = col(right_id_col).isNull() & (col(_RIGHT_LANES) > 1)
    copies = array_repeat(lit(0), count_if(col(_RIGHT_LANE) == 0).cast("int"))
    fully_unmatched = (
        joined.where(is_unmatched_replica)
        .groupBy(*columns, _RIGHT_LANES)
        .agg(count_distinct(_RIGHT_LANE).alias("_missed"), copies.alias("_copies"))
        .where(col("_missed") == col(_RIGHT_LANES))
        .withColumn("_copies", explode("_copies"))
    )
    return (
        joined.where(~is_unmatched_replica)
        .select(*columns)
        .union(fully_unmatched.select(*columns))
    )


def _lanes(left: Column, right: Column) -> Column:
    return struct(left.cast("int").alias("left"), right.cast("int").alias("right"))


def _assign_periods(
    df: DataFrame, time_col: str, within: timedelta, is_right: bool
) -> DataFrame:
    period = unix_micros(period_start(time_col, within))
    periods = explode(array(period, period - to_micros(within))) if is_right else period
    return df.withColumn(PERIOD_COL, periods)


def _salt_and_replicate(
    side: JoinSide,
    key: str,
    within: timedelta,
    salt_table: DataFrame | None,
    is_right: bool,
) -> DataFrame:
    """Salt the side's rows and replicate them to every period and salt where they may match."""
    df = _apply_watermark(side, key) if side.rows.isStreaming else side.rows
    df = _assign_periods(df, side.time, within, is_right)
    salt_counts = _lanes(lit(1), lit(1))
    if salt_table is not None:
        df = skew_join_aggregate(df, salt_table, key, "left")
        salt_counts = effective_salt_count(salt_table)
    this_side, other_side = ("right", "left") if is_right else ("left", "right")
    # The state schema must have the same non-nullable columns with and without a salt table.
    salt = zeroifnull(pmod(F.hash(*side.rows.columns), salt_counts[this_side]))
    n_replicas = zeroifnull(salt_counts[other_side])
    replicas = posexplode(array_repeat(n_replicas, n_replicas))
    return df.select(
        *side.rows.columns,
        PERIOD_COL,
        salt.alias(f"_{this_side}_lane"),
        replicas.alias(f"_{other_side}_lane", f"_{other_side}_lanes"),
    )


def _apply_watermark(side: JoinSide, key: str) -> DataFrame:
    if side.delay is None:
        raise ValueError(
            f"the stream timed by {side.time} needs a delay, or its state only grows"
        )
    if side.reminders is None:
        return with_watermark(side.rows, side.time, side.delay)
    # Spark pushes filters that do not reference event time, such as the join's null-key filter,
    # below the watermark. Heartbeats therefore get a dummy key and are filtered out by event time.
    dummy_key = lit("0").cast(side.rows.schema[key].dataType)
    heartbeats = side.reminders.withColumns(
        {key: dummy_key, "_reminded": col(side.time)}
    )
    df = side.rows.unionByName(heartbeats, allowMissingColumns=True)
    is_heartbeat = restore_event_time(side.time).eqNullSafe(col("_reminded"))
    return (
        with_watermark(df, side.time, side.delay).where(~is_heartbeat).drop("_reminded")
    )
