"""A stream-stream interval join whose results are unaffected by restarts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    timestamp_micros,
    unix_micros,
)

from tidemark.functions.times import to_micros
from tidemark.operators.interval_join import (
    PERIOD_COL,
    JoinSide,
    interval_join,
    effective_salt_count,
    right_column_name,
)
from tidemark.operators.watermarks import restore_event_time
from tidemark.streaming.job import Job, read_state
from tidemark.streaming.tables import SnapshotTable

_SALT_BUCKETS_TYPE = "struct<left: int, right: int>"


def join_streams(
    job: Job,
    name: str,
    sides: tuple[JoinSide, JoinSide],
    sources: tuple[DataFrame, DataFrame],
    join_key: str,
    within: timedelta,
    how: str,
    lanes: DataFrame | None = None,
) -> DataFrame:
    """Build the `interval_join` of two `sides`, decoded from `sources`, for the stream `name`.

    `lanes` holds the salt bucket counts per join key. It is saved with the checkpoint and stays in
    effect until replaced, which can be done on any restart.
    """
    states = [
        read_state(job.checkpoint_of(name), joinSide=side) for side in ("left", "right")
    ]
    left, right = _reminded(sides, sources, states)
    key_type = left.rows.schema[join_key].dataType.simpleString()
    salt_table = SnapshotTable(
        job.spark,
        (job.checkpoint_of(name) / "_lanes").path,
        f"{join_key} {key_type}, lanes {_SALT_BUCKETS_TYPE}, exceptions map<bigint, {_SALT_BUCKETS_TYPE}>",
    )
    if lanes is not None:
        _update_salt_buckets(salt_table, lanes, join_key, states)
    salts_df = salt_table.read() if salt_table.next_batch_id() else None
    return interval_join(left, right, join_key, within, how, salts_df)


def _reminded(
    sides: tuple[JoinSide, JoinSide],
    sources: tuple[DataFrame, DataFrame],
    states: list[DataFrame | None],
) -> list[JoinSide]:
    """Add heartbeat rows that restore the leading side's watermark after a restart.

    Spark checkpoints only the minimum of the two watermarks. The leading side's maximum event time
    is still in its state, and is re-injected whenever the lagging side receives a message.
    """
    max_event_times = [
        state
        and state.agg(
            unix_micros(restore_event_time(F.max(f"value.{side.time}")))
        ).first()[0]
        for side, state in zip(sides, states)
    ]
    watermarks = [
        float("-inf") if max_time is None else max_time - to_micros(side.delay)
        for side, max_time in zip(sides, max_event_times)
    ]
    restored_sides = []
    for this, other in ((0, 1), (1, 0)):
        max_time = timestamp_micros(lit(max_event_times[this]).cast("bigint")).alias(
            sides[this].time
        )
        # A checkpoint is tied to its list of sources, so filter out an unneeded one instead of removing it.
        heartbeats_df = (
            sources[other]
            .where(lit(watermarks[this] > watermarks[other]))
            .select(max_time)
        )
        restored_sides.append(sides[this]._replace(reminders=heartbeats_df))
    return restored_sides


def _update_salt_buckets(
    salt_table: SnapshotTable,
    target_df: DataFrame,
    join_key: str,
    states: list[DataFrame | None],
) -> None:
    """Save new salt counts. Rows in state cannot be re-salted, so their periods keep the old ones."""
    if not salt_table.next_batch_id() and target_df.isEmpty():
        return
    updated_df = target_df.withColumn(
        "exceptions", lit(None).cast(salt_table.schema["exceptions"].dataType)
    )
    if None not in states:
        left_state, right_state = states
        buffered_df = left_state.select(
            f"value.{join_key}", f"value.{PERIOD_COL}"
        ).union(
            right_state.select(
                f"value.{right_column_name(join_key)}",
                f"value.{right_column_name(PERIOD_COL)}",
            )
        )
        key_periods_df = buffered_df.distinct()
        old_df = salt_table.read()
        key_periods_df = key_periods_df.join(old_df, join_key, "left").select(
            join_key, PERIOD_COL, effective_salt_count(old_df).alias("had")
        )
        overrides_df = (
            key_periods_df.join(target_df, join_key, "left")
            .where(col("had") != effective_salt_count(target_df))
            .groupBy(join_key)
            .agg(
                map_from_entries(collect_list(struct(PERIOD_COL, "had"))).alias(
                    "exceptions"
                )
            )
        )
        updated_df = target_df.join(overrides_df, join_key, "full")
    salt_table.write(updated_df, salt_table.next_batch_id())
