"""Sessionization of activity files made up of `event_id,time` lines.

A session is a maximal sequence of records with the same ID and gaps of at most five minutes. It
starts at its first record and ends one gap after its last. IDs are strings, and lines are not
deduplicated.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tidemark.functions.times import (
    MICROSECOND,
    MINUTE,
    period_end,
    seconds_between,
    shift,
    timestamp_range,
    utc_date,
)
from tidemark.operators.ordering import running
from tidemark.operators.sessions import (
    merge_intervals,
    compute_session_upserts,
    sessions,
)
from tidemark.operators.skew import forget_partitioning, skew_join_aggregate
from tidemark.plans.calendar import RESTART_AT
from tidemark.sources.decoding import accepted, rejected, materialize_decoded
from tidemark.sources.recordings import read_recording
from tidemark.sources.records import parse_activity, decode_activity
from tidemark.streaming.job import Job
from tidemark.streaming.replay import ReplayBatches
from tidemark.streaming.tables import DELETED_COLUMN, BatchTable, UpsertTable
from tidemark.workspace import cached, create_scratch_path, write_table

SESSION_GAP = 5 * MINUTE

_STORED_SESSION_SCHEMA = f"""
    event_id string, session_start timestamp, session_end timestamp, n bigint, {DELETED_COLUMN} boolean,
    end_date date
"""
_REJECT_SCHEMA = "file_name string, line_text string, reason string"

# If new sessions start on more days than this, filter on a single range that covers them all.
_MAX_RANGES = 32


def sessionize_activity(lines: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize raw activity lines, skipping malformed ones."""
    return sessions(parse_activity(lines), ["event_id"], "event_time", gap)


def write_sessions(
    lines: DataFrame, output: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Write the sessions for each ID to `sessions` and malformed lines to `rejects`."""
    rejected_df, sessions_df = _split_rejects_and_sessions(lines, gap)
    write_table(rejected_df, f"{output}/rejects")
    return write_table(sessions_df, f"{output}/sessions")


def keep_sessions(
    job: Job, lines: DataFrame, gap: timedelta = SESSION_GAP
) -> UpsertTable:
    """Upsert sessions from new files into `sessions`, extending and merging existing ones.

    A stored session summarizes its lines, so files are never reread and late data is never dropped.
    The table is partitioned by `end_date`, and each micro-batch reads only the sessions near its
    own event times.
    """
    job.pin("gap", gap)
    table_options = {
        "keys": ["event_id", "session_start"],
        "partition_by": ["end_date"],
    }
    table = UpsertTable(
        job.spark, job.path("sessions"), _STORED_SESSION_SCHEMA, **table_options
    )
    rejects = BatchTable(job.spark, job.path("rejects"), _REJECT_SCHEMA)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        rejected_df, sessions_df = _split_rejects_and_sessions(batch, gap)
        rejects.write(rejected_df, batch_id)
        with cached(sessions_df) as new:
            stored = table.read(
                batch_id,
                matching=new.select("event_id"),
                where=build_overlap_predicate(new),
            )
            upserts = compute_session_upserts(
                stored.drop("end_date"), new, ["event_id"], DELETED_COLUMN
            )
            table.write(
                upserts.withColumn("end_date", utc_date("session_end")), batch_id
            )

    job.each_batch("sessions", lines, upsert_batch, [table, rejects])
    return table


def build_overlap_predicate(new_sessions: DataFrame) -> Column:
    """Build a predicate with literal bounds matching every stored session that overlaps a new one.

    A session's end only ever increases, so the predicate also matches its later versions.
    """
    bounds = unix_micros(F.min("session_start")), unix_micros(F.max("session_end"))
    ranges = (
        new_sessions.groupBy(utc_date("session_start"))
        .agg(*bounds)
        .take(_MAX_RANGES + 1)
    )
    if len(ranges) > _MAX_RANGES:
        ranges = new_sessions.agg(*bounds).collect()
    predicate = lit(False)
    for *_, start, end in ranges:
        start, end = (timestamp_micros(lit(micros)) for micros in (start, end))
        ends_after = (col("end_date") >= utc_date(start)) & (
            col("session_end") >= start
        )
        predicate |= ends_after & (col("session_start") <= end)
    return predicate


def _split_rejects_and_sessions(
    lines: DataFrame, gap: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Return the malformed lines and the sessions of the valid ones, parsing only once."""
    columns = "file_name", "event_id", "event_time"
    decoded = materialize_decoded(decode_activity(lines), "line_text", *columns)
    sessions_df = sessions(accepted(decoded), ["event_id"], "event_time", gap)
    return rejected(decoded, "file_name", "line_text"), sessions_df


def compute_daily_stats(sessions_df: DataFrame) -> DataFrame:
    """Aggregate sessions by start date, computing exact duration quantiles from a histogram."""
    duration = seconds_between("session_start", shift("session_end", -SESSION_GAP))
    histogram = sessions_df.groupBy(
        utc_date("session_start").alias("start_date"), duration.alias("seconds")
    ).agg(
        count("*").alias("sessions"),
        count_if(col("n") == 1).alias("single"),
        F.sum("n").alias("records"),
    )
    cumulative = running(
        histogram,
        F.sum,
        "sessions",
        keys=["start_date"],
        order="seconds",
        block=floor(col("seconds") / MINUTE.total_seconds()),
        name="last_place",
    )
    daily_totals = cumulative.groupBy("start_date").agg(
        F.sum("sessions").alias("n_sessions"),
        F.sum("single").alias("n_single"),
        F.sum("records").alias("n_records"),
    )

    def quantile(percent: int) -> Column:
        reaches_quantile = col("last_place") * 100 >= col("n_sessions") * percent
        return F.min(when(reaches_quantile, col("seconds")))

    return (
        skew_join_aggregate(cumulative, daily_totals, "start_date")
        .transform(forget_partitioning)
        .groupBy(*daily_totals.columns)
        .agg(quantile(50).alias("median_seconds"), quantile(95).alias("p95_seconds"))
    )


def count_open_sessions_per_minute(sessions_df: DataFrame) -> DataFrame:
    """Count open sessions at each minute boundary, pre-aggregating identical minute ranges."""
    first_minute, end_minute = (
        period_end(shift(bound, -MICROSECOND), MINUTE)
        for bound in ("session_start", "session_end")
    )
    return (
        sessions_df.groupBy(first_minute.alias("first"), end_minute.alias("end"))
        .count()
        .select(
            explode(timestamp_range("first", "end", MINUTE)).alias("at_minute"), "count"
        )
        .groupBy("at_minute")
        .agg(F.sum("count").alias("n_open"))
    )


def _read_session_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_recording(spark, data_dir, "session_lines")


def session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions for each ID with their record counts."""
    return write_sessions(
        _read_session_lines(spark, data_dir), create_scratch_path(spark)
    )


def session_incremental_merge(
    spark: SparkSession, data_dir: str, first_load_until: datetime = RESTART_AT
) -> DataFrame:
    """Return the sessions after a second load, with the number of first-load sessions in each."""
    with ReplayBatches.cut_at(
        spark, data_dir, [first_load_until], "session_lines"
    ) as loads:
        second_load_batch_id = loads.run(0, keep_sessions).next_batch_id()
        table = loads.run(1, keep_sessions)
    first_load = table.read(before=second_load_batch_id).drop("n")
    return merge_intervals(
        table.read().unionByName(first_load, allowMissingColumns=True),
        ["event_id"],
        F.sum("n").alias("n"),
        count_if(col("n").isNull()).alias("n_first_load"),
    )


def session_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily total and single-record session counts, with median and p95 duration."""
    return compute_daily_stats(
        sessionize_activity(_read_session_lines(spark, data_dir))
    )


def session_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of concurrent sessions at each minute, for sizing capacity and state."""
    return count_open_sessions_per_minute(
        sessionize_activity(_read_session_lines(spark, data_dir))
    )
