"""Incrementally maintain department headcount and mean age under inserts, updates and deletes.

Streaming aggregations do not support retractions. Instead, each micro-batch looks up the previous
records for only the changed keys, subtracts them from the running totals and adds the new records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide, when, zeroifnull

from tidemark.functions.times import utc_date
from tidemark.operators.deduplication import latest_per_key
from tidemark.sources.records import decode_heroes
from tidemark.streaming.job import Job
from tidemark.streaming.replay import replay_by_day
from tidemark.streaming.tables import SnapshotTable, UpsertTable
from tidemark.workspace import materialize

# Deleted keys are retained as tombstones so an older, out-of-order record cannot reinsert them.
_RECORD_COLUMNS = ("arrived_at", "msg_id", "is_member", "department", "age")
_RECORD_SCHEMA = """
    msg_key string, arrived_at timestamp, msg_id bigint, is_member boolean, department string,
    age int
"""
_HEADCOUNT_SCHEMA = """
    batch_day date, department string, n_members bigint, n_joined bigint, n_left bigint,
    mean_age double, age_total bigint, n_ages bigint
"""
_RUNNING_TOTAL_COLUMNS = ("n_members", "age_total", "n_ages")


def keep_headcounts(job: Job, messages: DataFrame) -> SnapshotTable:
    """Write department aggregates to `headcounts` each micro-batch, keeping state in `records`."""
    records_table = UpsertTable(
        job.spark, job.path("records"), _RECORD_SCHEMA, keys=["msg_key"]
    )
    headcounts_table = SnapshotTable(
        job.spark, job.path("headcounts"), _HEADCOUNT_SCHEMA, keep_history=True
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(_get_latest_changes(batch))
        existing = records_table.read(batch_id, matching=incoming.select("msg_key"))
        changes = materialize(
            incoming.select("msg_key", struct(*_RECORD_COLUMNS).alias("new"))
            .join(
                existing.select("msg_key", struct(*_RECORD_COLUMNS).alias("old")),
                "msg_key",
                "left",
            )
            .where(col("old").isNull() | (col("new") > col("old")))
        )
        records_table.write(changes.select("msg_key", "new.*"), batch_id)
        (batch_day,) = batch.agg(utc_date(F.max("arrived_at"))).first()
        updated_headcounts = _update_headcounts(
            headcounts_table.read(batch_id), changes
        )
        headcounts_table.write(
            updated_headcounts.withColumn("batch_day", lit(batch_day).cast("date")),
            batch_id,
        )

    job.each_batch(
        "headcounts", messages, process_batch, [records_table, headcounts_table]
    )
    return headcounts_table


def _get_latest_changes(messages: DataFrame) -> DataFrame:
    changes = (
        decode_heroes(messages.where(col("msg_key").isNotNull()))
        .withColumn("is_member", col("payload").isNotNull())
        .where(~col("is_member") | col("reason").isNull())
    )
    return latest_per_key(changes, ["msg_key"], _RECORD_COLUMNS)


def _update_headcounts(headcounts: DataFrame, changes: DataFrame) -> DataFrame:
    old, new = col("old"), col("new")
    is_same_department = (
        old["is_member"]
        & new["is_member"]
        & old["department"].eqNullSafe(new["department"])
    )

    def compute_deltas(record: Column, sign: int, counter_column: str) -> DataFrame:
        return changes.where(record["is_member"]).select(
            record["department"].alias("department"),
            lit(sign).alias("n_members"),
            (sign * record["age"].cast("bigint")).alias("age_total"),
            when(record["age"].isNotNull(), sign).alias("n_ages"),
            when(is_same_department, 0).otherwise(1).alias(counter_column),
        )

    return (
        headcounts.where(col("n_members") > 0)
        .select("department", *_RUNNING_TOTAL_COLUMNS)
        .unionByName(compute_deltas(new, 1, "n_joined"), allowMissingColumns=True)
        .unionByName(compute_deltas(old, -1, "n_left"), allowMissingColumns=True)
        .groupBy("department")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in (*_RUNNING_TOTAL_COLUMNS, "n_joined", "n_left")
            )
        )
        .withColumn("mean_age", try_divide("age_total", "n_ages"))
    )


def hero_department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, joiners, leavers and mean age per department after each daily batch."""
    headcounts_table = replay_by_day(spark, data_dir, keep_headcounts, "hero_messages")
    return headcounts_table.history().drop("batch_id", "age_total", "n_ages")
