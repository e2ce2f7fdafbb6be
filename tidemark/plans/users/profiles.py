"""User profiles: current state, SCD Type 2 history and a join audit against device events."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tidemark.operators.deduplication import latest_per_key
from tidemark.sources.recordings import read_recording
from tidemark.sources.records import read_device_events
from tidemark.sources.schemas import USER_DETAIL
from tidemark.streaming.job import Job
from tidemark.streaming.replay import ReplayBatches
from tidemark.streaming.tables import DELETED_COLUMN, BatchTable, UpsertTable, changes
from tidemark.workspace import cached, materialize

# A user's row with the latest `loaded_at` takes precedence; the other columns are tie-breakers.
PRECEDENCE_COLUMNS = ("loaded_at", "user_location", "user_name")

_VERSION_SCHEMA = f"""
    user_id string, version_no bigint, user_name string, user_location string,
    valid_from timestamp, valid_to timestamp, {DELETED_COLUMN} boolean
"""


def get_current_profiles(users: DataFrame) -> DataFrame:
    """Return each user's latest row and first export time, for batch or streaming input."""
    valid_users = users.where(col("user_id").isNotNull())
    latest = latest_per_key(
        valid_users, ["user_id"], PRECEDENCE_COLUMNS, first_loaded_at=F.min("loaded_at")
    )
    return latest.select(
        "user_id", "user_name", "user_location", "loaded_at", "first_loaded_at"
    )


def get_current_locations(users: DataFrame) -> DataFrame:
    """Return the latest location per user, so that joins on `user_id` do not fan out."""
    latest = latest_per_key(users, ["user_id"], ["loaded_at", "user_location"])
    return latest.select("user_id", "user_location")


def keep_profiles(job: Job, exports: DataFrame) -> UpsertTable:
    """Upsert each incoming export into `profiles`; rows with a null `user_id` go to `rejects`."""
    job.append("rejects", exports.where(col("user_id").isNull()))
    return job.upsert("profiles", get_current_profiles(exports), keys=["user_id"])


def build_profile_versions(users: DataFrame) -> DataFrame:
    """Collapse a user's consecutive exports with equal name and location into numbered versions."""
    user_window = Window.partitionBy("user_id").orderBy("loaded_at")
    profile = struct("user_name", "user_location")
    return (
        latest_per_key(users, ["user_id", "loaded_at"], PRECEDENCE_COLUMNS[1:])
        .withColumn("is_unchanged", profile.eqNullSafe(lag(profile).over(user_window)))
        .where(~col("is_unchanged"))
        .select(
            "user_id",
            row_number().over(user_window).cast("bigint").alias("version_no"),
            "user_name",
            "user_location",
            col("loaded_at").alias("valid_from"),
            lead("loaded_at").over(user_window).alias("valid_to"),
        )
    )


def keep_profile_history(job: Job, exports: DataFrame) -> UpsertTable:
    """Merge each export into the SCD Type 2 `history`; rows with a null `user_id` go to `rejects`.

    Exports may be duplicated or arrive out of order, so each batch rebuilds the versions of the
    affected users from the `exports` table and writes only the versions that changed.
    """
    export_log = BatchTable(job.spark, job.path("exports"), USER_DETAIL)
    rejects = BatchTable(job.spark, job.path("rejects"), USER_DETAIL)
    history = UpsertTable(
        job.spark, job.path("history"), _VERSION_SCHEMA, keys=["user_id", "version_no"]
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            rejects.write(batch_df.where(col("user_id").isNull()), batch_id)
            export_log.write(batch_df.dropna(subset="user_id").distinct(), batch_id)
            user_ids = batch_df.select("user_id").distinct()
            old_versions = materialize(history.read(batch_id, matching=user_ids))
            new_versions = build_profile_versions(
                export_log.read(batch_id + 1).join(user_ids, "user_id", "left_semi")
            )
            existing_rows = old_versions.withColumn(DELETED_COLUMN, lit(False))
            history.write(
                changes(old_versions, new_versions, history.keys).subtract(
                    existing_rows
                ),
                batch_id,
            )

    job.each_batch("history", exports, merge_batch, [export_log, rejects, history])
    return history


def _merge_exports(spark: SparkSession, data_dir: str, plan: Callable) -> DataFrame:
    """Replay the first export, then all later exports, through `plan` and return its output."""
    users = read_recording(spark, data_dir, "user_details")
    first_loaded_at = users.agg(F.min("loaded_at")).scalar()
    with ReplayBatches(
        spark,
        data_dir,
        ["user_details"],
        lambda loaded_at: (loaded_at > first_loaded_at).cast("int"),
    ) as batches:
        return batches.play(plan).read()


def user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current row after upserting later exports into the initial load."""
    return _merge_exports(spark, data_dir, keep_profiles)


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user's name and location with its validity period."""
    return _merge_exports(spark, data_dir, keep_profile_history)


def user_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user IDs that are unmatched on either side of an event-user join or cause fan-out."""
    events = read_device_events(spark, data_dir).select(
        "user_id", lit(True).alias("is_event")
    )
    users = read_recording(spark, data_dir, "user_details").where(
        col("user_id").isNotNull()
    )
    n_events = count_if("is_event")
    n_profiles = count_if(~col("is_event"))
    finding = (
        when(n_events == 0, "idle")
        .when(n_profiles == 0, "unknown")
        .when(n_profiles > 1, "multiplied")
    )
    return (
        events.union(users.select("user_id", lit(False)))
        .groupBy("user_id")
        .agg(
            finding.alias("finding"),
            n_events.alias("n_events"),
            n_profiles.alias("n_profiles"),
        )
        .where(col("finding").isNotNull())
    )
