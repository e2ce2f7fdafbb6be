"""Route, upsert and validate roster messages.

Payloads are UTF-8 JSON. An integer field with any value other than a 32-bit integer is parsed as
null without invalidating the record. For each key, the latest message by arrival time is used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    map_from_arrays,
    schema_of_variant,
    struct,
    when,
)

from tidemark.functions.json_fields import JsonField, as_integer, encode_object
from tidemark.operators.deduplication import latest_per_key
from tidemark.sources.decoding import parse_json_objects
from tidemark.sources.recordings import read_recording
from tidemark.sources.records import HERO_FIELDS, decode_heroes
from tidemark.streaming.job import Job
from tidemark.streaming.replay import replay
from tidemark.streaming.tables import DELETED_COLUMN, AppendTable, UpsertTable

# Output topic for each department that has downstream consumers.
DEPARTMENT_TOPICS = {"Marvel": "Marvel_heroes", "DC": "DC_heroes"}
UNDECODABLE_TOPIC = "undecodable_heroes"

_ROSTER_COLUMNS = ("hero_name", "age", "department", "admission_year")


def route_heroes(job: Job, messages: DataFrame) -> AppendTable | None:
    """Publish records to their department's topic and undecodable messages to a dead-letter topic.

    A single stream writes to all topics, so each payload is read once and the routes stay in sync.
    """
    is_undecodable = col("reason").isNotNull()
    topic_by_department = map_from_arrays(
        lit([*DEPARTMENT_TOPICS]), lit([*DEPARTMENT_TOPICS.values()])
    )
    topic = topic_by_department[col("department")]
    encoded_record = encode_object(HERO_FIELDS).cast("binary")
    routed = decode_heroes(messages).select(
        "msg_id",
        when(is_undecodable, UNDECODABLE_TOPIC).otherwise(topic).alias("topic"),
        when(is_undecodable, col("msg_key")).otherwise(col("hero_id")).alias("key"),
        when(is_undecodable, col("payload")).otherwise(encoded_record).alias("value"),
    )
    return job.publish("hero_topics", routed.where(col("topic").isNotNull()))


def keep_roster(job: Job, messages: DataFrame) -> UpsertTable:
    """Upsert the latest record for each key into `roster`; a null payload deletes the key.

    Tombstones are retained in state so an older, out-of-order record cannot reinsert a deleted key.
    """
    changes = (
        decode_heroes(messages.where(col("msg_key").isNotNull()))
        .withColumn(DELETED_COLUMN, col("payload").isNull())
        .where(col(DELETED_COLUMN) | col("reason").isNull())
    )
    latest_changes = latest_per_key(
        changes, ["msg_key"], ["arrived_at", "msg_id", *_ROSTER_COLUMNS, DELETED_COLUMN]
    )
    return job.upsert("roster", latest_changes.drop("arrived_at"), keys=["msg_key"])


def _field_conformance_counts(field: JsonField) -> Column:
    value = col("members")[field.name]
    value_type = schema_of_variant(value)
    has_expected_type = (
        as_integer(value).isNotNull() if field.is_integer else value_type == "STRING"
    )
    return struct(
        lit(field.name).alias("field_name"),
        count_if(has_expected_type).alias("n_ok"),
        count_if(value.isNull()).alias("n_missing"),
        count_if(value_type == "VOID").alias("n_null"),
        count_if((value_type != "VOID") & ~has_expected_type).alias("n_mistyped"),
    )


def hero_department_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages published to the two department topics."""
    published = replay(spark, data_dir, route_heroes, "hero_messages").read()
    return published.where(col("topic") != UNDECODABLE_TOPIC).select(
        "msg_id",
        "topic",
        col("key").alias("out_key"),
        col("value").cast("string").alias("out_value"),
    )


def hero_current_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster after applying all inserts, updates and deletes."""
    return replay(spark, data_dir, keep_roster, "hero_messages").read()


def hero_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null and mistyped values per schema field; all three decode to null."""
    parsed = parse_json_objects(
        read_recording(spark, data_dir, "hero_messages"), "payload"
    )
    field_counts = array(*map(_field_conformance_counts, HERO_FIELDS))
    return parsed.agg(field_counts.alias("fields")).select(inline("fields"))
