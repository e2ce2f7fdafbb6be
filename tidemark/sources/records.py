"""Field definitions, decoders and readers for the records of each topic and folder.

Each `decode_*` function keeps every row and sets a reject reason on invalid ones. `device_events`,
`word_records` and the `parse_*` functions return only valid rows, and the `read_*` functions apply
them to a recording.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from tidemark.functions.json_fields import JsonField
from tidemark.functions.text import split_words
from tidemark.sources.decoding import (
    accepted,
    decode_delimited,
    decode_json,
    decode_timed_json,
    add_reject_reason,
)
from tidemark.sources.recordings import read_recording

# The fields that producers send, in the order in which they are republished.
DEVICE_FIELDS = (
    JsonField("id", "user_id"),
    JsonField("eventTime", "event_time_text"),
    JsonField("clickedResource", "resource"),
    JsonField("deviceType", "device_type"),
    JsonField("osVersion", "os_version"),
)
WEB_CLICK_FIELDS = (
    JsonField("id", "user_id"),
    JsonField("eventTime", "event_time_text"),
    JsonField("clickedResource", "resource"),
)
IMPRESSION_FIELDS = (
    JsonField("impressionAdId", "ad_id"),
    JsonField("impressionTime", "impression_time_text"),
    JsonField("impressionName", "campaign"),
)
AD_CLICK_FIELDS = (
    JsonField("userId", "user_id"),
    JsonField("clickAdId", "ad_id"),
    JsonField("clickTime", "click_time_text"),
)
HERO_FIELDS = (
    JsonField("Id", "hero_id"),
    JsonField("Name", "hero_name"),
    JsonField("Age", "age", is_integer=True),
    JsonField("DeptName", "department"),
    JsonField("YearOfAdmission", "admission_year", is_integer=True),
)

# Resource names and prefixes that identify shop actions and pages.
ADD_TO_CART = "addToCart"
PLACE_ORDER = "placeOrder"
SEARCH_PREFIX = "search/"
CATEGORY_PREFIX = "category/"
PRODUCT_PREFIX = "product/"

DEVICE_EVENT_COLUMNS = (
    "user_id",
    "event_time",
    "resource",
    "device_type",
    "os_version",
)


def device_fields(messages: DataFrame) -> DataFrame:
    """Extract the device fields as strings, for jobs that forward them without parsing the time."""
    return decode_json(messages, "payload", DEVICE_FIELDS)


def decode_devices(messages: DataFrame) -> DataFrame:
    return decode_timed_json(
        messages, "payload", DEVICE_FIELDS, "user_id", "event_time"
    )


def decode_impressions(messages: DataFrame) -> DataFrame:
    return decode_timed_json(
        messages, "payload", IMPRESSION_FIELDS, "ad_id", "impression_time"
    )


def decode_ad_clicks(messages: DataFrame) -> DataFrame:
    return decode_timed_json(
        messages, "payload", AD_CLICK_FIELDS, "ad_id", "click_time"
    )


def decode_heroes(messages: DataFrame) -> DataFrame:
    return decode_json(messages, "payload", HERO_FIELDS)


def decode_web_clicks(lines: DataFrame) -> DataFrame:
    """Decode web clicks, requiring all three fields. Adds the reject reason `no_resource`."""
    decoded = decode_timed_json(
        lines, "line_text", WEB_CLICK_FIELDS, "user_id", "event_time"
    )
    return add_reject_reason(decoded, no_resource=col("resource").isNull())


def decode_words(messages: DataFrame) -> DataFrame:
    """Decode payloads of the form `time,word`."""
    return decode_delimited(messages, "payload", "word", key_first=False)


def decode_activity(lines: DataFrame) -> DataFrame:
    """Decode lines of the form `event_id,time`."""
    return decode_delimited(lines, "line_text", "event_id", key_first=True)


def device_events(messages: DataFrame) -> DataFrame:
    return accepted(decode_devices(messages)).select(
        "msg_id", "arrived_at", *DEVICE_EVENT_COLUMNS
    )


def parse_impressions(messages: DataFrame) -> DataFrame:
    return accepted(decode_impressions(messages)).select(
        col("msg_id").alias("impression_msg_id"), "ad_id", "campaign", "impression_time"
    )


def parse_ad_clicks(messages: DataFrame) -> DataFrame:
    return accepted(decode_ad_clicks(messages)).select(
        col("msg_id").alias("click_msg_id"), "ad_id", "user_id", "click_time"
    )


def word_records(messages: DataFrame) -> DataFrame:
    return accepted(decode_words(messages)).select(
        "msg_id", "arrived_at", "word", "event_time"
    )


def parse_activity(lines: DataFrame) -> DataFrame:
    return accepted(decode_activity(lines)).select("event_id", "event_time")


def text_words(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    return lines.select(
        *passthrough_columns, explode(split_words(col("line_text"))).alias("word")
    )


def read_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_events(read_recording(spark, data_dir, "device_messages"))


def read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_impressions(read_recording(spark, data_dir, "impression_messages"))


def read_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ad_clicks(read_recording(spark, data_dir, "ad_click_messages"))


def read_word_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_records(read_recording(spark, data_dir, "word_messages"))
