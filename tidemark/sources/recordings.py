"""Readers for recorded sources, stored in a folder as one `<name>.parquet` table per source."""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemark.folders import Folder
from tidemark.sources import schemas
from tidemark.sources.live import file_stream_reader


class Recording(NamedTuple):
    """The schema of a recorded source and the name of its arrival timestamp column."""

    schema: str
    arrival_column: str


RECORDINGS = {
    "device_messages": Recording(schemas.TEXT_MESSAGE, "arrived_at"),
    "impression_messages": Recording(schemas.TEXT_MESSAGE, "arrived_at"),
    "ad_click_messages": Recording(schemas.TEXT_MESSAGE, "arrived_at"),
    "word_messages": Recording(schemas.TEXT_MESSAGE, "arrived_at"),
    "hero_messages": Recording(schemas.BINARY_MESSAGE, "arrived_at"),
    "click_log_lines": Recording(schemas.FILE_LINE, "landed_at"),
    "session_lines": Recording(schemas.FILE_LINE, "landed_at"),
    "user_details": Recording(schemas.USER_DETAIL, "loaded_at"),
    "text_lines": Recording(schemas.TEXT_LINE, "arrived_at"),
    "counter_ticks": Recording(schemas.TICK, "tick_time"),
    "ingest_receipts": Recording(schemas.RECEIPT, "stored_at"),
}
TOPICS = tuple(name for name in RECORDINGS if name.endswith("_messages"))


def recording_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_recording(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a recording as a batch DataFrame with its declared schema."""
    return spark.read.schema(RECORDINGS[name].schema).parquet(
        recording_path(data_dir, name)
    )


def read_topics(
    spark: SparkSession, data_dir: str, topics: Iterable[str] = TOPICS
) -> DataFrame:
    """Union the messages of several topics, adding `topic` and casting `payload` to binary."""
    topic_dfs = [
        read_recording(spark, data_dir, topic).withColumns(
            {"payload": col("payload").cast("binary"), "topic": lit(topic)}
        )
        for topic in topics
    ]
    return reduce(DataFrame.union, topic_dfs)


def recorded_bytes(spark: SparkSession, data_dir: str, *names: str) -> int:
    return sum(
        Folder(spark, recording_path(data_dir, name)).size_in_bytes() for name in names
    )


def stream_recording(
    spark: SparkSession, data_dir: str, name: str, **options
) -> DataFrame:
    """Stream a recording in place, passing `options` to Spark's file source."""
    # The file source requires a directory or a glob; a glob also supports single-file tables.
    pattern = recording_path(data_dir, f"{{{name}}}")
    return (
        file_stream_reader(spark)
        .schema(RECORDINGS[name].schema)
        .options(**options)
        .parquet(pattern)
    )
