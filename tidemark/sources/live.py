"""Readers that open live sources by address and normalize them to the schemas in `schemas`.

An address is `kafka://host:port/topic`, `socket://host:port`, `rate://rows-per-second` or a folder.
A query string passes options to the Spark source, as in `/data/in?maxFilesPerTrigger=100`.
The `format` option sets a folder's file format, which defaults to Parquet.
"""

from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft, xxhash64
from pyspark.sql.streaming import DataStreamReader

from tidemark.sources import schemas

_KAFKA = "kafka://"
_SOCKET = "socket://"
_RATE = "rate://"

# Number of low bits of a message ID that hold the offset; the high bits hold the partition.
_OFFSET_BITS = 44

_UNLIMITED_FILE_AGE = "365000d"


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of its age.

    By default Spark skips files more than a week older than the newest one, and a moved or restored
    file keeps its modification time. The trade-off is that the stream tracks every file name; set
    `maxFileAge` in the address to bound that.
    """
    return spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)


def _split_options(address: str) -> tuple[str, dict[str, str]]:
    location, _, query = address.partition("?")
    return location, dict(parse_qsl(query))


def _has_format(address: str, alternative_format: str) -> bool:
    """Return whether the address uses `alternative_format`, the only one allowed besides Parquet."""
    file_format = _split_options(address)[1].get("format", "parquet")
    if file_format not in ("parquet", alternative_format):
        raise ValueError(
            f"expected format=parquet or format={alternative_format}, got {file_format}"
        )
    return file_format == alternative_format


def _parquet_stream(spark: SparkSession, address: str, schema: str) -> DataFrame:
    folder, options = _split_options(address)
    return file_stream_reader(spark).schema(schema).options(**options).parquet(folder)


def kafka_options(address: str) -> dict[str, str]:
    """Build the Kafka source options. A new subscriber starts at the latest offsets by default."""
    location, options = _split_options(address)
    servers, _, topic = location.removeprefix(_KAFKA).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected kafka://host:port/topic, got {location}")
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        **options,
    }


def from_kafka_records(records: DataFrame, binary: bool = False) -> DataFrame:
    """Map the Kafka connector's columns to the message schema."""
    partition = col("partition").cast("bigint")
    return records.select(
        (shiftleft(partition, _OFFSET_BITS) + col("offset")).alias("msg_id"),
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("binary" if binary else "string").alias("payload"),
    )


def _as_messages(lines: DataFrame, binary: bool) -> DataFrame:
    """Map file lines to the message schema.

    Lines have no offset, so duplicate lines within a file get the same `msg_id`.
    """
    return lines.select(
        xxhash64("file_name", "line_text").alias("msg_id"),
        lit(None).cast("int").alias("partition_no"),
        lit(None).cast("bigint").alias("offset_no"),
        col("landed_at").alias("arrived_at"),
        lit(None).cast("string").alias("msg_key"),
        col("line_text").cast("binary" if binary else "string").alias("payload"),
    )


def topic_stream(spark: SparkSession, address: str, binary: bool = False) -> DataFrame:
    """Stream messages from Kafka, a Parquet folder, or `?format=text` files (one per line)."""
    if address.startswith(_KAFKA):
        records = (
            spark.readStream.format("kafka").options(**kafka_options(address)).load()
        )
        return from_kafka_records(records, binary)
    if _has_format(address, "text"):
        return _as_messages(file_lines(spark, address, streaming=True), binary)
    schema = schemas.BINARY_MESSAGE if binary else schemas.TEXT_MESSAGE
    return _parquet_stream(spark, address, schema)


def text_stream(spark: SparkSession, address: str) -> DataFrame:
    """Stream lines from a Parquet or `?format=text` folder, or from a (non-replayable) socket."""
    if _has_format(address, "text"):
        lines = file_lines(spark, address, streaming=True)
        return lines.select(col("landed_at").alias("arrived_at"), "line_text")
    if not address.startswith(_SOCKET):
        return _parquet_stream(spark, address, schemas.TEXT_LINE)
    host, _, port = address.removeprefix(_SOCKET).rpartition(":")
    lines = spark.readStream.load(
        format="socket", host=host, port=port, includeTimestamp=True
    )
    return lines.select(
        col("timestamp").alias("arrived_at"), col("value").alias("line_text")
    )


def tick_stream(spark: SparkSession, address: str) -> DataFrame:
    """Stream numbered ticks from Spark's rate source or a Parquet folder."""
    if not address.startswith(_RATE):
        return _parquet_stream(spark, address, schemas.TICK)
    rate, options = _split_options(address.removeprefix(_RATE))
    ticks = spark.readStream.load(format="rate", rowsPerSecond=rate, **options)
    return ticks.select(
        col("value").alias("tick_no"), col("timestamp").alias("tick_time")
    )


def file_lines(spark: SparkSession, address: str, streaming: bool = False) -> DataFrame:
    """Read the lines of every file in a folder, regardless of extension, with the file name."""
    folder, options = _split_options(address)
    reader = file_stream_reader(spark) if streaming else spark.read
    return (
        reader.options(**options)
        .text(folder)
        .select(
            col("_metadata.file_name").alias("file_name"),
            col("_metadata.file_modification_time").alias("landed_at"),
            col("value").alias("line_text"),
        )
    )


def user_exports(
    spark: SparkSession, address: str, streaming: bool = False
) -> DataFrame:
    """Read user exports from Parquet or, with `?format=json`, JSON Lines of id, name, location."""
    folder, options = _split_options(address)
    reader = (file_stream_reader(spark) if streaming else spark.read).options(**options)
    if not _has_format(address, "json"):
        return reader.schema(schemas.USER_DETAIL).parquet(folder)
    return reader.json(folder, schema="id string, name string, location string").select(
        col("id").alias("user_id"),
        col("name").alias("user_name"),
        col("location").alias("user_location"),
        col("_metadata.file_modification_time").alias("loaded_at"),
    )
