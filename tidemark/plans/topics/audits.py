"""Audits of stored topics that use only message metadata and never read payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    col,
    count,
    count_distinct,
    try_subtract,
)

from tidemark.operators.skew import skew_join_aggregate
from tidemark.sources.recordings import read_topics


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's offset range and its counts of missing and duplicate offsets.

    Distinct offsets are counted exactly in bitmaps of 32,768 bits, so only bitmaps are shuffled.
    """
    offset = col("offset_no")
    buckets = messages.groupBy(
        "topic", "partition_no", bitmap_bucket_number(offset)
    ).agg(
        count("*").alias("n"),
        bitmap_count(bitmap_construct_agg(bitmap_bit_position(offset))).alias(
            "n_distinct"
        ),
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
    )
    min_offset = F.min("first")
    max_offset = F.max("last")
    n_distinct = F.sum("n_distinct")
    return buckets.groupBy("topic", "partition_no").agg(
        F.sum("n").alias("n_messages"),
        min_offset.alias("first_offset"),
        max_offset.alias("last_offset"),
        (try_subtract(max_offset, min_offset) - (n_distinct - 1)).alias("n_missing"),
        (F.sum("n") - n_distinct).alias("n_repeated"),
    )


def find_hot_keys(messages: DataFrame, min_percent: float) -> DataFrame:
    """Find the keys, including null, with at least `min_percent` of their topic's messages."""
    totals = messages.groupBy("topic").agg(count("*").alias("total"))
    key_counts = messages.groupBy("topic", "msg_key").agg(
        count("*").alias("n"), count_distinct("partition_no").alias("n_partitions")
    )
    return (
        skew_join_aggregate(key_counts, totals, "topic")
        .where(col("n") * 100 >= col("total") * min_percent)
        .select(*key_counts.columns, (col("n") / col("total")).alias("key_share"))
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored copy of each topic partition for missing and duplicate messages.

    Compacted and transactional topics skip offsets by design, so for them `n_missing` does not
    indicate data loss.
    """
    return audit_offsets(read_topics(spark, data_dir))


def topic_key_skew(
    spark: SparkSession, data_dir: str, min_percent: float = 1
) -> DataFrame:
    """Return the hot keys (1% of a topic or more by default) and how many partitions each spans.

    Hot keys overload a broker partition and skew any join or stateful operation on the same key.
    """
    return find_hot_keys(read_topics(spark, data_dir), min_percent)
