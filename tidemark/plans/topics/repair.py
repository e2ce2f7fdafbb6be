"""Reconciliation of ingest receipts against the source topics, and repair of any discrepancies.

A *position* is a (topic, partition, offset) key; its message is the one there with the lowest ID.
A receipt is *valid* if it records that message's payload length. Reconciliation shuffles only IDs
and lengths; payloads are reread only for the messages that need redelivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from tidemark.sources.recordings import read_recording, read_topics
from tidemark.workspace import materialize, create_scratch_path, write_table

POSITION_COLUMNS = ["topic", "partition_no", "offset_no"]


def find_ingest_faults(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find `lost`, `damaged` and `surplus` (duplicate) positions, with the receipt to retain."""
    first_message = F.min(struct("msg_id", octet_length("payload").alias("length")))
    positions = materialize(
        messages.groupBy(*POSITION_COLUMNS)
        .agg(first_message.alias("first"))
        .select(*POSITION_COLUMNS, "first.*")
    )
    is_valid = col("is_receipt") & col("payload_bytes").eqNullSafe(col("length"))
    earliest_valid = F.min(when(is_valid, struct("stored_at", "receipt_id")))
    n_receipts = count("is_receipt")
    finding = (
        when(n_receipts == 0, "lost")
        .when(earliest_valid.isNull(), "damaged")
        .when(n_receipts > 1, "surplus")
    )
    return (
        receipts.withColumn("is_receipt", lit(True))
        .join(positions, POSITION_COLUMNS)
        .unionByName(positions, allowMissingColumns=True)
        .groupBy(*POSITION_COLUMNS, "msg_id")
        .agg(
            finding.alias("finding"),
            n_receipts.alias("n_receipts"),
            earliest_valid.alias("kept"),
        )
        .where(col("finding").isNotNull())
        .withColumn("kept_receipt_id", col("kept.receipt_id"))
        .select(*POSITION_COLUMNS, "finding", "msg_id", "n_receipts", "kept_receipt_id")
    )


def repair_ingest(messages: DataFrame, receipts: DataFrame, output: str) -> DataFrame:
    """Write an ingest's `findings`, the messages for `redelivery` and the repaired `receipts`.

    After the repair, every message has exactly one receipt, and it is valid. Receipts for positions
    no longer in the topics are left unchanged. Return the findings.
    """
    findings = write_table(find_ingest_faults(messages, receipts), f"{output}/findings")
    to_redeliver = findings.where(col("finding") != "surplus")
    fetched = messages.join(
        to_redeliver, [*POSITION_COLUMNS, "msg_id"], "left_semi"
    ).dropDuplicates(POSITION_COLUMNS)
    redelivery = write_table(fetched, f"{output}/redelivery")

    next_id = receipts.agg(zeroifnull(F.max("receipt_id")) + 1).scalar()
    new_receipts = redelivery.select(
        (next_id + monotonically_increasing_id()).alias("receipt_id"),
        *POSITION_COLUMNS,
        current_timestamp().alias("stored_at"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
    )
    is_retained = col("finding").isNull() | (
        col("receipt_id") == col("kept_receipt_id")
    )
    retained = (
        receipts.join(findings, POSITION_COLUMNS, "left")
        .where(is_retained)
        .select(*new_receipts.columns)
    )
    write_table(retained.union(new_receipts), f"{output}/receipts")
    return findings


def topic_ingest_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions in all five topics that the recorded ingest lost, damaged or duplicated."""
    receipts = read_recording(spark, data_dir, "ingest_receipts")
    return repair_ingest(
        read_topics(spark, data_dir), receipts, create_scratch_path(spark)
    )
