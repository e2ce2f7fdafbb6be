"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import (
    at,
    device_payload,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_once,
)
from tidemark import queries
from tidemark.operators.skew import forget_partitioning, skew_join_aggregate
from tidemark.plans.devices.recovery import resequence_events
from tidemark.plans.sessions.activity import build_overlap_predicate
from tidemark.plans.users.enrichment import enrich_all_messages
from tidemark.session import shuffle_partitions
from tidemark.sources.recordings import read_recording, stream_recording
from tidemark.sources.records import device_events
from tidemark.streaming.job import Job
from tidemark.streaming.tables import UpsertTable


@pytest.fixture
def large(spark):
    """Return a session that simulates large inputs: no auto-broadcast and a 1 KB skew threshold."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.3",
    }.items():
        session.conf.set(key, value)
    return session


def test_payload_is_parsed_once_and_envelope_filters_are_pushed_down(spark, data_root):
    messages_df = read_recording(spark, f"{data_root}/sf0.001", "device_messages")
    events_df = (
        device_events(messages_df)
        .where("msg_id > 5 AND resource = 'home'")
        .select("user_id")
    )
    plan = get_physical_plan(events_df)
    assert plan.count("from_json(") == 1
    assert "GreaterThan(msg_id,5)" in plan
    assert "ReadSchema: struct<msg_id:bigint,payload:string>" in plan


@pytest.mark.parametrize("query", [queries.topic_offset_audit, queries.topic_key_skew])
def test_envelope_audits_prune_payload_column(spark, data_root, query):
    assert "payload" not in get_physical_plan(query(spark, f"{data_root}/sf0.001"))


def test_join_with_own_aggregate_splits_skewed_partition(large):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = large.range(30_000, numPartitions=8).withColumn("key", key)
    joined_df = skew_join_aggregate(df, df.groupBy("key").count(), "key").transform(
        forget_partitioning
    )
    result_df = joined_df.groupBy("key").agg(F.max(col("id") + col("count")))
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_enrichment_uses_skew_join_when_user_table_is_too_large_to_broadcast(
    large, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.01"
    messages_df = read_recording(large, data_dir, "device_messages")
    messages_df.repartition(8).write.parquet(f"{tmp_path}/device_messages.parquet")
    job = Job(large, f"{tmp_path}/output", f"{tmp_path}/checkpoint")
    stream_df = stream_recording(large, str(tmp_path), "device_messages")
    enrich_all_messages(
        job, stream_df, lambda: read_recording(large, data_dir, "user_details")
    )
    with job.started(availableNow=True) as streaming_queries:
        streaming_queries["enriched"].awaitTermination()
        assert "skew=true" in get_physical_plan(streaming_queries["enriched"])


def test_session_merge_reads_only_overlapping_sessions(spark, tmp_path):
    def create_sessions_df(*days: int):
        rows = [
            ("7", at("12:00", day), at("12:05", day), at("12:05", day).date())
            for day in days
        ]
        schema = "event_id string, session_start timestamp, session_end timestamp, end_date date"
        return create_df(spark, rows, schema)

    table_options = {
        "keys": ["event_id", "session_start"],
        "partition_by": ["end_date"],
    }
    table = UpsertTable(spark, tmp_path, create_sessions_df().schema, **table_options)
    table.write(create_sessions_df(0, 1, 2, 3), 0)
    overlapping_df = table.read(where=build_overlap_predicate(create_sessions_df(1, 3)))
    assert collect_sorted_rows(overlapping_df) == collect_sorted_rows(
        create_sessions_df(1, 3)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*end_date#\d+ >= 2025-03-0",
        get_physical_plan(overlapping_df),
    )
    assert "GreaterThanOrEqual(session_end" in get_physical_plan(overlapping_df)


def test_attribution_parses_impressions_once_and_does_not_reparse_clicks(
    spark, data_root
):
    attribution_df = queries.ad_click_last_touch(spark, f"{data_root}/sf0.001")
    assert get_physical_plan(attribution_df).count("from_json(") == 1


@pytest.mark.parametrize(
    ("query", "sources"),
    [(queries.session_counts, 1), (queries.delimited_line_quarantine, 2)],
)
def test_lines_are_parsed_once_for_all_output_tables(
    spark, data_root, monkeypatch, query, sources
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    query(spark, f"{data_root}/sf0.001")
    assert len(plans) > sources == "".join(plans).count("split(")


def test_resequencing_materializes_batch_once_and_prunes_scans(job, inbox, monkeypatch):
    source = inbox("device_messages")
    source.add(device_payload("u", "09:00"), device_payload("u", "10:00"))
    run_once(job, resequence_events, source)
    table_plans = {}
    scratch_writes = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, *args):
        if table_match := re.search(r"/output/(\w+)/batch_id=", path):
            table_plans[table_match[1]] = get_physical_plan(writer._df)
        else:
            scratch_writes.append((writer._df.columns, get_physical_plan(writer._df)))
        original_write(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    source.add(device_payload("u", "09:30"), device_payload("u", "11:00"))
    run_once(job, resequence_events, source)
    assert sum("msg_id" in columns for columns, _ in scratch_writes) == 1
    assert (
        sum(plan.count("LessThanOrEqual(event_time") for _, plan in scratch_writes) == 1
    )
    assert re.search(r"PartitionFilters: \[[^]]*is_late", table_plans["late"])
    assert "GreaterThan(event_time" in table_plans["waiting"]
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\)", table_plans["released"]
    )
    assert set(map(int, partition_counts)) == {shuffle_partitions(job.spark)}


def test_ingest_reconciliation_does_not_rescan_messages(spark, data_root):
    files = queries.topic_ingest_group(spark, f"{data_root}/sf0.001").inputFiles()
    assert {re.search(r"/(\w+)/batch_id=", file)[1] for file in files} == {"tally"}


def test_burst_alerts_preaggregate_duplicates_and_shuffle_each_timestamp_once(
    spark, data_root
):
    plan = get_physical_plan(queries.device_burst_alerts(spark, f"{data_root}/sf0.001"))
    window_shuffle_input, count_shuffle_input = re.findall(r"Exchange .*\n(.*)", plan)
    columns = re.findall(r"(\w+)#\d+L?[,\]]", window_shuffle_input)
    assert columns == ["user_id", "count", "_block", "_position"]
    assert "partial_count" in count_shuffle_input
