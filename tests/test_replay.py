"""Test replay of large recordings and replay on filesystems without atomic directory renames."""

import pytest

from tests.support import (
    click_payload,
    device_payload,
    create_df,
    impression_payload,
    messages,
    messages_on_day,
    collect_sorted_rows,
    word,
    write_recordings,
)
from tidemark import queries
from tidemark.folders import Folder
from tidemark.plans.devices.delivery import quarantine_messages, remove_retries
from tidemark.sources.schemas import TEXT_MESSAGE
from tidemark.streaming import replay


@pytest.mark.parametrize("atomic", [True, False])
def test_idle_join_side_keeps_its_watermark(spark, tmp_path, monkeypatch, atomic):
    monkeypatch.setattr(Folder, "renames_atomically", atomic)
    impressions = [
        impression_payload("a", "02:00"),
        impression_payload("b", "20:00", day=1),
        impression_payload("late", "10:00"),
    ]
    clicks = [
        click_payload("a", "02:30"),
        click_payload("x", "22:00"),
        click_payload("late", "10:30"),
    ]
    data_dir = write_recordings(
        tmp_path,
        impression_messages=messages_on_day([0, 1, 2], impressions),
        ad_click_messages=messages_on_day([0, 0, 2], clicks),
    )
    assert collect_sorted_rows(
        queries.ad_click_interval_join(spark, data_dir), "ad_id"
    ) == [("a",)]


def test_consumer_resumes_without_atomic_renames(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Folder, "renames_atomically", False)
    data_dir = write_recordings(
        tmp_path, word_messages=messages_on_day([0, 1, 2, 3], "abcd")
    )
    assert collect_sorted_rows(
        queries.latest_offset_resume(spark, data_dir), "run_no", "n"
    ) == [(1, 1), (2, 2)]


def test_replays_multi_file_recording_without_atomic_renames(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "renames_atomically", False)
    rows = messages_on_day([0, 1], [word("23:00", "timely"), word("12:00", "late")])
    single_file_dir = write_recordings(tmp_path, word_messages=rows)
    recording_df = spark.read.parquet(f"{single_file_dir}/word_messages.parquet")
    recording_df.repartition(2).write.parquet(
        f"{tmp_path}/folders/word_messages.parquet"
    )

    watermarked_df = queries.word_watermarked_counts(spark, f"{tmp_path}/folders")
    assert collect_sorted_rows(watermarked_df, "word") == [("timely",)]
    assert queries.word_tumbling_counts(spark, f"{tmp_path}/folders").count() == 2


def test_recording_larger_than_slice_size_is_fully_replayed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "_SLICE_BYTES_PER_CORE", 1)
    recording_df = create_df(
        spark, messages([device_payload("u1", "12:00"), None] * 3), TEXT_MESSAGE
    )
    recording_df.repartitionByRange(3, "msg_id").write.parquet(
        f"{tmp_path}/device_messages.parquet"
    )

    output_tables = replay.replay(
        spark, tmp_path, quarantine_messages, "device_messages", sliced=True
    )
    assert output_tables.rejected.next_batch_id() == 3
    assert collect_sorted_rows(output_tables.rejected.read(), "msg_id") == [
        (1,),
        (3,),
        (5,),
    ]
    routed_df = queries.device_type_fanout_retry(spark, tmp_path)
    assert collect_sorted_rows(routed_df, "device_type", "n") == [
        (None, 3),
        ("iPhone", 3),
    ]


def test_state_partition_count_scales_with_recording_size(spark, monkeypatch):
    for size_bytes in (3 << 30, 300 << 30):
        monkeypatch.setattr(
            replay, "recorded_bytes", lambda *_, size_bytes=size_bytes: size_bytes
        )
        settings = replay.create_scratch_job(
            spark, "unread", "device_messages"
        ).settings
        assert size_bytes / int(settings["spark.sql.shuffle.partitions"]) <= 16 << 20


def test_deduplicates_retries_across_batches_with_more_partitions_than_cores(
    spark, tmp_path, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(replay, "recorded_bytes", lambda *_: num_cores * (32 << 20))
    payloads = [
        device_payload(f"u{n}", "12:00") for n in [*range(40), *range(50), *range(50)]
    ]
    days = [0] * 40 + [1] * 50 + [2] * 50
    data_dir = write_recordings(
        tmp_path, device_messages=messages_on_day(days, payloads)
    )
    with replay.ReplayBatches.by_day(spark, data_dir, "device_messages") as batches:
        batches.play(remove_retries, batches.numbers[:2])
        events_table = batches.run(batches.numbers[2], remove_retries)
        state_stores = batches.job().checkpoint_of("events").find("state/0/[0-9]*")
    assert len(state_stores) == 2 * num_cores
    assert collect_sorted_rows(events_table.read(), "msg_id") == [
        (n,) for n in [*range(40), *range(80, 90)]
    ]
