"""Tests for stream lifecycle, checkpoint validation and watermark behavior across micro-batches."""

import os
import re
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    at,
    click_payload,
    remove_last_commits,
    impression_payload,
    collect_sorted_rows,
    run_once,
    word,
)
from tidemark.functions.times import DAY, MINUTE
from tidemark.operators.interval_join import Spread
from tidemark.plans.ads.pairs import append_outcomes, append_pairs
from tidemark.plans.text.jobs import keep_frequent_words
from tidemark.plans.topics.subscriptions import copy_messages
from tidemark.plans.words import counts as words
from tidemark.sources.live import topic_stream
from tidemark.streaming.job import MissingCheckpointError, read_state
from tidemark.streaming.patterns import skip_backlog
from tidemark.streaming.progress import ProgressLog
from tidemark.streaming.tables import AppendTable


def test_rejects_new_checkpoint_when_output_exists(job, inbox, tmp_path):
    source = inbox("word_messages")
    source.add(word("12:00", "fern"))
    run_once(job, copy_messages, source)
    with pytest.raises(MissingCheckpointError):
        run_once(replace(job, checkpoint=str(tmp_path / "new")), copy_messages, source)


def test_rejects_window_change_on_existing_checkpoint(job, inbox):
    source = inbox("word_messages")
    words.keep_tumbling_counts(job.again(), source.stream)
    with pytest.raises(ValueError, match="window differs"):
        words.keep_tumbling_counts(job.again(), source.stream, window=MINUTE)


def test_append_mode_counts_require_watermark(job, inbox):
    with pytest.raises(ValueError, match="needs a watermark"):
        words.append_closed_windows(job, inbox("word_messages").stream, delay=None)


def test_stream_failure_stops_other_streams_and_restores_conf(spark, job, inbox):
    def fail_batch(_batch_df, _batch_id):
        raise OSError("the destination is gone")

    source = inbox("word_messages")
    original_conf = spark.conf.getAll
    source.add(word("12:00", "fern"))
    job.append("healthy", source.stream)
    job.each_batch("failing", source.stream, fail_batch, [])
    with pytest.raises(StreamingQueryException, match="the destination is gone"):
        job.run(stop_after=5 * MINUTE)
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf


def test_skips_backlog_on_first_start_only(job, inbox):
    source = inbox("word_messages")
    for payload in ("before the first start", "during downtime"):
        source.add(payload)
        skip_backlog(job, copy_messages, source.stream)
        output_table = run_once(job, copy_messages, source)
    assert collect_sorted_rows(output_table.read(), "payload", "run_no") == [
        ("during downtime", 2)
    ]


@pytest.mark.parametrize(
    ("front", "kept"), [("09:20:00", False), ("09:19:59.999", True)]
)
def test_drops_late_record_once_watermark_reaches_window_end(job, inbox, front, kept):
    source = inbox("word_messages")
    source.add(word("09:01", "fern"), word(front, "moss"), "no comma")
    run_once(job, words.keep_watermarked_counts, source)
    source.add(word("09:09:59", "fern"))
    counts = run_once(job, words.keep_watermarked_counts, source)

    assert collect_sorted_rows(counts.read(), "word", "n") == [
        ("fern", 2 if kept else 1),
        ("moss", 1),
    ]
    state_keys = collect_sorted_rows(
        job.state_of("counts", "key struct<word: string>"), "key.word"
    )
    assert state_keys == ([("fern",), ("moss",)] if kept else [("moss",)])
    rejects_df = AppendTable(job.spark, job.path("rejects")).read()
    assert collect_sorted_rows(rejects_df, "payload", "reason") == [
        ("no comma", "one_field")
    ]


def test_interval_join_has_inclusive_bounds_and_evicts_expired_state(job, inbox):
    def join_with_progress_log(stream_job, impressions_df, clicks_df):
        return append_pairs(stream_job, impressions_df, clicks_df), ProgressLog(
            stream_job
        )

    impression_source = inbox("impression_messages")
    click_source = inbox("ad_click_messages")
    click_source.add(
        *(
            click_payload("a", event_time)
            for event_time in ("10:29:59", "10:30", "11:30", "11:30:01")
        )
    )
    impression_source.add(impression_payload("a", "10:30"))
    run_once(job, join_with_progress_log, impression_source, click_source)
    for day in (1, 2):
        impression_source.add(impression_payload("b", "10:00", day=day))
        click_source.add(click_payload("c", "10:00", day=day))
        pairs, progress_log = run_once(
            job, join_with_progress_log, impression_source, click_source
        )

    assert collect_sorted_rows(pairs.read(), "click_time") == [
        (at("10:30"),),
        (at("11:30"),),
    ]
    # Join state holds one row per impression and two per click, one for each of its time buckets.
    assert collect_sorted_rows(
        progress_log.table.read().where("stream_name = 'pairs'"),
        "batch_no",
        "state_rows",
    ) == [
        (0, 9),
        (1, 12),
        (2, 6),
    ]


def test_impression_replicated_across_salt_buckets_expires_once(job, inbox):
    impression_source = inbox("impression_messages")
    click_source = inbox("ad_click_messages")
    impression_source.add(
        impression_payload("hot", "01:00"),
        impression_payload("hot", "05:00"),
        impression_payload("a", "23:00"),
    )
    click_source.add(*[click_payload("hot", "01:30")] * 2, click_payload("b", "23:00"))
    outcomes = run_once(
        job,
        append_outcomes,
        impression_source,
        click_source,
        spread=Spread(["hot"], ["hot"], 4),
    )
    assert collect_sorted_rows(
        outcomes.read(), "impression_msg_id", "click_msg_id"
    ) == [
        (0, 0),
        (0, 1),
        (1, None),
    ]


def test_frequent_words_summary_stays_bounded_across_restarts(job, inbox):
    source = inbox("text_lines")
    for run_no in range(3):
        source.add_rows(*[(at("12:00"), f"the rare{run_no}-{n}") for n in range(50)])
        summary = run_once(job, keep_frequent_words, source, capacity=10)
    estimates_by_word = {
        token: (estimate, total)
        for token, estimate, total in collect_sorted_rows(summary.read())
    }
    estimate, total = estimates_by_word["the"]
    assert len(estimates_by_word) <= 10
    assert total == 300
    assert 150 - total / 10 <= estimate <= 150


@pytest.mark.parametrize("address", ["{}", "{}?format=text"])
def test_reads_file_with_old_mtime_after_restart(spark, job, inbox, address):
    source = inbox("word_messages")
    source.stream = topic_stream(spark, address.format(source.folder))
    for i, age in enumerate([0 * DAY, DAY, 30 * DAY]):
        file_path = source.folder / f"from-{i}.parquet"
        source.add(f"line {i}")
        if "text" in address:
            file_path.write_text(f"line {i}")
        os.utime(file_path, (time.time() - age.total_seconds(),) * 2)
        if age != DAY:
            output_table = run_once(job, copy_messages, source)
    assert collect_sorted_rows(output_table.read(), "payload") == [
        ("line 0",),
        ("line 1",),
        ("line 2",),
    ]


def test_rollup_drops_late_record_between_consecutive_batches(spark, job, inbox):
    source = inbox("word_messages")
    for i, event_time in enumerate(["12:25", "12:05", "15:00"]):
        source.add(word(event_time, "fern"))
        os.utime(source.folder / f"from-{i}.parquet", (i + 1, i + 1))
    source.stream = topic_stream(spark, f"{source.folder}?maxFilesPerTrigger=1")
    hourly_rollup = run_once(job, words.append_closed_hours, source)
    assert collect_sorted_rows(hourly_rollup.read()) == [(at("12:00"), "fern", 1, 1, 1)]


@pytest.mark.parametrize("crashes", [False, True])
def test_restarted_join_restores_watermark_of_idle_input(job, inbox, crashes):
    impression_source = inbox("impression_messages")
    click_source = inbox("ad_click_messages")
    for impressions, clicks in [
        (
            [impression_payload("a", "02:00")],
            [click_payload("a", "02:30"), click_payload("x", "22:00")],
        ),
        ([impression_payload("b", "20:00", day=1)], []),
        ([impression_payload("late", "10:00")], [click_payload("late", "10:30")]),
    ]:
        impression_source.add(*impressions)
        if clicks:
            click_source.add(*clicks)
        if crashes:
            remove_last_commits(job)
        pairs = run_once(job, append_pairs, impression_source, click_source)
    assert collect_sorted_rows(pairs.read(), "ad_id") == [("a",)]


def test_new_hot_key_can_be_salted_after_restart(job, inbox):
    impression_source = inbox("impression_messages")
    click_source = inbox("ad_click_messages")
    impression_source.add(impression_payload("hot", "01:10"))
    click_source.add(click_payload("hot", "02:05"))
    run_once(job, append_pairs, impression_source, click_source)

    impression_source.add(
        impression_payload("hot", "02:01"), impression_payload("hot", "03:10")
    )
    click_source.add(
        *[
            click_payload("hot", event_time)
            for event_time in ("01:20", "03:20")
            for _ in range(12)
        ]
    )
    run_once(
        job,
        append_pairs,
        impression_source,
        click_source,
        spread=Spread(["hot"], ["hot"], lanes=3),
    )
    click_source.add(*[click_payload("hot", "03:30")] * 6)
    pairs = run_once(job, append_pairs, impression_source, click_source)

    expected = [(0, n) for n in range(13)] + [(1, 0)] + [(2, n) for n in range(13, 31)]
    assert (
        collect_sorted_rows(pairs.read(), "impression_msg_id", "click_msg_id")
        == expected
    )
    left_state_df = read_state(job.checkpoint_of("pairs"), joinSide="left")
    assert collect_sorted_rows(left_state_df, "value.impression_msg_id") == [
        (0,),
        (1,),
        (2,),
        (2,),
        (2,),
    ]


def test_console_output_applies_only_to_selected_streams(job, inbox, capsys):
    source = inbox("word_messages")
    source.add(word("12:00", "fern"), "no comma")
    counts = run_once(
        replace(job, console=["counts"]), words.keep_tumbling_counts, source
    )
    assert "window_start: timestamp" in capsys.readouterr().out
    assert collect_sorted_rows(counts.read()) == []
    assert AppendTable(job.spark, job.path("rejects")).read().count() == 1
    with pytest.raises(ValueError, match="rejects, counts"):
        run_once(replace(job, console=["cuonts"]), words.keep_tumbling_counts, source)


def test_console_output_is_truncated_but_all_rows_are_counted(job, inbox, capsys):
    source = inbox("word_messages")
    tokens = [f"fern{n}" for n in range(60)]

    def run_and_capture(batch: list[str]) -> str:
        source.add(*[word("12:00", token) for token in batch])
        run_once(replace(job, console=["counts"]), words.keep_tumbling_counts, source)
        return capsys.readouterr().out

    first_output = run_and_capture(tokens)
    assert first_output.count("|fern") == 20
    assert "Batch: 0" in first_output and "only showing top 20 rows" in first_output
    later_output = "".join(run_and_capture(tokens[start::3]) for start in range(3))
    assert dict(re.findall(r"(fern\d+) *\|(\d+)", later_output)) == dict.fromkeys(
        tokens, "2"
    )
    assert "only showing" not in later_output


def test_console_output_reads_input_once_and_avoids_builtin_console_sink(
    job, inbox, capsys
):
    source = inbox("word_messages")
    job = replace(job, console=True)
    source.add(*[f"fern{n}" for n in range(500)])
    job.append("copies", source.stream)
    with job.started(availableNow=True) as queries:
        queries["copies"].awaitTermination()
        progress = queries["copies"].lastProgress
    assert "Console" not in progress.sink.description
    assert progress.numInputRows == 500
    assert re.findall(r"fern\d+", capsys.readouterr().out) == [
        f"fern{n}" for n in range(20)
    ]
