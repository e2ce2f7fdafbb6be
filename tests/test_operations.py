"""Tests for operational job behavior that is not visible in query results."""

from functools import partial

import pytest

from tests.support import (
    at,
    click_payload,
    device_payload,
    remove_last_commits,
    create_df,
    impression_payload,
    messages,
    messages_on_day,
    collect_sorted_rows,
    run_once,
    word,
    write_recordings,
)
from tidemark import queries
from tidemark.functions.times import HOUR, MILLISECOND, SECOND
from tidemark.operators.watermarks import restore_event_time
from tidemark.plans.ads.pairs import rebuild_pairs
from tidemark.plans.devices.counts import keep_user_counts, repair_counts
from tidemark.plans.devices.delivery import remove_retries
from tidemark.plans.devices.recovery import (
    replay_quarantine,
    resequence_events,
    store_events,
)
from tidemark.plans.sessions.activity import keep_sessions
from tidemark.plans.topics.audits import audit_offsets
from tidemark.plans.topics.health import evaluate_daily_batches
from tidemark.plans.topics.ingest import EVENT_TOPICS, ingest_topics, reconcile
from tidemark.plans.topics.repair import repair_ingest
from tidemark.plans.topics.subscriptions import copy_messages
from tidemark.plans.users.enrichment import enrich_as_of_arrival, keep_location_counts
from tidemark.plans.users.profiles import keep_profile_history
from tidemark.plans.visits.abandonment import keep_abandoned_carts
from tidemark.sources.live import user_exports
from tidemark.sources.recordings import TOPICS, read_topics
from tidemark.sources.schemas import RECEIPT, TEXT_MESSAGE
from tidemark.streaming.patterns import route_messages
from tidemark.streaming.progress import ProgressLog
from tidemark.streaming.tables import SnapshotTable, UpsertTable, open_changelog


def test_running_stream_picks_up_new_user_export(spark, job, inbox):
    users = inbox("user_details")
    source = inbox("device_messages")
    load_users = partial(user_exports, spark, str(users.folder))
    enriched = enrich_as_of_arrival(job, source.stream, load_users)
    with job.started(processingTime="0 seconds") as streams:
        for day, location in [(-2, "North"), (-1, "South")]:
            users.add_rows(("u1", None, location, at("00:00", day)))
            source.add(device_payload("u1", "12:00"))
            while enriched.next_batch_id() < source.row_count:
                streams["enriched"].processAllAvailable()
    assert collect_sorted_rows(enriched.read(), "msg_id", "user_location") == [
        (0, "North"),
        (1, "South"),
    ]


def test_abandoned_cart_alert_fires_after_deadline_and_is_retracted_by_late_order(
    job, inbox
):
    source = inbox("device_messages")
    for payload, expected_alerts in [
        (device_payload("u1", "12:20", "addToCart"), []),
        (device_payload("u2", "12:50:01"), [(0, at("12:50"))]),
        (device_payload("u1", "12:50", "placeOrder"), []),
    ]:
        source.add(payload)
        alerts = run_once(job, keep_abandoned_carts, source)
        assert (
            collect_sorted_rows(alerts.read(), "msg_id", "deadline") == expected_alerts
        )


def test_late_event_merges_sessions_exactly_once_despite_crashes(job, inbox):
    source = inbox("session_lines")
    for event_times in (["12:00", "12:10"], ["12:05"], ["18:00"]):
        source.add_rows(
            *[
                ("a.txt", at("20:00"), f"7,2025-03-06 {event_time}:00")
                for event_time in event_times
            ]
        )
        remove_last_commits(job)
        table = run_once(job, keep_sessions, source)
    assert collect_sorted_rows(table.read().drop("end_date")) == [
        ("7", at("12:00"), at("12:15"), 3),
        ("7", at("18:00"), at("18:05"), 1),
    ]


def test_repair_counts_is_idempotent_and_stream_resumes(spark, job, inbox):
    source = inbox("device_messages")
    for event_time in ("18:00", "12:00"):
        source.add(device_payload("u1", event_time))
        counts = run_once(job, keep_user_counts, source)
    history_df = spark.read.parquet(str(source.folder))
    assert collect_sorted_rows(repair_counts(counts, history_df)) == [
        (at("12:00"), "u1", 0, 1)
    ]
    assert collect_sorted_rows(repair_counts(counts, history_df)) == []

    remove_last_commits(job)
    source.add(device_payload("u1", "18:01"))
    counts = run_once(job, keep_user_counts, source)
    assert collect_sorted_rows(counts.read()) == [
        (at("12:00"), "u1", 1),
        (at("18:00"), "u1", 2),
    ]


def test_watermark_delay_bounds_deduplication_state(job, inbox):
    source = inbox("device_messages")
    for event_times in (["12:00", "18:00"], ["12:00", "18:00", "18:01"]):
        source.add(*[device_payload("u1", event_time) for event_time in event_times])
        events = run_once(job, remove_retries, source, delay=HOUR)
    expected = [(0, at("12:00")), (1, at("18:00")), (4, at("18:01"))]
    assert collect_sorted_rows(events.read(), "msg_id", "event_time") == expected
    state_df = job.state_of("events", "key struct<event_time: timestamp>")
    assert collect_sorted_rows(
        state_df.select(restore_event_time("key.event_time"))
    ) == [(at("18:00"),), (at("18:01"),)]


def test_single_day_backfill_includes_clicks_after_midnight(spark, tmp_path):
    def create_messages_df(*payloads):
        return create_df(spark, messages(payloads), TEXT_MESSAGE)

    impressions_df = create_messages_df(
        impression_payload("a", "23:30"), impression_payload("b", "10:00", day=1)
    )
    first_day = at("00:00").date()
    second_day = at("00:00", day=1).date()
    rebuild_pairs(
        impressions_df,
        create_messages_df(click_payload("b", "10:10", day=1)),
        str(tmp_path),
    )
    pairs_df = rebuild_pairs(
        impressions_df,
        create_messages_df(click_payload("a", "00:30", day=1)),
        str(tmp_path),
        [first_day],
    )
    assert collect_sorted_rows(pairs_df, "ad_id", "impression_date") == [
        ("a", first_day),
        ("b", second_day),
    ]


def test_flags_batch_that_exceeds_trigger_interval(job, inbox):
    def copy_with_progress_log(stream_job, stream, trigger):
        copy_messages(stream_job, stream)
        return ProgressLog(stream_job, trigger)

    source = inbox("word_messages")
    for trigger in (HOUR, MILLISECOND, None):
        source.add("anything")
        progress_log = run_once(job, copy_with_progress_log, source, trigger=trigger)
    assert collect_sorted_rows(progress_log.table.read(), "batch_no", "is_behind") == [
        (0, False),
        (1, True),
        (2, False),
    ]


def test_monitor_reports_all_batches_regardless_of_progress_retention(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    lines = [word("12:00", token) for token in ("fern", "moss", "fern", "reed", "fern")]
    data_dir = write_recordings(
        tmp_path, word_messages=messages_on_day([0, 0, 1, 2, 3], lines)
    )
    progress_df = queries.stream_progress_monitor(session, data_dir).where(
        "stream_name = 'counts'"
    )
    columns = "batch_day", "input_rows", "backlog_rows", "state_rows", "trigger_ms"
    assert [row[1:] for row in collect_sorted_rows(progress_df, *columns)] == [
        (2, 0, 2, 5000),
        (1, 0, 2, 5000),
        (1, 0, 3, 5000),
        (1, 0, 3, 5000),
    ]


def test_replayed_stream_is_behind_only_if_input_rate_exceeds_processing_rate(spark):
    arrival_times = [
        at("00:00", day) + n * SECOND for day in (0, 1) for n in range(100)
    ]
    arrivals_df = create_df(
        spark, [(arrived_at,) for arrived_at in arrival_times], "arrived_at timestamp"
    )
    durations = [(at("00:00").date(), ms) for ms in (20_000, 100_000, 100_001)]
    batches_df = create_df(spark, durations, "batch_day date, duration_ms bigint")
    result_df = evaluate_daily_batches(batches_df, arrivals_df, 5 * SECOND)
    assert collect_sorted_rows(
        result_df, "duration_ms", "backlog_rows", "is_behind"
    ) == [
        (20_000, 20, False),
        (100_000, 100, False),
        (100_001, 100, True),
    ]


def test_relay_publishes_all_messages_unless_subscribed_later(spark, tmp_path):
    data_dir = write_recordings(
        tmp_path,
        hero_messages=messages_on_day([0, 1], [b'{"Id": "h1", "DeptName": "DC"}'] * 2),
        device_messages=messages_on_day([2, 0], [device_payload("u1", "12:00")] * 2),
    )
    assert queries.broker_topic_relay(spark, data_dir).count() == 4
    published_df = queries.broker_topic_relay(
        spark, data_dir, subscribe_at=at("00:00", day=1)
    )
    assert collect_sorted_rows(published_df, "topic", "msg_id", "out_key") == [
        ("DC_heroes", 1, "h1"),
        ("iPhone_devices", 0, "u1"),
    ]


@pytest.mark.parametrize("audit", [queries.topic_offset_audit, queries.topic_key_skew])
def test_audits_cover_all_five_topics(spark, tmp_path, audit):
    data_dir = write_recordings(tmp_path, **dict.fromkeys(TOPICS, messages([None])))
    topics = collect_sorted_rows(audit(spark, data_dir), "topic")
    assert len(topics) == 5
    assert ("hero_messages",) in topics


def test_user_who_changes_location_between_batches_is_counted_once(spark, job, inbox):
    users = inbox("user_details")
    source = inbox("device_messages")
    load_users = partial(user_exports, spark, str(users.folder))
    for day, location in [(-2, "North"), (-1, "South")]:
        users.add_rows(("u1", None, location, at("00:00", day)))
        source.add(device_payload("u1", "12:00"))
        counts = run_once(job, keep_location_counts, source, load_users=load_users)
    assert collect_sorted_rows(counts.read()) == [(at("12:00"), "South", 2, 1)]


def test_profile_history_handles_late_and_duplicate_exports(job, inbox):
    users = inbox("user_details")
    for export in (
        [(0, "North"), (2, "North"), (3, "North")],
        [(0, "North"), (1, None)],
    ):
        users.add_rows(
            *[("u1", None, location, at("00:00", day)) for day, location in export]
        )
        history = run_once(job, keep_profile_history, users)
    assert collect_sorted_rows(
        history.read(), "version_no", "user_location", "valid_from", "valid_to"
    ) == [
        (1, "North", at("00:00", 0), at("00:00", 1)),
        (2, None, at("00:00", 1), at("00:00", 2)),
        (3, "North", at("00:00", 2), None),
    ]


def test_resequencing_handles_duplicates_nulls_and_batches_without_valid_events(
    spark, job, inbox
):
    source = inbox("device_messages")
    # The malformed payloads are synthetic test data.
    invalid_payloads = [None, "", "{", device_payload(None, "23:00")]
    initial_messages = messages(
        [
            device_payload("u", "09:00", None),
            device_payload("", "09:45"),
            device_payload("u", "10:00"),
        ],
        10,
    )
    for batch in (
        messages(invalid_payloads),
        [initial_messages[0], *initial_messages],
        messages(invalid_payloads, 20),
        2 * messages([device_payload("u", "09:45")], 30),
        messages(
            [device_payload("u", "09:45:00.001"), device_payload("v", "10:15")], 40
        ),
    ):
        source.add_rows(*batch)
        resequenced = run_once(job, resequence_events, source)
    assert collect_sorted_rows(
        resequenced.read(), "user_id", "seq_no", "msg_id", "resource"
    ) == [
        ("", 1, 11, "home"),
        ("u", 2, 10, None),
        ("u", 2, 10, None),
        ("u", 3, 40, "home"),
        ("u", 4, 12, "home"),
    ]
    assert collect_sorted_rows(
        open_changelog(spark, job.path("late")).read(), "msg_id"
    ) == [(30,), (30,)]
    assert collect_sorted_rows(open_changelog(spark, job.path("numbers")).read()) == [
        ("", 1),
        ("u", 4),
    ]
    assert collect_sorted_rows(
        SnapshotTable(spark, job.path("waiting")).read(), "msg_id"
    ) == [(41,)]


def test_quarantine_replay_is_idempotent_after_interruption(
    spark, job, inbox, monkeypatch
):
    source = inbox("device_messages")
    payloads = device_payload("u1", "12:00"), device_payload(None, "12:00"), "{}", "{}"
    keyed_payloads = zip(["u1", "u2", "u3", None], payloads)
    source.add_rows(
        *[(n, 0, n, at("13:00"), *message) for n, message in enumerate(keyed_payloads)]
    )
    output = run_once(job, store_events, source)
    with monkeypatch.context() as patch:
        patch.setattr(UpsertTable, "amend", lambda _table, _df: None)
        replay_quarantine(spark, output)
    for _attempt in range(2):
        assert collect_sorted_rows(replay_quarantine(spark, output)) == [
            (1, "id_filled", "u2", at("12:00"), "home"),
            (2, "both_filled", "u3", at("13:00"), None),
            (3, "quarantined", None, None, None),
        ]


def test_resumed_ingest_reconciles_with_table_row_counts(job, inbox):
    devices, _impressions, clicks, words = sources = [
        inbox(topic) for topic in EVENT_TOPICS
    ]
    decode, columns = EVENT_TOPICS["word_messages"]

    def ingest_without_counts(stream_job, stream):
        return route_messages(stream_job, "word_messages", decode(stream), columns)

    # The malformed payloads are synthetic test data.
    words.add(word("12:00", "a"), "12:00,", None)
    run_once(job, ingest_without_counts, words)
    words.add(word("12:01", "b"))
    devices.add_rows(
        *2 * messages_on_day([0, 0, 1], [device_payload("u", "12:00"), None, "{"])
    )
    clicks.add_rows((0, 0, 0, None, None, click_payload("ad", "12:00")))
    run_once(job, ingest_topics, *sources)
    remove_last_commits(job)
    devices.add(device_payload("u", "12:01"))
    tables = run_once(job, ingest_topics, *sources)

    first_day = at("12:00").date()
    second_day = at("12:00", 1).date()
    expected = [
        ("ad_click_messages", None, 1, 1, 0),
        ("device_messages", first_day, 5, 3, 2),
        ("device_messages", second_day, 2, 0, 2),
        ("word_messages", first_day, 4, 2, 2),
    ]
    tables_without_counts = {
        topic: topic_tables._replace(tally=None)
        for topic, topic_tables in tables.items()
    }
    assert (
        collect_sorted_rows(reconcile(tables))
        == collect_sorted_rows(reconcile(tables_without_counts))
        == expected
    )


def test_repair_ingest_leaves_one_valid_receipt_per_message(spark, tmp_path):
    data_dir = write_recordings(
        tmp_path, word_messages=messages(["fine", "lost", "é", None])
    )
    stored_sizes = [(0, 4), (2, 1), (3, 0), (3, None), (3, None), (-9, 7)]
    receipt_rows = [
        (n, "word_messages", 0, row[0], at("12:00"), row[1])
        for n, row in enumerate(stored_sizes)
    ]
    topics = read_topics(spark, data_dir)
    findings_df = repair_ingest(
        topics, create_df(spark, receipt_rows, RECEIPT), f"{tmp_path}/first"
    )
    assert collect_sorted_rows(
        findings_df, "offset_no", "finding", "n_receipts", "kept_receipt_id"
    ) == [
        (1, "lost", 0, None),
        (2, "damaged", 1, None),
        (3, "surplus", 3, 3),
    ]
    redelivery_df = spark.read.parquet(f"{tmp_path}/first/redelivery")
    assert collect_sorted_rows(redelivery_df, "payload") == [
        (b"lost",),
        ("é".encode(),),
    ]
    repaired_df = spark.read.parquet(f"{tmp_path}/first/receipts")
    expected_sizes = [(-9, 7), (0, 4), (1, 4), (2, 2), (3, None)]
    assert (
        collect_sorted_rows(repaired_df, "offset_no", "payload_bytes") == expected_sizes
    )
    assert repaired_df.select("receipt_id").distinct().count() == 5
    assert repair_ingest(topics, repaired_df, f"{tmp_path}/second").isEmpty()


def test_offset_audit_detects_gaps_and_duplicates(spark):
    rows = [("t", 0, offset) for offset in (0, 1, 1, 1, 32_768, 32_769)]
    audit_df = audit_offsets(
        create_df(spark, rows, "topic string, partition_no int, offset_no bigint")
    )
    assert collect_sorted_rows(audit_df) == [("t", 0, 6, 0, 32_769, 32_766, 2)]
