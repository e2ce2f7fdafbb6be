"""Test that every streaming query still matches its reference SQL after repeated crashes.

The job is stopped after each input batch and its last checkpoint commit is removed, so each
restart reprocesses a micro-batch whose output has already been written. For queries that must not
depend on batch boundaries, the batches also arrive out of order. Tables are compacted between runs.
"""

import inspect
from functools import partial

import pytest

from tests.awkward_recordings import write_awkward_recordings
from tests.catalogue import assert_matches_statement, side_by_side
from tests.support import at, remove_last_commits
from tidemark import queries
from tidemark.plans.devices.delivery import remove_retries
from tidemark.streaming.replay import ReplayBatches
from tidemark.streaming.tables import BatchTable

ARBITRARY_BATCH_QUERIES = [
    "campaign_hourly_click_rate",
    "cart_abandonment_alerts",
    "click_log_stream_ingest",
    "device_event_archive",
    "device_message_quarantine",
    "device_quarantine_replay",
    "device_refreshed_enrichment",
    "device_retry_dedup",
    "device_user_inner_join",
    "device_user_left_join",
    "hero_current_roster",
    "hero_department_routing",
    "location_window_counts",
    "running_word_count",
    "tick_derived_columns",
    "tick_fanout",
    "topic_ingest_group",
    "user_latest_activity",
    "user_profile_history",
    "user_profile_upsert",
    "web_app_daily_activity",
    "word_sliding_counts",
    "word_top_per_window",
    "word_tumbling_counts",
]
DAILY_BATCH_QUERIES = [
    "ad_click_interval_join",
    "device_closed_sessions",
    "device_counts_and_iphone_route",
    "device_event_resequencing",
    "device_late_correction",
    "hero_department_headcount",
    "impression_outcomes",
    "word_closed_windows",
    "word_count_snapshots",
    "word_hourly_rollup",
    "word_late_records",
    "word_update_changelog",
    "word_watermark_progress",
    "word_watermarked_counts",
]


def _run_with_crashes(deliveries: ReplayBatches, plan, order=None):
    for batch_number in [*(order or deliveries.numbers), None]:
        deliveries.deliver(batch_number)
        job = deliveries.job()
        job.settings = {"spark.sql.shuffle.partitions": "2"}
        remove_last_commits(job)
        result = plan(job, *deliveries.streams)
        job.catch_up()
        if order and isinstance(result, BatchTable):
            result.compact()
    return result


def _replay_with_crashes(spark, data_dir, plan, *recordings, **_options):
    # Only retry deduplication depends on batch order, because it keeps the first occurrence.
    order = [0, 1, 2] if plan is remove_retries else [1, 2, 0]
    boundaries = [at("00:00", day=2), at("23:50", day=2)]
    with ReplayBatches.cut_at(spark, data_dir, boundaries, *recordings) as batches:
        return _run_with_crashes(batches, plan, order)


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    data_dir = write_awkward_recordings(tmp_path_factory.mktemp("awkward"), seed=1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ReplayBatches, "play", _run_with_crashes)
        for module in {
            inspect.getmodule(getattr(queries, name))
            for name in ARBITRARY_BATCH_QUERIES
        }:
            patch.setattr(module, "replay", _replay_with_crashes, raising=False)
        compare = partial(assert_matches_statement, data_dir=data_dir)
        with side_by_side(request, spark, compare) as futures:
            yield futures


@pytest.mark.parametrize("name", DAILY_BATCH_QUERIES + ARBITRARY_BATCH_QUERIES)
def test_query_matches_reference_sql_after_crashes(comparisons, name):
    comparisons[name].result()
