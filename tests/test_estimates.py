"""Tests that approximate queries stay within their error bounds of the exact results."""

import math
from collections import defaultdict
from itertools import combinations

import pytest

from tests.awkward_recordings import write_awkward_recordings
from tests.support import (
    START,
    click_payload,
    device_payload,
    impression_payload,
    messages,
    collect_sorted_rows,
    sql_rows,
    write_recordings,
)
from tidemark import queries
from tidemark.plans.ads.sql import PAIRS
from tidemark.plans.text.sql import RUNNING_WORD_COUNT
from tidemark.sources.sql import DEVICES_CTE, floor_to


def _write_high_cardinality_data(folder) -> str:
    """Write a dataset with more distinct users and words than any sketch can count exactly."""
    clicks = [click_payload("a", "12:30", f"u{n}", day=n % 2) for n in range(50_000)]
    clicks += [click_payload("b", "12:30", f"u{n}") for n in range(30_000, 70_000)]
    impressions = [impression_payload("a", "12:00", "A", day) for day in (0, 1)] + [
        impression_payload("b", "12:00", "B")
    ]
    return write_recordings(
        folder,
        device_messages=messages(
            device_payload(f"u{n}", f"12:{n % 60:02}") for n in range(40_000)
        ),
        impression_messages=messages(impressions),
        ad_click_messages=messages(clicks),
        text_lines=[
            (START, f"rare{n} w{int(1 / (n % 997 + 1) * 997)}") for n in range(30_000)
        ],
    )


@pytest.fixture(scope="module", params=["recorded", "awkward", "crowds", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "recorded":
        return str(data_root / "sf0.01")
    writers = {
        "awkward": write_awkward_recordings,
        "crowds": _write_high_cardinality_data,
        "empty": write_recordings,
    }
    return writers[request.param](tmp_path_factory.mktemp(request.param))


def _error_tolerance(exact_count: int) -> float:
    return max(0.05 * exact_count, 3)


def _exact_audiences(data_dir) -> dict[tuple, set]:
    audiences = defaultdict(set)
    query = (
        f"WITH {PAIRS} SELECT DISTINCT campaign, click_time::DATE, user_id FROM pairs"
    )
    for campaign, day, user in sql_rows(data_dir, query):
        if user is not None:
            audiences[campaign, day].add(user)
    return audiences


def test_active_users(spark, data_dir):
    window_start = (
        f"{floor_to('event_time', '15 minutes')} - to_minutes(15 * unnest(range(4)))"
    )
    exact = sql_rows(
        data_dir,
        f"""WITH {DEVICES_CTE} SELECT start, count(*), count(DISTINCT user_id)
        FROM (SELECT {window_start} AS start, user_id FROM device_events) GROUP BY start""",
    )
    estimated = collect_sorted_rows(queries.active_users_estimate(spark, data_dir))
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:2] == exact_row[:2]
        assert abs(estimated_row[2] - exact_row[2]) <= _error_tolerance(exact_row[2])


def test_campaign_reach(spark, data_dir):
    audiences = _exact_audiences(data_dir)
    estimated = collect_sorted_rows(queries.campaign_reach_estimate(spark, data_dir))
    assert len(estimated) == len(audiences)
    assert {row[:2] for row in estimated} == set(audiences)
    for campaign, day, daily_reach, cumulative_reach in estimated:
        audiences_to_date = [
            users
            for key, users in audiences.items()
            if key[0] == campaign and key[1] <= day
        ]
        for estimate, users in (daily_reach, audiences[campaign, day]), (
            cumulative_reach,
            set().union(*audiences_to_date),
        ):
            assert abs(estimate - len(users)) <= _error_tolerance(len(users))


def test_audience_overlap(spark, data_dir, monkeypatch):
    monkeypatch.setattr("tidemark.plans.ads.audiences._CAMPAIGNS_PER_BLOCK", 3)
    audiences = defaultdict(set)
    for (campaign, _), users in _exact_audiences(data_dir).items():
        if campaign is not None:
            audiences[campaign] |= users
    estimated = collect_sorted_rows(queries.campaign_audience_overlap(spark, data_dir))
    assert [row[:2] for row in estimated] == list(combinations(sorted(audiences), 2))
    for a, b, estimated_union, estimated_overlap in estimated:
        exact_union = len(audiences[a] | audiences[b])
        assert abs(estimated_union - exact_union) <= _error_tolerance(exact_union)
        assert abs(
            estimated_overlap - len(audiences[a] & audiences[b])
        ) <= _error_tolerance(exact_union)
        assert estimated_overlap >= 0


def test_frequent_words(spark, data_dir):
    exact = dict(sql_rows(data_dir, RUNNING_WORD_COUNT))
    total = sum(exact.values())
    estimated = collect_sorted_rows(queries.frequent_words_estimate(spark, data_dir))
    assert {row[0] for row in estimated} >= {
        w for w, n in exact.items() if n >= 0.002 * total
    }
    for word, n_estimate, total_words in estimated:
        assert total_words == total
        assert exact[word] >= 0.001 * total
        assert 0 <= exact[word] - n_estimate <= 0.001 * total


def test_arrival_delay_quantiles(spark, data_dir):
    exact = sql_rows(
        data_dir,
        f"""WITH {DEVICES_CTE} SELECT arrived_at::DATE, device_type,
            list_sort(list((epoch_us(arrived_at) - epoch_us(event_time)) / 1e6))
        FROM device_events GROUP BY ALL""",
    )
    estimated = collect_sorted_rows(queries.arrival_delay_quantiles(spark, data_dir))
    for (day, device_type, n, *quantiles), (*group_key, delays) in zip(
        estimated, exact, strict=True
    ):
        assert [day, device_type, n] == [*group_key, len(delays)]
        for q, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((q - 0.002) * n), 1)
            max_rank = min(math.ceil((q + 0.002) * n) + 1, n)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]
