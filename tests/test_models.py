"""Tests that models score the expected rows and compete with simple baselines on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice
from statistics import mean

import numpy as np
import pytest

from tests.awkward_recordings import write_awkward_recordings
from tests.support import (
    assert_same_rows,
    click_payload,
    device_payload,
    create_df,
    impression_payload,
    messages,
    collect_sorted_rows,
    sql_rows,
    write_recordings,
)
from tidemark import queries
from tidemark.plans.ads.sql import PAIRS
from tidemark.plans.calendar import FORECAST_FROM, TRAIN_UNTIL
from tidemark.plans.models.forecast import forecast_day
from tidemark.plans.visits.sql import VISIT_EVENTS
from tidemark.sources.sql import DEVICES_CTE, floor_to


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param.startswith("sf"):
        return str(data_root / request.param)
    writer = (
        write_awkward_recordings if request.param == "awkward" else write_recordings
    )
    return writer(tmp_path_factory.mktemp(request.param))


def _log_loss(predictions) -> float:
    return -mean(math.log(p if label else 1 - p) for p, label in predictions)


def _group_rate_loss(train_rows, test_rows) -> float:
    """Return the log loss of predicting each group's Laplace-smoothed training rate.

    Rows are (group, label) tuples.
    """
    totals = Counter(group for group, _ in train_rows)
    positives = Counter(group for group, label in train_rows if label)
    return _log_loss(
        ((positives[g] + 1) / (totals[g] + 2), label) for g, label in test_rows
    )


def test_click_model(spark, data_dir):
    impressions = sql_rows(
        data_dir,
        f"""WITH {PAIRS} SELECT impression_msg_id, campaign,
            impression_msg_id IN (SELECT impression_msg_id FROM pairs), impression_time
        FROM impressions""",
    )
    train_rows = [row[1:3] for row in impressions if row[3] < TRAIN_UNTIL]
    test_rows = [row[:3] for row in impressions if row[3] >= TRAIN_UNTIL]
    predictions = collect_sorted_rows(queries.ad_click_model(spark, data_dir))
    assert [row[:3] for row in predictions] == test_rows
    assert all(0 < row[3] < 1 for row in predictions)
    if min(len(train_rows), len(test_rows)) >= 1000:
        baseline_loss = _group_rate_loss(train_rows, [row[1:] for row in test_rows])
        assert _log_loss((row[3], row[2]) for row in predictions) <= baseline_loss


def test_click_model_does_not_leak_test_labels(spark, tmp_path_factory):
    impressions = [
        impression_payload(f"a{n}", "12:00", f"c{n % 3}", day=n % 5) for n in range(60)
    ]
    train_clicks = [
        click_payload(f"a{n}", "12:30", day=n % 5) for n in range(0, 60, 3) if n % 5 < 3
    ]
    test_clicks = [
        click_payload(f"a{n}", "12:30", day=n % 5) for n in range(60) if n % 5 >= 3
    ]

    def predict_probabilities(clicks):
        data_dir = write_recordings(
            tmp_path_factory.mktemp("ads"),
            impression_messages=messages(impressions),
            ad_click_messages=messages(clicks),
        )
        return collect_sorted_rows(
            queries.ad_click_model(spark, data_dir), "msg_id", "probability"
        )

    assert_same_rows(
        predict_probabilities(train_clicks + test_clicks),
        predict_probabilities(train_clicks),
    )


def test_order_model(spark, data_dir):
    visits = sql_rows(
        data_dir,
        f"""WITH {VISIT_EVENTS}
        SELECT user_id, first_time, list_contains(pages[4:], 'placeOrder'),
               split_part(pages[3], '/', 1)
        FROM (SELECT user_id, min(event_time) AS first_time, list(resource ORDER BY step) AS pages
              FROM visit_events GROUP BY user_id, visit_no HAVING count(*) >= 3)""",
    )
    train_rows = [(row[3], row[2]) for row in visits if row[1] < TRAIN_UNTIL]
    test_rows = [row for row in visits if row[1] >= TRAIN_UNTIL]
    predictions = collect_sorted_rows(queries.visit_order_model(spark, data_dir))
    assert [row[:3] for row in predictions] == [row[:3] for row in test_rows]
    assert all(0 < row[3] < 1 for row in predictions)
    if min(len(train_rows), len(test_rows)) >= 500:
        baseline_loss = _group_rate_loss(
            train_rows, [(row[3], row[2]) for row in test_rows]
        )
        assert (
            _log_loss((row[3], row[2]) for row in predictions) <= 1.01 * baseline_loss
        )


def _within_cluster_sum_of_squares(points: np.ndarray, clusters) -> float:
    return sum(
        ((points[cluster] - points[cluster].mean(axis=0)) ** 2).sum()
        for cluster in clusters
    )


def test_segments(spark, data_dir):
    patterns = "search/%", "category/%", "product/%", "addToCart"
    share_exprs = ", ".join(
        f"count(*) FILTER (resource LIKE '{p}') / count(*)" for p in patterns
    )
    expected = sql_rows(
        data_dir,
        f"WITH {DEVICES_CTE} SELECT user_id, {share_exprs} FROM device_events GROUP BY user_id",
    )
    users = collect_sorted_rows(queries.user_segments(spark, data_dir))
    assert_same_rows([row[:5] for row in users], expected)
    distinct_vectors = {row[1:5] for row in users}
    assert len({row[1:] for row in users}) == len(distinct_vectors)
    if len(distinct_vectors) >= 100:
        points = np.array([row[1:5] for row in users])
        labels = np.array([row[5] for row in users])
        assert set(labels) == {0, 1, 2, 3}
        segments = [labels == segment for segment in range(4)]
        centroids = np.array([points[segment].mean(axis=0) for segment in segments])
        nearest_centroid = (
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert (nearest_centroid == labels).mean() >= 0.98
        max_variance_feature = points[:, points.var(axis=0).argmax()]
        quartiles = np.array_split(np.argsort(max_variance_feature, kind="stable"), 4)
        assert _within_cluster_sum_of_squares(
            points, segments
        ) <= _within_cluster_sum_of_squares(points, quartiles)


def test_forecast(spark, data_dir):
    hourly_rows = sql_rows(
        data_dir,
        f"""WITH {DEVICES_CTE} SELECT device_type, {floor_to("event_time", "1 hour")}, count(*)
        FROM device_events WHERE device_type IS NOT NULL GROUP BY ALL""",
    )
    counts = Counter({(device_type, hour): n for device_type, hour, n in hourly_rows})
    train_rows = [row for row in hourly_rows if -4 <= (row[1] - FORECAST_FROM).days < 0]
    hours = [FORECAST_FROM + timedelta(hours=n) for n in range(24)]
    device_types = sorted({row[0] for row in train_rows})
    forecast = collect_sorted_rows(queries.traffic_forecast(spark, data_dir))
    assert [row[:3] for row in forecast] == [
        (d, h, counts[d, h]) for d in device_types for h in hours
    ]
    assert all(0 <= row[3] < math.inf for row in forecast)
    if sum(row[2] for row in train_rows) >= 10_000:
        baseline_mae = mean(
            abs(
                actual
                - mean(
                    counts[device_type, hour - timedelta(days=n)] for n in range(1, 5)
                )
            )
            for device_type, hour, actual, _ in forecast
        )
        assert mean(abs(row[2] - row[3]) for row in forecast) <= baseline_mae


def test_forecast_ignores_events_outside_training_window(spark, tmp_path):
    train_events = [device_payload("u1", "09:30", day=day) for day in range(4)]
    excluded_events = [
        device_payload("u1", "15:00", day=day) for day in (-1, 4, 4, 4, 5)
    ]
    data_dir = write_recordings(
        tmp_path, device_messages=messages(train_events + excluded_events)
    )
    forecast = collect_sorted_rows(queries.traffic_forecast(spark, data_dir))
    assert [row[3] for row in forecast] == pytest.approx(
        [float(hour == 9) for hour in range(24)]
    )


def _forecast(spark, count_fn) -> list[tuple]:
    """Return the forecast for synthetic events, with `count_fn(device_type, day, hour)` per hour."""
    hourly_rows = [
        (
            device_type,
            FORECAST_FROM + timedelta(days=day, hours=hour),
            count_fn(device_type, day, hour),
        )
        for device_type in ("desk", "tv")
        for day in range(-4, 1)
        for hour in range(24)
    ]
    events_df = create_df(
        spark, hourly_rows, "device_type string, event_time timestamp, n int"
    )
    events_df = events_df.selectExpr("*", "explode(array_repeat(0, n))")
    return collect_sorted_rows(forecast_day(events_df, FORECAST_FROM, 4))


def test_forecast_captures_seasonality_per_device_type(spark):
    def event_count(device_type: str, day: int, hour: int) -> int:
        mean_count = 180 if hour // 8 == (1 if device_type == "desk" else 2) else 4
        return max(
            round(
                random.Random(f"{device_type}{day}/{hour}").gauss(
                    mean_count, mean_count**0.5
                )
            ),
            0,
        )

    forecast = _forecast(spark, event_count)
    baseline_mae = mean(
        abs(
            actual
            - mean(
                event_count(device_type, day, hour_start.hour) for day in range(-4, 0)
            )
        )
        for device_type, hour_start, actual, _ in forecast
    )
    assert mean(abs(row[2] - row[3]) for row in forecast) <= 1.1 * baseline_mae


def test_forecast_extrapolates_growth_trend(spark):
    forecast = _forecast(spark, lambda _device_type, day, _hour: 320 >> -day)
    assert [row[3] for row in forecast] == pytest.approx([320] * 48, rel=0.02)


def test_recommendations(spark, data_dir):
    train_views = defaultdict(set)
    test_views = defaultdict(set)
    views = sql_rows(
        data_dir,
        f"""WITH {DEVICES_CTE} SELECT user_id, resource, event_time
        FROM device_events WHERE resource LIKE 'product/%'""",
    )
    for user, product, event_time in views:
        (train_views if event_time < TRAIN_UNTIL else test_views)[user].add(product)
    viewer_counts = Counter(
        product for products in train_views.values() for product in products
    )
    recommended = defaultdict(list)
    for user, rank, product in collect_sorted_rows(
        queries.product_recommendations(spark, data_dir)
    ):
        recommended[user].append(product)
        assert rank == len(recommended[user])
        assert (
            product in viewer_counts
            and user in train_views
            and product not in train_views[user]
        )
    for user, products in train_views.items():
        expected_size = min(5, len(viewer_counts) - len(products))
        assert len(set(recommended[user])) == len(recommended[user]) == expected_size
    if len(train_views) >= 200:
        by_popularity = sorted(
            viewer_counts, key=lambda product: (-viewer_counts[product], product)
        )
        baseline = {
            user: list(
                islice((p for p in by_popularity if p not in train_views[user]), 5)
            )
            for user in train_views
        }

        def count_hits(recommendations) -> int:
            return sum(
                not test_views[user].isdisjoint(products)
                for user, products in recommendations.items()
            )

        assert count_hits(recommended) >= 1.25 * count_hits(baseline)
