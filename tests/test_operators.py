"""Test operators against brute-force results on synthetic data with skew, duplicates and ties."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    session_window,
    spark_partition_id,
)

from tests.support import START, create_df, in_order, collect_sorted_rows
from tidemark.functions.times import MICROSECOND, MINUTE, SECOND, period_start
from tidemark.operators import graphs, lookups, ordering
from tidemark.operators.debounce import debounce
from tidemark.operators.interval_join import (
    JoinSide,
    Spread,
    interval_join,
    compute_salt_table,
    deduplicate_unmatched,
)
from tidemark.operators.sessions import sessions
from tidemark.operators.transitions import count_transitions
from tidemark.workspace import materialize

EVENT_SCHEMA = "key string, time timestamp, id bigint"
OTHER_EVENT_SCHEMA = "key string, other_time timestamp, other_id bigint"


def _generate_events(
    seed: int, num_events: int = 300, seconds: int = 3000
) -> list[tuple]:
    """Generate random events on a five-second grid, sorted by key, time and id."""
    choice = random.Random(seed).choice
    keys = ["hot", "hot", "hot", "a", "A", "", "é"]
    offsets = range(-seconds, seconds, 5)
    return sorted(
        (choice(keys), START + choice(offsets) * SECOND, n) for n in range(num_events)
    )


def test_sessions_match_spark_session_window(spark):
    events_df = create_df(spark, _generate_events(1), EVENT_SCHEMA)
    builtin_df = events_df.groupBy(
        "key", session_window("time", "1 minute").alias("span")
    ).count()
    expected = collect_sorted_rows(builtin_df, "key", "span.start", "span.end", "count")
    assert collect_sorted_rows(sessions(events_df, ["key"], "time", MINUTE)) == expected


@pytest.mark.parametrize("spread", [None, Spread(["hot"], ["hot", "a"], lanes=3)])
def test_left_outer_interval_join(spark, spread):
    left = _generate_events(2) + 2 * _generate_events(2)[::3]
    right = _generate_events(3)
    joined_df = interval_join(
        JoinSide(create_df(spark, left, EVENT_SCHEMA), "time"),
        JoinSide(create_df(spark, right, OTHER_EVENT_SCHEMA), "other_time"),
        "key",
        MINUTE,
        "left_outer",
        spread and spread.as_table(spark, "key"),
    )

    def find_matching_ids(key, time):
        return [
            n
            for other_key, ts, n in right
            if other_key == key and time <= ts <= time + MINUTE
        ]

    expected = [
        (n, other_id)
        for key, time, n in left
        for other_id in find_matching_ids(key, time) or [None]
    ]
    deduplicated_df = deduplicate_unmatched(joined_df, "other_id")
    assert collect_sorted_rows(deduplicated_df, "id", "other_id") == in_order(expected)


def test_streaming_interval_join_requires_watermark_delay(inbox):
    side = JoinSide(inbox("word_messages").stream, "arrived_at")
    with pytest.raises(ValueError, match="needs a delay"):
        interval_join(side, side, "msg_key", MINUTE)


def _create_skewed_sides(spark, **row_counts: tuple[int, int]) -> list[JoinSide]:
    """Create two join sides with the given (left, right) row counts per key, at one timestamp."""
    counts_df = create_df(
        spark,
        [(key, *counts) for key, counts in row_counts.items()],
        "key string, a int, b int",
    )
    return [
        JoinSide(
            counts_df.select(
                "key", lit(START).alias(time_col), explode(ids).alias(f"{time_col}_id")
            ),
            time_col,
        )
        for time_col, ids in (
            ("left", sequence(lit(1), "a")),
            ("right", sequence(lit(1), "b")),
        )
    ]


def test_salt_counts_depend_on_pairs_per_period_not_input_size(spark):
    left, right = _create_skewed_sides(
        spark, both=(95_000, 95_000), clicked=(1, 600_000), fits=(5000, 5000)
    )
    hourly_df = spark.range(300_000).selectExpr(
        "'steady'", "timestamp_seconds(3600 * id)", "id"
    )
    left, right = (
        side._replace(rows=side.rows.union(hourly_df)) for side in (left, right)
    )
    salt_df = compute_salt_table(left, right, "key", MINUTE)
    assert collect_sorted_rows(salt_df, "key", "lanes.*") == [
        ("both", 19, 19),
        ("clicked", 1, 3),
    ]


def test_salting_bounds_join_pairs_per_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "100")
    sides = _create_skewed_sides(session, hot=(1000, 1000))
    salt_df = materialize(compute_salt_table(*sides, "key", MINUTE, task_pairs=40_000))
    joined_df = interval_join(*sides, "key", MINUTE, lanes=broadcast(salt_df))
    partition_sizes = [
        n
        for _, n in collect_sorted_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < 4 * 40_000


def _expected_as_of_matches(
    left, right, tolerance: timedelta = timedelta(days=9)
) -> list[tuple]:
    def find_latest_id(key, time):
        candidates = [
            (ts, n)
            for other_key, ts, n in right
            if other_key == key and time - tolerance <= ts <= time
        ]
        return max(candidates)[1] if candidates else None

    return in_order((n, find_latest_id(key, time)) for key, time, n in left)


@pytest.mark.parametrize("within", [(), (2 * MINUTE,)])
def test_as_of_join(spark, within):
    left = _generate_events(4, seconds=20_000)
    right = _generate_events(5, seconds=20_000)
    sides = create_df(spark, left, EVENT_SCHEMA), create_df(
        spark, right, OTHER_EVENT_SCHEMA
    )
    joined_df = lookups.as_of_join(*sides, ["key"], "time", "other_time", *within)
    assert collect_sorted_rows(joined_df, "id", "other_id") == _expected_as_of_matches(
        left, right, *within
    )


@pytest.mark.parametrize("versions", [20, 300])
def test_version_join_with_few_and_many_versions(spark, versions):
    left = _generate_events(6)
    right = _generate_events(7, versions)
    sides = create_df(spark, left, EVENT_SCHEMA), create_df(
        spark, right, OTHER_EVENT_SCHEMA
    )
    joined_df = lookups.version_join(*sides, "key", "time", "other_time")
    assert collect_sorted_rows(joined_df, "id", "other_id") == _expected_as_of_matches(
        left, right
    )


def test_running_and_trailing_sums(spark):
    events = _generate_events(8)
    df = ordering.trailing_sum(
        create_df(spark, events, EVENT_SCHEMA), ["key"], "time", "id", MINUTE, "near"
    )
    time_bucket = period_start("time", 10 * MINUTE)
    df = ordering.running(
        df, F.sum, "id", keys=["key"], order="time", block=time_bucket, name="all"
    )

    def expected_sums(key, time):
        preceding = [
            (ts, n) for other_key, ts, n in events if other_key == key and ts <= time
        ]
        return sum(n for ts, n in preceding if ts > time - MINUTE), sum(
            n for _, n in preceding
        )

    assert collect_sorted_rows(df, "id", "near", "all") == in_order(
        (n, *expected_sums(k, t)) for k, t, n in events
    )


def test_trailing_sum_handles_nulls_duplicates_and_bucket_boundaries(spark):
    midnights = [
        START,
        datetime(1970, 1, 1, tzinfo=UTC),
        datetime(1901, 1, 1, tzinfo=UTC),
    ]
    offsets = [m * MINUTE + n * MICROSECOND for m in (-1, 0, 1) for n in (-1, 0, 1)]
    times = [midnight + offset for midnight in midnights for offset in offsets]
    timestamped_rows = [
        (key, time, n) for key in (None, "", "a", "a") for n, time in enumerate(times)
    ]
    null_time_rows = [("a", None, 5), (None, None, 7)]

    def expected_sum(key, time):
        return sum(
            n
            for other_key, ts, n in timestamped_rows
            if other_key == key and time - MINUTE < ts <= time
        )

    def collect_trailing_sums(rows):
        events_df = create_df(spark, rows, EVENT_SCHEMA)
        return collect_sorted_rows(
            ordering.trailing_sum(events_df, ["key"], "time", "id", MINUTE, "near")
        )

    expected = [(*row, expected_sum(*row[:2])) for row in timestamped_rows] + [
        (*row, 0) for row in null_time_rows
    ]
    assert collect_trailing_sums(timestamped_rows + null_time_rows) == in_order(
        expected
    )
    assert collect_trailing_sums([]) == []


@pytest.mark.parametrize("fold_limit", [2000, 50])
def test_debounce_handles_sparse_and_hot_keys(spark, fold_limit):
    events = _generate_events(9, seconds=250)
    interval = 10 * SECOND
    expected = []
    for key, time, n in events:
        if expected and expected[-1][0] == key and time <= expected[-1][1] + interval:
            expected[-1][3] += 1
        else:
            expected.append([key, time, n, 0])
    result_df = debounce(
        create_df(spark, events, EVENT_SCHEMA),
        ["key"],
        "time",
        "id",
        interval,
        fold_limit,
    )
    assert collect_sorted_rows(result_df) == in_order(expected)


def test_counts_transitions_across_ranges_of_a_hot_timestamp(spark):
    events = sorted(_generate_events(10) + [("hot", START, n) for n in range(300, 500)])
    expected = Counter({(None, events[0][2] % 4): 1})
    for (key, time, n), (next_key, next_time, next_n) in pairwise(events):
        is_same_session = key == next_key and next_time <= time + MINUTE
        expected[n % 4 if is_same_session else None, next_n % 4] += 1
    events_df = create_df(spark, events, EVENT_SCHEMA).withColumn(
        "state", col("id") % 4
    )
    result_df = count_transitions(events_df, "key", "time", "id", "state", MINUTE)
    assert {
        (source, target): n for source, target, n, _ in collect_sorted_rows(result_df)
    } == expected


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(11).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((150, n) for n in range(100, 140)),
        (150, 100),
        (999, 999),
    ]
    result_df = graphs.connected_components(
        create_df(spark, edges, "source bigint, target bigint")
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([*range(100, 140), 150], 100)
    assert collect_sorted_rows(result_df) == sorted(expected.items())


def test_write_sorted_orders_rows_and_spreads_duplicates_across_files(spark, tmp_path):
    rows = [(key,) for key, _, _ in _generate_events(12)] + [(None,)] * 300
    result_df = ordering.write_sorted(
        create_df(spark, rows, "key string"), ["key"], f"{tmp_path}/sorted"
    )
    assert collect_sorted_rows(result_df) == [
        (n, *row) for n, row in enumerate(in_order(rows), 1)
    ]
    rows_per_file = [
        spark.read.parquet(str(path)).collect()
        for path in sorted(tmp_path.glob("*/part*"))
    ]
    assert [tuple(row) for file_rows in rows_per_file for row in file_rows] == in_order(
        rows
    )
    assert max(map(len, rows_per_file)) < len(rows) / 4
