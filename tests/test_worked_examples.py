"""Test queries against hand-computed results for small boundary-case inputs, without SQL."""

import json
from datetime import UTC, date, datetime

import pytest

from tests.catalogue import side_by_side
from tests.support import (
    assert_same_rows,
    at,
    click_payload,
    device_payload,
    impression_payload,
    in_order,
    messages,
    messages_on_day,
    collect_sorted_rows,
    text,
    word,
    write_recordings,
)
from tidemark import queries

MARCH = {day: date(2025, 3, day) for day in range(6, 11)}
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def _device_inputs(*payloads: str) -> dict:
    return {"device_messages": messages(payloads)}


def _activity_inputs(*records: tuple) -> dict:
    lines = [f"{event_id},{text(at(*time_args))}" for event_id, *time_args in records]
    return {"session_lines": [("a.txt", at("12:00"), line) for line in lines]}


def _build_messages(*rows: tuple) -> list[tuple]:
    return [
        (n, partition, n, at(time_str), None, payload)
        for n, (partition, time_str, payload) in enumerate(rows)
    ]


# With a single edge a -> b, each of the ten iterations updates a's rank from x to 0.5 - 0.425 x.
_RANK_OF_A = 20 / 57 + (0.5 - 20 / 57) * 0.425**10

# Maps each query name to (input recordings, expected rows).
EXAMPLES = {
    "visit_summaries": (
        _device_inputs(
            device_payload("u", "10:00", None),
            device_payload("u", "10:00", "addToCart"),
            device_payload("u", "10:05", "addToCart"),
            device_payload("u", "10:05", "home"),
            device_payload("u", "10:10:00.001", "addtocart"),
            device_payload(None, "10:07"),
        ),
        [
            ("u", 1, at("10:00"), at("10:05"), None, "home", 4, 2, 2),
            (
                "u",
                2,
                at("10:10:00.001"),
                at("10:10:00.001"),
                "addtocart",
                "addtocart",
                1,
                1,
                0,
            ),
        ],
    ),
    "cart_funnel": (
        _device_inputs(
            *(
                device_payload("whole", "09:00", page)
                for page in ("product/1", "addToCart", "placeOrder")
            ),
            *(
                device_payload("back", "09:00", page)
                for page in ("placeOrder", "addToCart", "product/")
            ),
            *(
                device_payload("early", "09:00", page)
                for page in ("product/2", "placeOrder", "addToCart")
            ),
            device_payload("early", "09:05:01", "placeOrder"),
            device_payload("night", "23:58", "product/3", kind=None),
            device_payload("night", "00:03", "addToCart", day=1),
        ),
        [(MARCH[6], "iPhone", 4, 3, 2, 1), (MARCH[6], None, 1, 1, 1, 0)],
    ),
    "resource_rank": (
        _device_inputs(
            device_payload("u", "10:00", "a"),
            device_payload("u", "10:05", "b"),
            device_payload("u", "10:06", None),
            device_payload("u", "10:07", "c"),
            device_payload("u", "10:12:01", "a"),
        ),
        [("a", _RANK_OF_A), ("b", 1 - _RANK_OF_A)],
    ),
    "order_reach_probability": (
        _device_inputs(
            *(
                device_payload("loop", "10:00", page)
                for page in ("cart", "cart", "placeOrder", "bye")
            ),
            *(
                device_payload("far", "10:00", page)
                for page in (*"abcdefghijk", "placeOrder")
            ),
            device_payload("leaves", "10:00", "k"),
        ),
        [
            ("placeOrder", 1.0),
            ("cart", 1023 / 1024),
            ("bye", 0.0),
            ("a", 0.0),
            *((page, 0.5) for page in "bcdefghijk"),
        ],
    ),
    "session_daily_stats": (
        _activity_inputs(
            ("7", "10:00"),
            ("7", "10:05"),
            ("7", "10:10:00.001"),
            ("07", "10:01"),
            ("07", "10:01:01.5"),
            ("x", "23:59"),
            ("x", "00:01", 1),
            ("y", "08:00", 1),
            ("y", "08:00", 1),
        ),
        [(MARCH[6], 4, 1, 7, 1.5, 300.0), (MARCH[7], 1, 0, 2, 0.0, 0.0)],
    ),
    "session_concurrency": (
        _activity_inputs(("a", "10:00"), ("a", "10:00"), ("b", "10:02:00.001")),
        [(at(f"10:0{minute}"), n) for minute, n in enumerate([1, 1, 1, 2, 2, 1, 1, 1])],
    ),
    "topic_silence_gaps": (
        {
            "word_messages": _build_messages(
                *(
                    (0, time_str, None)
                    for time_str in ("10:00", "10:15", "10:30:00.001")
                ),
                *(
                    (1, time_str, None)
                    for time_str in ("10:15", "10:20", "10:20", "10:30:00.001")
                ),
            ),
            "device_messages": _build_messages((0, "10:16", None), (0, "11:00", None)),
            "hero_messages": _build_messages((0, "01:00", None), (0, "09:00", None)),
        },
        [
            ("word_messages", 0, at("10:15"), at("10:30:00.001"), 2),
            ("device_messages", 0, at("10:16"), at("11:00"), 0),
        ],
    ),
    "device_local_day_counts": (
        _device_inputs(
            *(
                device_payload("u", time_str, day=3)
                for time_str in ("04:59:59", "05:00", "18:30")
            )
        ),
        [
            ("UTC", MARCH[9], at("00:00", 3), at("00:00", 4), 3, 1),
            ("America/New_York", MARCH[8], at("05:00", 2), at("05:00", 3), 1, 1),
            ("America/New_York", MARCH[9], at("05:00", 3), at("04:00", 4), 2, 1),
            ("Asia/Kolkata", MARCH[9], at("18:30", 2), at("18:30", 3), 2, 1),
            ("Asia/Kolkata", MARCH[10], at("18:30", 3), at("18:30", 4), 1, 1),
        ],
    ),
    "user_retention": (
        _device_inputs(
            *(device_payload("a", "00:00", day=day) for day in (3, 1, 1)),
            device_payload("a", "23:59:59.999"),
            device_payload("b", "00:00"),
            device_payload("c", "00:00", day=1),
        ),
        [
            (MARCH[6], 0, 2, 2, 1.0),
            (MARCH[6], 1, 1, 2, 0.5),
            (MARCH[6], 3, 1, 2, 0.5),
            (MARCH[7], 0, 1, 1, 1.0),
        ],
    ),
    "watermark_delay_tradeoff": (
        {
            "word_messages": _build_messages(
                (0, "12:00:00", word("12:00", "front")),
                (1, "12:00:04.999", word("01:00", "same slice")),
                (1, "12:00:05", word("11:49:59", "ends 10 minutes back")),
                (0, "12:00:10", word("10:50", "ends 60 minutes back")),
            )
        },
        [
            *((delay, 4, 2, 0.5) for delay in (0, 5, 10)),
            *((delay, 4, 1, 0.25) for delay in (15, 60)),
            *((delay, 4, 0, 0.0) for delay in (120, 1440)),
        ],
    ),
    "word_hourly_rollup": (
        {
            "word_messages": messages_on_day(
                [0, 0, 0, 1, 1, 1, 1],
                [
                    word(time_str, "fern")
                    for time_str in "10:00 10:09 10:20 10:09:59 10:10 11:00 11:10".split()
                ],
            )
        },
        [(at("10:00"), "fern", 4, 3, 2)],
    ),
    "campaign_cart_conversions": (
        {
            "impression_messages": messages(
                [
                    impression_payload("a", "10:00", "loses the tie"),
                    impression_payload("a", "10:00", "spring"),
                    impression_payload("b", "10:00", None),
                ]
            ),
            "ad_click_messages": messages(
                [
                    *(
                        click_payload("a", time_str)
                        for time_str in ("10:00", "11:00", "11:00:01")
                    ),
                    click_payload("a", "10:30", None),
                    click_payload("a", "10:30", "browses"),
                    click_payload("b", "10:00", "slow"),
                ]
            ),
            **_device_inputs(
                device_payload("u1", "11:00", "addToCart"),
                device_payload(None, "10:31", "addToCart"),
                device_payload("browses", "10:31"),
                device_payload("slow", "11:00:01", "addToCart"),
            ),
        },
        [("spring", 4, 2, 0.5), (None, 1, 0, 0.0)],
    ),
    "word_state_inventory": (
        {
            "word_messages": messages(
                [word("10:09", "a"), word("10:10", "a"), word("10:20", "a")]
            )
        },
        [(at("10:10"), 1, 1), (at("10:20"), 1, 1)],
    ),
    "word_watermarked_counts": (
        {
            "word_messages": messages_on_day(
                [0, 0, 1],
                ["1969-12-31 23:55:00,a", word("10:00", "b"), "1969-12-31 23:55:00,a"],
            )
        },
        [
            (datetime(1969, 12, 31, 23, 50, tzinfo=UTC), EPOCH, "a", 1),
            (at("10:00"), at("10:10"), "b", 1),
        ],
    ),
    "ad_click_interval_join": (
        {
            "impression_messages": messages(
                [json.dumps({"impressionAdId": "a", "impressionTime": text(EPOCH)})]
            ),
            "ad_click_messages": messages(
                [json.dumps({"clickAdId": "a", "clickTime": text(EPOCH)})]
            ),
        },
        [(0, 0, "a", None, EPOCH, None, EPOCH)],
    ),
    "device_event_resequencing": (
        {
            "device_messages": messages_on_day(
                [0, 0, 0, 1, 1, 1],
                [
                    device_payload("u", time_str)
                    for time_str in "10:00 09:00 10:15 10:00 10:01 10:29".split()
                ],
            )
        },
        [
            (1, "u", at("09:00"), "home", MARCH[6], 1),
            (0, "u", at("10:00"), "home", MARCH[6], 2),
            (4, "u", at("10:01"), "home", MARCH[7], 3),
        ],
    ),
    "hero_department_headcount": (
        {
            "hero_messages": [
                (0, 0, 0, at("12:00"), "h1", b'{"DeptName": "A", "Age": 30}'),
                (1, 0, 1, at("12:00"), "h2", b'{"DeptName": "A", "Age": "50"}'),
                (2, 0, 2, at("12:00", 1), "h1", b'{"Age": -4}'),
                (3, 0, 3, at("12:00", 1), "h2", None),
                (4, 0, 4, at("12:00", 2), "h1", b"not an object"),
            ]
        },
        [
            (MARCH[6], "A", 2, 2, 0, 30.0),
            (MARCH[7], "A", 0, 0, 2, None),
            (MARCH[7], None, 1, 1, 0, -4.0),
            (MARCH[8], None, 1, 0, 0, -4.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in EXAMPLES}

    def check_example(session, name: str) -> None:
        recordings, expected = EXAMPLES[name]
        result_df = queries.BY_NAME[name](
            session, write_recordings(data_dirs[name], **recordings)
        )
        assert_same_rows(collect_sorted_rows(result_df), in_order(expected))

    with side_by_side(request, spark, check_example) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_rows(checks, name):
    checks[name].result()
