"""Generate small synthetic recordings that are dense in edge cases.

Timestamps fall on, or 1 ms either side of, window, gap and watermark boundaries around midnight.
One hot key holds a third of the rows, payloads are deliberately duplicated, truncated or given the
wrong types, and some days have no clicks or no words.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.support import START, text, write_recordings

MISSING_FIELD = object()

USERS = ["guest"] * 5 + [
    "u1",
    "u2",
    "U1",
    " u1",
    "",
    "zé",
    "～",
    "🌱",
    7,
    None,
    MISSING_FIELD,
]
ADS = ["front"] * 3 + ["a1", "a2", "A1", "", "é", None, MISSING_FIELD]
CAMPAIGNS = ["spring", "spring", "Spring", "fête", "", None, MISSING_FIELD]
DEVICES = ["iPhone"] * 3 + [
    "iphone",
    "iPhone ",
    "TV/4K=é",
    "x" * 300,
    "",
    None,
    MISSING_FIELD,
]
VERSIONS = ["6.10", "6.1", "14", 14, True, "", None, MISSING_FIELD]
RESOURCES = ["addToCart", "placeOrder", "product/1"] * 2 + [
    *(f"product/{n}" for n in range(2, 9)),
    'search/it\'s "é"\\\t',
    "category/3",
    "addtocart",
    "",
    None,
    MISSING_FIELD,
]
WORDS = ["owl"] * 6 + ["dog", "Dog", " dog", "é", "é", "🌱", "～", " ", ""]
INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2025",
    "2025-02-30 10:00:00",
    "2025-03-06 25:00:00",
    "07/03/2025 10:15",
]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    "  ",
    "ping",
    "42",
    "[]",
    '[{"id": "u1"}]',
    '{"id": "u1", "even',
    "{}",
]

_MILLISECOND = timedelta(milliseconds=1)


class _PayloadGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def instant(self) -> datetime:
        if self.random.random() < 0.01:
            return START.replace(year=2020)
        midnight = START + timedelta(days=self.random.randint(1, 4))
        steps = self.pick([self.random.randint(-8, 2), self.random.randint(-48, 14)])
        jitter_ms = self.pick(
            [0, 0, 0, 0, 1, -1, 2000, 2001, 10_000, 10_001, 15_000, 60_000]
        )
        return midnight + timedelta(minutes=5 * steps) + jitter_ms * _MILLISECOND

    def arrival(self, event_time: datetime) -> datetime:
        delay = timedelta(minutes=self.pick([0, 0, 0, 0, -5, 5, 15, 40, 200, 1500]))
        return max(event_time + delay, START)

    def time_text(self, event_time: datetime) -> str:
        india_time = event_time.astimezone(timezone(timedelta(hours=5, minutes=30)))
        variants = [
            text(event_time).replace(" ", "T") + "Z",
            india_time.isoformat(timespec="milliseconds"),
            f" {text(event_time)} ",
            self.pick(INVALID_TIMESTAMPS),
        ]
        return self.pick([text(event_time)] * 12 + variants)

    def document(self, **choices) -> str | None:
        if self.random.random() < 0.05:
            return self.pick(NON_OBJECT_PAYLOADS)
        fields = [(name, self.pick(values)) for name, values in choices.items()]
        fields.append(
            self.pick([("ID", "u2"), ("context", {"id": "u9"}), ("flags", [1.5])])
        )
        self.random.shuffle(fields)
        present_fields = {
            name: value for name, value in fields if value is not MISSING_FIELD
        }
        encoded = json.dumps(present_fields, ensure_ascii=self.pick([True, False]))
        can_swap_quotes = "'" not in encoded and self.random.random() < 0.2
        return encoded.replace('"', "'") if can_swap_quotes else encoded

    def line(self, first: str, second: str) -> str:
        malformed_lines = [
            f"{first},{second},extra",
            f"{first};{second}",
            first,
            "",
            "  ",
        ]
        return self.pick([f"{first},{second}"] * 40 + malformed_lines)

    def timed(self, size: int, make_payload) -> list[tuple[datetime, object]]:
        """Generate (arrival time, payload) pairs, including some duplicate deliveries."""
        events = []
        for _ in range(size):
            event_time = self.instant()
            payload = make_payload(self.time_text(event_time))
            events += [
                (self.arrival(event_time), payload)
                for _ in range(self.pick([1] * 12 + [2, 7]))
            ]
        return events

    def topic(self, size: int, make_payload, keys=(None,)) -> list[tuple]:
        events = self.timed(size, make_payload)
        ids = self.random.sample(range(10**12), len(events))
        return [
            (
                msg_id,
                self.pick([0, 0, 1, 5]),
                n + 100,
                arrival,
                self.pick(keys),
                payload,
            )
            for n, (msg_id, (arrival, payload)) in enumerate(
                zip(ids, events, strict=True)
            )
        ]

    def folder(self, size: int, make_payload) -> list[tuple]:
        return [
            (f"{arrival:%d}.log", arrival, line or "")
            for arrival, line in self.timed(size, make_payload)
        ]

    def receipts(self, **topics: list[tuple]) -> list[tuple]:
        """Generate zero or more receipts per message, some with an incorrect length or offset."""
        rows = []
        for topic, messages in topics.items():
            for _, partition, offset, arrival, _, payload in messages:
                payload_bytes = (
                    payload.encode() if isinstance(payload, str) else payload
                )
                lengths = [
                    None if payload_bytes is None else len(payload_bytes)
                ] * 4 + [None, 0, 3]
                for _ in range(self.pick([0, 1, 1, 1, 2, 3])):
                    receipt_offset = self.pick([offset] * 9 + [-offset])
                    stored_at = arrival + self.pick([0, 1]) * _MILLISECOND
                    rows.append(
                        (
                            topic,
                            partition,
                            receipt_offset,
                            stored_at,
                            self.pick(lengths),
                        )
                    )
        self.random.shuffle(rows)
        return [(receipt_id, *receipt) for receipt_id, receipt in enumerate(rows)]

    def hero(self, _time: str) -> bytes | None:
        payload = self.document(
            Id=["1", 2, None, MISSING_FIELD],
            Name=['Zé "🌱"\t\\', "", None, MISSING_FIELD],
            Age=[
                30,
                -1,
                "30",
                20.5,
                1.0,
                2**31,
                -(2**31),
                True,
                [1],
                None,
                MISSING_FIELD,
            ],
            DeptName=["Marvel", "DC", "dc", "Other", None, MISSING_FIELD],
            YearOfAdmission=[1999, "1999", 10**25, MISSING_FIELD],
        )
        invalid_utf8 = b'{"Id": "1", "DeptName": "DC", "Name": "\xff"}'
        return self.pick(
            [payload if payload is None else payload.encode()] * 6
            + [None, invalid_utf8]
        )


def write_awkward_recordings(folder: Path, seed: int = 0) -> str:
    generator = _PayloadGenerator(seed)
    pick = generator.pick

    def make_device_event(time: str):
        return generator.document(
            id=USERS,
            eventTime=[time],
            clickedResource=RESOURCES,
            deviceType=DEVICES,
            osVersion=VERSIONS,
        )

    def make_impression(time: str):
        return generator.document(
            impressionAdId=ADS, impressionTime=[time], impressionName=CAMPAIGNS
        )

    def make_ad_click(time: str):
        users = USERS + [f"r{n}" for n in range(60)]
        return generator.document(
            userId=users, clickAdId=[*ADS, "never shown"], clickTime=[time]
        )

    def make_web_click(time: str):
        return generator.document(
            id=USERS, eventTime=[time, time, MISSING_FIELD], clickedResource=RESOURCES
        )

    def make_word_line(time: str):
        return generator.line(time, pick(WORDS)) or pick([None, ""])

    day_without_clicks = pick([6, 8])
    phrases = ["", " a b ", "a  b", "a\tb A a", "é é x", "owl " * 40]
    ticks = [0, 1, 5, -3, 2**62 - 1, 2**62, -(2**62), 2**63 - 1]
    tables = dict(
        device_messages=generator.topic(900, make_device_event),
        impression_messages=generator.topic(200, make_impression),
        ad_click_messages=[
            m
            for m in generator.topic(500, make_ad_click)
            if m[3].day != day_without_clicks
        ],
        word_messages=generator.topic(600, make_word_line),
        hero_messages=generator.topic(
            200, generator.hero, keys=[None, "", "k", "K", *"0123456789"]
        ),
        click_log_lines=generator.folder(200, make_web_click),
        session_lines=generator.folder(
            400, lambda time: generator.line(pick(["7", "07", " 7", ""]), time)
        ),
        user_details=[
            (
                pick(
                    ["guest", "guest", "u1", "u2", "u1 ", "", "7", "r1", "idle", None]
                ),
                pick(["Ann", "Bo", "", None]),
                pick(["North", "north", "🌱", "～", "", None]),
                START + timedelta(days=pick([0, 1, 2, 2, 9])),
            )
            for _ in range(25)
        ],
        text_lines=[
            (START + timedelta(days=pick([1, 3, 4])), pick(phrases)) for _ in range(30)
        ]
        + [(START + timedelta(days=day), "   ") for day in (0, 6)],
        counter_ticks=[(tick, generator.instant()) for tick in ticks],
    )
    keyed_messages = [
        (*m[:4], pick(["u1", "", None]), m[5]) for m in tables.pop("device_messages")
    ]
    receipts = generator.receipts(
        hero_messages=tables["hero_messages"], device_messages=keyed_messages
    )
    return write_recordings(
        folder, device_messages=keyed_messages, ingest_receipts=receipts, **tables
    )
