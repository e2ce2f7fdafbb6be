"""Tests for payload decoding. The malformed payloads are synthetic test data."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import at, create_df, messages, collect_sorted_rows
from tidemark.functions.json_fields import encode_object
from tidemark.functions.text import folder_name, split_words
from tidemark.functions.times import parse_duration, parse_time
from tidemark.sources import live, records, schemas
from tidemark.sources.decoding import prefilter_by_text


def _apply_to_texts(spark, texts, column_fn) -> dict:
    df = create_df(spark, [(text,) for text in texts], "text string")
    return dict(collect_sorted_rows(df.select("text", column_fn(col("text")))))


def _decode_payloads(
    spark, decode, payloads, *columns, schema=schemas.TEXT_MESSAGE
) -> dict:
    decoded_df = decode(create_df(spark, messages(payloads), schema))
    return {
        row[0]: row[1:] for row in collect_sorted_rows(decoded_df, "payload", *columns)
    }


def test_parse_time_parses_valid_timestamps(spark):
    expected = {
        "2025-03-06 12:00:00": at("12:00"),
        "  2025-03-06T12:00:00 ": at("12:00"),
        "2025-03-06 12:00:00.250": at("12:00:00.250"),
        "2025-03-06T12:00:00Z": at("12:00"),
        "2025-03-06T17:30:00+05:30": at("12:00"),
        # This time falls in the DST gap of the session time zone.
        "2025-03-09 02:30:00": at("02:30", day=3),
    }
    assert _apply_to_texts(spark, expected, parse_time) == expected


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    texts = [None, "", "n/a", "2025", "12:00", "now", "07/03/2025 10:15"]
    texts += ["2025-02-30 10:00:00", "2025-03-06 25:00:00", "0000-00-00 00:00:00"]
    assert _apply_to_texts(spark, texts, parse_time) == dict.fromkeys(texts)


def test_split_words_drops_only_trailing_empty_tokens(spark):
    expected = {
        " a b ": ["", "a", "b"],
        "a  b": ["a", "", "b"],
        "a\t": ["a\t"],
        "": [""],
        " ": [],
    }
    assert _apply_to_texts(spark, expected, split_words) == expected


def test_folder_names_are_unique_ignoring_case(spark):
    texts = ["iPhone", "iphone", "iPhone ", "iPhone/", "x" * 500, "x" * 501]
    names = _apply_to_texts(spark, texts, folder_name).values()
    assert len({name.lower() for name in names}) == len(texts)
    assert all(len(name) < 100 and "/" not in name for name in names)


def test_decode_devices_reports_first_matching_reject_reason(spark):
    expected = {
        None: ("empty",),
        " \t": ("empty",),
        '{"id": "u1", "eventT': ("not_object",),
        '[{"id": "u1"}]': ("not_object",),
        "null": ("not_object",),
        "{}": ("no_id",),
        '{"ID": "u1", "eventTime": "2025-03-06 12:00:00"}': ("no_id",),
        '{"id": "u1", "eventTime": "soon"}': ("bad_time",),
        "{'id': '', 'eventTime': '2025-03-06 12:00:00'}": (None,),
    }
    assert (
        _decode_payloads(spark, records.decode_devices, expected, "reason") == expected
    )


def test_prefilter_keeps_payloads_with_unicode_escapes(spark):
    def prefilter_and_decode(df):
        return records.device_fields(prefilter_by_text(df, "payload", "iPhone"))

    payloads = ['{"deviceType": "iPhone"}', r'{"deviceType": "i\u0050hone"}']
    actual = _decode_payloads(
        spark,
        prefilter_and_decode,
        [*payloads, '{"deviceType": "TV"}', None],
        "device_type",
    )
    assert actual == dict.fromkeys(payloads, ("iPhone",))


def test_string_fields_preserve_numeric_literals_verbatim(spark):
    versions = [
        "14",
        "6.10",
        "6.1",
        "1e3",
        "-0.50",
        "true",
        "123456789012345678901234567890",
    ]
    expected = {f'{{"osVersion": {version}}}': (version,) for version in versions}
    assert (
        _decode_payloads(spark, records.device_fields, expected, "os_version")
        == expected
    )


def test_unrelated_numeric_literals_do_not_affect_decoded_fields(spark):
    expected = {
        '{"context":{"osVersion":6.1},"osVersion":"6.10"}': (None, "6.10"),
        '{"context":{"osVersion":6.10},"osVersion":"6.1"}': (None, "6.1"),
        '{"context":[{"osVersion":6.100}],"osVersion" : 6.10}': (None, "6.10"),
        '{"paid":1.50,"id":"1.5"}': ("1.5", None),
        """{"note": "'osVersion': 6.1", 'osVersion': 6.10, 'id': 2.50}""": (
            "2.50",
            "6.10",
        ),
        """{"osVersion": "'osVersion': 6.1"}""": (None, "'osVersion': 6.1"),
    }
    assert (
        _decode_payloads(
            spark, records.device_fields, expected, "user_id", "os_version"
        )
        == expected
    )


def test_invalid_integer_nulls_only_its_own_field(spark):
    def round_trip(df):
        decoded_df = records.decode_heroes(df)
        return decoded_df.withColumn("again", encode_object(records.HERO_FIELDS))

    expected = {
        '{"Age": 30, "Name": "Zé", "Id": 7, "x": 1}'.encode(): '{"Id":"7","Name":"Zé","Age":30}',
        b'{"Age": "30", "Id": "a"}': '{"Id":"a"}',
        b'{"Age": 30.0, "Id": "b"}': '{"Id":"b"}',
        b'{"Age": 2147483648, "Id": "c"}': '{"Id":"c"}',
        b'{"Id": "\xff"}': "{}",
    }
    actual = _decode_payloads(
        spark, round_trip, expected, "again", schema=schemas.BINARY_MESSAGE
    )
    assert actual == {payload: (encoded,) for payload, encoded in expected.items()}


def test_decode_words_parses_delimited_lines(spark):
    expected = {
        "2025-03-06 12:00:00, Owl ,more": (" Owl ", None),
        "": (None, "empty"),
        "2025-03-06 12:00:00": (None, "one_field"),
        "never,": ("", "empty_key"),
        "time,word": ("word", "bad_time"),
    }
    assert (
        _decode_payloads(spark, records.decode_words, expected, "word", "reason")
        == expected
    )


def test_conform_to_schema_reports_all_mismatches(spark):
    df = create_df(spark, [], "tick_no string")
    with pytest.raises(
        schemas.SchemaMismatchError, match="bigint but is string.*tick_time.*missing"
    ):
        schemas.conform_to_schema(df, schemas.TICK)


def test_parse_duration():
    assert parse_duration("10 minutes") == timedelta(minutes=10)
    assert parse_duration("1 day") == timedelta(days=1)
    with pytest.raises(ValueError, match="whole number"):
        parse_duration("soon")


def test_socket_and_rate_sources_match_recording_schemas(spark):
    # The streams are never started, so the placeholder host is not contacted.
    lines_df = live.text_stream(spark, "socket://example.invalid:9")
    assert schemas.conform_to_schema(lines_df, schemas.TEXT_LINE).isStreaming
    assert schemas.conform_to_schema(
        live.tick_stream(spark, "rate://3"), schemas.TICK
    ).isStreaming


def test_kafka_options_parses_uri():
    assert live.kafka_options("kafka://a:9092,b:9092/words?minPartitions=64") == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "words",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }
    with pytest.raises(ValueError, match="topic"):
        live.kafka_options("kafka://a:9092")


def test_kafka_records_convert_to_messages_with_distinct_ids(spark):
    rows = [(b"k", b"v", 0, 5, at("12:00")), (None, None, 1, 5, at("12:00"))]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = live.from_kafka_records(create_df(spark, rows, schema))
    first, second = collect_sorted_rows(
        schemas.conform_to_schema(messages_df, schemas.TEXT_MESSAGE)
    )
    assert first == (5, 0, 5, at("12:00"), "k", "v")
    assert second[0] != first[0]
