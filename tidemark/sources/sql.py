"""DuckDB SQL for the decoded records, used by the `sql` module of each plan package.

These are reference queries, written for clarity rather than scale. The tests validate the Spark
jobs against them. Each constant is a list of common table expressions over the recordings, and
times are UTC timestamps without a time zone.
"""

from collections.abc import Sequence

from tidemark.functions.json_fields import JsonField
from tidemark.sources.records import (
    AD_CLICK_FIELDS,
    DEVICE_FIELDS,
    HERO_FIELDS,
    IMPRESSION_FIELDS,
    WEB_CLICK_FIELDS,
)


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def floor_to(timestamp: str, interval: str) -> str:
    return f"time_bucket(INTERVAL '{interval}', {timestamp}, TIMESTAMP '1970-01-01')"


def is_blank(text: str) -> str:
    return rf"coalesce(regexp_full_match({text}, '[\s\v]*'), true)"


def parse_time(text: str) -> str:
    pattern = (
        r"^\s*(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,3})\d{0,6})?"
        r"(Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?\s*$"
    )
    date_time, fraction, offset = (
        f"regexp_extract({text}, '{pattern}', {n})" for n in (1, 2, 3)
    )
    with_offset = f"{date_time} || {fraction} || coalesce(nullif({offset}, ''), 'Z')"
    return to_utc(
        f"try_cast(CASE WHEN {date_time} >= '0001' THEN {with_offset} END AS TIMESTAMPTZ)"
    )


def encode_json(fields: Sequence[JsonField]) -> str:
    members = ", ".join(
        f"""'"{field.name}":' || to_json({field.column})""" for field in fields
    )
    return f"'{{' || concat_ws(',', {members}) || '}}'"


def _normalize_json_quotes(text: str) -> str:
    """Rewrite single-quoted strings, which DuckDB's JSON parser does not accept."""
    token_pattern = r"""$$(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"']+|.$$"""
    return rf"""array_to_string(list_transform(regexp_extract_all({text}, {token_pattern}), lambda token:
        CASE WHEN length(token) > 1 AND token[1] IN ('''', '"') THEN '"' || array_to_string(
            list_transform(regexp_extract_all(token[2:-2], '(?s)\\.|.'), lambda piece:
                CASE piece WHEN '"' THEN '\"' WHEN '\''' THEN '''' ELSE piece END), '') || '"'
        ELSE token END), '')"""


def _decode_json_sql(table: str, text: str, fields: Sequence[JsonField]) -> str:
    """Build a query that adds the parsed fields and `document` (null unless a JSON object)."""
    field_exprs = ", ".join(
        (
            f"""CASE WHEN json_type(document, '{field.name}') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> '{field.name}' AS INTEGER) END AS {field.column}"""
            if field.is_integer
            else f"document ->> '{field.name}' AS {field.column}"
        )
        for field in fields
    )
    return rf"""
    SELECT * EXCLUDE (strict_text), {field_exprs} FROM (
        SELECT *, CASE WHEN json_valid(strict_text) AND regexp_matches(strict_text, '^\s*\{{')
                       THEN strict_text END AS document
        FROM (SELECT *, CASE WHEN json_valid({text}) THEN {text}
                             ELSE {_normalize_json_quotes(text)} END AS strict_text FROM {table}))"""


DEVICES_CTE = f"""
devices AS MATERIALIZED (
    SELECT * REPLACE ({to_utc("arrived_at")} AS arrived_at),
           {parse_time("event_time_text")} AS event_time
    FROM ({_decode_json_sql("device_messages", "payload", DEVICE_FIELDS)})),
device_events AS (SELECT * FROM devices WHERE user_id IS NOT NULL AND event_time IS NOT NULL)"""

WEB_CLICKS_CTE = f"""
web_clicks AS MATERIALIZED (
    SELECT *, {parse_time("event_time_text")} AS event_time, {is_blank("line_text")} AS is_blank
    FROM ({_decode_json_sql("click_log_lines", "line_text", WEB_CLICK_FIELDS)}))"""

IMPRESSIONS_CTE = f"""
impressions AS MATERIALIZED (
    SELECT msg_id AS impression_msg_id, {to_utc("arrived_at")} AS shown_arrival, ad_id, campaign,
           {parse_time("impression_time_text")} AS impression_time
    FROM ({_decode_json_sql("impression_messages", "payload", IMPRESSION_FIELDS)})
    WHERE ad_id IS NOT NULL AND impression_time IS NOT NULL)"""

AD_CLICKS_CTE = f"""
ad_clicks AS MATERIALIZED (
    SELECT msg_id AS click_msg_id, {to_utc("arrived_at")} AS click_arrival, ad_id, user_id,
           {parse_time("click_time_text")} AS click_time
    FROM ({_decode_json_sql("ad_click_messages", "payload", AD_CLICK_FIELDS)})
    WHERE ad_id IS NOT NULL AND click_time IS NOT NULL)"""

HEROES_CTE = f"""
heroes AS MATERIALIZED ({_decode_json_sql("hero_messages", "try(decode(payload))", HERO_FIELDS)})"""

WORDS_CTE = f"""
word_lines AS MATERIALIZED (
    SELECT msg_id, {to_utc("arrived_at")} AS arrived_at, payload,
           string_split(payload, ',')[2] AS word,
           {parse_time("string_split(payload, ',')[1]")} AS event_time
    FROM word_messages),
word_records AS (SELECT * FROM word_lines WHERE word <> '' AND event_time IS NOT NULL)"""

ACTIVITY_CTE = f"""
activity_lines AS MATERIALIZED (
    SELECT {to_utc("landed_at")} AS landed_at, line_text, string_split(line_text, ',')[1] AS event_id,
           {parse_time("string_split(line_text, ',')[2]")} AS event_time
    FROM session_lines),
activity AS (SELECT * FROM activity_lines WHERE event_id <> '' AND event_time IS NOT NULL)"""

TEXT_WORDS_CTE = f"""
text_words AS (
    SELECT {to_utc("arrived_at")} AS arrived_at,
           unnest(CASE WHEN line_text = '' OR regexp_matches(line_text, '[^ ]')
                       THEN string_split(rtrim(line_text, ' '), ' ') END) AS word
    FROM text_lines)"""
