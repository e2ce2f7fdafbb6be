"""DuckDB reference SQL for the expected results of the exact topic queries."""

from tidemark.plans.topics.ingest import EVENT_TOPICS
from tidemark.sources.recordings import TOPICS
from tidemark.sources.sql import (
    ACTIVITY_CTE,
    AD_CLICKS_CTE,
    DEVICES_CTE,
    IMPRESSIONS_CTE,
    WORDS_CTE,
    is_blank,
    to_utc,
)

_ENVELOPE_QUERIES = {
    topic: f"""SELECT '{topic}' AS topic, msg_id, partition_no, offset_no, msg_key,
                      {to_utc("arrived_at")} AS arrival FROM {topic}"""
    for topic in TOPICS
}
_EVENT_ARRIVALS = " UNION ALL ".join(_ENVELOPE_QUERIES[topic] for topic in EVENT_TOPICS)
_ALL_ARRIVALS = " UNION ALL ".join(_ENVELOPE_QUERIES.values())

TOPIC_INGEST_GROUP = f"""
WITH {DEVICES_CTE}, {IMPRESSIONS_CTE}, {AD_CLICKS_CTE}, {WORDS_CTE},
accepted AS (
    SELECT 'device_messages' AS topic, msg_id FROM device_events
    UNION ALL SELECT 'impression_messages', impression_msg_id FROM impressions
    UNION ALL SELECT 'ad_click_messages', click_msg_id FROM ad_clicks
    UNION ALL SELECT 'word_messages', msg_id FROM word_records)
SELECT topic, arrival::DATE AS arrival_day, count(*) AS n_read,
       count(accepted.msg_id) AS n_accepted, n_read - n_accepted AS n_rejected
FROM ({_EVENT_ARRIVALS}) LEFT JOIN accepted USING (topic, msg_id) GROUP BY topic, arrival_day"""

DELIMITED_LINE_QUARANTINE = f"""
WITH {WORDS_CTE}, {ACTIVITY_CTE},
lines AS (
    SELECT 'word_messages' AS source_table, payload AS line_text, word AS key, event_time
    FROM word_lines
    UNION ALL SELECT 'session_lines', line_text, event_id, event_time FROM activity_lines)
SELECT source_table, line_text,
       CASE WHEN {is_blank("line_text")} THEN 'empty'
            WHEN NOT contains(line_text, ',') THEN 'one_field'
            WHEN key = '' THEN 'empty_key' WHEN event_time IS NULL THEN 'bad_time' END AS reason
FROM lines WHERE reason IS NOT NULL"""

LATEST_OFFSET_RESUME = f"""
SELECT if({to_utc("arrived_at")} < '2025-03-08', 1, 2) AS run_no, partition_no, count(*) AS n,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset
FROM word_messages WHERE {to_utc("arrived_at")} >= '2025-03-07' GROUP BY ALL"""

TOPIC_SILENCE_GAPS = f"""
WITH arrivals AS ({_EVENT_ARRIVALS}),
gaps AS (
    SELECT topic, partition_no,
           lag(arrival) OVER (PARTITION BY topic, partition_no ORDER BY arrival) AS silent_from,
           arrival AS silent_until
    FROM arrivals QUALIFY silent_until > silent_from + INTERVAL 15 MINUTES)
SELECT *, (SELECT count(*) FROM arrivals
           WHERE topic = gaps.topic AND arrival > silent_from AND arrival < silent_until)
          AS n_elsewhere
FROM gaps"""

TOPIC_OFFSET_AUDIT = f"""
SELECT topic, partition_no, count(*) AS n_messages,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       last_offset - first_offset + 1 - count(DISTINCT offset_no) AS n_missing,
       n_messages - count(DISTINCT offset_no) AS n_repeated
FROM ({_ALL_ARRIVALS}) GROUP BY topic, partition_no"""

TOPIC_KEY_SKEW = f"""
SELECT *, n / sum(n) OVER (PARTITION BY topic) AS key_share FROM (
    SELECT topic, msg_key, count(*) AS n, count(DISTINCT partition_no) AS n_partitions
    FROM ({_ALL_ARRIVALS}) GROUP BY ALL)
QUALIFY n * 100 >= sum(n) OVER (PARTITION BY topic)"""

_PAYLOAD_LENGTHS = " UNION ALL ".join(
    f"""SELECT '{topic}' AS topic, partition_no, offset_no, msg_id,
               {"octet_length" if topic == "hero_messages" else "strlen"}(payload) AS length
        FROM {topic}""" for topic in TOPICS
)

TOPIC_INGEST_REPAIR = f"""
WITH positions AS (
    SELECT * FROM ({_PAYLOAD_LENGTHS})
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no, offset_no ORDER BY msg_id) = 1),
checked AS (
    SELECT topic, partition_no, offset_no, msg_id, count(receipt_id) AS n_receipts,
           first(receipt_id ORDER BY stored_at, receipt_id)
               FILTER (payload_bytes IS NOT DISTINCT FROM length) AS kept_receipt_id
    FROM positions LEFT JOIN ingest_receipts USING (topic, partition_no, offset_no) GROUP BY ALL)
SELECT topic, partition_no, offset_no,
       CASE WHEN n_receipts = 0 THEN 'lost' WHEN kept_receipt_id IS NULL THEN 'damaged'
            WHEN n_receipts > 1 THEN 'surplus' END AS finding,
       msg_id, n_receipts, kept_receipt_id
FROM checked WHERE finding IS NOT NULL"""
