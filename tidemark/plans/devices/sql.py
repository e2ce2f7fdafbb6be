"""DuckDB reference SQL for the device queries that have exact results."""

from tidemark.sources.records import DEVICE_FIELDS
from tidemark.sources.sql import DEVICES_CTE, encode_json, floor_to, is_blank, to_utc

_WINDOW_START = floor_to("event_time", "15 minutes")

_STREAMED_COUNTS_CTES = f"""{DEVICES_CTE},
batches AS (
    SELECT arrived_at::DATE AS batch_day,
           max(max(event_time)) OVER (
               ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 15 MINUTES AS watermark
    FROM devices GROUP BY batch_day),
counts AS (
    SELECT {_WINDOW_START} AS window_start, user_id,
           count(*) FILTER (watermark IS NULL OR {_WINDOW_START} + INTERVAL 15 MINUTES > watermark)
               AS n_streamed,
           count(*) AS n_corrected
    FROM devices JOIN batches ON arrived_at::DATE = batch_day
    WHERE event_time IS NOT NULL GROUP BY ALL)"""

DEVICE_COUNTS_AND_IPHONE_ROUTE = f"""
WITH {_STREAMED_COUNTS_CTES}
SELECT 'counts' AS sink, user_id, window_start, n_streamed AS n FROM counts WHERE n_streamed > 0
UNION ALL BY NAME
SELECT 'iPhone_devices' AS sink, user_id, msg_id, {encode_json(DEVICE_FIELDS)} AS out_value
FROM devices WHERE device_type = 'iPhone'"""

DEVICE_COUNTS_RESTART = f"""
WITH {DEVICES_CTE}
SELECT {_WINDOW_START} AS window_start, user_id,
       count(*) FILTER (arrived_at < '2025-03-08') AS n_at_stop, count(*) AS n
FROM device_events GROUP BY ALL"""

DEVICE_LATE_CORRECTION = f"""
WITH {_STREAMED_COUNTS_CTES} SELECT * FROM counts WHERE n_streamed < n_corrected"""

DEVICE_MESSAGE_QUARANTINE = f"""
WITH {DEVICES_CTE}
SELECT msg_id, arrived_at, payload,
       CASE WHEN {is_blank("payload")} THEN 'empty' WHEN document IS NULL THEN 'not_object'
            WHEN user_id IS NULL THEN 'no_id' WHEN event_time IS NULL THEN 'bad_time' END AS reason
FROM devices WHERE reason IS NOT NULL"""

DEVICE_EVENT_ARCHIVE = f"""
WITH {DEVICES_CTE}
SELECT msg_id, user_id, event_time, event_time::DATE AS event_date, resource, device_type,
       os_version
FROM device_events"""

DEVICE_RETRY_DEDUP = f"""
WITH {DEVICES_CTE}
SELECT first(msg_id ORDER BY arrived_at, msg_id) AS msg_id,
       user_id, event_time, resource, device_type, os_version
FROM device_events GROUP BY ALL"""

DEVICE_TYPE_FANOUT_RETRY = f"""
WITH {DEVICES_CTE}
SELECT nullif(device_type, '') AS device_type, count(*) AS n, min(msg_id) AS min_msg_id,
       max(msg_id) AS max_msg_id, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM devices GROUP BY 1"""

DEVICE_FIELD_DRIFT = f"""
WITH {DEVICES_CTE}
SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(member.type)
            ELSE 'number' END AS json_type,
       count(*) AS n, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       member.key IN ('id', 'eventTime', 'clickedResource', 'deviceType', 'osVersion')
           AS is_declared
FROM devices, json_each(document) AS member GROUP BY ALL"""

DEVICE_TRAFFIC_SERIES = f"""
WITH {DEVICES_CTE},
days AS (SELECT DISTINCT device_type, event_time::DATE AS day FROM device_events),
series AS (
    SELECT device_type, window_start, sum(n)::BIGINT AS n FROM (
        SELECT device_type, day + to_minutes(15 * unnest(range(96))) AS window_start, 0 AS n
        FROM days
        UNION ALL SELECT device_type, {_WINDOW_START}, 1 FROM device_events)
    GROUP BY ALL)
SELECT *, (sum(n) OVER (PARTITION BY device_type ORDER BY window_start
                        RANGE INTERVAL 45 MINUTES PRECEDING))::BIGINT AS n_last_hour
FROM series"""

DEVICE_LOCAL_DAY_COUNTS = f"""
WITH {DEVICES_CTE},
zoned AS (
    SELECT *, unnest(['UTC', 'America/New_York', 'Asia/Kolkata']) AS zone_name FROM device_events),
days AS (
    SELECT zone_name, timezone(zone_name, timezone('UTC', event_time))::DATE AS local_date,
           count(*) AS n, count(DISTINCT user_id) AS n_users
    FROM zoned GROUP BY ALL)
SELECT zone_name, local_date, {to_utc("timezone(zone_name, local_date::TIMESTAMP)")} AS day_start,
       {to_utc("timezone(zone_name, (local_date + 1)::TIMESTAMP)")} AS day_end, n, n_users
FROM days"""

DEVICE_BURST_ALERTS = f"""
WITH {DEVICES_CTE}
SELECT DISTINCT user_id, event_time,
       count(*) OVER (PARTITION BY user_id ORDER BY event_time
                      RANGE INTERVAL 59999999 MICROSECONDS PRECEDING) AS n
FROM device_events QUALIFY n >= 6"""

DEVICE_PLATFORM_ROLLUP = f"""
WITH {DEVICES_CTE}
SELECT CASE grouping(device_type, os_version) WHEN 0 THEN 'version' WHEN 1 THEN 'type'
            ELSE 'day' END AS grain,
       event_time::DATE AS event_date, device_type, os_version,
       count(*) AS n, count(DISTINCT user_id) AS n_users
FROM device_events GROUP BY event_date, ROLLUP (device_type, os_version)"""

DEVICE_CLOCK_SKEW = f"""
WITH {DEVICES_CTE}
SELECT arrived_at::DATE AS arrival_day, device_type, count(*) AS n,
       count(*) FILTER (event_time > arrived_at) AS n_ahead,
       count(*) FILTER (event_time > arrived_at + INTERVAL 15 MINUTES) AS n_beyond_delay,
       max(epoch_us(event_time) - epoch_us(arrived_at)) / 1e6 AS max_lead_seconds
FROM device_events GROUP BY ALL HAVING n_ahead > 0"""

DEVICE_EVENT_RESEQUENCING = f"""
WITH {DEVICES_CTE},
batches AS (
    SELECT arrived_at::DATE AS batch_day,
           max(max(event_time)) OVER (ORDER BY batch_day) - INTERVAL 15 MINUTES AS watermark
    FROM device_events GROUP BY batch_day),
passed AS (
    SELECT *, (SELECT min(batch_day) FROM batches WHERE event_time <= watermark) AS release_day
    FROM device_events)
SELECT msg_id, user_id, event_time, resource, release_day,
       row_number() OVER (PARTITION BY user_id ORDER BY event_time, msg_id) AS seq_no
FROM passed WHERE release_day >= arrived_at::DATE"""

DEVICE_QUARANTINE_REPLAY = f"""
WITH {DEVICES_CTE},
quarantined AS (
    SELECT *, document IS NOT NULL AND coalesce(user_id, msg_key) IS NOT NULL AS is_recovered
    FROM devices WHERE user_id IS NULL OR event_time IS NULL)
SELECT msg_id,
       CASE WHEN user_id IS NOT NULL THEN 'time_filled' WHEN event_time IS NOT NULL THEN 'id_filled'
            ELSE 'both_filled' END AS outcome,
       coalesce(user_id, msg_key) AS user_id, coalesce(event_time, arrived_at) AS event_time,
       resource
FROM quarantined WHERE is_recovered
UNION ALL BY NAME
SELECT msg_id, 'quarantined' AS outcome FROM quarantined WHERE NOT is_recovered"""
