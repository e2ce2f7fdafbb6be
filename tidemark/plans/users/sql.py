"""DuckDB reference SQL for the expected results of the user queries."""

from tidemark.sources.sql import DEVICES_CTE, WEB_CLICKS_CTE, floor_to, to_utc

_PRECEDENCE_ORDER = (
    "loaded_at DESC, user_location DESC NULLS LAST, user_name DESC NULLS LAST"
)

PROFILES = f"""
versions AS (SELECT * REPLACE ({to_utc("loaded_at")} AS loaded_at) FROM user_details),
profiles AS (
    SELECT user_id, user_name, user_location, loaded_at,
           min(loaded_at) OVER (PARTITION BY user_id) AS first_loaded_at
    FROM versions WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {_PRECEDENCE_ORDER}) = 1)"""

_ENRICHED_MESSAGES = f"""
WITH {DEVICES_CTE}
SELECT msg_id, user_id, event_time_text, resource, device_type, os_version, user_name, user_location
FROM devices"""

DEVICE_USER_INNER_JOIN = f"{_ENRICHED_MESSAGES} JOIN user_details USING (user_id)"

DEVICE_USER_LEFT_JOIN = f"{_ENRICHED_MESSAGES} LEFT JOIN user_details USING (user_id)"

DEVICE_REFRESHED_ENRICHMENT = f"""
WITH {DEVICES_CTE}, {PROFILES}
SELECT msg_id, e.user_id, event_time, user_name, user_location, loaded_at
FROM device_events AS e LEFT JOIN versions AS v ON e.user_id = v.user_id AND loaded_at <= arrived_at
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY {_PRECEDENCE_ORDER}) = 1"""

LOCATION_WINDOW_COUNTS = f"""
WITH {DEVICES_CTE}, {PROFILES}
SELECT {floor_to("event_time", "15 minutes")} AS window_start, user_location,
       count(*) AS n, count(DISTINCT user_id) AS n_users
FROM device_events LEFT JOIN profiles USING (user_id) GROUP BY ALL"""

USER_PROFILE_UPSERT = f"WITH {PROFILES} SELECT * FROM profiles"

USER_MATCH_AUDIT = f"""
WITH {DEVICES_CTE},
active AS (SELECT user_id, count(*) AS events FROM device_events GROUP BY user_id),
listed AS (SELECT user_id, count(*) AS profiles FROM user_details GROUP BY user_id)
SELECT user_id,
       CASE WHEN events IS NULL THEN 'idle' WHEN profiles IS NULL THEN 'unknown'
            WHEN profiles > 1 THEN 'multiplied' END AS finding,
       coalesce(events, 0) AS n_events, coalesce(profiles, 0) AS n_profiles
FROM active FULL JOIN listed USING (user_id) WHERE user_id IS NOT NULL AND finding IS NOT NULL"""

USER_LATEST_ACTIVITY = f"""
WITH {DEVICES_CTE}
SELECT user_id, count(*) AS n, min(event_time) AS first_seen, max(event_time) AS last_seen,
       last(resource ORDER BY event_time, msg_id) AS last_resource,
       last(device_type ORDER BY event_time, msg_id) AS last_device_type
FROM device_events GROUP BY user_id"""

USER_RETENTION = f"""
WITH {DEVICES_CTE},
members AS (
    SELECT user_id, min(event_time)::DATE AS cohort_date,
           count(*) OVER (PARTITION BY cohort_date) AS cohort_size
    FROM device_events GROUP BY user_id)
SELECT cohort_date, (event_time::DATE - cohort_date)::INTEGER AS day_no,
       count(DISTINCT user_id) AS n_users, cohort_size, n_users / cohort_size AS retention
FROM device_events JOIN members USING (user_id) GROUP BY cohort_date, day_no, cohort_size"""

USER_PROFILE_HISTORY = f"""
WITH {PROFILES},
counted AS (
    SELECT * FROM versions WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, loaded_at ORDER BY {_PRECEDENCE_ORDER}) = 1),
starts AS (
    SELECT * FROM counted WINDOW in_order AS (PARTITION BY user_id ORDER BY loaded_at)
    QUALIFY row_number() OVER in_order = 1
        OR user_name IS DISTINCT FROM lag(user_name) OVER in_order
        OR user_location IS DISTINCT FROM lag(user_location) OVER in_order)
SELECT user_id, row_number() OVER in_order AS version_no, user_name, user_location,
       loaded_at AS valid_from, lead(loaded_at) OVER in_order AS valid_to
FROM starts WINDOW in_order AS (PARTITION BY user_id ORDER BY loaded_at)"""

WEB_APP_DAILY_ACTIVITY = f"""
WITH {DEVICES_CTE}, {WEB_CLICKS_CTE},
clicks AS (
    SELECT 'web' AS channel, user_id, event_time, resource FROM web_clicks
    UNION SELECT 'app', user_id, event_time, resource FROM devices)
SELECT user_id, event_time::DATE AS event_date, count(*) FILTER (channel = 'web') AS n_web,
       count(*) FILTER (channel = 'app') AS n_app,
       count(*) FILTER (resource = 'addToCart') AS n_cart_adds,
       first(channel ORDER BY event_time, channel) AS first_channel
FROM clicks WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND resource IS NOT NULL
GROUP BY ALL"""
