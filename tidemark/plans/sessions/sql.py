"""DuckDB reference SQL for the session queries."""

from tidemark.sources.sql import ACTIVITY_CTE, DEVICES_CTE, floor_to


def _merge_intervals_sql(intervals_sql: str, key: str) -> str:
    """Build SQL that merges overlapping or adjacent (key, session_start, session_end, n) rows."""
    return f"""
    SELECT {key}, min(session_start) AS session_start, max(session_end) AS session_end,
           sum(n)::BIGINT AS n
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {key} ORDER BY session_start) AS run
        FROM (
            SELECT *, coalesce(session_start > max(session_end) OVER (
                PARTITION BY {key} ORDER BY session_start
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
            FROM ({intervals_sql})))
    GROUP BY {key}, run"""


_INTERVAL_COLUMNS = "event_time AS session_start, event_time + INTERVAL 5 MINUTES AS session_end, 1 AS n"

_SESSIONS_CTES = f"""{ACTIVITY_CTE},
sessions AS ({_merge_intervals_sql(f"SELECT event_id, {_INTERVAL_COLUMNS} FROM activity", "event_id")})"""

SESSION_COUNTS = f"WITH {_SESSIONS_CTES} SELECT * FROM sessions"

_FIRST_LOAD = (
    f"SELECT event_id, {_INTERVAL_COLUMNS} FROM activity WHERE landed_at < '2025-03-08'"
)

SESSION_INCREMENTAL_MERGE = f"""
WITH {_SESSIONS_CTES}, first_load AS ({_merge_intervals_sql(_FIRST_LOAD, "event_id")})
SELECT s.*, count(f.n) AS n_first_load
FROM sessions AS s LEFT JOIN first_load AS f
    ON f.event_id = s.event_id AND f.session_start BETWEEN s.session_start AND s.session_end
GROUP BY ALL"""

SESSION_DAILY_STATS = f"""
WITH {_SESSIONS_CTES},
days AS (
    SELECT session_start::DATE AS start_date, count(*) AS n_sessions,
           count(*) FILTER (n = 1) AS n_single, sum(n)::BIGINT AS n_records,
           list_sort(list(epoch_us(session_end - session_start) - 300000000)) AS lengths
    FROM sessions GROUP BY start_date)
SELECT * EXCLUDE (lengths), lengths[ceil(0.5 * n_sessions)::BIGINT] / 1e6 AS median_seconds,
       lengths[ceil(0.95 * n_sessions)::BIGINT] / 1e6 AS p95_seconds
FROM days"""

SESSION_CONCURRENCY = f"""
WITH {_SESSIONS_CTES},
minutes AS (
    SELECT session_start,
           unnest(range({floor_to("session_start", "1 minute")}, session_end, INTERVAL 1 MINUTE))
               AS at_minute
    FROM sessions)
SELECT at_minute, count(*) AS n_open FROM minutes WHERE at_minute >= session_start GROUP BY ALL"""

_CART_AWARE_INTERVALS = """
    SELECT user_id, event_time AS session_start, 1 AS n,
           event_time + to_minutes(if(resource = 'addToCart', 15, 5)) AS session_end
    FROM device_events"""

DEVICE_DYNAMIC_GAP_SESSIONS = (
    f"WITH {DEVICES_CTE} {_merge_intervals_sql(_CART_AWARE_INTERVALS, 'user_id')}"
)

# Each recursive step is one micro-batch: the open sessions plus the events not dropped as late. A
# sentinel row with a null user_id carries the step number through batches that have no sessions.
_NEXT_BATCH = f"""
    SELECT step + 1 AS step, user_id, session_start, session_end, n
    FROM state LEFT JOIN batches USING (step)
    WHERE (user_id IS NULL OR session_end > watermark_after)
      AND step < (SELECT count(*) FROM batches)
    UNION ALL
    SELECT step, user_id, {_INTERVAL_COLUMNS} FROM kept WHERE step - 1 IN (SELECT step FROM state)"""

DEVICE_CLOSED_SESSIONS = f"""
WITH RECURSIVE {DEVICES_CTE},
batches AS (
    SELECT *, lag(watermark_after) OVER (ORDER BY step) AS watermark FROM (
        SELECT arrived_at::DATE AS batch_day, row_number() OVER (ORDER BY batch_day) AS step,
               max(max(event_time)) OVER (ORDER BY batch_day) - INTERVAL 15 MINUTES
                   AS watermark_after
        FROM device_events GROUP BY batch_day)),
kept AS (
    SELECT step, user_id, event_time FROM device_events JOIN batches ON arrived_at::DATE = batch_day
    WHERE watermark IS NULL OR event_time + INTERVAL 5 MINUTES > watermark),
state (step, user_id, session_start, session_end, n) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, NULL::TIMESTAMP, NULL::TIMESTAMP, 0::BIGINT
    UNION ALL ({_merge_intervals_sql(_NEXT_BATCH, "step, user_id")}))
SELECT user_id, session_start, session_end, n
FROM state JOIN batches USING (step) WHERE session_end <= watermark_after"""
