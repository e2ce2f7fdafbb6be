"""DuckDB reference SQL for the expected results of the word queries."""

from tidemark.sources.sql import WORDS_CTE, floor_to

_WINDOWED_CTES = f"""{WORDS_CTE},
windowed AS (
    SELECT *, arrived_at::DATE AS batch_day, {floor_to("event_time", "10 minutes")} AS window_start,
           window_start + INTERVAL 10 MINUTES AS window_end
    FROM word_records),
counts AS (SELECT window_start, window_end, word, count(*) AS n FROM windowed GROUP BY ALL)"""

_LATENESS_CTES = f"""{_WINDOWED_CTES},
batches AS (
    SELECT *, lag(watermark_after) OVER (ORDER BY batch_day) AS watermark_time FROM (
        SELECT arrived_at::DATE AS batch_day, count(*) AS n_messages,
               max(max(event_time) FILTER (word <> '')) OVER (ORDER BY batch_day)
                   - INTERVAL 10 MINUTES AS watermark_after
        FROM word_lines GROUP BY batch_day)),
judged AS (
    SELECT windowed.*, watermark_time, coalesce(window_end <= watermark_time, false) AS is_late
    FROM windowed JOIN batches USING (batch_day)),
timely_counts AS (
    SELECT window_start, window_end, word, count(*) AS n
    FROM judged WHERE NOT is_late GROUP BY ALL)"""

WORD_TUMBLING_COUNTS = f"WITH {_WINDOWED_CTES} SELECT * FROM counts"

WORD_SLIDING_COUNTS = f"""
WITH {WORDS_CTE},
placed AS (
    SELECT word, {floor_to("event_time", "5 minutes")} - to_minutes(unnest([0, 5])) AS window_start
    FROM word_records)
SELECT window_start, window_start + INTERVAL 10 MINUTES AS window_end, word, count(*) AS n
FROM placed GROUP BY ALL"""

WORD_WATERMARKED_COUNTS = f"WITH {_LATENESS_CTES} SELECT * FROM timely_counts"

WORD_STATE_INVENTORY = f"""
WITH {_LATENESS_CTES}
SELECT window_start, count(*) AS n_state_rows, sum(n)::BIGINT AS n_records FROM timely_counts
WHERE window_end > (SELECT max(watermark_after) FROM batches) GROUP BY ALL"""

WORD_CLOSED_WINDOWS = f"""
WITH {_LATENESS_CTES}
SELECT * FROM timely_counts WHERE window_end <= (SELECT max(watermark_after) FROM batches)"""

WORD_HOURLY_ROLLUP = f"""
WITH {_LATENESS_CTES}
SELECT {floor_to("window_start", "1 hour")} AS hour_start, word, sum(n)::BIGINT AS n,
       count(*) AS n_windows, max(n) AS peak_n
FROM timely_counts
WHERE hour_start + INTERVAL 1 HOUR <= (SELECT max(watermark_after) FROM batches) GROUP BY ALL"""

WORD_UPDATE_CHANGELOG = f"""
WITH {_WINDOWED_CTES}
SELECT batch_day, window_start, word, (sum(count(*)) OVER changes)::BIGINT AS n,
       lead(batch_day) OVER changes IS NULL AS is_current
FROM windowed GROUP BY batch_day, window_start, word
WINDOW changes AS (PARTITION BY window_start, word ORDER BY batch_day)"""

WORD_LATE_RECORDS = f"""
WITH {_LATENESS_CTES} SELECT msg_id, word, event_time, watermark_time FROM judged WHERE is_late"""

WORD_WATERMARK_PROGRESS = f"""
WITH {_LATENESS_CTES}
SELECT batch_day, n_messages,
       n_messages - (SELECT count(*) FROM judged WHERE batch_day = b.batch_day) AS n_rejected,
       (SELECT count(*) FROM judged WHERE batch_day = b.batch_day AND is_late) AS n_late,
       watermark_after,
       (SELECT count(DISTINCT (window_start, word)) FROM judged
        WHERE batch_day <= b.batch_day AND window_end > b.watermark_after) AS n_open
FROM batches AS b"""

WATERMARK_DELAY_TRADEOFF = f"""
WITH {_WINDOWED_CTES},
sliced AS (SELECT *, {floor_to("arrived_at", "5 seconds")} AS slice FROM windowed),
fronts AS (
    SELECT slice, max(max(event_time)) OVER (
        ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM sliced GROUP BY slice),
losses AS (
    SELECT delay_minutes, (SELECT count(*) FROM sliced) AS n_records,
           (SELECT count(*) FROM sliced JOIN fronts USING (slice)
            WHERE window_end <= front - to_minutes(delay_minutes)) AS n_lost
    FROM (SELECT unnest([0, 5, 10, 15, 60, 120, 1440]) AS delay_minutes))
SELECT *, n_lost / nullif(n_records, 0) AS lost_share FROM losses"""

WORD_TOP_PER_WINDOW = f"""
WITH {_WINDOWED_CTES}
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word)::INTEGER AS place,
       word, n
FROM counts QUALIFY place <= 3"""

WORD_SPIKE_ALERTS = f"""
WITH {_WINDOWED_CTES}
SELECT window_start, word, n,
       coalesce(sum(n) OVER (PARTITION BY word ORDER BY window_start RANGE BETWEEN
           INTERVAL 60 MINUTES PRECEDING AND INTERVAL 10 MINUTES PRECEDING), 0)::BIGINT AS prior_n
FROM counts QUALIFY n >= 5 AND 2 * n >= prior_n"""
