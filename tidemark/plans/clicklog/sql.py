"""DuckDB reference SQL for the click log queries."""

from tidemark.sources.sql import WEB_CLICKS_CTE

CLICK_LOG_STREAM_INGEST = f"""
WITH {WEB_CLICKS_CTE}
SELECT user_id, event_time, resource,
       user_id IS NOT NULL AND event_time IS NOT NULL AND resource IS NOT NULL AS is_valid
FROM web_clicks WHERE NOT is_blank"""

CLICK_LOG_BATCH_REPORT = f"""
WITH {WEB_CLICKS_CTE},
records AS (
    SELECT user_id, event_time, resource FROM web_clicks
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND resource IS NOT NULL),
sections AS (
    SELECT 'sorted' AS section, 20 AS size, * FROM records
    UNION ALL SELECT 'cart', 10, * FROM records WHERE resource = 'addToCart')
SELECT section,
       row_number() OVER (PARTITION BY section ORDER BY user_id, event_time, resource)::INTEGER
           AS row_no,
       user_id, event_time, resource
FROM sections QUALIFY row_no <= size"""

CART_CLICK_EXTRACT = f"""
WITH {WEB_CLICKS_CTE}
SELECT file_name, user_id, event_time FROM web_clicks WHERE resource = 'addToCart'"""

CLICK_LOG_SORTED_EXPORT = f"""
WITH {WEB_CLICKS_CTE}
SELECT row_number() OVER (
           ORDER BY user_id NULLS FIRST, event_time NULLS FIRST, resource NULLS FIRST) AS row_no,
       user_id, event_time, resource
FROM web_clicks WHERE NOT is_blank"""

CLICK_LOG_FILE_AUDIT = f"""
WITH {WEB_CLICKS_CTE}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (is_blank) AS n_blank,
       count(*) FILTER (NOT is_blank AND document IS NULL) AS n_malformed,
       count(document) FILTER (user_id IS NULL) AS n_no_id,
       count(document) FILTER (event_time IS NULL) AS n_no_time,
       count(document) FILTER (resource IS NULL) AS n_no_resource,
       count(user_id) FILTER (event_time IS NOT NULL AND resource IS NOT NULL) AS n_valid
FROM web_clicks GROUP BY file_name"""
