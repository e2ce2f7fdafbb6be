"""DuckDB reference SQL for the expected results of the visit queries."""

from tidemark.sources.sql import DEVICES_CTE

VISIT_EVENTS = f"""{DEVICES_CTE},
visit_events AS (
    SELECT *, count(*) FILTER (opens) OVER in_order AS visit_no, row_number() OVER in_order AS step
    FROM (
        SELECT *, lag(resource) OVER in_order AS previous_resource,
               epoch_us(event_time) - epoch_us(lag(event_time) OVER in_order) AS pause,
               coalesce(pause > 300000000, true) AS opens
        FROM device_events WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, msg_id))
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, msg_id))"""

_TRANSITIONS_CTES = f"""{VISIT_EVENTS},
moves AS MATERIALIZED (
    SELECT previous_resource AS from_resource, resource AS to_resource, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY previous_resource) AS move_share,
           avg(pause) / 1e6 AS mean_seconds
    FROM visit_events WHERE NOT opens AND previous_resource IS NOT NULL AND resource IS NOT NULL
    GROUP BY previous_resource, resource)"""

VISIT_SUMMARIES = f"""
WITH {VISIT_EVENTS}
SELECT user_id, visit_no, min(event_time) AS first_time, max(event_time) AS last_time,
       first(resource ORDER BY step) AS entry_resource,
       last(resource ORDER BY step) AS exit_resource,
       count(*) AS n_events, count(DISTINCT resource) AS n_resources,
       count(*) FILTER (resource = 'addToCart') AS n_cart_adds
FROM visit_events GROUP BY ALL"""

CART_FUNNEL = f"""
WITH {VISIT_EVENTS},
visits AS (
    SELECT min(event_time)::DATE AS start_date, first(device_type ORDER BY step) AS device_type,
           string_agg(CASE WHEN resource LIKE 'product/%' THEN 'P'
                           WHEN resource = 'addToCart' THEN 'C'
                           WHEN resource = 'placeOrder' THEN 'O' END, '' ORDER BY step) AS path
    FROM visit_events GROUP BY user_id, visit_no)
SELECT start_date, device_type, count(*) AS n_visits,
       count(*) FILTER (path LIKE '%P%') AS n_product,
       count(*) FILTER (path LIKE '%P%C%') AS n_cart,
       count(*) FILTER (path LIKE '%P%C%O%') AS n_order
FROM visits GROUP BY ALL"""

CART_ABANDONMENT_ALERTS = f"""
WITH {DEVICES_CTE}
SELECT msg_id, user_id, event_time AS cart_time, event_time + INTERVAL 30 MINUTES AS deadline
FROM device_events WHERE resource IN ('addToCart', 'placeOrder')
QUALIFY resource = 'addToCart' AND deadline < (SELECT max(event_time) FROM device_events)
    AND coalesce(lead(event_time) OVER (PARTITION BY user_id ORDER BY event_time, msg_id)
                 > deadline, true)"""

RESOURCE_TRANSITIONS = f"WITH {_TRANSITIONS_CTES} SELECT * FROM moves"

RESOURCE_RANK = f"""
WITH RECURSIVE {_TRANSITIONS_CTES},
nodes AS (
    SELECT resource, count(*) OVER () AS size
    FROM (SELECT from_resource AS resource FROM moves UNION SELECT to_resource FROM moves)),
ranks (iteration, resource, score) AS (
    SELECT 0, resource, 1 / size FROM nodes
    UNION ALL
    SELECT iteration + 1, resource,
           0.15 / size + 0.85 * (coalesce(received, 0) + stranded / size)
    FROM nodes
    LEFT JOIN (
        SELECT to_resource AS resource, sum(score * move_share) AS received
        FROM ranks JOIN moves ON resource = from_resource GROUP BY to_resource) USING (resource)
    JOIN (
        SELECT iteration, coalesce(sum(score) FILTER (
            resource NOT IN (SELECT from_resource FROM moves)), 0) AS stranded
        FROM ranks GROUP BY iteration) ON iteration < 10)
SELECT resource, score FROM ranks WHERE iteration = 10"""

ORDER_REACH_PROBABILITY = f"""
WITH RECURSIVE {_TRANSITIONS_CTES},
nodes AS (
    SELECT resource, count(*) AS events FROM device_events WHERE resource IS NOT NULL GROUP BY ALL),
chances (iteration, resource, probability) AS (
    SELECT 0, resource, (resource = 'placeOrder')::DOUBLE FROM nodes
    UNION ALL
    SELECT iteration + 1, resource, if(resource = 'placeOrder', 1, coalesce(onward, 0) / events)
    FROM chances JOIN nodes USING (resource)
    LEFT JOIN (
        SELECT from_resource AS resource, sum(n * probability) AS onward
        FROM chances JOIN moves ON resource = to_resource GROUP BY from_resource) USING (resource)
    WHERE iteration < 10)
SELECT resource, probability FROM chances WHERE iteration = 10"""
