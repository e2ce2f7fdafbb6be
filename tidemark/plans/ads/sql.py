"""DuckDB reference SQL for the exact (non-approximate) ad queries."""

from tidemark.plans.users.sql import PROFILES
from tidemark.sources.sql import AD_CLICKS_CTE, DEVICES_CTE, IMPRESSIONS_CTE, floor_to

_JOIN_CONDITION = """i.ad_id = c.ad_id
    AND click_time BETWEEN impression_time AND impression_time + INTERVAL 1 HOUR"""

PAIRS = f"""{IMPRESSIONS_CTE}, {AD_CLICKS_CTE},
pairs AS (SELECT i.*, c.* EXCLUDE (ad_id) FROM impressions AS i JOIN ad_clicks AS c ON {_JOIN_CONDITION}),
credits AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (
        PARTITION BY click_msg_id ORDER BY impression_time DESC, impression_msg_id DESC) = 1)"""


def _watermark_filter_ctes(batch_template: str) -> str:
    """Build CTEs that drop late messages; `batch_template` maps an arrival `{}` to its batch."""
    return f"""{IMPRESSIONS_CTE}, {AD_CLICKS_CTE},
    shown AS (SELECT *, {batch_template.format("shown_arrival")} AS batch FROM impressions),
    clicked AS (SELECT *, {batch_template.format("click_arrival")} AS batch FROM ad_clicks),
    fronts AS (
        SELECT batch, max(max(impression_time)) OVER (ORDER BY batch) - INTERVAL 60 MINUTES AS a,
               max(max(click_time)) OVER (ORDER BY batch) - INTERVAL 120 MINUTES AS b
        FROM (SELECT * FROM shown UNION ALL BY NAME SELECT * FROM clicked) GROUP BY batch),
    batches AS (
        SELECT batch, CASE WHEN a <= b THEN a WHEN b < a THEN b END AS watermark_after,
               coalesce(lag(watermark_after) OVER (ORDER BY batch), '-infinity') AS watermark
        FROM fronts),
    i AS (SELECT * FROM shown JOIN batches USING (batch) WHERE impression_time > watermark),
    c AS (SELECT * FROM clicked JOIN batches USING (batch) WHERE click_time > watermark)"""


_DAILY_BATCH_CTES = _watermark_filter_ctes("{}::DATE")
_PER_RUN_BATCH_CTES = _watermark_filter_ctes("if({} < '2025-03-08', 1, 2)")

AD_CLICK_INTERVAL_JOIN = f"""
WITH {_DAILY_BATCH_CTES}
SELECT impression_msg_id, click_msg_id, i.ad_id, campaign, impression_time, user_id, click_time
FROM i JOIN c ON {_JOIN_CONDITION}"""

IMPRESSION_OUTCOMES = f"""
WITH {_DAILY_BATCH_CTES}
SELECT impression_msg_id, click_msg_id, i.ad_id, impression_time FROM i LEFT JOIN c ON {_JOIN_CONDITION}
WHERE click_msg_id IS NOT NULL
   OR impression_time + INTERVAL 1 HOUR < (SELECT max(watermark_after) FROM batches)"""

AD_JOIN_RESTART = f"""
WITH {_PER_RUN_BATCH_CTES}
SELECT impression_msg_id, click_msg_id, i.ad_id, greatest(i.batch, c.batch) AS run_no
FROM i JOIN c ON {_JOIN_CONDITION}"""

AD_JOIN_BACKFILL = f"""
WITH {PAIRS}
SELECT impression_msg_id, click_msg_id, ad_id, user_id, click_time,
       impression_time::DATE AS impression_date
FROM pairs"""

AD_JOIN_RECONCILIATION = f"""
SELECT impression_date, count(*) AS n_pairs, count(*) - count(live.ad_id) AS n_missed,
       n_missed / n_pairs AS missed_share
FROM ({AD_JOIN_BACKFILL}) AS rebuilt
LEFT JOIN ({AD_CLICK_INTERVAL_JOIN}) AS live USING (impression_msg_id, click_msg_id)
GROUP BY impression_date"""

CAMPAIGN_HOURLY_CLICK_RATE = f"""
WITH {PAIRS}
SELECT campaign, {floor_to("impression_time", "1 hour")} AS hour_start, count(*) AS n_impressions,
       count(*) FILTER (impression_msg_id IN (SELECT impression_msg_id FROM pairs)) AS n_clicked,
       n_clicked / n_impressions AS click_rate
FROM impressions GROUP BY campaign, hour_start"""

AD_CLICK_LAST_TOUCH = f"""
WITH {PAIRS}
SELECT click_msg_id, impression_msg_id, ad_id, campaign,
       epoch_us(click_time - impression_time) / 1e6 AS delay_seconds
FROM credits"""

UNMATCHED_AD_CLICKS = f"""
WITH {PAIRS}
SELECT click_msg_id, ad_id, user_id, click_time,
       CASE (SELECT bool_and(impression_time > click_time) FROM impressions WHERE ad_id = c.ad_id)
            WHEN true THEN 'too_early' WHEN false THEN 'expired' ELSE 'unknown_ad' END AS reason
FROM ad_clicks AS c ANTI JOIN pairs USING (click_msg_id)"""

CAMPAIGN_LOCATION_CLICKS = f"""
WITH {PAIRS}, {PROFILES}
SELECT campaign, user_location, count(*) AS n_clicks, count(DISTINCT user_id) AS n_users
FROM credits LEFT JOIN profiles USING (user_id) GROUP BY ALL"""

CAMPAIGN_CART_CONVERSIONS = f"""
WITH {PAIRS}, {DEVICES_CTE},
judged AS (
    SELECT campaign, EXISTS (
        SELECT 1 FROM device_events
        WHERE user_id = credits.user_id AND resource = 'addToCart'
          AND event_time BETWEEN click_time AND click_time + INTERVAL 1 HOUR) AS converted
    FROM credits)
SELECT campaign, count(*) AS n_clicks, count(*) FILTER (converted) AS n_converted,
       n_converted / n_clicks AS conversion_rate
FROM judged GROUP BY campaign"""

AD_CLICK_DELAY_CURVE = f"""
WITH {IMPRESSIONS_CTE}, {AD_CLICKS_CTE},
delays AS (
    SELECT epoch_us(click_time) - epoch_us(impression_time) AS delay
    FROM ad_clicks AS c
    ASOF LEFT JOIN impressions AS i ON i.ad_id = c.ad_id AND click_time >= impression_time),
curve AS (
    SELECT limit_minutes, (SELECT count(*) FROM delays) AS n_clicks,
           (SELECT count(*) FROM delays WHERE delay <= limit_minutes * 6e7) AS n_matched
    FROM (SELECT unnest([1, 5, 15, 30, 60, 120, 360, 1440]) AS limit_minutes))
SELECT *, n_matched / nullif(n_clicks, 0) AS matched_share FROM curve"""

AD_CLICK_DEBOUNCE = f"""
WITH RECURSIVE {AD_CLICKS_CTE},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY click_time, click_msg_id) AS k
    FROM ad_clicks WHERE user_id IS NOT NULL),
walk AS (
    SELECT user_id, ad_id, k, click_msg_id AS msg_id, click_time FROM numbered WHERE k = 1
    UNION ALL
    SELECT w.user_id, w.ad_id, c.k,
           if(c.click_time > w.click_time + INTERVAL 10 SECONDS, c.click_msg_id, w.msg_id),
           if(c.click_time > w.click_time + INTERVAL 10 SECONDS, c.click_time, w.click_time)
    FROM walk AS w
    JOIN numbered AS c ON c.user_id = w.user_id AND c.ad_id = w.ad_id AND c.k = w.k + 1)
SELECT msg_id, user_id, ad_id, click_time, count(*) - 1 AS n_suppressed FROM walk GROUP BY ALL"""

AD_CLICK_RINGS = f"""
WITH RECURSIVE {AD_CLICKS_CTE},
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id, b.user_id AS neighbour
    FROM ad_clicks AS a JOIN ad_clicks AS b USING (ad_id)
    WHERE a.user_id <> b.user_id AND abs(epoch_us(a.click_time) - epoch_us(b.click_time)) <= 2e6),
labels (user_id, ring_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM links
    UNION ALL
    SELECT neighbour, min(changed.ring_id)
    FROM labels AS changed JOIN links USING (user_id)
    JOIN recurring.labels AS known ON known.user_id = neighbour
    WHERE changed.ring_id < known.ring_id GROUP BY neighbour)
SELECT *, count(*) OVER (PARTITION BY ring_id) AS ring_size FROM labels"""
