"""Reference SQL (DuckDB dialect) for the delivery-quality and content reports."""

from pulsegrid.plans.activity_sql import PAGE_EVENTS_CTE
from pulsegrid.plans.cdc_sql import ENVELOPES_CTE
from pulsegrid.plans.engagement_sql import ENGAGEMENT_CTE

# Valid messages with arrival in epoch ms and its UTC date.
_ARRIVALS = PAGE_EVENTS_CTE + """
, arr AS (
  SELECT *, epoch_ms(arrival) AS arrival_ms, strftime(arrival, '%Y-%m-%d') AS arrival_dt
  FROM v WHERE reason IS NULL
)
"""

# Every valid message's arrival lag; quantile reports are checked against it.
ARRIVAL_LAGS_SQL = _ARRIVALS + """
SELECT arrival_dt, arrival_ms - ts AS lag_ms FROM arr
"""

LATE_ARRIVAL_REPORT_SQL = _ARRIVALS + """
SELECT arrival_dt, count(*) AS messages,
       count(*) FILTER (WHERE arrival_ms - ts > 3600000) AS late_1h,
       count(*) FILTER (WHERE arrival_ms - ts > 86400000) AS late_1d,
       count(*) FILTER (WHERE ts - arrival_ms > 3600000) AS ahead_1h,
       count(*) FILTER (WHERE dt <> arrival_dt) AS other_day
FROM arr GROUP BY arrival_dt
"""

# Exact per-device shares; the report must hold every device at or above 1%.
HOT_DEVICE_SHARES_SQL = _ARRIVALS + """
, per AS (SELECT dt, mid, count(*) AS n FROM arr GROUP BY dt, mid)
SELECT dt, mid, n, n / sum(n) OVER (PARTITION BY dt) AS share FROM per
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH t AS (
  SELECT 'page_log' AS table_name, "partition", "offset", "value" FROM page_log
  UNION ALL
  SELECT 'change_log', "partition", "offset", "value" FROM change_log
), m AS (
  SELECT table_name, "partition", "offset", any_value("value") AS "value", count(*) AS copies
  FROM t GROUP BY ALL
)
SELECT table_name, sum(copies)::BIGINT AS "rows", count(*) AS messages,
       (sum(copies) - count(*))::BIGINT AS relanded_rows, count(DISTINCT "value") AS distinct_values,
       count("value") - count(DISTINCT "value") AS retried_copies
FROM m GROUP BY table_name
"""

SEARCH_KEYWORD_COUNTS_SQL = ENGAGEMENT_CTE + """
SELECT dt, page_item AS keyword, count(*) AS searches, count(DISTINCT mid) AS devices
FROM once
WHERE has_page AND page_item_type = 'keyword' AND json_type(jv, '$.page.item') = 'VARCHAR'
GROUP BY dt, page_item
"""

ERROR_EVENTS_DAILY_SQL = ENGAGEMENT_CTE + """
SELECT dt, vc, error_code, count(*) AS errors, count(DISTINCT mid) AS devices
FROM once WHERE json_type(jv, '$.err') = 'OBJECT'
GROUP BY dt, vc, error_code
"""

# Records come from a nested query with its own page-log CTEs; user attributes
# from the latest change-feed image, else the user table.
DAU_BY_USER_LEVEL_SQL = ENVELOPES_CTE + """
, fu AS (
  SELECT TRY_CAST(pk AS BIGINT) AS user_id, image->>'$.user_level' AS user_level, image->>'$.gender' AS gender
  FROM dim_last WHERE table_name = 'user_info'
), recs AS (
""" + PAGE_EVENTS_CTE + """
  SELECT DISTINCT dt, TRY_CAST(uid AS BIGINT) AS user_id FROM firsts WHERE regexp_full_match(uid, '[0-9]+')
)
SELECT r.dt,
       CASE WHEN fu.user_id IS NOT NULL THEN fu.user_level ELSE u.user_level END AS user_level,
       CASE WHEN fu.user_id IS NOT NULL THEN fu.gender ELSE u.gender END AS gender,
       count(*) AS accounts
FROM recs r LEFT JOIN fu ON fu.user_id = r.user_id LEFT JOIN user_info u ON u.id = r.user_id
GROUP BY ALL
"""
