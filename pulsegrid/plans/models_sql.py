"""Reference SQL (DuckDB dialect) for the exact parts of the activity models.

The fitted scores have no closed form in SQL; these state the feature rows
and the daily series the models are fit on, so tests can check those exactly
and check the fits against a direct least-squares solution or held-out data.
"""

from pulsegrid.plans.activity_sql import PAGE_EVENTS_CTE

# Valid messages with the flags the feature rows count.
_VALID = PAGE_EVENTS_CTE + """
, valid AS (
  SELECT mid, uid, dt, hr, ts, page_id,
         has_page AND coalesce(last_page_id, '') = '' AS is_entry,
         has_page, is_start,
         coalesce(json_type(jv, '$.err') = 'OBJECT', false) AS has_err
  FROM v WHERE reason IS NULL
)
"""

# Device-day features.
DEVICE_DAY_FEATURES_SQL = _VALID + """
SELECT mid, dt,
       count(*) AS messages,
       count(*) FILTER (WHERE is_entry) AS entries,
       count(*) FILTER (WHERE has_page) AS page_views,
       count(*) FILTER (WHERE has_err) AS errors,
       count(*) FILTER (WHERE is_start) AS starts,
       count(DISTINCT hr) AS active_hours,
       max(CAST(uid IS NOT NULL AS INTEGER)) AS logged_in,
       (max(ts) - min(ts)) / 60000.0 AS span_minutes,
       count(DISTINCT page_id) AS distinct_pages
FROM valid GROUP BY mid, dt
"""

# Exact per-device features except the estimated day and page counts.
DEVICE_FEATURES_SQL = _VALID + """
, per_hour AS (SELECT mid, hr, count(*) AS c FROM valid GROUP BY mid, hr)
SELECT d.mid, d.messages, d.active_hours, e.hour_entropy, d.entry_share, d.error_share
FROM (
  SELECT mid, count(*) AS messages, count(DISTINCT hr) AS active_hours,
         count(*) FILTER (WHERE is_entry) / count(*) AS entry_share,
         count(*) FILTER (WHERE has_err) / count(*) AS error_share
  FROM valid GROUP BY mid) d
JOIN (
  SELECT mid, (ln(sum(c)) - sum(c * ln(c)) / sum(c)) / ln(24.0) AS hour_entropy
  FROM per_hour GROUP BY mid) e USING (mid)
"""
