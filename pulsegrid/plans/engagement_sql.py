"""Reference SQL (DuckDB dialect) stating what the engagement reports return."""

from pulsegrid.plans.activity_sql import PAGE_EVENTS_CTE

# Valid events with page item fields, and one event per distinct message text
# (the copy at the least (partition, offset)), for reports that count a
# producer retry once.
ENGAGEMENT_CTE = PAGE_EVENTS_CTE + """
, ev AS (
  SELECT *,
    CASE WHEN is_obj AND json_type(jv, '$.page') = 'OBJECT' THEN jv->>'$.page.item' END AS page_item,
    CASE WHEN is_obj AND json_type(jv, '$.page') = 'OBJECT' THEN jv->>'$.page.item_type' END AS page_item_type
  FROM v WHERE reason IS NULL
), once AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY "value" ORDER BY "partition", "offset") AS text_rn FROM ev)
  WHERE text_rn = 1
), dm AS (
  SELECT DISTINCT CAST(dt AS DATE) AS d, mid FROM entries
)
"""

DAU_BY_CHANNEL_SQL = ENGAGEMENT_CTE + """
SELECT dt, ch, vc, ar, count(*) AS devices FROM firsts GROUP BY dt, ch, vc, ar
"""

NEW_DEVICES_DAILY_SQL = ENGAGEMENT_CTE + """
, fd AS (SELECT mid, min(d) AS first_d FROM dm GROUP BY mid)
SELECT strftime(d, '%Y-%m-%d') AS dt, count(*) AS active_devices,
       count(*) FILTER (WHERE d = first_d) AS new_devices,
       count(*) - count(*) FILTER (WHERE d = first_d) AS returning_devices
FROM dm JOIN fd USING (mid) GROUP BY d
"""

DEVICE_RETENTION_SQL = ENGAGEMENT_CTE + """
, co AS (SELECT mid, min(d) AS c FROM dm GROUP BY mid),
last_day AS (SELECT max(d) AS ld FROM dm),
cohorts AS (
  SELECT co.c, count(*) AS cohort_size, count(r1.mid) AS r1, count(r3.mid) AS r3, count(r7.mid) AS r7
  FROM co
  LEFT JOIN dm r1 ON r1.mid = co.mid AND r1.d = co.c + 1
  LEFT JOIN dm r3 ON r3.mid = co.mid AND r3.d = co.c + 3
  LEFT JOIN dm r7 ON r7.mid = co.mid AND r7.d = co.c + 7
  GROUP BY co.c
)
SELECT strftime(c, '%Y-%m-%d') AS cohort_day, cohort_size,
       CASE WHEN c + 1 <= ld THEN r1 END AS retained_1,
       CASE WHEN c + 3 <= ld THEN r3 END AS retained_3,
       CASE WHEN c + 7 <= ld THEN r7 END AS retained_7
FROM cohorts, last_day
"""

ROLLING_ACTIVE_DEVICES_SQL = ENGAGEMENT_CTE + """
, days AS (SELECT DISTINCT d AS e FROM dm)
SELECT strftime(e, '%Y-%m-%d') AS dt,
       count(DISTINCT mid) FILTER (WHERE d = e) AS dau,
       count(DISTINCT mid) FILTER (WHERE d >= e - 6) AS wau,
       count(DISTINCT mid) AS mau
FROM days JOIN dm ON dm.d BETWEEN days.e - 29 AND days.e
GROUP BY e
"""

ACTIVE_ACCOUNTS_DAILY_SQL = ENGAGEMENT_CTE + """
, per_device AS (SELECT dt, mid, count(uid) AS with_uid FROM entries GROUP BY dt, mid)
SELECT a.dt, a.active_accounts, l.logged_out_devices
FROM (SELECT dt, count(DISTINCT uid) AS active_accounts FROM entries GROUP BY dt) a
JOIN (SELECT dt, count(*) FILTER (WHERE with_uid = 0) AS logged_out_devices FROM per_device GROUP BY dt) l
USING (dt)
"""

ACCOUNT_DEVICE_LINKS_SQL = ENGAGEMENT_CTE + """
SELECT uid, mid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events, count(DISTINCT dt) AS days
FROM once WHERE uid IS NOT NULL GROUP BY uid, mid
"""

SESSIONS_BY_ENTRY_SQL = ENGAGEMENT_CTE + """
, pe AS (SELECT *, coalesce(last_page_id, '') = '' AS opens FROM once WHERE has_page),
num AS (
  SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END)
            OVER (PARTITION BY mid ORDER BY ts, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS sn
  FROM pe
),
agg AS (SELECT mid, sn, max(ts) AS end_ts, count(*) AS pages FROM num WHERE sn > 0 GROUP BY mid, sn)
SELECT o.mid, o."partition" AS start_partition, o."offset" AS start_offset, o.ts AS start_ts,
       agg.end_ts, agg.pages, o.page_id AS first_page
FROM num o JOIN agg ON o.mid = agg.mid AND o.sn = agg.sn AND o.opens
"""

PAGE_TRANSITIONS_SQL = ENGAGEMENT_CTE + """
SELECT last_page_id AS from_page, page_id AS to_page, count(*) AS transitions, count(DISTINCT mid) AS devices
FROM once WHERE has_page AND length(last_page_id) > 0 AND page_id IS NOT NULL
GROUP BY last_page_id, page_id
"""

TOP_PAGES_DAILY_SQL = ENGAGEMENT_CTE + """
, per_page AS (
  SELECT dt, page_id, count(*) AS views, count(DISTINCT mid) AS devices
  FROM once WHERE has_page AND page_id IS NOT NULL GROUP BY dt, page_id
)
SELECT dt, rank, page_id, views, devices FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY dt ORDER BY views DESC, page_id) AS INTEGER) AS rank
  FROM per_page)
WHERE rank <= 10
"""

SKU_VIEWS_DAILY_SQL = ENGAGEMENT_CTE + """
, views AS (
  SELECT dt, TRY_CAST(page_item AS BIGINT) AS sku_id, mid FROM once
  WHERE page_id = 'good_detail' AND page_item_type = 'sku_id' AND regexp_full_match(page_item, '[0-9]+')
)
SELECT v.dt, v.sku_id, count(*) AS views, count(DISTINCT v.mid) AS devices, any_value(s.sku_name) AS sku_name
FROM views v LEFT JOIN sku_info s ON s.id = v.sku_id
GROUP BY v.dt, v.sku_id
"""
