"""Reference SQL (DuckDB dialect) stating what the daily-activity queries return.

Tests run these over the same tables registered as views and compare the
results with the Spark queries. They describe results, not how Spark plans.
"""

# One row per distinct message with its JSON fields classified.
PAGE_EVENTS_CTE = """
WITH msgs AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS arrival, "value" FROM page_log
), g AS (
  SELECT *, CASE WHEN json_valid("value") THEN "value" END AS jv FROM msgs
), o AS (
  SELECT *, coalesce(json_type(jv) = 'OBJECT', false) AS is_obj FROM g
), f AS (
  SELECT *,
    CASE WHEN is_obj AND json_type(jv, '$.common') = 'OBJECT' THEN jv->>'$.common.mid' END AS mid,
    CASE WHEN is_obj AND json_type(jv, '$.common') = 'OBJECT' THEN jv->>'$.common.uid' END AS uid,
    CASE WHEN is_obj AND json_type(jv, '$.common') = 'OBJECT' THEN jv->>'$.common.ar' END AS ar,
    CASE WHEN is_obj AND json_type(jv, '$.common') = 'OBJECT' THEN jv->>'$.common.ch' END AS ch,
    CASE WHEN is_obj AND json_type(jv, '$.common') = 'OBJECT' THEN jv->>'$.common.vc' END AS vc,
    CASE WHEN is_obj THEN json_type(jv, '$.ts') END AS ts_type,
    CASE WHEN is_obj THEN jv->>'$.ts' END AS ts_text,
    coalesce(json_type(jv, '$.page') = 'OBJECT', false) AS has_page,
    coalesce(json_type(jv, '$.start') = 'OBJECT', false) AS is_start,
    CASE WHEN is_obj AND json_type(jv, '$.page') = 'OBJECT' THEN jv->>'$.page.page_id' END AS page_id,
    CASE WHEN is_obj AND json_type(jv, '$.page') = 'OBJECT' THEN jv->>'$.page.last_page_id' END AS last_page_id,
    CASE WHEN is_obj AND json_type(jv, '$.err') = 'OBJECT'
         THEN TRY_CAST(jv->>'$.err.error_code' AS BIGINT) END AS error_code
  FROM o
), e AS (
  SELECT *,
    CASE WHEN ts_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ts_text AS BIGINT)
         WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]+') THEN TRY_CAST(ts_text AS BIGINT)
    END AS ts
  FROM f
), v AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'malformed_json'
         WHEN mid IS NULL THEN 'missing_mid'
         WHEN ts_type IS NULL OR ts_type = 'NULL' THEN 'missing_ts'
         WHEN ts IS NULL THEN 'bad_ts' END AS reason,
    strftime(epoch_ms(ts), '%Y-%m-%d') AS dt,
    strftime(epoch_ms(ts), '%H') AS hr
  FROM e
), entries AS (
  SELECT * FROM v WHERE reason IS NULL AND has_page AND coalesce(last_page_id, '') = ''
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, mid ORDER BY ts, "partition", "offset") AS rn
    FROM entries) WHERE rn = 1
)
"""

PAGE_LOG_INGEST_SQL = PAGE_EVENTS_CTE + """
SELECT "partition", "offset", arrival, mid, uid, ar, ch, vc, page_id, last_page_id,
       has_page, is_start, error_code, ts
FROM v WHERE reason IS NULL
"""

PAGE_LOG_REJECTS_SQL = PAGE_EVENTS_CTE + """
SELECT "partition", "offset", reason, "value" FROM v WHERE reason IS NOT NULL
"""

SESSION_ENTRY_EVENTS_SQL = PAGE_EVENTS_CTE + """
SELECT "partition", "offset", mid, ts, page_id
FROM v WHERE has_page AND coalesce(last_page_id, '') = ''
"""

EVENT_DAY_HOUR_PLUS8_SQL = PAGE_EVENTS_CTE + """
SELECT "partition", "offset", ts,
       strftime(epoch_ms(ts + 8 * 3600000), '%Y-%m-%d') AS dt,
       strftime(epoch_ms(ts + 8 * 3600000), '%H') AS hr
FROM v WHERE ts IS NOT NULL
"""

DAILY_FIRST_VISIT_SQL = PAGE_EVENTS_CTE + """
SELECT dt, mid, "partition", "offset", ts, "value" FROM firsts
"""

ENTRY_EVENT_RECORDS_SQL = PAGE_EVENTS_CTE + """
SELECT "partition", "offset", mid, uid, ar, ch, vc, dt, hr, ts FROM entries
"""

DAILY_ACTIVE_RECORDS_SQL = PAGE_EVENTS_CTE + """
SELECT mid, uid, ar, ch, vc, dt, hr, ts FROM firsts
"""

ACTIVE_DEVICES_BY_DATE_SQL = PAGE_EVENTS_CTE + """
SELECT dt, count(DISTINCT mid) AS active_devices FROM entries GROUP BY dt
"""

ACTIVE_DEVICES_BY_HOUR_SQL = PAGE_EVENTS_CTE + """
SELECT dt, hr, count(*) AS devices FROM firsts GROUP BY dt, hr
"""

DEDUP_COUNTS_SQL = PAGE_EVENTS_CTE + """
SELECT b."partition", b.entries_before, coalesce(a.entries_after, 0) AS entries_after
FROM (SELECT "partition", count(*) AS entries_before FROM entries GROUP BY 1) b
LEFT JOIN (SELECT "partition", count(*) AS entries_after FROM firsts GROUP BY 1) a USING ("partition")
"""

FIRST_VISITS_PREVIEW_SQL = PAGE_EVENTS_CTE + """
SELECT mid, uid, ar, ch, vc, dt, hr, ts FROM firsts ORDER BY dt, ts, mid LIMIT 100
"""

BACKFILL_DAY_HOUR_SQL = """
SELECT index_name, doc_id, mid, uid, ar, ch, vc,
       coalesce(dt, CASE WHEN starts_with(index_name, 'dau_info') THEN substr(index_name, 9) END) AS dt,
       coalesce(hr, strftime(epoch_ms(ts), '%H')) AS hr, ts
FROM dau_store
"""
