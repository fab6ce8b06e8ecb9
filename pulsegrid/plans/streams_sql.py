"""Reference SQL (DuckDB dialect) for the streaming jobs' final results after all input."""

from pulsegrid.plans.activity_sql import PAGE_EVENTS_CTE
from pulsegrid.plans.cdc_sql import CDC_ROUTE_CHANGES_SQL, ENVELOPES_CTE

# The streaming quarantine ends equal to the batch quarantine, with each message's arrival time.
STREAM_PAGE_REJECTS_SQL = PAGE_EVENTS_CTE + """
SELECT "partition", "offset", reason, "value", arrival FROM v WHERE reason IS NOT NULL
"""

# Entry events and distinct devices per UTC event hour.
HOURLY_ENTRIES_SQL = PAGE_EVENTS_CTE + """
SELECT date_trunc('hour', epoch_ms(ts)) AS window_start, count(*) AS entries, count(DISTINCT mid) AS devices
FROM entries GROUP BY 1
"""

# One row per distinct message, columns unchanged.
TOPIC_REPLAY_SQL = """
SELECT DISTINCT "key", "value", topic, "partition", "offset", "timestamp" FROM page_log
"""

# The streaming router ends equal to the batch router.
CDC_STREAM_ROUTER_SQL = CDC_ROUTE_CHANGES_SQL

ORDER_WIDE_SQL = ENVELOPES_CTE + """
, placed AS (
  SELECT *, lower(table_name) AS t, TRY_CAST(image->>'$.id' AS BIGINT) AS id,
    row_number() OVER (PARTITION BY lower(table_name), TRY_CAST(image->>'$.id' AS BIGINT) ORDER BY "partition", "offset", row_pos) AS n
  FROM imgs WHERE is_obj AND op_type = 'INSERT' AND lower(table_name) IN ('order_info', 'order_detail') AND TRY_CAST(image->>'$.id' AS BIGINT) IS NOT NULL
)
SELECT d.id AS detail_id, o.id AS order_id, TRY_CAST(d.image->>'$.sku_id' AS BIGINT) AS sku_id, TRY_CAST(d.image->>'$.sku_num' AS BIGINT) AS sku_num,
  TRY_CAST(d.image->>'$.split_total_amount' AS DECIMAL(38,2)) AS line_amount, TRY_CAST(o.image->>'$.user_id' AS BIGINT) AS user_id,
  TRY_CAST(o.image->>'$.province_id' AS BIGINT) AS province_id, TRY_CAST(o.image->>'$.total_amount' AS DECIMAL(38,2)) AS order_amount,
  s.tm_id, s.category3_id
FROM placed d JOIN placed o ON d.t = 'order_detail' AND o.t = 'order_info' AND d.n = 1 AND o.n = 1 AND o.id = TRY_CAST(d.image->>'$.order_id' AS BIGINT)
LEFT JOIN sku_info s ON s.id = TRY_CAST(d.image->>'$.sku_id' AS BIGINT)
"""

LATE_EVENTS_SQL = """
WITH e AS (
  SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS dt, least(ts, epoch_ms(arrival)) AS event_ms FROM entry_arrivals
), w AS (
  SELECT batch_at, max(max(event_ms)) OVER (ORDER BY batch_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 90000000 AS mark
  FROM e GROUP BY batch_at
), m AS (
  SELECT *, coalesce(event_ms <= mark, false) AS late FROM e JOIN w USING (batch_at)
)
SELECT dt, mid, count(*) FILTER (late) AS late_entries, count(*) FILTER (NOT late) AS kept_entries, count(*) FILTER (NOT late) = 0 AS lost,
  max(mark - event_ms) FILTER (late) AS max_behind_ms
FROM m GROUP BY dt, mid HAVING count(*) FILTER (late) > 0
"""

DOCUMENT_STREAM_SQL = """
WITH steps AS (
  SELECT 'dau_info' || strftime(epoch_ms(ts), '%Y-%m-%d') AS index_name, mid AS doc_id, batch_at, min(ts) AS ts FROM entry_arrivals GROUP BY ALL
), w AS (
  SELECT *, coalesce(ts < min(ts) OVER (PARTITION BY index_name, doc_id ORDER BY batch_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS written FROM steps
)
SELECT index_name, doc_id, min(ts) AS ts, strftime(epoch_ms(min(ts)), '%H') AS hr, min(batch_at) AS created_at, max(batch_at) FILTER (written) AS updated_at,
  count(*) FILTER (written) AS writes
FROM w GROUP BY 1, 2
"""
