"""Reference SQL (DuckDB dialect) for the order queries."""

from pulsegrid.plans.activity_sql import PAGE_EVENTS_CTE
from pulsegrid.plans.cdc_sql import ENVELOPES_CTE

ORDER_IMAGES_CTE = ENVELOPES_CTE + """
, oi AS (
  SELECT "partition", "offset", row_pos, op_type, es,
         TRY_CAST(image->>'$.id' AS BIGINT) AS order_id,
         image->>'$.order_status' AS order_status,
         TRY_CAST(image->>'$.user_id' AS BIGINT) AS user_id,
         TRY_CAST(image->>'$.province_id' AS BIGINT) AS province_id,
         TRY_CAST(image->>'$.total_amount' AS DECIMAL(38,2)) AS total_amount,
         image->>'$.create_time' AS create_time_text
  FROM imgs WHERE is_obj AND lower(table_name) = 'order_info' AND op_code IS NOT NULL
), ol AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "partition" DESC, "offset" DESC, row_pos DESC) AS rk
    FROM oi WHERE order_id IS NOT NULL) WHERE rk = 1
)
"""

ORDER_STATUS_LATEST_SQL = ORDER_IMAGES_CTE + """
SELECT order_id, order_status, user_id, province_id, total_amount,
       TRY_CAST(create_time_text AS TIMESTAMP) AS create_time, op_type = 'DELETE' AS deleted
FROM ol
"""

ORDER_LIFECYCLE_DURATIONS_SQL = ORDER_IMAGES_CTE + """
, x AS (
  SELECT order_id,
    arg_min(es, ("partition", "offset", row_pos)) FILTER (WHERE op_type = 'INSERT') AS created_es,
    arg_min(es, ("partition", "offset", row_pos)) FILTER (WHERE order_status = '1002') AS paid_es,
    arg_min(es, ("partition", "offset", row_pos)) FILTER (WHERE order_status = '1003') AS cancelled_es,
    arg_min(es, ("partition", "offset", row_pos)) FILTER (WHERE order_status = '1004') AS delivered_es
  FROM oi WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT *, (paid_es - created_es) / 60000.0 AS minutes_to_pay FROM x
"""

DAILY_ORDER_AMOUNTS_BY_PROVINCE_SQL = ORDER_IMAGES_CTE + """
SELECT substr(create_time_text, 1, 10) AS day, ol.province_id, p.name AS province_name,
       count(*) AS orders, count(*) FILTER (WHERE order_status IN ('1002', '1004')) AS paid_orders,
       sum(total_amount)::DECIMAL(38,2) AS amount
FROM ol LEFT JOIN base_province p ON p.id = ol.province_id
WHERE op_type <> 'DELETE' AND coalesce(order_status, '') <> '1003'
GROUP BY 1, 2, 3
"""

ORDER_FACTS_ENRICHED_SQL = ORDER_IMAGES_CTE + """
, fu AS (
  SELECT TRY_CAST(pk AS BIGINT) AS user_id, image->>'$.user_level' AS user_level, image->>'$.gender' AS gender
  FROM dim_last WHERE table_name = 'user_info'
)
SELECT ol.order_id, ol.order_status, ol.total_amount, ol.user_id,
       CASE WHEN fu.user_id IS NOT NULL THEN fu.user_level ELSE u.user_level END AS user_level,
       CASE WHEN fu.user_id IS NOT NULL THEN fu.gender ELSE u.gender END AS gender,
       ol.province_id, p.name AS province_name
FROM ol LEFT JOIN fu ON fu.user_id = ol.user_id
LEFT JOIN user_info u ON u.id = ol.user_id
LEFT JOIN base_province p ON p.id = ol.province_id
WHERE ol.op_type <> 'DELETE'
"""

PAYMENT_RECONCILIATION_SQL = ENVELOPES_CTE + """
, last AS (
  SELECT lower(table_name) AS t, TRY_CAST(image->>'$.id' AS BIGINT) AS id, image, op_type
  FROM imgs WHERE is_obj AND op_code IS NOT NULL AND lower(table_name) IN ('order_info', 'payment_info') AND TRY_CAST(image->>'$.id' AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(table_name), TRY_CAST(image->>'$.id' AS BIGINT) ORDER BY "partition" DESC, "offset" DESC, row_pos DESC) = 1
), live_orders AS (
  SELECT id AS order_id, true AS found, image->>'$.order_status' AS order_status, TRY_CAST(image->>'$.total_amount' AS DECIMAL(38,2)) AS order_amount
  FROM last WHERE t = 'order_info' AND op_type <> 'DELETE'
), paid_orders AS (
  SELECT TRY_CAST(image->>'$.order_id' AS BIGINT) AS order_id, count(*) AS payments, sum(TRY_CAST(image->>'$.total_amount' AS DECIMAL(38,2)))::DECIMAL(38,2) AS paid_amount
  FROM last WHERE t = 'payment_info' AND op_type <> 'DELETE' AND image->>'$.payment_status' = '1602' AND TRY_CAST(image->>'$.order_id' AS BIGINT) IS NOT NULL GROUP BY 1
)
SELECT order_id, order_status, order_amount, coalesce(payments, 0) AS payments, paid_amount,
  CASE WHEN found IS NULL THEN 'no_order'
       WHEN order_status IN ('1002', '1004') AND payments IS NULL THEN 'not_paid'
       WHEN coalesce(order_status, '') NOT IN ('1002', '1004') AND payments IS NOT NULL THEN 'unexpected_payment'
       WHEN payments IS NOT NULL AND order_amount IS DISTINCT FROM paid_amount THEN 'amount_differs'
       WHEN payments IS NOT NULL AND order_amount IS NULL THEN 'amount_differs' ELSE 'ok' END AS result
FROM live_orders FULL JOIN paid_orders USING (order_id)
"""

SHOPPING_FUNNEL_SQL = PAGE_EVENTS_CTE + """
, views AS (
  SELECT dt, uid AS account, bool_or(list_contains(coalesce(CAST(json_extract_string(jv, '$.actions[*].action_id') AS VARCHAR[]), []), 'cart_add')) AS carted
  FROM v WHERE reason IS NULL AND uid IS NOT NULL AND page_id = 'good_detail' GROUP BY ALL
), order_rows AS (
  """ + ENVELOPES_CTE + """
  SELECT op_type, image->>'$.id' AS id, image->>'$.user_id' AS account, substr(image->>'$.create_time', 1, 10) AS dt, image->>'$.order_status' AS status
  FROM imgs WHERE is_obj AND lower(table_name) = 'order_info'
), placed AS (
  SELECT dt, account, bool_or(id IN (SELECT id FROM order_rows WHERE op_type = 'UPDATE' AND status = '1002' AND id IS NOT NULL)) AS paid
  FROM order_rows WHERE op_type = 'INSERT' GROUP BY ALL
)
SELECT views.dt, count(*) AS viewed, count(*) FILTER (carted) AS carted, count(placed.account) AS ordered, count(*) FILTER (paid) AS paid
FROM views LEFT JOIN placed USING (dt, account) GROUP BY 1
"""

CUSTOMER_VALUE_SCORES_SQL = ORDER_IMAGES_CTE + """
, buyers AS (
  SELECT user_id, count(*) AS orders, sum(coalesce(total_amount, 0))::DECIMAL(38,2) AS amount, max(substr(create_time_text, 1, 10)) AS last_day
  FROM ol WHERE op_type <> 'DELETE' AND coalesce(order_status, '') <> '1003' AND user_id IS NOT NULL GROUP BY user_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_day NULLS FIRST) - 1) // count(*) OVER () AS recency,
  1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency,
  1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS monetary
FROM buyers
"""

ORDER_CHANNEL_ATTRIBUTION_SQL = PAGE_EVENTS_CTE + """
, views AS (
  SELECT uid, ts, "partition", "offset", ch, mid, page_id FROM v WHERE reason IS NULL AND uid IS NOT NULL AND has_page
), placed AS (
  """ + ENVELOPES_CTE + """
  SELECT TRY_CAST(image->>'$.id' AS BIGINT) AS order_id, image->>'$.user_id' AS user_id,
         TRY_CAST(image->>'$.total_amount' AS DECIMAL(38,2)) AS total_amount, es AS ordered_ms
  FROM imgs WHERE is_obj AND lower(table_name) = 'order_info' AND op_type = 'INSERT' AND es IS NOT NULL AND TRY_CAST(image->>'$.id' AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(image->>'$.id' AS BIGINT) ORDER BY "partition", "offset", row_pos) = 1
)
SELECT order_id, user_id, total_amount, ordered_ms, ch AS channel, mid, page_id, ts AS view_ms
FROM placed LEFT JOIN views ON uid = user_id AND ts <= ordered_ms
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1
"""
