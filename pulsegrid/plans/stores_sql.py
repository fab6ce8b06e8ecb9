"""Reference SQL (DuckDB dialect) for the store jobs."""

from pulsegrid.plans.activity_sql import PAGE_EVENTS_CTE

DAU_STORE_UPSERT_SQL = PAGE_EVENTS_CTE + """
, docs AS (
  SELECT 'dau_info' || dt AS index_name, mid AS doc_id, mid, uid, ar, ch, vc, dt, hr, ts FROM firsts
)
SELECT s.index_name, s.doc_id, s.mid, s.uid, s.ar, s.ch, s.vc, s.dt, s.hr, s.ts FROM dau_store s
WHERE NOT EXISTS (SELECT 1 FROM docs d WHERE d.index_name = s.index_name AND d.doc_id = s.doc_id)
UNION ALL
SELECT * FROM docs
"""

INDEX_FOLDER_MERGE_SQL = PAGE_EVENTS_CTE + """
, docs AS (
  SELECT DISTINCT 'dau_info' || dt AS index_name, mid AS doc_id, 1 AS is_new FROM firsts
), both_sides AS (
  SELECT index_name, coalesce(is_old, 0) = 1 AS is_stored, coalesce(is_new, 0) = 1 AS is_new
  FROM (SELECT index_name, doc_id, 1 AS is_old FROM dau_store) s FULL JOIN docs USING (index_name, doc_id)
)
SELECT index_name, count(*) FILTER (is_stored) AS stored, count(*) FILTER (is_new AND NOT is_stored) AS added,
  count(*) FILTER (is_new AND is_stored) AS replaced, count(*) AS documents, bool_or(is_new) AS rewritten
FROM both_sides GROUP BY index_name
"""
