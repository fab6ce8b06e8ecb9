"""Reference SQL (DuckDB dialect) for the consumer-position queries."""

LATEST_COMMITS_CTE = """
WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, group_id, "partition"
                                 ORDER BY committed_at DESC, next_offset DESC) AS rn
    FROM consumer_offsets) WHERE rn = 1
)
"""

COMMITTED_OFFSETS_LATEST_SQL = LATEST_COMMITS_CTE + """
SELECT topic, group_id, "partition", next_offset, committed_at FROM c
"""

RESUME_FROM_OFFSETS_SQL = LATEST_COMMITS_CTE + """
SELECT DISTINCT m."partition", m."offset", m."value", m."timestamp"
FROM page_log m JOIN c ON c.topic = m.topic AND c."partition" = m."partition"
WHERE c.topic = 'ODS_BASE_LOG' AND c.group_id = 'dau_app' AND m."offset" >= c.next_offset
"""

OFFSET_RANGE_AUDIT_SQL = """
SELECT topic, 'dau_app' AS group_id, "partition", min("offset") AS from_offset,
       max("offset") + 1 AS until_offset, count(DISTINCT "offset") AS messages
FROM page_log GROUP BY topic, "partition"
UNION ALL
SELECT topic, 'cdc_router', "partition", min("offset"), max("offset") + 1, count(DISTINCT "offset")
FROM change_log GROUP BY topic, "partition"
"""

CONSUMER_LAG_SQL = LATEST_COMMITS_CTE + """
, m AS (
  SELECT DISTINCT topic, "partition", "offset" FROM page_log
  UNION SELECT DISTINCT topic, "partition", "offset" FROM change_log
), e AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM m GROUP BY 1, 2
)
SELECT c.topic, c.group_id, c."partition", c.next_offset AS committed, e.end_offset,
       e.end_offset - c.next_offset AS lag,
       (SELECT count(*) FROM m WHERE m.topic = c.topic AND m."partition" = c."partition"
                                 AND m."offset" >= c.next_offset) AS pending
FROM c LEFT JOIN e ON e.topic = c.topic AND e."partition" = c."partition"
WHERE c.topic IN ('ODS_BASE_LOG', 'ODS_BASE_DB_C')
"""
