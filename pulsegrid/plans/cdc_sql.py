"""Reference SQL (DuckDB dialect) stating what the change-routing queries return.

Row images compare as parsed JSON; tests normalise JSON text before comparing.
"""

ENVELOPES_CTE = """
WITH msgs AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS arrival, "value" FROM change_log
), g AS (
  SELECT *, CASE WHEN json_valid("value") THEN "value" END AS jv FROM msgs
), o AS (
  SELECT *, coalesce(json_type(jv) = 'OBJECT', false) AS is_obj FROM g
), env AS (
  SELECT *,
    CASE WHEN is_obj THEN jv->>'$.table' END AS table_name,
    CASE WHEN is_obj THEN jv->>'$.type' END AS op_type,
    CASE WHEN json_type(jv, '$.data') = 'ARRAY' THEN json_extract(jv, '$.data') END AS data,
    CASE WHEN json_type(jv, '$.pkNames') = 'ARRAY' THEN json_extract(jv, '$.pkNames') END AS pk_json,
    CASE WHEN json_type(jv, '$.pkNames') = 'ARRAY' THEN jv->>'$.pkNames[0]' END AS pk_name,
    CASE WHEN json_type(jv, '$.isDdl') = 'BOOLEAN' THEN CAST(jv->>'$.isDdl' AS BOOLEAN) END AS is_ddl,
    CASE WHEN json_type(jv, '$.es') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(jv->>'$.es' AS BIGINT) END AS es,
    CASE WHEN json_type(jv, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(jv->>'$.ts' AS BIGINT) END AS ts
  FROM o
), cls AS (
  SELECT *,
    CASE WHEN NOT is_obj OR coalesce(table_name, '') = '' THEN 'reject'
         WHEN table_name IN ('user_info', 'sku_info', 'base_province') THEN 'dim'
         ELSE 'fact' END AS branch,
    CASE op_type WHEN 'INSERT' THEN 'I' WHEN 'UPDATE' THEN 'U' WHEN 'DELETE' THEN 'D' END AS op_code,
    coalesce(json_array_length(data), 0) AS row_count
  FROM env
), positions AS (
  SELECT *, unnest(range(row_count::BIGINT)) AS row_pos FROM cls WHERE row_count > 0
), imgs AS (
  SELECT *, json_extract(data, '$[' || row_pos || ']') AS image FROM positions
), dim_imgs AS (
  SELECT *, CASE WHEN pk_name IS NOT NULL THEN image->>('$."' || pk_name || '"') END AS pk
  FROM imgs WHERE branch = 'dim'
), dim_keyed AS (
  SELECT *, 'MID:' || upper(table_name) || ':' || pk AS store_key FROM dim_imgs WHERE pk IS NOT NULL
), dim_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY "partition" DESC, "offset" DESC, row_pos DESC) AS rn
    FROM dim_keyed) WHERE rn = 1
)
"""

CHANGE_LOG_INGEST_SQL = ENVELOPES_CTE + """
SELECT "partition", "offset", arrival, table_name, op_type, is_ddl,
       json_transform(pk_json, '["VARCHAR"]') AS pk_names, row_count::INTEGER AS row_count, es, ts,
       CASE WHEN data IS NOT NULL THEN CAST(json_transform(data, '["JSON"]') AS VARCHAR[]) END AS images
FROM cls WHERE is_obj AND coalesce(table_name, '') <> '' AND op_type IS NOT NULL
"""

CDC_DIM_FACT_SPLIT_SQL = ENVELOPES_CTE + """
SELECT "partition", "offset", table_name, op_type, branch FROM cls
"""

CDC_DML_FILTER_SQL = ENVELOPES_CTE + """
SELECT "partition", "offset", table_name, op_type, op_code,
       'DWD_' || upper(table_name) || op_type || '_' || op_code AS topic, row_count::INTEGER AS row_count
FROM cls WHERE branch = 'fact' AND op_code IS NOT NULL
"""

CDC_EXPLODE_ROWS_SQL = ENVELOPES_CTE + """
SELECT "partition", "offset", row_pos::INTEGER AS row_pos, table_name, op_type,
       json_transform(pk_json, '["VARCHAR"]') AS pk_names, CAST(image AS VARCHAR) AS image
FROM imgs WHERE is_obj
"""

DIM_STORE_KEYS_SQL = ENVELOPES_CTE + """
SELECT "partition", "offset", row_pos::INTEGER AS row_pos, pk,
       'MID:' || upper(table_name) || ':' || pk AS store_key
FROM dim_imgs
"""

DIM_LATEST_STATE_SQL = ENVELOPES_CTE + """
SELECT table_name, pk, store_key, op_type, CAST(image AS VARCHAR) AS value,
       "partition" AS src_partition, "offset" AS src_offset, row_pos::INTEGER AS row_pos
FROM dim_last
"""

DIM_LATEST_STATE_WITH_DELETES_SQL = ENVELOPES_CTE + """
SELECT store_key, table_name, pk, CAST(image AS VARCHAR) AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY "partition" DESC, "offset" DESC, row_pos DESC) AS rn2
  FROM dim_keyed WHERE op_code IS NOT NULL)
WHERE rn2 = 1 AND op_type <> 'DELETE'
"""

CDC_FACT_ROUTING_SQL = ENVELOPES_CTE + """
SELECT 'DWD_' || upper(table_name) || op_type || '_' || op_code AS topic, CAST(image AS VARCHAR) AS value,
       "partition" AS src_partition, "offset" AS src_offset, row_pos::INTEGER AS row_pos
FROM imgs WHERE branch = 'fact' AND op_code IS NOT NULL
"""

CDC_DIM_STORE_REFRESH_SQL = ENVELOPES_CTE + """
SELECT key, value FROM dim_store WHERE key NOT IN (SELECT store_key FROM dim_last)
UNION ALL
SELECT store_key AS key, CAST(image AS VARCHAR) AS value FROM dim_last
"""

CDC_ROUTE_CHANGES_SQL = ENVELOPES_CTE + """
SELECT 'dim' AS kind, store_key AS target, CAST(image AS VARCHAR) AS value,
       "partition" AS src_partition, "offset" AS src_offset, row_pos::INTEGER AS row_pos
FROM dim_last
UNION ALL
SELECT 'fact', 'DWD_' || upper(table_name) || op_type || '_' || op_code, CAST(image AS VARCHAR),
       "partition", "offset", row_pos::INTEGER
FROM imgs WHERE branch = 'fact' AND op_code IS NOT NULL
"""

CHANGE_LOG_REJECTS_SQL = ENVELOPES_CTE + """
, msg AS (
  SELECT "partition", "offset",
    CASE WHEN NOT is_obj THEN 'malformed_json'
         WHEN coalesce(table_name, '') = '' THEN 'missing_table'
         WHEN op_type IS NULL THEN 'missing_type'
         WHEN data IS NULL AND (branch = 'dim' OR op_code IS NOT NULL) THEN 'missing_data'
         WHEN branch = 'dim' AND coalesce(json_array_length(pk_json), 0) = 0 THEN 'missing_pk'
    END AS reason
  FROM cls
)
SELECT "partition", "offset", NULL::INTEGER AS row_pos, reason FROM msg WHERE reason IS NOT NULL
UNION ALL
SELECT d."partition", d."offset", d.row_pos::INTEGER, 'missing_key_value'
FROM dim_imgs d JOIN msg m USING ("partition", "offset")
WHERE m.reason IS NULL AND d.pk IS NULL
"""

INCREMENTAL_RUNS_SQL = ENVELOPES_CTE.replace("FROM change_log", """FROM (
    SELECT topic, "partition", "offset", "timestamp", "value" FROM change_log UNION SELECT topic, "partition", "offset", "timestamp", "value" FROM change_batch
  ) WHERE topic = 'ODS_BASE_DB_C'""") + """
, ends AS (
  SELECT "partition", max("offset") + 1 AS log_end FROM change_log WHERE topic = 'ODS_BASE_DB_C' GROUP BY 1
), saved AS (
  SELECT "partition", arg_max(next_offset, (committed_at, next_offset)) AS saved_at
  FROM consumer_offsets WHERE topic = 'ODS_BASE_DB_C' AND group_id = 'cdc_router' GROUP BY 1
), starts AS (
  SELECT "partition", coalesce(saved_at, log_end, 0) AS first_at, log_end
  FROM (SELECT DISTINCT "partition" FROM msgs) LEFT JOIN ends USING ("partition") LEFT JOIN saved USING ("partition")
), counted AS (
  SELECT "partition", "offset",
    (SELECT count(*) FROM dim_keyed d WHERE d."partition" = c."partition" AND d."offset" = c."offset") AS dims,
    CASE WHEN branch = 'fact' AND op_code IS NOT NULL THEN row_count ELSE 0 END AS facts
  FROM cls c
), in_log AS (SELECT DISTINCT "partition", "offset", true AS old FROM change_log WHERE topic = 'ODS_BASE_DB_C'
), first_run AS (
  SELECT 1 AS run, "partition", first_at AS from_offset, max("offset") + 1 AS until_offset, count(*) AS messages, sum(dims)::BIGINT AS dim_images, sum(facts)::BIGINT AS fact_rows
  FROM counted JOIN starts USING ("partition") JOIN in_log USING ("partition", "offset") WHERE "offset" >= first_at GROUP BY ALL
), second_run AS (
  SELECT 2 AS run, "partition", coalesce(f.until_offset, first_at) AS from_offset, max("offset") + 1 AS until_offset, count(*) AS messages,
    sum(dims)::BIGINT AS dim_images, sum(facts)::BIGINT AS fact_rows
  FROM counted JOIN starts USING ("partition") LEFT JOIN (SELECT "partition", until_offset FROM first_run) f USING ("partition")
  WHERE "offset" >= coalesce(f.until_offset, first_at) GROUP BY ALL
)
SELECT * FROM first_run UNION ALL SELECT * FROM second_run
"""

STORE_CHANGELOG_SQL = """
WITH w AS (
  SELECT *, (src_partition, src_offset, row_pos) AS pos, row_number() OVER o AS n, lag((src_partition, src_offset, row_pos)) OVER o AS before
  FROM store_writes WINDOW o AS (PARTITION BY key ORDER BY written_at, write_id)
), v AS (
  SELECT *, count(*) FILTER (before IS DISTINCT FROM pos) OVER (PARTITION BY key ORDER BY n) AS version FROM w
), g AS (
  SELECT key, version, any_value(src_partition) AS src_partition, any_value(src_offset) AS src_offset, any_value(row_pos) AS row_pos, any_value(pos) AS pos,
    first("value" ORDER BY n) AS "value", min(written_at) AS valid_from, count(*) AS writes, count(DISTINCT run_started) AS runs
  FROM v GROUP BY key, version
)
SELECT key, version, src_partition, src_offset, row_pos, "value", valid_from, lead(valid_from) OVER o AS valid_to, writes, runs,
  coalesce(max(pos) OVER (PARTITION BY key ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > pos, false) AS rolled_back
FROM g WINDOW o AS (PARTITION BY key ORDER BY version)
"""
