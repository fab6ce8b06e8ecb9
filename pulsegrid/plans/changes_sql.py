"""Reference SQL (DuckDB dialect) for the change-feed analytics."""

from pulsegrid.plans.cdc_sql import ENVELOPES_CTE

CDC_CHANGE_COUNTS_SQL = ENVELOPES_CTE + """
SELECT date_trunc('hour', arrival) AS hour, table_name, op_type, count(*) AS envelopes,
       sum(row_count)::BIGINT AS images
FROM cls WHERE is_obj GROUP BY ALL
"""

CDC_CHANGED_COLUMNS_SQL = ENVELOPES_CTE + """
, olds AS (
  SELECT table_name, "partition", "offset", unnest(range(json_array_length(json_extract(jv, '$.old'))::BIGINT)) AS i, jv
  FROM cls WHERE is_obj AND op_type = 'UPDATE' AND json_type(jv, '$.old') = 'ARRAY'
), elems AS (
  SELECT table_name, "partition", "offset", json_extract(jv, '$.old[' || i || ']') AS el FROM olds
), keys AS (
  SELECT table_name, "partition", "offset", unnest(json_keys(el)) AS column_name
  FROM elems WHERE json_type(el) = 'OBJECT'
)
SELECT table_name, column_name, count(*) AS changes, count(DISTINCT ("partition", "offset")) AS "rows"
FROM keys GROUP BY ALL
"""

# Keyed images of dimension DML envelopes that name a key column.
_DIM_DML = """
, dml AS (
  SELECT * FROM dim_keyed WHERE op_code IS NOT NULL AND json_array_length(pk_json) > 0
)
"""

DIM_CHANGE_HISTORY_SQL = ENVELOPES_CTE + _DIM_DML + """
SELECT table_name, pk,
       row_number() OVER w::INTEGER AS version, op_type, arrival AS valid_from,
       lead(arrival) OVER w AS valid_to,
       (lead(arrival) OVER w IS NULL AND op_type <> 'DELETE') AS is_current,
       CAST(image AS VARCHAR) AS value
FROM dml
WINDOW w AS (PARTITION BY table_name, pk ORDER BY "partition", "offset", row_pos)
"""


def dim_state_as_of_sql(as_of: str) -> str:
    """State of the dimension keys from changes that arrived before ``as_of`` (UTC)."""
    return ENVELOPES_CTE + _DIM_DML + f"""
SELECT store_key, table_name, pk, CAST(image AS VARCHAR) AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY "partition" DESC, "offset" DESC, row_pos DESC) AS r
  FROM dml WHERE arrival < TIMESTAMP '{as_of}')
WHERE r = 1 AND op_type <> 'DELETE'
"""


DIM_STATE_AS_OF_SQL = dim_state_as_of_sql("2026-03-08 00:00:00")

FACT_TOPIC_COUNTS_SQL = ENVELOPES_CTE + """
SELECT 'DWD_' || upper(table_name) || op_type || '_' || op_code AS topic, count(*) AS "rows",
       count(DISTINCT ("partition", "offset")) AS envelopes
FROM imgs WHERE branch = 'fact' AND op_code IS NOT NULL
GROUP BY 1
"""

FACT_TABLE_COMPACTION_SQL = ENVELOPES_CTE + """
, keyed AS (
  SELECT upper(table_name) AS tname, image->>'$.id' AS pk, * FROM imgs
  WHERE branch = 'fact' AND op_code IS NOT NULL AND image->>'$.id' IS NOT NULL
)
SELECT tname AS table_name, pk, op_type AS last_op, CAST(image AS VARCHAR) AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY tname, pk ORDER BY "partition" DESC, "offset" DESC, row_pos DESC) AS r
  FROM keyed)
WHERE r = 1 AND op_type <> 'DELETE'
"""
