"""Reference SQL (DuckDB dialect) for the nested-JSON queries."""

NESTED_JSON_ENCODE_SQL = """
SELECT n.n_nationkey::INTEGER AS nation_key,
       json_object('id', n.n_nationkey::VARCHAR, 'name', n.n_name,
                   'region', CASE WHEN r.r_regionkey IS NOT NULL
                                  THEN json_object('id', r.r_regionkey::VARCHAR, 'name', r.r_name) END,
                   'suppliers', coalesce((SELECT to_json(list({'id': s.s_suppkey::VARCHAR, 'name': s.s_name}
                                                              ORDER BY s.s_suppkey))
                                          FROM supplier s WHERE s.s_nationkey = n.n_nationkey), '[]'::JSON))::VARCHAR AS json
FROM nation n LEFT JOIN region r ON r.r_regionkey = n.n_regionkey
"""

FILMS_CTE = """
WITH f AS (
  SELECT doc_id, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS jb
  FROM film_json
)
"""

NESTED_JSON_EXTRACT_SQL = FILMS_CTE + """
SELECT doc_id, CASE WHEN json_type(jb, '$.actors') = 'ARRAY' THEN jb->>'$.actors[1].name' END AS value FROM f
"""

FILM_ACTOR_INDEX_SQL = FILMS_CTE + """
, a AS (
  SELECT doc_id, jb, unnest(range(json_array_length(jb, '$.actors')::BIGINT)) AS position
  FROM f WHERE json_type(jb, '$.actors') = 'ARRAY'
)
SELECT doc_id, position::INTEGER AS position,
       jb->>('$.actors[' || position || '].id') AS actor_id,
       jb->>('$.actors[' || position || '].name') AS actor_name,
       jb->>'$.name' AS film_name
FROM a
"""
