-- Non-PK rows whose counted same-name PK candidates number two or more.
WITH p AS @latest_profile@,
pairs AS (
  SELECT f.database_name, f.schema_name, f.table_name, f.column_name,
         k.schema_name || '.' || k.table_name AS cand, (k.schema_name = f.schema_name) AS same_schema
  FROM p f JOIN p k ON k.is_pk = 1 AND k.database_name = f.database_name AND lower(k.column_name) = lower(f.column_name)
  WHERE f.is_pk <> 1
),
flagged AS (
  SELECT *, bool_or(same_schema) OVER (PARTITION BY database_name, schema_name, table_name, column_name) AS any_same FROM pairs
)
SELECT database_name, schema_name, table_name, column_name, count(*)::BIGINT AS n_candidates,
       list(cand ORDER BY cand) AS candidate_tables
FROM flagged WHERE same_schema OR NOT any_same
GROUP BY database_name, schema_name, table_name, column_name
HAVING count(*) >= 2
