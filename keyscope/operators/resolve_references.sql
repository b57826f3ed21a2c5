-- Enriched profile by brute force: every (row, PK with the same lower-cased
-- name in the database) pair, narrowed to the row's own schema when it has
-- one there, linked only when exactly one pair remains.
WITH p AS @latest_profile@,
pk AS (SELECT * FROM p WHERE is_pk = 1),
pairs AS (
  SELECT f.database_name, f.schema_name, f.table_name, f.column_name,
         k.schema_name AS ks, k.table_name AS kt, k.column_name AS kc,
         (k.schema_name = f.schema_name) AS same_schema
  FROM p f JOIN pk k
    ON k.database_name = f.database_name AND lower(k.column_name) = lower(f.column_name)
  WHERE f.is_pk <> 1
),
scoped AS (
  SELECT * FROM pairs x
  WHERE same_schema OR NOT EXISTS (
    SELECT 1 FROM pairs y
    WHERE y.database_name = x.database_name AND y.schema_name = x.schema_name
      AND y.table_name = x.table_name AND y.column_name = x.column_name AND y.same_schema)
),
single AS (
  SELECT database_name, schema_name, table_name, column_name,
         min(ks) AS ks, min(kt) AS kt, min(kc) AS kc
  FROM scoped GROUP BY database_name, schema_name, table_name, column_name
  HAVING count(*) = 1
),
ptr AS (
  SELECT p.*,
         CASE WHEN p.is_pk = 1 THEN p.database_name WHEN s.kt IS NOT NULL THEN p.database_name END AS d_ptr,
         CASE WHEN p.is_pk = 1 THEN p.schema_name ELSE s.ks END AS s_ptr,
         CASE WHEN p.is_pk = 1 THEN p.table_name ELSE s.kt END AS t_ptr,
         CASE WHEN p.is_pk = 1 THEN p.column_name ELSE s.kc END AS c_ptr
  FROM p LEFT JOIN single s
    ON s.database_name = p.database_name AND s.schema_name = p.schema_name
   AND s.table_name = p.table_name AND s.column_name = p.column_name
)
SELECT ptr.database_name, ptr.schema_name, ptr.table_name, ptr.column_name,
       ptr.is_pk, ptr.total_rows, ptr.distinct_values, ptr.load_ts,
       q.database_name AS database_name_pk, q.schema_name AS schema_name_pk,
       q.table_name AS table_name_pk, q.column_name AS column_name_pk,
       q.is_pk AS is_pk_pk, q.total_rows AS total_rows_pk,
       q.distinct_values AS distinct_values_pk, q.load_ts AS load_ts_pk
FROM ptr LEFT JOIN pk q
  ON q.database_name = ptr.d_ptr AND q.schema_name = ptr.s_ptr
 AND q.table_name = ptr.t_ptr AND q.column_name = ptr.c_ptr
