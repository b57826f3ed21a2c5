-- Versions of each key: consecutive rows with equal counts, dated by their first row.
WITH r AS (
  SELECT *, lag(load_ts) OVER w AS prev_ts, lag(is_pk) OVER w AS p1, lag(total_rows) OVER w AS p2, lag(distinct_values) OVER w AS p3
  FROM key_profile
  WINDOW w AS (PARTITION BY database_name, schema_name, table_name, column_name ORDER BY load_ts)
),
s AS (
  SELECT * FROM r WHERE prev_ts IS NULL OR p1 IS DISTINCT FROM is_pk OR p2 IS DISTINCT FROM total_rows OR p3 IS DISTINCT FROM distinct_values
)
SELECT database_name, schema_name, table_name, column_name, is_pk, total_rows, distinct_values, load_ts AS valid_from,
       lead(load_ts) OVER (PARTITION BY database_name, schema_name, table_name, column_name ORDER BY load_ts) AS valid_to,
       lead(load_ts) OVER (PARTITION BY database_name, schema_name, table_name, column_name ORDER BY load_ts) IS NULL AS is_current
FROM s
