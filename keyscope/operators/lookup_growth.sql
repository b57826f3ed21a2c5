-- Row counts of lookup and candidate keys, load by load.
WITH k AS (SELECT * FROM @discover_lookups@ WHERE is_pk = 1 AND lookup_class IN ('STRONG', 'CANDIDATE')),
l AS (
  SELECT database_name, schema_name, table_name, column_name, load_ts, max(total_rows) AS total_rows
  FROM @profile_loads_as_numbers@ WHERE total_rows IS NOT NULL
  GROUP BY ALL
),
p AS (
  SELECT l.*, k.lookup_class,
         lag(l.total_rows) OVER (PARTITION BY l.database_name, l.schema_name, l.table_name, l.column_name ORDER BY l.load_ts) AS previous_rows
  FROM l JOIN k ON k.database_name = l.database_name AND k.schema_name = l.schema_name AND k.table_name = l.table_name AND k.column_name = l.column_name
)
SELECT database_name, schema_name, table_name, column_name, lookup_class, load_ts AS loaded_at, total_rows, previous_rows,
       total_rows - previous_rows AS row_change,
       CASE WHEN total_rows <= 1000 THEN 'SMALL' WHEN total_rows <= 1000000 THEN 'MEDIUM' ELSE 'LARGE' END AS pk_size_class
FROM p
