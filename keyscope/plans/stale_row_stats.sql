-- Statistics rows of each export against its exact row count.
WITH e AS (
  SELECT 'fleet_ops' AS database_name, 'geo' AS schema_name, 'sites' AS table_name, (SELECT count(*) FROM sites)::BIGINT AS exact_rows
  UNION ALL SELECT 'fleet_ops', 'trips', 'trip_history', (SELECT count(*) FROM trip_history)::BIGINT
  UNION ALL SELECT 'fleet_ops', 'billing', 'bills', (SELECT count(*) FROM bills)::BIGINT
)
SELECT e.database_name, e.schema_name, e.table_name, s.total_rows AS stats_rows, e.exact_rows,
       CASE WHEN s.total_rows <> 0 THEN e.exact_rows::DOUBLE / s.total_rows END AS ratio
FROM e LEFT JOIN @table_row_counts_stats@ s
  ON s.database_name = e.database_name AND s.schema_name = e.schema_name AND s.table_name = e.table_name
