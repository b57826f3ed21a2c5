-- Distinct counts of the exports' key columns under their catalog names.
SELECT CASE table_name WHEN 'sites' THEN 'fleet_ops' WHEN 'trip_history' THEN 'fleet_ops' WHEN 'bills' THEN 'fleet_ops' END AS database_name,
  CASE table_name WHEN 'sites' THEN 'geo' WHEN 'trip_history' THEN 'trips' WHEN 'bills' THEN 'billing' END AS schema_name,
  table_name, column_name, distinct_values
FROM @column_distinct_counts@
