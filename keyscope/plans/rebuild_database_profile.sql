-- The stored profile with the rows of fleet_ops replaced by a fresh batch, if it has any.
WITH b AS (SELECT * FROM @profile_keys@ WHERE database_name = 'fleet_ops')
SELECT database_name, schema_name, table_name, column_name, is_pk, total_rows, distinct_values, load_ts
FROM key_profile WHERE database_name NOT IN (SELECT database_name FROM b)
UNION ALL
SELECT database_name, schema_name, table_name, column_name, is_pk, total_rows, distinct_values, load_ts FROM b
