-- The stored profile in key order.
SELECT * FROM key_profile ORDER BY database_name, schema_name, table_name, column_name
