-- Non-PK rows whose lower-cased name matches no PK in their database.
WITH p AS @latest_profile@
SELECT f.database_name, f.schema_name, f.table_name, f.column_name, f.total_rows, f.distinct_values
FROM p f
WHERE f.is_pk <> 1 AND NOT EXISTS (
  SELECT 1 FROM p k WHERE k.is_pk = 1 AND k.database_name = f.database_name AND lower(k.column_name) = lower(f.column_name))
