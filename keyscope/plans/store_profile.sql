-- The stored profile after merging the batch: inserts, NULL-safe changed-count updates, nothing deleted.
WITH b AS @profile_keys@
SELECT coalesce(t.database_name, b.database_name) AS database_name, coalesce(t.schema_name, b.schema_name) AS schema_name, coalesce(t.table_name, b.table_name) AS table_name, coalesce(t.column_name, b.column_name) AS column_name,
       CASE WHEN t.database_name IS NULL OR (b.database_name IS NOT NULL AND (t.is_pk IS DISTINCT FROM b.is_pk OR t.total_rows IS DISTINCT FROM b.total_rows OR t.distinct_values IS DISTINCT FROM b.distinct_values)) THEN b.is_pk ELSE t.is_pk END AS is_pk, CASE WHEN t.database_name IS NULL OR (b.database_name IS NOT NULL AND (t.is_pk IS DISTINCT FROM b.is_pk OR t.total_rows IS DISTINCT FROM b.total_rows OR t.distinct_values IS DISTINCT FROM b.distinct_values)) THEN b.total_rows ELSE t.total_rows END AS total_rows, CASE WHEN t.database_name IS NULL OR (b.database_name IS NOT NULL AND (t.is_pk IS DISTINCT FROM b.is_pk OR t.total_rows IS DISTINCT FROM b.total_rows OR t.distinct_values IS DISTINCT FROM b.distinct_values)) THEN b.distinct_values ELSE t.distinct_values END AS distinct_values, CASE WHEN t.database_name IS NULL OR (b.database_name IS NOT NULL AND (t.is_pk IS DISTINCT FROM b.is_pk OR t.total_rows IS DISTINCT FROM b.total_rows OR t.distinct_values IS DISTINCT FROM b.distinct_values)) THEN b.load_ts ELSE t.load_ts END AS load_ts
FROM key_profile t FULL OUTER JOIN b
  ON t.database_name = b.database_name AND t.schema_name = b.schema_name AND t.table_name = b.table_name AND t.column_name = b.column_name
