-- The fresh batch against the latest stored rows: new, gone, changed or same.
WITH o AS @latest_profile@, n AS @profile_keys@
SELECT coalesce(o.database_name, n.database_name) AS database_name, coalesce(o.schema_name, n.schema_name) AS schema_name,
       coalesce(o.table_name, n.table_name) AS table_name, coalesce(o.column_name, n.column_name) AS column_name,
       CASE WHEN o.database_name IS NULL THEN 'new' WHEN n.database_name IS NULL THEN 'gone'
            WHEN o.is_pk IS DISTINCT FROM n.is_pk OR o.total_rows IS DISTINCT FROM n.total_rows OR o.distinct_values IS DISTINCT FROM n.distinct_values THEN 'changed'
            ELSE 'same' END AS status,
       o.total_rows AS old_total_rows, n.total_rows AS new_total_rows, o.distinct_values AS old_distinct_values, n.distinct_values AS new_distinct_values,
       CASE WHEN o.distinct_values IS NOT NULL AND n.distinct_values IS NOT NULL AND o.distinct_values <> 0
            THEN (n.distinct_values - o.distinct_values)::DOUBLE / o.distinct_values END AS distinct_change
FROM o FULL OUTER JOIN n ON o.database_name = n.database_name AND o.schema_name = n.schema_name AND o.table_name = n.table_name AND o.column_name = n.column_name
