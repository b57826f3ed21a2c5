-- Per database: catalog key columns, those the stored profile covers (exact
-- names), the covered share, and the oldest and newest load among them.
WITH k AS (SELECT DISTINCT database_name, schema_name, table_name, column_name
           FROM @cat_columns@ WHERE lower(column_name) LIKE '%id'),
p AS @latest_profile@
SELECT k.database_name, count(*)::BIGINT AS key_columns, count(p.column_name)::BIGINT AS profiled_columns,
       count(p.column_name)::DOUBLE / count(*) AS coverage, min(p.load_ts) AS oldest_load_ts, max(p.load_ts) AS newest_load_ts
FROM k LEFT JOIN p ON p.database_name = k.database_name AND p.schema_name = k.schema_name
                  AND p.table_name = k.table_name AND p.column_name = k.column_name
GROUP BY k.database_name
