-- Key-like catalog columns of worklist tables with PK flag and statistics rows.
WITH w AS @build_worklist@
SELECT c.database_name, c.schema_name, c.table_name, c.column_name,
       (CASE WHEN EXISTS (SELECT 1 FROM @pk_members@ m WHERE m.database_name = c.database_name AND m.object_id = c.object_id AND m.column_id = c.column_id) THEN 1 ELSE 0 END)::BIGINT AS is_pk,
       s.total_rows
FROM @cat_columns@ c
LEFT JOIN @table_stats_rows@ s ON s.database_name = c.database_name AND s.object_id = c.object_id
WHERE lower(c.column_name) LIKE '%id'
  AND EXISTS (SELECT 1 FROM w WHERE w.database_name = c.database_name AND w.schema_name = c.schema_name AND w.table_name = c.table_name)
