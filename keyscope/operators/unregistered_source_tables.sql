-- Catalog tables that no worklist entry names exactly, with statistics rows.
SELECT t.database_name, t.schema_name, t.table_name, s.total_rows
FROM @cat_tables@ t
LEFT JOIN @table_stats_rows@ s ON s.database_name = t.database_name AND s.object_id = t.object_id
WHERE NOT EXISTS (SELECT 1 FROM @build_worklist@ w
                  WHERE w.database_name = t.database_name AND w.schema_name = t.schema_name AND w.table_name = t.table_name)
