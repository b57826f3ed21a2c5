-- Statistics row count of every catalog table with heap or clustered partitions.
SELECT t.database_name, t.schema_name, t.table_name, s.total_rows, s.n_partitions
FROM @cat_tables@ t JOIN @table_stats_rows@ s ON s.database_name = t.database_name AND s.object_id = t.object_id
